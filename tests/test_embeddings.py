"""Compare repository embeddings against a NumPy reference and check the shuffle size of a propagation step."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgelake.models.embeddings import repo_embeddings
from forgelake.session import scoped_settings, create_small_df
from tests.builders import event, silver
from tests.comparison import collect_tuples
from tests.shuffles import measure_shuffle_bytes


@pytest.mark.parametrize("hub_events, steps", [(0, 2), (8, 3), (1000, 0)])
def test_embeddings_match_reference_regardless_of_hub_threshold(
    spark, hub_events, steps
):
    rng, walks = Random(3), defaultdict(list)
    for _ in range(160):
        walks[f"user{rng.randrange(15)}"].append(rng.randrange(20))
    walks["hermit"] = [20, 20]
    repo_names = [f"repo{i:02}" for i in range(21)]
    weights = np.zeros((21, 21))
    for walk in walks.values():
        edges = {edge for edge in pairwise(walk) if edge[0] != edge[1]}
        for edge in edges:
            weights[edge] += 1 / len(edges)
    weights += weights.T
    weights += np.diag(np.where(weights.any(axis=1), weights.max(axis=1), 1))
    initial_vector_columns = [
        (F.xxhash64(F.lit(f"x{dim}"), "name") / 2.0**63).alias(f"x{dim}")
        for dim in range(4)
    ]
    expected = np.array(
        collect_tuples(
            create_small_df(spark, zip(repo_names), "name string").select(
                initial_vector_columns
            )
        )
    )
    for _ in range(steps):
        expected = weights @ (
            expected / np.linalg.norm(expected, axis=1, keepdims=True)
        )

    events = [
        event(actor, repo_names[repo_index], second=position)
        for actor, walk in walks.items()
        for position, repo_index in enumerate(walk)
    ]
    actual_names, neighbour_counts, vectors = zip(
        *sorted(
            collect_tuples(repo_embeddings(silver(spark, events), 4, steps, hub_events))
        )
    )

    assert list(actual_names) == repo_names
    assert list(neighbour_counts) == (
        list((weights > 0).sum(axis=1) - 1) if steps else [0] * 21
    )
    assert np.allclose(
        vectors, expected / np.linalg.norm(expected, axis=1, keepdims=True), atol=1e-5
    )


def test_first_step_does_not_shuffle_vectors(spark):
    events_df = spark.range(20_000).selectExpr(
        "string(id DIV 10) AS actor_login",
        "string(pmod(hash(id), 5000)) AS repo_name",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-01-01') AS created_at",
    )
    num_directed_edges = 2 * 9 * 2000
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, large_input_conf, override=True):
        assert (
            measure_shuffle_bytes(spark, lambda: repo_embeddings(events_df, steps=1))
            < num_directed_edges * 32 * 4
        )
