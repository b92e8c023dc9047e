"""Learn repository embeddings from the order in which accounts visit repositories.

Each repository starts with a random vector that is iteratively averaged with those of the repositories visited
just before or after it (Rychalska et al., 2021). Unlike Word2Vec, the model does not have to fit on one machine:
each iteration is a join and an aggregation, regardless of the number of repositories.

Edges are symmetric, so one edge list serves for both incoming and outgoing messages. A node's edges are
co-partitioned with its vector, so each iteration shuffles only the vectors sent to neighbours.
"""

from contextlib import ExitStack
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.columns import sum_columns
from forgelake.graph.network import symmetrize_edges
from forgelake.operators.joins import lookup_join
from forgelake.operators.sequences import with_previous
from forgelake.operators.skew import Repartitioner, apply_with_skew_handling
from forgelake.plans.gold import ranking_order
from forgelake.plans.silver import drop_null_timestamps
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import (
    cached,
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

DIMENSIONS = 32
PROPAGATION_STEPS = 3

# A repository with more events than this is a hub. Its edges stay distributed and are pre-aggregated map-side.
HUB_EVENT_THRESHOLD = 1000

# Target number of edges per partition. A node's own row, with its aggregates, takes as much memory as four edges.
EDGES_PER_BLOCK = 5_000_000


def repo_embeddings(
    silver: DataFrame,
    dimensions: int = DIMENSIONS,
    steps: int = PROPAGATION_STEPS,
    hub_threshold: int = HUB_EVENT_THRESHOLD,
) -> DataFrame:
    """Return each repository's unit `vector` and the number of `neighbours` it was learned from.

    A repository without neighbours keeps its random initial direction, so it has no meaningful similarity to others.
    """
    with scratch_folder(silver.sparkSession) as scratch, ExitStack() as caches:

        def cache_eagerly(df: DataFrame) -> DataFrame:
            """Cache `df` eagerly, because Spark uses a cache's partitioning only once it is populated."""
            caches.enter_context(cached(df)).count()
            return df

        event_counts = silver.groupBy(F.col("repo_name").alias("node")).count()
        nodes, node_metrics = materialize_with_metrics(
            event_counts, scratch, count=F.count("*")
        )
        hubs = materialize(
            nodes.filter(F.col("count") > hub_threshold).select("node"), scratch
        )
        transitions, transition_metrics = materialize_with_metrics(
            _weight_transitions(_repo_transitions(silver), scratch),
            scratch,
            count=F.count("*"),
        )
        num_partitions = ceil(
            (2 * transition_metrics["count"] + 4 * node_metrics["count"])
            / EDGES_PER_BLOCK
        )
        num_partitions = max(
            num_partitions, silver.sparkSession.sparkContext.defaultParallelism
        )

        nodes = nodes.selectExpr("node", "node AS neighbour")
        edges = symmetrize_edges(transitions, "origin", "repo_name").unionByName(
            nodes, allowMissingColumns=True
        )
        edges = lookup_join(
            edges,
            hubs.selectExpr("node AS neighbour", "true AS to_hub"),
            "neighbour",
            how="left",
        )
        regular_edges = cache_eagerly(
            _edge_weights(
                lookup_join(edges, hubs, "node", how="anti").repartition(
                    num_partitions, "node"
                )
            )
        )
        hub_edges = materialize(
            _hub_edge_weights(lookup_join(edges, hubs, "node", how="semi")), scratch
        )

        # Initial vectors are hashed from repository names, so the first iteration needs no vector shuffle.
        initial_vector = F.array(
            *[
                F.xxhash64(F.lit(f"x{axis}"), "neighbour") / 2.0**63
                for axis in range(dimensions)
            ]
        )
        regular_messages, hub_messages = regular_edges.withColumn(
            "vector", initial_vector
        ), hub_edges.withColumn("vector", initial_vector)
        embeddings = nodes.select(
            "node", F.lit(0).alias("neighbours"), initial_vector.alias("vector")
        )
        for _ in range(steps):
            regular_vectors = cache_eagerly(
                _aggregate_messages(regular_messages, dimensions)
            )
            hub_vectors = materialize(
                _aggregate_messages(hub_messages, dimensions), scratch
            )
            embeddings = regular_vectors.unionByName(hub_vectors)
            messages = regular_edges.join(
                regular_vectors.hint("shuffle_hash"), "node"
            ).unionByName(lookup_join(hub_edges, hub_vectors, "node"))
            messages = messages.select(
                F.col("neighbour").alias("node"), "weight", "vector", "to_hub"
            )
            regular_messages = messages.filter(F.isnull("to_hub")).repartition(
                num_partitions, "node"
            )
            hub_messages = messages.filter("to_hub")

        unit_vector = F.array(
            *[F.expr(f"float(x{axis} / length)") for axis in range(dimensions)]
        ).alias("vector")
        return materialize(
            _unpack_vector(embeddings, dimensions).select(
                F.col("node").alias("repo_name"), "neighbours", unit_vector
            )
        )


def nearest_repos(embeddings: DataFrame, repo_name: str, count: int = 10) -> DataFrame:
    """Return the `count` repositories most similar to `repo_name`, with their cosine `similarity`."""
    query_row = embeddings.filter(F.col("repo_name") == repo_name).first()
    if query_row is None:
        raise KeyError(f"no vector for {repo_name!r}")
    similarity = sum(
        F.col("vector")[axis] * value for axis, value in enumerate(query_row.vector)
    )
    candidates = embeddings.filter(
        (F.col("repo_name") != repo_name) & (F.col("neighbours") > 0)
    )
    scored = candidates.select("repo_name", similarity.alias("similarity"))
    return scored.orderBy(ranking_order("repo_name", "similarity")).limit(count)


def _unpack_vector(df: DataFrame, dimensions: int) -> DataFrame:
    """Unpack `vector` into the columns `x0`, `x1` and so on, and add its L2 norm as `length`."""
    unpacked = df.selectExpr(
        "*", *[f"vector[{axis}] AS x{axis}" for axis in range(dimensions)]
    )
    sum_of_squares = " + ".join(f"x{axis} * x{axis}" for axis in range(dimensions))
    return unpacked.withColumn("length", F.expr(f"sqrt({sum_of_squares})"))


def _aggregate_messages(messages: DataFrame, dimensions: int) -> DataFrame:
    """Compute the weighted sum of the normalized vectors each `node` received, including its own."""
    weighted_sum = F.array(
        *[
            F.expr(f"float(sum(x{axis} * weight / length))")
            for axis in range(dimensions)
        ]
    )
    by_node = _unpack_vector(messages, dimensions).groupBy("node")
    return by_node.agg(
        (F.count("*") - 1).alias("neighbours"), weighted_sum.alias("vector")
    )


def _repo_transitions(silver: DataFrame) -> DataFrame:
    """Return each account's transitions from an `origin` repository to a different one."""
    visits = with_previous(
        drop_null_timestamps(silver), ["actor_login"], ["created_at", "repo_name"]
    )
    transitions = visits.select(
        "actor_login", F.col("previous.repo_name").alias("origin"), "repo_name"
    )
    return transitions.filter("origin != repo_name")


def _weight_transitions(transitions: DataFrame, scratch: Folder) -> DataFrame:
    """Deduplicate each account's transitions and assign each a `weight`.

    Weights sum to 1 per account, so an account with many transitions contributes little to any one pair.
    """

    def process_regular_keys(df: DataFrame) -> DataFrame:
        return df.distinct().withColumn(
            "count", F.count("*").over(Window.partitionBy("actor_login"))
        )

    def process_hot_keys(df: DataFrame, repartition: Repartitioner) -> DataFrame:
        deduplicated = materialize(repartition(df, *df.columns).distinct(), scratch)
        return lookup_join(
            deduplicated,
            materialize(deduplicated.groupBy("actor_login").count(), scratch),
            "actor_login",
        )

    with_counts = apply_with_skew_handling(
        materialize(transitions, scratch),
        "actor_login",
        process_regular_keys,
        process_hot_keys,
    )
    return with_counts.select(
        "origin", "repo_name", (1 / F.col("count")).alias("weight")
    )


def _edge_weights(edges: DataFrame) -> DataFrame:
    """Compute the total `weight` of each (`node`, `neighbour`) edge.

    Each self-loop gets the node's maximum edge weight, which stops pairs of nodes from swapping vectors. The output
    is sorted by node, so the copies of a node's vector compress to one per shuffle block.
    """
    # All three windows share one sort. A groupBy first would hold a second copy of the partition in memory.
    node_window = Window.partitionBy("node").orderBy("neighbour")
    weight = F.sum("weight").over(
        node_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    is_duplicate = F.lag("neighbour").over(node_window).eqNullSafe(F.col("neighbour"))
    unique_edges = (
        edges.withColumns({"weight": weight, "is_repeat": is_duplicate})
        .filter("NOT is_repeat")
        .drop("is_repeat")
    )
    max_weight = F.max("weight").over(Window.partitionBy("node"))
    return unique_edges.withColumn(
        "weight", F.coalesce("weight", max_weight, F.lit(1.0))
    )


def _hub_edge_weights(edges: DataFrame) -> DataFrame:
    """Compute the same weights as `_edge_weights` without shuffling all of a node's edges to one task."""
    unique_edges = edges.groupBy("node", "neighbour", "to_hub").agg(
        *sum_columns("weight")
    )
    self_loops = unique_edges.groupBy("node").agg(
        F.coalesce(F.max("weight"), F.lit(1.0)).alias("weight")
    )
    return unique_edges.filter("node != neighbour").unionByName(
        self_loops.selectExpr("*", "node AS neighbour", "true AS to_hub")
    )
