"""Influence ranking: PageRank over edges from accounts to the owners of the repositories they interact with."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import zero_if_null
from forgelake.operators.frames import melt_names
from forgelake.operators.joins import lookup_join
from forgelake.operators.skew import HOT_KEY_ROWS
from forgelake.session import create_small_df
from forgelake.storage.scratch import (
    cached,
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

DAMPING = 0.85
ITERATIONS = 20


def compute_influence_rank(
    silver: DataFrame, iterations: int = ITERATIONS, shard_links: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return each account with its in-degree, out-degree and PageRank `score`. Scores sum to 1.

    A score is a base score common to all accounts plus the damped contributions `received` over incoming edges.
    Only the contributions are stored in a DataFrame. Edges are partitioned once and cached. To avoid task skew,
    an account with more than `shard_links` outgoing edges is split into shards.
    """
    spark = silver.sparkSession
    with scratch_folder(spark) as scratch:
        named_edges = silver.select(
            F.col("actor_login").alias("source"), F.col("repo_owner").alias("target")
        )
        named_edges = materialize(
            named_edges.filter("source != target").distinct(), scratch
        )
        accounts, metrics = materialize_with_metrics(
            _build_account_nodes(named_edges, shard_links),
            scratch,
            accounts=F.count("*"),
        )
        num_accounts = max(metrics["accounts"], 1)
        edges, metrics = materialize_with_metrics(
            _index_links(named_edges, accounts), scratch, links=F.count("*")
        )
        num_partitions = min(
            metrics["links"] // shard_links + 1,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

        base_score, contributions = 1 / num_accounts, create_small_df(
            spark, [], "node bigint, shards bigint, received double"
        )
        with cached(
            edges.repartition(num_partitions, "source", "shard").sortWithinPartitions(
                "source", "shard"
            )
        ) as partitioned_edges:
            for _ in range(iterations):
                next_contributions = _propagate_scores(
                    partitioned_edges, contributions, base_score
                )
                contributions, metrics = materialize_with_metrics(
                    next_contributions, scratch, total=zero_if_null(F.sum("received"))
                )
                # Unpropagated score belongs to dangling nodes (no outgoing edges); redistribute it uniformly.
                base_score = (1 - DAMPING * metrics["total"]) / num_accounts
        scored = accounts.join(contributions, "node", "left").withColumn(
            "score", base_score + DAMPING * zero_if_null("received")
        )
        return materialize(scored.select("account", "in_links", "out_links", "score"))


def _build_account_nodes(edges: DataFrame, shard_links: int) -> DataFrame:
    endpoints = melt_names(edges, "direction", {"in": "target", "out": "source"})
    degrees = [
        F.count_if(F.col("direction") == direction).alias(f"{direction}_links")
        for direction in ("in", "out")
    ]
    return (
        endpoints.groupBy(F.col("name").alias("account"))
        .agg(*degrees)
        .withColumns(
            {
                "shards": F.ceil(F.col("out_links") / shard_links),
                "node": F.monotonically_increasing_id(),
            }
        )
    )


def _index_links(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    joined_edges = lookup_join(
        edges,
        accounts.select(F.col("account").alias("source"), F.struct("*").alias("from")),
        "source",
    )
    joined_edges = lookup_join(
        joined_edges,
        accounts.select(F.col("account").alias("target"), F.struct("*").alias("to")),
        "target",
    )
    return joined_edges.select(
        F.col("from.node").alias("source"),
        F.pmod(F.xxhash64("to.node"), F.col("from.shards")).alias("shard"),
        "from.out_links",
        "to.node",
        "to.shards",
    )


def _propagate_scores(
    edges: DataFrame, contributions: DataFrame, base_score: float
) -> DataFrame:
    """Split each account's current score evenly across its outgoing edges and sum the contributions per target."""
    source_shards = contributions.filter("shards > 0").select(
        F.col("node").alias("source"),
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        "received",
    )
    edge_contribution = (base_score + DAMPING * zero_if_null("received")) / F.col(
        "out_links"
    )
    joined_edges = edges.join(source_shards, ["source", "shard"], "left")
    return joined_edges.groupBy("node", "shards").agg(
        F.sum(edge_contribution).alias("received")
    )
