"""The bipartite collaboration graph of accounts and repositories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.operators.frames import melt_names
from forgelake.operators.joins import lookup_join
from forgelake.operators.ranking import with_position
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize, materialize_with_metrics

NODE_KINDS = ("actor", "repo")


@dataclass(frozen=True)
class Network:
    """A graph with node IDs assigned in name order, so iterations shuffle integers and break ties deterministically.

    `nodes` has `kind`, `name`, `links` (degree) and `node` (ID); `links` has the node IDs `actor` and `repo`.
    """

    nodes: DataFrame
    links: DataFrame
    link_count: int

    @classmethod
    def of(
        cls, silver: DataFrame, scratch: Folder, stored_pairs: bool = False
    ) -> Network:
        """Build a graph that links each account to the repositories in which it has an event.

        Set `stored_pairs` if `silver` is a materialized table of distinct account-repository pairs, to skip a shuffle and a copy.
        """
        edges = silver.select(
            F.col("actor_login").alias("actor"), F.col("repo_name").alias("repo")
        )
        if stored_pairs:
            metrics = {"links": edges.count()}
        else:
            edges, metrics = materialize_with_metrics(
                edges.distinct(), scratch, links=F.count("*")
            )
        indexed_nodes = with_position(compute_degrees(edges), ["name", "kind"], scratch)
        nodes = materialize(
            indexed_nodes.withColumnRenamed("position", "node"), scratch
        )
        for side in NODE_KINDS:
            node_ids = nodes.filter(F.col("kind") == side).select(
                F.col("name").alias(side), "node"
            )
            edges = (
                lookup_join(edges, node_ids, side)
                .drop(side)
                .withColumnRenamed("node", side)
            )
        return cls(nodes, materialize(edges, scratch), metrics["links"])


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the degree (`links`) of each node, keyed by its `kind` and endpoint value (`name`)."""
    endpoints = melt_names(edges, "kind", {side: side for side in NODE_KINDS})
    return endpoints.groupBy("kind", "name").agg(F.count("*").alias("links"))


def symmetrize_edges(edges: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Emit each edge in both directions as `node` and `neighbour`, preserving its other columns."""
    directions = ((src_column, dst_column), (dst_column, src_column))
    edge_structs = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    return edges.select(
        F.inline(F.array(*edge_structs)), *edges.drop(src_column, dst_column).columns
    )


def relabel(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the values in `columns` using `mapping` (`node` to `target`). Unmatched values are unchanged."""
    for column in columns:
        new_labels = mapping.select(
            F.col("node").alias(column), F.col("target").alias("new_label")
        )
        df = (
            lookup_join(df, new_labels, column, how="left")
            .withColumn(column, F.coalesce("new_label", column))
            .drop("new_label")
        )
    return df
