"""The k-core of the collaboration graph, computed by iteratively pruning low-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.graph.components import compute_component_mapping
from forgelake.graph.network import NODE_KINDS, Network, compute_degrees, relabel
from forgelake.operators.joins import lookup_join
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

MIN_CORE_DEGREE = 3

# After this many passes without convergence, assume that long chains are slowing the pruning down.
PASSES_BEFORE_CHAIN_PRUNING = 10


def find_collaboration_core(
    silver: DataFrame, min_degree: int = MIN_CORE_DEGREE
) -> DataFrame:
    """Return the largest set of accounts and repositories in which each is linked to at least `min_degree` others.

    Each pass drops the accounts below `min_degree`, then the repositories left below it, until no such nodes remain.
    """
    with scratch_folder(silver.sparkSession) as scratch:
        network = Network.of(silver, scratch)
        edges, edge_count, previous_count, passes = (
            network.links,
            network.link_count,
            None,
            0,
        )
        while edge_count and edge_count != previous_count:
            passes += 1
            edges = (
                _prune_low_degree_nodes(edges, min_degree)
                if passes % PASSES_BEFORE_CHAIN_PRUNING
                else _prune_low_degree_chains(edges, min_degree, scratch)
            )
            edges, metrics = materialize_with_metrics(
                edges, scratch, links=F.count("*")
            )
            previous_count, edge_count = edge_count, metrics["links"]
        core_degrees = compute_degrees(edges).select(
            F.col("name").alias("node"), F.col("links").alias("core_links")
        )
        return materialize(
            network.nodes.join(core_degrees, "node").select(
                "kind", "name", "core_links"
            )
        )


def _prune_low_degree_nodes(edges: DataFrame, min_degree: int) -> DataFrame:
    for side in NODE_KINDS:
        edges = lookup_join(
            edges,
            edges.groupBy(side).count().filter(F.col("count") < min_degree),
            side,
            how="anti",
        )
    return edges


def _prune_low_degree_chains(
    edges: DataFrame, min_degree: int, scratch: Folder
) -> DataFrame:
    """Drop nodes below `min_degree`, along with any attached chains of nodes whose degree is exactly `min_degree`.

    Removals cascade along these chains. Finding them as connected components takes O(log n) steps,
    whereas regular pruning would take one pass per node.
    """
    candidates = (
        compute_degrees(edges)
        .filter(F.col("links") <= min_degree)
        .select(F.col("name").alias("node"), "links")
    )
    candidates = materialize(candidates, scratch)
    mapping = compute_component_mapping(
        materialize(_filter_by_endpoints(edges, candidates, "semi"), scratch).toDF(
            "a", "b"
        ),
        scratch,
    )
    chain_nodes = materialize(
        relabel(candidates.withColumn("chain", F.col("node")), mapping, "chain"),
        scratch,
    )
    chains_to_prune = (
        chain_nodes.filter(F.col("links") < min_degree).select("chain").distinct()
    )
    return _filter_by_endpoints(
        edges, lookup_join(chain_nodes, chains_to_prune, "chain", how="semi"), "anti"
    )


def _filter_by_endpoints(edges: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    """Return the edges with both endpoints (`semi`) or neither endpoint (`anti`) in `nodes`."""
    for side in NODE_KINDS:
        edges = lookup_join(
            edges, nodes.select(F.col("node").alias(side)), side, how=how
        )
    return edges
