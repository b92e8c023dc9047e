"""Community detection on the bipartite graph of accounts and repositories.

Optimizes modularity with a variant of the Louvain method (Blondel et al., 2008) whose updates are safe to apply
in parallel. Nodes are reassigned one side at a time while the other side stays fixed, and a community merges
only into a larger one that is not itself merging. Labels propagate only along edges, so a community never spans
two connected components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import zero_if_null, sum_columns
from forgelake.functions.events import is_declared_bot
from forgelake.graph.network import Network, symmetrize_edges, relabel
from forgelake.operators.joins import lookup_join
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

# Convergence threshold: merging stops after a level whose modularity gain is below this value.
MIN_MODULARITY_GAIN = 0.01
REFINEMENTS = 2


def detect_communities(
    silver: DataFrame,
    resolution: float = 1.0,
    refinements: int = REFINEMENTS,
    stored_pairs: bool = False,
) -> DataFrame:
    """Return each account and repository with its degree (`links`) and `community`, excluding declared bots.

    `resolution` scales the expected edge weight that two communities must exceed to merge, so values above 1
    give smaller communities. Merging always runs to convergence. See `Network.of` for `stored_pairs`.
    """
    with scratch_folder(silver.sparkSession) as scratch:
        network = Network.of(silver.filter(~is_declared_bot()), scratch, stored_pairs)
        labels = _move_nodes(
            network, network.nodes.withColumn("target", F.col("node")), scratch
        )
        labels = _merge_communities(network, labels, resolution, scratch)
        for _ in range(refinements):
            labels = _move_nodes(network, labels, scratch)
        labeled_nodes = network.nodes.join(
            labels.select("node", F.col("target").alias("community")), "node"
        )
        return materialize(labeled_nodes.drop("node"))


def _move_nodes(network: Network, labels: DataFrame, scratch: Folder) -> DataFrame:
    """Assign each account, then each repository, to the neighbouring community with the highest modularity gain."""
    updated_labels = []
    fixed_labels = labels.filter(F.col("kind") == "repo")
    for side, other_side in (("actor", "repo"), ("repo", "actor")):
        volumes = fixed_labels.groupBy("target").agg(F.sum("links").alias("volume"))
        neighbours = lookup_join(fixed_labels, volumes, "target").select(
            F.col("node").alias(other_side), "target", "volume"
        )
        edge_counts = (
            lookup_join(network.links, neighbours, other_side)
            .groupBy(F.col(side).alias("node"), "target", "volume")
            .count()
        )
        gain = F.col("count") - F.col("links") * (
            F.col("volume") / max(network.link_count, 1)
        )
        best_community = F.max_by("target", F.struct(gain, F.xxhash64("target"))).alias(
            "target"
        )
        assignments = (
            lookup_join(edge_counts, network.nodes, "node")
            .groupBy("node", "kind", "links")
            .agg(best_community)
        )
        fixed_labels = materialize(assignments, scratch)
        updated_labels.append(fixed_labels)
    return updated_labels[0].unionByName(updated_labels[1])


def _merge_communities(
    network: Network, labels: DataFrame, resolution: float, scratch: Folder
) -> DataFrame:
    """Merge communities level by level, coarsening the graph to one weighted edge per community pair."""
    edges = network.links.selectExpr("actor AS one", "repo AS other", "1 AS weight")
    edge_key = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    mapping = labels
    while True:
        edges = materialize(
            relabel(edges, mapping, "one", "other")
            .groupBy(*edge_key)
            .agg(*sum_columns("weight")),
            scratch,
        )
        merges = _select_merges(edges, network.link_count, resolution)
        mapping, metrics = materialize_with_metrics(
            merges, scratch, gain=zero_if_null(F.sum("gain"))
        )
        labels = relabel(labels, mapping, "target")
        if metrics["gain"] < MIN_MODULARITY_GAIN:
            return materialize(labels, scratch)


def _select_merges(edges: DataFrame, edge_count: int, resolution: float) -> DataFrame:
    """Return the communities to merge into their best neighbour at this level, each with its modularity `gain`."""
    total_degree = 2.0 * max(edge_count, 1)
    degree_shares = (
        symmetrize_edges(edges, "one", "other")
        .groupBy("node")
        .agg((F.sum("weight") / total_degree).alias("share"))
    )
    cross_edges = edges.filter("one != other")
    for endpoint in ("one", "other"):
        cross_edges = lookup_join(
            cross_edges, degree_shares.toDF(endpoint, f"{endpoint}_share"), endpoint
        )
    endpoint_structs = {
        endpoint: F.struct(
            F.col(endpoint).alias("id"), F.col(f"{endpoint}_share").alias("share")
        )
        for endpoint in ("one", "other")
    }
    candidates = symmetrize_edges(
        cross_edges.withColumns(endpoint_structs), "one", "other"
    ).selectExpr(
        "node.share",
        "neighbour.share AS other_share",
        "weight",
        "node.id AS node",
        "neighbour.id AS neighbour",
    )
    candidate_struct = F.struct(
        (
            2
            * (
                F.col("weight") / total_degree
                - resolution * F.col("share") * F.col("other_share")
            )
        ).alias("gain"),
        F.xxhash64("neighbour").alias("lot"),
        F.expr(
            "share < other_share OR (share = other_share AND node < neighbour)"
        ).alias("is_larger"),
        F.col("neighbour").alias("target"),
    )
    improving_candidates = candidates.select(
        "node", candidate_struct.alias("option")
    ).filter("option.gain > 0")
    proposed_merges = (
        improving_candidates.groupBy("node")
        .agg(F.max("option").alias("best"))
        .filter("best.is_larger")
    )
    proposed_merges = proposed_merges.select("node", "best.target", "best.gain")
    return lookup_join(
        proposed_merges,
        proposed_merges.select(F.col("node").alias("target")),
        "target",
        how="anti",
    )
