"""Connected components of repositories linked by shared accounts."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.events import is_declared_bot
from forgelake.graph.network import Network, symmetrize_edges, relabel
from forgelake.operators.joins import lookup_join
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)


def find_collaboration_components(silver: DataFrame) -> DataFrame:
    """Return each repository with its component, identified by the minimum repository name, and the component's size.

    Declared bots are excluded because a single bot would connect nearly the entire graph.
    """
    with scratch_folder(silver.sparkSession) as scratch:
        network = Network.of(silver.filter(~is_declared_bot()), scratch)
        mapping = compute_component_mapping(network.links.toDF("a", "b"), scratch)
        members = materialize(relabel(network.nodes, mapping, "node"), scratch)
        is_repo = F.col("kind") == "repo"
        components = members.groupBy("node").agg(
            F.min(F.when(is_repo, F.col("name"))).alias("component"),
            F.count_if(is_repo).alias("component_repos"),
            F.count_if(~is_repo).alias("component_actors"),
        )
        repos = members.filter(is_repo).select("node", F.col("name").alias("repo_name"))
        return materialize(lookup_join(repos, components, "node").drop("node"))


def compute_component_mapping(edges: DataFrame, scratch: Folder) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to a `target` label that uniquely identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node takes the label with the lowest
    hash among itself and its neighbours. The graph shrinks by a constant fraction at each level, so even a long
    chain needs only O(log n) levels. Each hash seed is used for two levels, which is enough to contract a star:
    the hub takes the lowest-hash label in the first and propagates it to every leaf in the second.
    """
    level_mappings = []
    for level in count():
        candidates = symmetrize_edges(edges, "a", "b")
        candidates = candidates.select(
            "node", F.explode(F.array("node", "neighbour")).alias("target")
        )
        min_hash_label = F.min_by(
            "target", F.xxhash64(F.lit(level // 2), "target")
        ).alias("target")
        level_mappings.append(
            materialize(candidates.groupBy("node").agg(min_hash_label), scratch)
        )
        contracted = relabel(edges, level_mappings[-1], "a", "b").filter("a != b")
        contracted = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
        edges, metrics = materialize_with_metrics(
            contracted, scratch, edges=F.count("*")
        )
        if not metrics["edges"]:
            break
    return reduce(
        lambda acc, mapping: relabel(mapping, acc, "target"), reversed(level_mappings)
    )
