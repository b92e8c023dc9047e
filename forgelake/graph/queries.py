"""Named graph jobs that read the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from forgelake.graph import components, core, forks
from forgelake.graph.communities import detect_communities
from forgelake.graph.influence import compute_influence_rank
from forgelake.plans.silver import read_silver_history
from forgelake.sources.datasets import read_dataset


def owner_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank influence score of each account and organization."""
    return compute_influence_rank(read_silver_history(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each repository."""
    return components.find_collaboration_components(
        read_silver_history(spark, data_dir)
    )


def collaboration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts and repositories in the k-core of the collaboration graph."""
    return core.find_collaboration_core(read_silver_history(spark, data_dir))


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the community of each account and repository."""
    return detect_communities(read_silver_history(spark, data_dir))


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root repository of each fork."""
    return forks.build_fork_lineage(read_dataset(spark, data_dir, "archive_lines"))
