"""Fork lineage: trace each fork through its ancestors to the root repository."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import zero_if_null
from forgelake.functions.events import FORK
from forgelake.operators.joins import lookup_join, with_group_size
from forgelake.sources.payloads import parse_detailed_events
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)


def build_fork_lineage(lines: DataFrame) -> DataFrame:
    """Return each fork's parent, root, depth and family size. The last three are null if its ancestry has a cycle."""
    fork_events = parse_detailed_events(lines, FORK).filter("fork_id != repo_id")
    parents = fork_events.groupBy("fork_id").agg(F.min("repo_id").alias("parent_id"))
    with scratch_folder(lines.sparkSession) as scratch:
        traced_forks = _trace_roots(parents, scratch)
        resolved_forks = traced_forks.filter("rooted").select(
            "fork_id", "parent_id", F.col("ancestor").alias("root_id"), "depth"
        )
        forks_with_size = with_group_size(
            resolved_forks, "root_id", "family_size"
        ).select(*resolved_forks.columns, "family_size")
        cyclic_forks = traced_forks.filter("NOT rooted").select("fork_id", "parent_id")
        lineage = forks_with_size.unionByName(cyclic_forks, allowMissingColumns=True)
        return materialize(lineage.withColumn("depth", F.col("depth").cast("int")))


def _trace_roots(parents: DataFrame, scratch: Folder) -> DataFrame:
    """Resolve each fork's root by pointer jumping, which halves every ancestor chain on each pass.

    Each pass resolves at least the shallowest unresolved fork of an acyclic chain, so once a pass makes no
    progress, all remaining unresolved forks lead into cycles.
    """
    forks = parents.selectExpr(
        "*", "parent_id AS ancestor", "1L AS depth", "false AS rooted"
    )
    previous_unresolved = None
    while True:
        forks, metrics = materialize_with_metrics(
            forks, scratch, open=F.count_if(~F.col("rooted"))
        )
        if metrics["open"] in (0, previous_unresolved):
            return forks
        forks = forks.filter("rooted").unionByName(_jump_pointers(forks))
        previous_unresolved = metrics["open"]


def _jump_pointers(forks: DataFrame) -> DataFrame:
    """Return the unresolved forks, each advanced to its ancestor's ancestor. A non-fork ancestor is the root."""
    ancestors = forks.select(
        F.col("fork_id").alias("ancestor"),
        F.struct("ancestor", "depth", "rooted").alias("up"),
    )
    updated_columns = {
        "ancestor": F.coalesce("up.ancestor", "ancestor"),
        "depth": F.col("depth") + zero_if_null("up.depth"),
        "rooted": F.coalesce("up.rooted", F.lit(True)),
    }
    return (
        lookup_join(forks.filter("NOT rooted"), ancestors, "ancestor", how="left")
        .withColumns(updated_columns)
        .drop("up")
    )
