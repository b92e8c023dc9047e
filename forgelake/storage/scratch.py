"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A written table cuts the lineage of a long job and outlives any executor. Its size on disk also tells Spark
whether the next join may broadcast it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forgelake.session import is_local, scoped_settings
from forgelake.storage.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Let adaptive query execution adjust the number of cached partitions to the data size.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def shared_folder(spark: SparkSession) -> Folder:
    """Return this application's subfolder of the checkpoint directory shared by all executors."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forgelake-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root) / f"forgelake-{sc.applicationId}"


def new_folder(spark: SparkSession) -> Folder:
    """Return a unique path in the shared folder."""
    return shared_folder(spark) / uuid4().hex


def scratch_folder(spark: SparkSession) -> AbstractContextManager[Folder]:
    """Provide a temporary folder for one job's intermediate tables, deleted when the job succeeds."""
    return shared_folder(spark).temporary()


def materialize(rows: DataFrame, scratch: Folder | None = None) -> DataFrame:
    """Write `rows` to an intermediate table, under `scratch` if given, and read it back."""
    parent = scratch or shared_folder(rows.sparkSession)
    return (parent / uuid4().hex).write_table(rows)


def materialize_with_metrics(
    rows: DataFrame, scratch: Folder | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )
    return materialize(observed_df, scratch), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Partitions lost with an executor are recomputed."""
    with scoped_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
