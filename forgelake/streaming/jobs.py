"""Shared infrastructure for streaming jobs.

Events can arrive days late and must not be dropped, so no job sets a watermark. Running aggregates keep one state
entry per key in RocksDB, persisted to the job's checkpoint. Jobs that would need to hold entire events in state are
stateless instead, and read the affected day partitions of their stored table. Writes are idempotent, so a batch can
be safely replayed after a failure.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forgelake.functions.times import calendar_day
from forgelake.session import is_local, scoped_settings
from forgelake.storage.folders import Folder
from forgelake.storage.lake import Lake
from forgelake.storage.scratch import cached, materialize, scratch_folder
from forgelake.storage.tables import PartitionedTable

# A cluster may have few executors when a stream first starts, so its size is unreliable for partitioning state.
MIN_CLUSTER_STATE_PARTITIONS = 200

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that maintain lake tables and resume from a checkpoint on restart.

    `state_partitions` cannot be changed after the first run. It defaults to the session's shuffle partition count
    if explicitly set, otherwise to one per core, with a minimum of 200 on a cluster.
    """

    name: str
    is_stateful = True

    def __init__(self, lake: Lake, state_partitions: int | None = None):
        self.lake = lake
        self.folder = lake.live / self.name
        self.state_partitions = state_partitions

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute"). If omitted, process the backlog and stop."""
        write_batch = self._store_cached if self.is_stateful else self.store
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        spark = stream_df.sparkSession
        parallelism = max(
            spark.sparkContext.defaultParallelism,
            1 if is_local(spark) else MIN_CLUSTER_STATE_PARTITIONS,
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(self.state_partitions or parallelism)
        }
        with scoped_settings(spark, _STATE_SETTINGS), scoped_settings(
            spark, shuffle_conf, bool(self.state_partitions)
        ):
            return writer.option(
                "checkpointLocation", (self.folder / "checkpoint").path
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the stored result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame, which emits the rows updated by each micro-batch."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since a batch may be replayed after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def _store_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # State is committed only when the batch is fully evaluated, which `store` does not guarantee.
            batch_df.count()
            # Stateful streaming disables adaptive query execution, but the writes need it to size output files.
            with scoped_settings(
                batch_df.sparkSession,
                {"spark.sql.adaptive.enabled": "true"},
                override=True,
            ):
                self.store(batch_df, batch_id)


class DeduplicatedTable:
    """An append-only table of distinct rows, partitioned by the day of `time_column`."""

    def __init__(self, folder: Folder, schema: str, time_column: str):
        self.table = PartitionedTable(folder, f"{schema}, day string", ["day"])
        self.time = time_column

    def add(self, df: DataFrame) -> None:
        """Append rows not already in the table, using null-safe equality. Idempotent, even after a failed write.

        Only the day partitions in `df` are read, and only rows with matching timestamps are compared.
        """
        day = F.nvl(calendar_day(self.time).cast("string"), F.lit("none"))
        with scratch_folder(df.sparkSession) as scratch:
            new_df = materialize(df.distinct().withColumn("day", day), scratch)
            days = self.table.partitions_of(new_df)
            if self.table.data_files(days):
                times_df = materialize(
                    new_df.select(F.col(self.time).alias("moment")).distinct(), scratch
                )
                existing_df = self.table.read(days).join(
                    times_df, F.col(self.time).eqNullSafe(F.col("moment")), "semi"
                )
                join_condition = [
                    new_df[name].eqNullSafe(existing_df[name]) for name in df.columns
                ]
                new_df = new_df.join(existing_df, join_condition, "anti")
            self.table.append(new_df)

    def read(self) -> DataFrame:
        return self.table.read().drop("day")
