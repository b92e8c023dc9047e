"""Running aggregates over the bronze event stream.

Structured Streaming does not support exact distinct counts, so these jobs deduplicate (key, value) pairs
and count them. A hot key (an hour or account) then uses many small state entries rather than one large set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake import schemas
from forgelake.functions.events import PULL_REQUEST, PUSH, has_type, type_counts
from forgelake.functions.times import calendar_day, hour_number, hour_start
from forgelake.operators.ranking import top_positions
from forgelake.operators.skew import deduplicate_stream
from forgelake.plans.gold import RANKING_SIZE, ranking_order
from forgelake.plans.silver import drop_null_timestamps, to_silver
from forgelake.storage.tables import PartitionedTable
from forgelake.storage.versions import SnapshotTable, UpsertTable
from forgelake.streaming.jobs import StreamJob


def _with_first_occurrences(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `events` plus a marker row with a null `type` for the first occurrence of each `keys` combination."""
    first_occurrences = deduplicate_stream(events.select(*keys)).withColumn(
        "first_sighting", F.lit(True)
    )
    return events.unionByName(first_occurrences, allowMissingColumns=True)


class HourlyActivity(StreamJob):
    """Maintains exact counts of events, pushes and distinct accounts per clock hour."""

    name = "hourly_activity"
    schema = "hour_start timestamp_ntz, total_events bigint, push_count bigint, unique_actors bigint, day string"

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(self.folder / "table", self.schema, ["day"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events = drop_null_timestamps(to_silver(stream_df)).withColumn(
            "hour_start", hour_start(hour_number("created_at"))
        )
        return (
            _with_first_occurrences(events, ["hour_start", "actor_login"])
            .groupBy("hour_start")
            .agg(
                F.count("type").alias("total_events"),
                *type_counts("push_count"),
                F.count("first_sighting").alias("unique_actors"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            batch_df.withColumn("day", calendar_day("hour_start").cast("string")),
            ["hour_start"],
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("day")


class TopContributors(StreamJob):
    """Ranks the 100 most active accounts across the entire stream.

    Totals never decrease, so only the previous top accounts and those updated by the batch need to be ranked.
    """

    name = "top_contributors"
    schema = f"actor_login string, position int, {schemas.CONTRIBUTOR_MEASURES_SCHEMA}"

    @property
    def table(self) -> SnapshotTable:
        return SnapshotTable(self.folder / "table", self.schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            _with_first_occurrences(to_silver(stream_df), ["actor_login", "repo_name"])
            .groupBy("actor_login")
            .agg(
                F.count("type").alias("total_events"),
                F.count("first_sighting").alias("unique_repos"),
                *type_counts("push_count"),
                F.count("org").alias("org_events"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        order = ranking_order("actor_login")
        batch_top_df = batch_df.orderBy(order).limit(RANKING_SIZE)
        previous_top_df = (
            self.table.read()
            .drop("position")
            .join(batch_top_df, "actor_login", "left_anti")
        )
        self.table.replace(
            top_positions(
                previous_top_df.unionByName(batch_top_df), order, RANKING_SIZE
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class ContributionRegister(StreamJob):
    """Tracks the first and last contribution (push or pull request event) per repository and account."""

    name = "contribution_register"
    keys = ("repo_name", "actor_login")
    schema = (
        "repo_name string, actor_login string, first_at timestamp_ntz, first_type string, "
        "last_at timestamp_ntz, contributions bigint"
    )

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(self.folder / "table", self.schema, self.keys)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        first_at = F.min("created_at")
        first_pull_request_at = F.min(
            F.when(has_type(PULL_REQUEST), F.col("created_at"))
        )
        contributions = drop_null_timestamps(to_silver(stream_df)).filter(
            has_type(PUSH, PULL_REQUEST)
        )
        return contributions.groupBy(*self.keys).agg(
            first_at.alias("first_at"),
            F.when(first_pull_request_at == first_at, PULL_REQUEST)
            .otherwise(PUSH)
            .alias("first_type"),
            F.max("created_at").alias("last_at"),
            F.count("*").alias("contributions"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
