"""Pattern detection over the bronze event stream: activity bursts, star surges and forks shortly after a star."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import sum_columns
from forgelake.functions.events import FORK, STAR, has_type, type_counts
from forgelake.functions.times import calendar_day, seconds_between, time_slot
from forgelake.operators.frames import union_by_name
from forgelake.operators.sequences import aggregate_slot_spans, with_session_start
from forgelake.operators.skew import deduplicate_stream
from forgelake.plans.silver import drop_null_timestamps, to_silver
from forgelake.storage.scratch import materialize, scratch_folder
from forgelake.storage.tables import PartitionedTable
from forgelake.storage.versions import Journal
from forgelake.streaming.jobs import DeduplicatedTable, StreamJob

_DAY_SECONDS = 86_400


class RepoBursts(StreamJob):
    """Detects bursts: repository sessions with at least five events and no gap longer than ten minutes.

    A late event can merge sessions of any age, so the stored table serves as state. It holds every session, however
    short, split at midnight. Each batch appends its sessions to a journal, which is merged into the affected day
    partitions every `fold_after` batches. Reads merge sessions that span midnight or are still in the journal.
    """

    name = "repo_bursts"
    schema = "repo_name string, day string, start timestamp_ntz, end timestamp_ntz, events bigint, push_count bigint"
    is_stateful = False
    gap_seconds = 600
    min_events = 5
    fold_after = 24

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(self.folder / "table", self.schema, ["day"])

    @property
    def journal(self) -> Journal:
        return Journal(self.folder / "journal", self.schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        day = calendar_day("created_at").cast("string").alias("day")
        return drop_null_timestamps(to_silver(stream_df)).select(
            "repo_name", "type", "created_at", day
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        measures = [F.count("*").alias("events"), *type_counts("push_count")]
        spans = aggregate_slot_spans(
            batch_df, ["repo_name", "day"], "created_at", self.gap_seconds, *measures
        )
        table, merged_version = self.table, self._folded()
        table.recover()
        self.journal.append(
            self._merge(spans, "repo_name", "day"), batch_id, merged_version
        )
        if (
            len(pending_batches := self.journal.batches(merged_version))
            >= self.fold_after
        ):
            days = table.partitions_of(union_by_name(pending_batches.values()))
            sessions = self._merge(
                union_by_name([table.read(days), *pending_batches.values()]),
                "repo_name",
                "day",
            )
            table.revise(sessions, days, f"through-{max(pending_batches)}")

    def read(self) -> DataFrame:
        existing_df = self.table.read()
        pending_df = union_by_name(
            [existing_df.limit(0), *self.journal.batches(self._folded()).values()]
        )
        affected_keys = pending_df.select(
            "repo_name", "day", F.lit(True).alias("touched")
        ).distinct()
        midnight = F.col("day").cast("timestamp_ntz")
        midnight_gap = F.least(
            seconds_between(midnight, "start"),
            _DAY_SECONDS - seconds_between(midnight, "end"),
        )
        is_final = F.isnull("touched") & (midnight_gap > self.gap_seconds)
        flagged_df = existing_df.join(affected_keys, ["repo_name", "day"], "left")
        merged_df = self._merge(
            union_by_name([flagged_df.filter(~is_final), pending_df]), "repo_name"
        )
        sessions = merged_df.unionByName(
            flagged_df.filter(is_final).select(merged_df.columns)
        )
        bursts = sessions.filter(F.col("events") >= self.min_events)
        return bursts.withColumnsRenamed({"start": "burst_start", "end": "burst_end"})

    def _folded(self) -> int:
        merged_ids = [
            batch_id
            for batch_id in self.journal.versions()
            if self.table.has_change(f"through-{batch_id}")
        ]
        return max(merged_ids, default=-1)

    def _merge(self, df: DataFrame, *keys: str) -> DataFrame:
        sessions = with_session_start(df, keys, self.gap_seconds).groupBy(
            *keys, F.col("session_start").alias("start")
        )
        return sessions.agg(
            F.max("end").alias("end"), *sum_columns("events", "push_count")
        )


class StarSurges(StreamJob):
    """Emits an alert for each one-hour sliding window in which at least ten distinct accounts starred a repository."""

    name = "star_surges"
    schema = "repo_name string, window_start timestamp_ntz, window_end timestamp_ntz, stargazers bigint, day string"
    min_stargazers = 10

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(self.folder / "table", self.schema, ["day"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        stars = drop_null_timestamps(to_silver(stream_df)).filter(has_type(STAR))
        windowed = stars.select(
            "repo_name",
            "actor_login",
            F.window("created_at", "60 minutes", "15 minutes"),
        )
        return (
            deduplicate_stream(windowed.select("repo_name", "actor_login", "window.*"))
            .groupBy(
                "repo_name",
                F.col("start").alias("window_start"),
                F.col("end").alias("window_end"),
            )
            .agg(F.count("*").alias("stargazers"))
            .filter(F.col("stargazers") >= self.min_stargazers)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts = batch_df.withColumn("day", calendar_day("window_start").cast("string"))
        self.table.upsert(alerts, ["repo_name", "window_start"])

    def read(self) -> DataFrame:
        return self.table.read().drop("day")


class ForksAfterStars(StreamJob):
    """Finds forks made within an hour after the same account starred the repository, regardless of arrival order.

    Stars and forks are stored in a table partitioned by day, and each batch is matched against the nearby partitions.
    """

    name = "forks_after_stars"
    schema = "actor_login string, repo_name string, starred_at timestamp_ntz, forked_at timestamp_ntz"
    is_stateful = False
    max_wait_seconds = 3600

    @property
    def moments(self) -> DeduplicatedTable:
        schema = "actor_login string, repo_name string, type string, created_at timestamp_ntz"
        return DeduplicatedTable(self.folder / "moments", schema, "created_at")

    @property
    def matches(self) -> DeduplicatedTable:
        return DeduplicatedTable(
            self.folder / "table", f"{self.schema}, wait_seconds bigint", "forked_at"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events = drop_null_timestamps(to_silver(stream_df)).filter(has_type(STAR, FORK))
        return events.select("actor_login", "repo_name", "type", "created_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["actor_login", "repo_name"]
        table = self.moments.table
        max_wait = F.expr(f"INTERVAL {self.max_wait_seconds} SECONDS")
        dates = F.sequence(
            calendar_day(F.col("created_at") - max_wait),
            calendar_day(F.col("created_at") + max_wait),
        )
        with scratch_folder(self.lake.spark) as scratch:
            new_events = materialize(batch_df.distinct(), scratch)
            self.moments.add(new_events)
            days = table.partitions_of(
                new_events.select(F.explode(dates.cast("array<string>")).alias("day"))
            )
            candidates = table.read(days).join(
                new_events.select(keys).distinct(), keys, "semi"
            )
            candidates = candidates.withColumn(
                "slot", time_slot("created_at", self.max_wait_seconds)
            )

            def get_events(event_type: str, alias: str) -> DataFrame:
                return candidates.filter(has_type(event_type)).select(
                    *keys, "slot", F.col("created_at").alias(alias)
                )

            # Adding the time slot to the join key limits each star to forks in the same or the next slot.
            stars = get_events(STAR, "starred_at").withColumn(
                "slot", F.explode(F.array("slot", F.col("slot") + 1))
            )
            wait = seconds_between("starred_at", "forked_at")
            matches = stars.join(get_events(FORK, "forked_at"), [*keys, "slot"]).filter(
                wait.between(0, self.max_wait_seconds)
            )
            self.matches.add(matches.drop("slot").withColumn("wait_seconds", wait))

    def read(self) -> DataFrame:
        return self.matches.read()
