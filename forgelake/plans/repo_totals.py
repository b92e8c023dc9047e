"""All-time repository totals, updated incrementally per batch without rescanning the history."""

from __future__ import annotations

import hashlib
import logging
import re
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake import schemas
from forgelake.functions.columns import sum_columns
from forgelake.functions.events import COUNTED_TYPES, type_counts
from forgelake.hours import ArchiveHour, describe_hours
from forgelake.plans.bronze import hour_checksums, filter_hours
from forgelake.plans.gold import RANKING_SIZE, ranking_order
from forgelake.session import create_small_df
from forgelake.storage.folders import Folder
from forgelake.storage.lake import Lake
from forgelake.storage.scratch import cached

log = logging.getLogger(__name__)

TOTALS_SCHEMA = f"repo_name string, {schemas.REPO_MEASURES_SCHEMA}, last_date string"
_PAIR_KEYS = ["repo_name", "actor_login"]
_PAIR_SCHEMA = "repo_name string, actor_login string"
_ANY_DATE = "any"


class _Coverage(NamedTuple):
    """Inputs covered by the totals: a checksum per hour, a file listing digest per date, and the first step."""

    hours: dict[str, str]
    files: dict[str, str]
    first_step: int


class RepoTotals:
    """Running totals per repository.

    Distinct contributor counts are not additive, so each step also stores its new (repository, account) pairs.
    Totals alternate between two folders, and a step takes effect only once its commit marker is written.
    After an interrupted run, the previous totals are intact and the batch can be reapplied.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self._folder = lake.marts / "repo_totals"
        self._receipts = self._folder / "applied"

    def applied_batches(self) -> list[str]:
        """Return the names of the applied batches in commit order."""
        return [marker.partition("-")[2] for marker in self._receipts.glob("[0-9]*")]

    def read(self) -> DataFrame:
        num_steps = len(self.applied_batches())
        if not num_steps:
            return create_small_df(self._lake.spark, [], TOTALS_SCHEMA)
        return self._totals_folder(num_steps - 1).read_table(TOTALS_SCHEMA)

    def refresh(self, silver: DataFrame, last_date: str) -> bool:
        """Apply all unprocessed archive hours through `last_date`. Return False if already up to date.

        Reads only newer hours and dates whose files have changed. If an applied hour has changed, e.g. after a
        reload or an erasure, its old rows cannot be retracted, so the totals are fully recomputed. Expired days
        stay in the totals but cannot be reread, so a recompute that would need them raises ValueError.
        """
        step = len(self.applied_batches())
        coverage = self._coverage(step)
        digests = _file_listing_digests(silver)
        applied = {
            ArchiveHour.parse(name): checksum
            for name, checksum in coverage.hours.items()
        }
        expired_dates = self._lake.bronze.expired_dates()
        modified_dates = {
            date for date, _ in digests.items() ^ coverage.files.items()
        } - expired_dates
        events = events_to_check = silver.filter(F.col("date") <= last_date)
        unchanged = {
            hour: checksum
            for hour, checksum in applied.items()
            if not modified_dates & {hour.date, _ANY_DATE}
        }
        if unchanged:
            (latest_date, latest_hour), date = max(applied), F.col("date")
            is_newer = (date > latest_date) | (
                (date == latest_date) & (F.col("hour") > latest_hour)
            )
            events_to_check = events.filter(is_newer | date.isin(list(modified_dates)))
        current = unchanged | hour_checksums(events_to_check)
        if current == applied:
            return False

        changed = [
            hour for hour, checksum in applied.items() if current.get(hour) != checksum
        ]
        if changed and expired_dates.intersection(hour.date for hour in applied):
            raise ValueError(
                f"{describe_hours(changed)} changed, and totals with expired days cannot start afresh"
            )
        if changed:
            log.warning(
                "%s changed after being counted; the totals start afresh",
                describe_hours(changed),
            )
        checksums = {str(hour): checksum for hour, checksum in current.items()}
        batch = filter_hours(
            events, set(current) if changed else set(current) - set(applied)
        )
        self._advance(
            step,
            last_date,
            batch,
            _Coverage(checksums, digests, step if changed else coverage.first_step),
        )
        return True

    def apply(self, batch_name: str, silver: DataFrame) -> bool:
        """Apply a caller-defined batch of silver rows instead of using `refresh`. Return False if already applied.

        `batch_name` identifies the batch and must be a valid file name.
        """
        applied = self.applied_batches()
        if batch_name in applied:
            log.info("batch %s is already in the repository totals", batch_name)
            return False
        self._advance(len(applied), batch_name, silver, self._coverage(len(applied)))
        return True

    def _advance(
        self, step: int, batch_name: str, silver: DataFrame, coverage: _Coverage
    ) -> None:
        """Write the updated totals and the gold ranking, followed by the commit marker."""
        prior_steps = range(coverage.first_step, step)
        previous_totals = self.read() if prior_steps else self.read().limit(0)
        with cached(self._pair_changes(silver, prior_steps)) as changes:
            self._pairs_folder(step).write_table(
                changes.filter("unique_contributors = 1").select(_PAIR_KEYS)
            )
            by_repo = previous_totals.unionByName(changes.drop("actor_login")).groupBy(
                "repo_name"
            )
            measures = sum_columns(
                "total_events", *COUNTED_TYPES, "unique_contributors"
            )
            totals = by_repo.agg(*measures, F.max("last_date").alias("last_date"))
            stored_totals = self._totals_folder(step).write_table(totals)
        self._totals_folder(step).write_json("_coverage", coverage)
        ranking = (
            stored_totals.drop("last_date")
            .orderBy(ranking_order("repo_name"))
            .limit(RANKING_SIZE)
        )
        self._lake.gold.write("top_repos", ranking)
        self._receipts.write_json(f"{step:08d}-{batch_name}", {"batch": batch_name})

    def _coverage(self, step: int) -> _Coverage:
        return (
            _Coverage(*self._totals_folder(step - 1).read_json("_coverage"))
            if step
            else _Coverage({}, {}, 0)
        )

    def _pair_changes(self, silver: DataFrame, prior_steps: range) -> DataFrame:
        """Aggregate the batch by repository and account; `unique_contributors` is 1 for new pairs, else 0."""
        pairs = silver.groupBy(_PAIR_KEYS).agg(
            F.count("*").alias("total_events"),
            *type_counts(*COUNTED_TYPES),
            F.max(F.col("date").cast("date")).cast("string").alias("last_date"),
        )
        if not prior_steps:
            return pairs.withColumn("unique_contributors", F.lit(1))
        paths = [self._pairs_folder(step).path for step in prior_steps]
        existing_pairs = self._lake.spark.read.schema(_PAIR_SCHEMA).parquet(*paths)
        existing_pairs = existing_pairs.withColumn("unique_contributors", F.lit(0))
        return pairs.join(existing_pairs, _PAIR_KEYS, "left").fillna(
            {"unique_contributors": 1}
        )

    def _pairs_folder(self, step: int) -> Folder:
        return self._folder / "contributors" / f"{step:08d}"

    def _totals_folder(self, step: int) -> Folder:
        return self._folder / f"totals-{step % 2}"


def _file_listing_digests(events: DataFrame) -> dict[str, str]:
    """Return a digest of the input file paths per date. Files outside a date partition may contain any date."""
    digests = defaultdict(hashlib.sha256)
    for path in sorted(events.inputFiles()):
        date_match = re.search(r"/date=([0-9-]+)/", path)
        digests[date_match[1] if date_match else _ANY_DATE].update(path.encode())
    return {date: digest.hexdigest()[:16] for date, digest in digests.items()}
