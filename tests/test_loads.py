"""Test the load jobs from archive files to gold. The malformed lines and corrupt files are synthetic."""

import pytest

from forgelake import ArchiveSource, backfill, resume_backfill, run_hour
from forgelake.plans import etl
from forgelake.plans.bronze import HourLoadResult, import_history, load_bronze
from forgelake.plans.silver import build_silver
from forgelake.quality.quarantine import quarantine_lines
from forgelake.sources.archives import scan_archives
from tests.builders import (
    SimulatedCrash,
    bronze,
    event,
    hour,
    write_archive,
    line,
    list_parquet_files,
)
from tests.comparison import assert_same_rows, collect_tuples


@pytest.fixture
def waits(monkeypatch):
    """Record retry delays instead of sleeping."""
    delays = []
    monkeypatch.setattr(etl, "sleep", delays.append)
    return delays


def test_bronze_load_reports_status_per_hour(lake):
    write_archive(
        lake.raw,
        hour(0),
        [line(), line(), "junk", line(actor=None, created_at="2023-12-31T23:59:59Z")],
    )
    write_archive(lake.raw, hour(1), [line(), line(created_at="soon")])
    write_archive(lake.raw, hour(2), b"<html>")
    write_archive(lake.raw, hour(10), ["junk"])

    assert load_bronze(lake, [hour(offset) for offset in (0, 1, 2, 3, 10)]) == [
        HourLoadResult(hour(0), "loaded", bronze_rows=3, skipped_lines=1),
        HourLoadResult(hour(1), "rejected", bad_times=1),
        HourLoadResult(hour(2), "damaged"),
        HourLoadResult(hour(3), "missing"),
        HourLoadResult(hour(10), "loaded", skipped_lines=1),
    ]
    assert collect_tuples(lake.bronze.read(), "date", "hour") == [hour(0)] * 3


def test_bronze_rerun_overwrites_only_successfully_loaded_partitions(lake):
    hours = [hour(offset) for offset in range(4)]
    for archive_hour in hours:
        write_archive(lake.raw, archive_hour, [line(id="old")])
    load_bronze(lake, hours)
    for archive_hour, text in zip(
        hours, [line(id="new"), "junk", line(created_at=""), line(id="not asked for")]
    ):
        write_archive(lake.raw, archive_hour, [text])
    load_bronze(lake, hours[:3])
    assert sorted(collect_tuples(lake.bronze.read(), "hour", "id")) == [
        (0, "new"),
        (2, "old"),
        (3, "old"),
    ]


def test_silver_reports_missing_hours_and_clears_partitions_without_valid_rows(
    spark, lake
):
    import_history(lake, bronze(spark, [event(), event(second=7200)]))
    assert build_silver(lake) == [hour(1)]
    import_history(lake, bronze(spark, [event(actor=None)]))
    assert build_silver(lake, [hour(0)]) == []
    assert collect_tuples(lake.silver.read(), "hour") == [(2,)]


def test_hourly_run_ingests_archive_and_rebuilds_gold_from_that_hour(lake, tmp_path):
    source_dir = tmp_path / "source"
    write_archive(source_dir, hour(0), [line(repo="early/app")])
    write_archive(
        source_dir, hour(1), [line(), line("bob", org={"login": "acme"}), line(None)]
    )
    run_hour(lake, 2024, 1, 1, 0, ArchiveSource(str(source_dir)))

    counts_df = run_hour(lake, source=ArchiveSource(str(source_dir)))

    assert [row.row_count for row in counts_df.collect()] == [3, 2, 1, 1, 1, 2, 2]
    assert collect_tuples(lake.gold.read("top_repos"), "repo_name") == [("ann/app",)]
    assert lake.silver.read().count() == 3
    assert not lake.warehouse.exists()


@pytest.mark.parametrize("landed", [hour(0), hour(1)])
def test_hourly_run_writes_nothing_for_missing_or_rejected_hour(lake, waits, landed):
    write_archive(lake.raw, landed, [line(), line(created_at="soon")])
    assert collect_tuples(run_hour(lake), "row_count") == [(None,)] * 7
    assert (list_parquet_files(lake.root), waits) == (set(), [])


def test_hourly_run_retries_when_source_archive_is_missing(lake, tmp_path, waits):
    counts_df = run_hour(
        lake, source=ArchiveSource(str(tmp_path / "source"), wait_seconds=0)
    )
    assert (collect_tuples(counts_df, "row_count"), waits) == (
        [(None,)] * 7,
        [10, 10, 10],
    )


@pytest.mark.parametrize(
    "step, pauses", [("load_bronze", [10, 10, 10]), ("build_silver", [5, 5])]
)
def test_hourly_run_fails_after_layer_exhausts_retries(
    lake, monkeypatch, waits, step, pauses
):
    def raise_storage_error(*args):
        raise OSError("storage is away")

    write_archive(lake.raw, hour(1), [line()])
    monkeypatch.setattr(etl, step, raise_storage_error)
    with pytest.raises(OSError, match="storage is away"):
        run_hour(lake)
    assert waits == pauses
    assert not lake.gold.folder.exists()


def test_backfill_counts_distinct_values_across_range_and_is_idempotent(lake):
    write_archive(lake.raw, hour(23), [line("ann"), line("bob")])
    write_archive(lake.raw, hour(25), [line("ann")])
    first_run_rows = collect_tuples(backfill(lake, hour(23), hour(25)))
    assert_same_rows(collect_tuples(backfill(lake, hour(23), hour(25))), first_run_rows)
    assert collect_tuples(lake.gold.read("top_repos")) == [
        ("ann/app", 3, 3, 0, 0, 0, 2)
    ]


def test_backfill_resumes_after_crash_between_bronze_and_silver(lake, monkeypatch):
    archives = {
        0: [line(), line(None)],
        1: [line(created_at="soon")],
        3: ["junk"],
        4: [line("bob")],
    }
    for offset, lines in archives.items():
        write_archive(lake.raw, hour(offset), lines)

    def crash_on_second_batch(lake, hours):
        if hour(4) in hours:
            raise SimulatedCrash
        build_silver(lake, hours)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(etl, "build_silver", crash_on_second_batch)
        resume_backfill(lake, hour(0), hour(4), wave_hours=4)
    assert (
        lake.bronze.read([hour(4)]).count(),
        lake.silver.read([hour(4)]).count(),
    ) == (1, 0)
    committed_files = {
        path for path in list_parquet_files(lake.root) if path.parent.name == "hour=0"
    }
    write_archive(lake.raw, hour(2), [line("late")])

    status_df = resume_backfill(lake, hour(0), hour(4))

    assert sorted(collect_tuples(status_df.drop("date"))) == [
        (0, 1, "loaded", 2, 1),
        (1, 1, "rejected", 0, 0),
        (2, 2, "loaded", 1, 1),
        (3, 1, "loaded", 0, 0),
        (4, 2, "loaded", 1, 1),
    ]
    assert len(committed_files) == 2 and committed_files <= list_parquet_files(
        lake.root
    )
    assert lake.bronze.read().count() == 4
    assert collect_tuples(lake.gold.read("top_repos")) == [
        ("ann/app", 3, 3, 0, 0, 0, 3)
    ]


def test_quarantine_reflects_latest_version_of_each_archive(lake):
    write_archive(lake.raw, hour(0), ["junk", "junk", line()])
    write_archive(lake.raw, hour(1), [line(None)])
    quarantine_lines(scan_archives(lake.raw, [hour(0), hour(1)]), lake)
    write_archive(lake.raw, hour(1), [line()])
    quarantine_df = quarantine_lines(scan_archives(lake.raw, [hour(0), hour(1)]), lake)
    assert collect_tuples(quarantine_df, "reason", "line") == [("not_json", "junk")] * 2


def test_load_range_runs_in_batches_and_records_status_per_hour(lake, monkeypatch):
    for offset, content in {
        0: [line(), line(None)],
        1: [line(created_at="soon")],
        2: b"<html>",
        4: ["junk"],
    }.items():
        write_archive(lake.raw, hour(offset), content)
    batch_sizes = []
    monkeypatch.setattr(
        etl,
        "load_bronze",
        lambda lake, hours: batch_sizes.append(len(hours)) or load_bronze(lake, hours),
    )

    status_df = etl.load_range(
        lake, [hour(offset) for offset in range(5)], wave_hours=2
    )

    statuses = [(0, "loaded", 2, 1), (1, "rejected", 0, 0), (2, "damaged", 0, 0)]
    statuses += [(3, "missing", 0, 0), (4, "loaded", 0, 0)]
    assert batch_sizes == [2, 2, 1]
    assert sorted(collect_tuples(status_df.drop("date"))) == [
        (*status, True) for status in statuses
    ]
    assert (
        sorted(collect_tuples(etl.HourStatusLog(lake).outcomes().drop("date", "run")))
        == statuses
    )

    backfill(lake, hour(50), hour(52))
    assert collect_tuples(lake.gold.read("top_repos"), "total_events") == [(1,)]


def test_hourly_run_refetches_corrupt_archive_from_source(lake, tmp_path):
    write_archive(lake.raw, hour(1), b"<html>")
    write_archive(tmp_path / "source", hour(1), [line()])
    assert (
        run_hour(lake, source=ArchiveSource(str(tmp_path / "source"))).first().row_count
        == 1
    )
