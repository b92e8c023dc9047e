"""Test repairs of corrupt archives and stale layers. The corruption is synthetic."""

import hashlib

import pytest

from forgelake import ArchiveSource
from forgelake.plans import repairs
from forgelake.plans.bronze import import_history
from forgelake.plans.etl import process_hours
from forgelake.plans.silver import build_silver
from forgelake.sources.integrity import refetch_table
from tests.builders import (
    bronze,
    event,
    hour,
    write_archive,
    line,
    packed,
    list_parquet_files,
)
from tests.comparison import collect_tuples


def test_repair_replaces_only_recorded_damaged_archives_with_valid_copies(
    lake, tmp_path
):
    valid_archive = packed([line(), line(None)])
    replacement = packed([line("bob")])
    hours = [hour(hour_offset) for hour_offset in range(4)]
    source = ArchiveSource(str(tmp_path / "source"), wait_seconds=0)
    for archive_hour, content in zip(
        hours, [valid_archive, valid_archive[:-3], b"<html>", b""]
    ):
        write_archive(lake.raw, archive_hour, content)
    for archive_hour, content in zip(
        hours, [replacement, replacement, replacement[:-3]]
    ):
        write_archive(source.address, archive_hour, content)
    process_hours(lake, hours)
    repairs.record_damaged_archives(lake, hours)
    files_before = list_parquet_files(lake.bronze.folder)

    report = repairs.repair_report(lake, repairs.repair_archives(lake, source), hours)

    outcomes = [("already_sound", valid_archive, 2, 1), ("repaired", replacement, 1, 1)]
    outcomes += [("still_damaged", b"<html>", 0, 0), ("still_damaged", b"", 0, 0)]
    expected = [
        (status, hashlib.sha256(content).hexdigest(), *row_counts)
        for status, content, *row_counts in outcomes
    ]
    assert [row[1:] for row in sorted(collect_tuples(report))] == expected
    assert repairs.repair_archives(lake, source) == dict.fromkeys(
        hours[2:], "still_damaged"
    )
    assert refetch_table(lake).read().count() == 2
    assert lake.bronze.read().count() == 3 and files_before < list_parquet_files(
        lake.bronze.folder
    )


def test_only_stale_hours_are_rebuilt(spark, lake):
    history = [
        event(),
        event(second=3600),
        event(second=7200),
        event(second=10_800, id="x", org=None),
    ]
    build_silver(lake, import_history(lake, bronze(spark, history)))
    updated_events = [
        *[event(second=3600)] * 3,
        event(None, second=7200),
        event(second=10_800, id=None, org="x"),
    ]
    import_history(lake, bronze(spark, updated_events))
    unaffected_files = list_parquet_files(lake.bronze.folder) | list_parquet_files(
        lake.silver.hourly.folder / "date=2024-01-01/hour=0"
    )

    report = repairs.rebuild_stale_layers(lake)

    expected = [
        (0, 0, 0, False, 1, 5),
        (1, 2, 0, True, 3, 5),
        (2, 0, 1, True, 0, 5),
        (3, 1, 1, True, 1, 5),
    ]
    assert collect_tuples(report.drop("date")) == expected
    assert (
        unaffected_files <= list_parquet_files(lake.root)
        and repairs.find_stale_hours(lake) == {}
    )


@pytest.mark.parametrize("rerun", [repairs.rerun_silver, repairs.rerun_gold])
def test_rerun_raises_when_upstream_layer_is_missing(lake, rerun):
    with pytest.raises(repairs.LayerNotStored, match="nothing was changed"):
        rerun(lake, [hour(0)])
    assert not lake.root.exists()
