"""Test that streaming matches batch results regardless of arrival order, batch boundaries, restarts and replays."""

from pathlib import Path

import pytest

from forgelake import backfill
from forgelake.quality.quarantine import bad_line_table
from forgelake.registry import named_queries
from forgelake.sources.archives import stream_archives
from forgelake.sources.datasets import stream_history
from forgelake.streaming import queries
from forgelake.streaming.loads import ArchiveLoader
from forgelake.streaming.totals import ContributionRegister
from tests.builders import (
    event,
    hour,
    write_archive,
    line,
    packed,
    list_parquet_files,
    write_table,
)
from tests.comparison import collect_tuples

STREAMING_QUERIES = {
    name: query
    for name, query in named_queries().items()
    if query.__module__ == queries.__name__
}


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that appends one file of bronze rows to the input table and returns the data directory."""
    table_path = tmp_path / "data" / "bronze_events.parquet"

    def append_file(rows) -> str:
        write_table(
            table_path / f"{len(list(table_path.glob('*')))}.parquet",
            "bronze_events",
            rows,
        )
        return str(table_path.parent)

    return append_file


def delete_last_checkpoint_commit(lake) -> None:
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    [commits_dir] = Path(lake.live.path).glob("*/checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_late_event_merges_two_sessions_into_one_burst_across_midnight(
    spark, lake, deliver
):
    initial_events = [
        event(second=86400 + offset) for offset in (-700, -600, 600, 700, 1301)
    ]
    assert queries.stream_repo_bursts(spark, deliver(initial_events), lake).isEmpty()
    [burst] = queries.stream_repo_bursts(
        spark, deliver([event(type="WatchEvent", second=86400)]), lake
    ).collect()
    assert (
        burst.events,
        burst.push_count,
        (burst.burst_end - burst.burst_start).seconds,
    ) == (5, 4, 1400)


def test_newly_ranked_account_includes_counts_from_earlier_batches(
    spark, lake, deliver
):
    top_account_events = [event(f"user{i}") for i in range(100)] * 2
    ranking = queries.stream_top_contributors(
        spark, deliver([*top_account_events, event("zed", "a/1")]), lake
    )
    assert ranking.filter("actor_login = 'zed'").isEmpty()
    ranking = queries.stream_top_contributors(
        spark, deliver([event("zed", "a/1"), event("zed", "a/2")]), lake
    )
    assert (ranking.count(), collect_tuples(ranking.filter("position = 1"))) == (
        100,
        [("zed", 1, 3, 2, 3, 0)],
    )


def test_incoming_archives_are_loaded_into_bronze_and_silver_exactly_once(lake, caplog):
    # The malformed lines and truncated file are synthetic test data.
    loader = ArchiveLoader(lake)
    assert loader.catch_up(stream_archives(lake.raw)).isEmpty()
    write_archive(
        lake.raw,
        hour(10),
        [
            line(id="a"),
            line(id="a"),
            line(created_at="soon"),
            line(None, id="b"),
            "junk",
        ],
    )
    loader.catch_up(stream_archives(lake.raw))
    delete_last_checkpoint_commit(lake)
    write_archive(lake.raw, hour(2), [line(id="c")])
    write_archive(lake.raw, hour(3), packed([line(id="cut")] * 5000)[:-9])
    (Path(lake.raw.path) / "2024-01-01-04.json.gz").write_bytes(
        packed([line(id="stray")])
    )

    silver = loader.catch_up(stream_archives(lake.raw))

    assert sorted(collect_tuples(silver, "id", "hour")) == [
        ("a", 10),
        ("a", 10),
        ("c", 2),
    ]
    assert sorted(row.id for row in lake.bronze.read().collect()) == list("aabc")
    assert sorted(row.reason for row in bad_line_table(lake).read().collect()) == [
        "bad_time",
        "incomplete",
        "not_json",
    ]
    assert "damaged archives: 2024-01-01-3" in caplog.text


def test_partially_written_archive_is_fully_loaded_exactly_once_when_complete(lake):
    loader = ArchiveLoader(lake)
    complete_archive = packed([line(id=str(i)) for i in range(5000)])
    for hour_offset, partial_archive in enumerate(
        [complete_archive[: len(complete_archive) // 2], b"", packed([line()])]
    ):
        write_archive(lake.raw, hour(hour_offset), partial_archive)
    assert loader.catch_up(stream_archives(lake.raw)).count() == 1
    for hour_offset in range(3):
        write_archive(lake.raw, hour(hour_offset), complete_archive)
    assert loader.catch_up(stream_archives(lake.raw)).count() == 15_000
    files_before = list_parquet_files(lake.silver.folder)
    loader.catch_up(stream_archives(lake.raw))
    assert list_parquet_files(lake.silver.folder) == files_before


def test_stream_from_lake_processes_each_hour_exactly_once(spark, lake):
    for hour_offset in range(2):
        write_archive(lake.raw, hour(hour_offset), [line(f"user{hour_offset}")])
        backfill(lake, hour(0), hour(hour_offset))
        activity = queries.stream_hourly_activity(spark, lake.root.path, lake)
        assert collect_tuples(activity, "total_events", "unique_actors") == [
            (hour_offset + 1, hour_offset + 1)
        ]


def test_state_partition_count_is_configurable(spark, lake, deliver):
    ContributionRegister(lake, state_partitions=3).catch_up(
        stream_history(spark, deliver([event()]))
    )
    assert len(list(Path(lake.live.path).glob("*/checkpoint/state/0/[0-9]*"))) == 3
