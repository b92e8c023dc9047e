"""Test the table maintenance jobs: reissued archives, compaction and incremental totals."""

from random import Random

import pytest

from forgelake import schemas
from forgelake.plans import compaction, queries, reissues
from forgelake.plans.bronze import import_history
from forgelake.plans.ranking_history import update_ranking_history
from forgelake.plans.repo_totals import RepoTotals
from forgelake.plans.silver import build_silver
from forgelake.session import create_small_df
from forgelake.storage.folders import Folder
from tests.builders import (
    SimulatedCrash,
    bronze,
    event,
    hour,
    list_parquet_files,
    silver,
    stop,
)
from tests.comparison import assert_same_rows, collect_tuples

SAMPLE_EVENTS = [
    event(id=event_id, second=3600 * offset)
    for event_id, offset in zip("aabcd", (0, 1, 1, 2, 24))
]


@pytest.fixture
def loaded(spark, lake):
    import_history(lake, bronze(spark, SAMPLE_EVENTS))
    return lake


@pytest.fixture
def reissued(spark):
    def build_record(
        event_id, hour_offset, actor="new", created_at="2024-01-01T00:00:00Z"
    ):
        return (
            event_id,
            "PushEvent",
            actor,
            "ann/app",
            created_at,
            True,
            None,
            hour(hour_offset).file_name,
        )

    return lambda *records: create_small_df(
        spark,
        [build_record(*fields) for fields in records],
        schemas.PARSED_EVENT_SCHEMA,
    )


def test_reload_overwrites_only_reissued_partitions(loaded, reissued):
    build_silver(loaded)
    other_day_files = list_parquet_files(
        loaded.bronze.hourly.folder / "date=2024-01-02"
    )
    reissued_df = reissued(("x", 0), ("y", 1, None), ("z", 2, "new", "soon"), ("w", 3))

    statuses = reissues.reload_hours(loaded, reissued_df)
    reissues.reload_hours(loaded, reissued_df)

    assert [statuses[hour(offset)] for offset in range(4)] == [
        "replaced",
        "replaced",
        "rejected",
        "added",
    ]
    assert sorted(row.id for row in loaded.bronze.read().collect()) == list("cdwxy")
    assert sorted(row.id for row in loaded.silver.read().collect()) == list("cdwx")
    assert (
        list_parquet_files(loaded.bronze.hourly.folder / "date=2024-01-02")
        == other_day_files
    )


def test_merge_upserts_across_partitions_quarantines_invalid_rows_and_is_idempotent(
    loaded, reissued
):
    reissued_df = reissued(
        ("a", 5, "early"),
        ("a", 10, None),
        ("a", 10, "wins"),
        ("e", 5),
        (None, 5),
        ("c", 5, "x", ""),
    )

    actions_df, changed_hours = reissues.merge_events(loaded, reissued_df)
    merged_rows = collect_tuples(loaded.bronze.read())
    reissues.merge_events(loaded, reissued_df)

    assert dict(collect_tuples(actions_df)) == {"a": "updated", "e": "inserted"}
    assert changed_hours == [hour(0), hour(1), hour(5), hour(10)]
    assert sorted(
        collect_tuples(loaded.bronze.read(), "id", "actor_login", "hour")
    ) == [
        ("a", "wins", 10),
        ("b", "ann", 1),
        ("c", "ann", 2),
        ("d", "ann", 0),
        ("e", "new", 5),
    ]
    assert_same_rows(collect_tuples(loaded.bronze.read()), merged_rows)
    assert sorted(
        collect_tuples(reissues.rejected_events_table(loaded).read(), "reason")
    ) == [("bad_time",), ("no_id",)]


def test_merge_crash_between_hourly_and_daily_writes_loses_no_events(
    loaded, reissued, monkeypatch
):
    compaction.compact_days(loaded.bronze, ["2024-01-02"])
    expected = [("a", "new"), ("b", "ann"), ("c", "ann"), ("d", "ann")]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(loaded.bronze.daily, "replace_hours", stop)
        reissues.merge_events(loaded, reissued(("a", 25)))
    assert sorted(collect_tuples(loaded.bronze.read(), "id", "actor_login")) == expected
    reissues.merge_events(loaded, reissued(("a", 25)))
    assert sorted(collect_tuples(loaded.bronze.read(), "id", "actor_login")) == expected


def test_compaction_splits_day_exceeding_target_file_size(spark, lake):
    rng = Random(1)
    events = [event(id=rng.randbytes(50).hex(), second=20 * i) for i in range(4000)]
    import_history(lake, bronze(spark, events))
    compaction.compact_days(lake.bronze, target_file_bytes=100_000)
    assert compaction.daily_report(lake.bronze).first().file_count > 1


def test_compaction_aborts_on_row_loss_and_leaves_table_unchanged(loaded, monkeypatch):
    original_write_days = compaction._write_days
    monkeypatch.setattr(
        compaction,
        "_write_days",
        lambda df, *args: original_write_days(df.filter("id != 'b'"), *args),
    )
    with pytest.raises(compaction.CompactionMismatch, match="2024-01-01"):
        compaction.compact_days(loaded.bronze)
    assert loaded.bronze.daily.leading_values() == []
    assert_same_rows(collect_tuples(loaded.bronze.read()), SAMPLE_EVENTS)


def test_compaction_crash_between_days_preserves_all_rows(loaded, monkeypatch):
    original_move_to = Folder.move_to

    def move_and_crash(folder, target):
        original_move_to(folder, target)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move_to", move_and_crash)
        compaction.compact_days(loaded.bronze)
    assert_same_rows(collect_tuples(loaded.bronze.read()), SAMPLE_EVENTS)
    assert compaction.compact_days(loaded.bronze) == ["2024-01-02"]
    assert compaction.compact_days(loaded.bronze) == []


def test_compaction_records_obsolete_folders(loaded):
    compaction.compact_days(loaded.bronze, ["2024-01-02"])
    obsolete_folder = loaded.bronze.hourly.folder / "date=2024-01-02"
    assert collect_tuples(compaction.obsolete_folders_table(loaded.bronze).read()) == [
        (obsolete_folder.path,)
    ]


def test_hours_can_be_replaced_after_compaction(spark, loaded):
    compaction.compact_days(loaded.bronze)
    new_events = [event(id="x", second=3600), event(id="y", second=48 * 3600)]
    loaded.bronze.replace(bronze(spark, new_events), [hour(1), hour(2), hour(48)])
    assert sorted(row.id for row in loaded.bronze.read().collect()) == list("adxy")
    assert collect_tuples(loaded.bronze.read([hour(1)]), "id") == [("x",)]


def test_compacted_day_never_falls_back_to_stale_hourly_files(
    spark, loaded, monkeypatch, tmp_path
):
    def drop_partition_and_crash(*args, **kwargs):
        (loaded.bronze.daily.folder / "date=2024-01-01").move_to(
            Folder(spark, str(tmp_path / "dropped"))
        )
        raise SimulatedCrash

    compaction.compact_days(loaded.bronze)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(loaded.bronze.daily, "_overwrite", drop_partition_and_crash)
        loaded.bronze.replace(bronze(spark, [event(id="x", second=3600)]), [hour(1)])
    assert sorted(row.id for row in loaded.bronze.read().collect()) == list("acdx")
    loaded.bronze.replace(bronze(spark, [event(id="y")]), [hour(0)])
    assert sorted(row.id for row in loaded.bronze.read().collect()) == list("cdxy")


def test_incremental_refresh_processes_all_days_since_last_run(spark, loaded):
    queries.gold_incremental_refresh(spark, loaded.root.path, loaded)
    import_history(
        loaded, bronze(spark, [event("bob", second=86400 * day) for day in (2, 3)])
    )
    totals_df = queries.gold_incremental_refresh(spark, loaded.root.path, loaded)
    assert collect_tuples(totals_df) == [("ann/app", 7, 7, 0, 0, 0, 2, "2024-01-04")]


def test_incremental_refresh_matches_full_recompute_after_hourly_loads_and_reload(
    spark, lake, caplog
):
    def load_and_refresh(*events):
        import_history(lake, bronze(spark, events))
        totals_df = queries.gold_incremental_refresh(spark, lake.root.path, lake)
        return collect_tuples(totals_df, "total_events", "unique_contributors")

    assert load_and_refresh(event(second=7200)) == [(1, 1)]
    assert load_and_refresh(event("bob", second=10_800)) == [(2, 2)]
    assert load_and_refresh(event(second=86_400)) == [(3, 2)]
    assert load_and_refresh(event("late")) == [(4, 3)]
    assert "afresh" not in caplog.text
    assert load_and_refresh(event(second=10_800)) == [(4, 2)]
    assert "2024-01-01-3 changed" in caplog.text


def test_repo_totals_updates_are_idempotent_and_crash_safe(spark, lake, monkeypatch):
    daily_dfs = [
        silver(
            spark, [event(actor, second=86400 * day) for actor in ("ann", f"new{day}")]
        )
        for day in range(3)
    ]
    totals = RepoTotals(lake)
    assert [totals.apply(f"day-{day}", daily_dfs[day]) for day in (0, 1, 0)] == [
        True,
        True,
        False,
    ]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "write_json", stop)
        totals.apply("day-2", daily_dfs[2])
    assert collect_tuples(totals.read()) == [
        ("ann/app", 4, 4, 0, 0, 0, 3, "2024-01-02")
    ]

    assert RepoTotals(lake).apply("day-2", daily_dfs[2])
    assert collect_tuples(totals.read()) == [
        ("ann/app", 6, 6, 0, 0, 0, 4, "2024-01-03")
    ]
    assert collect_tuples(lake.gold.read("top_repos")) == [
        ("ann/app", 6, 6, 0, 0, 0, 4)
    ]


def test_ranking_history_rerun_overwrites_only_requested_hours(spark, lake):
    update_ranking_history(lake, silver(spark, SAMPLE_EVENTS))
    rerun_df = silver(
        spark, [event(repo="new/app", second=3600), event(repo="not/asked")]
    )
    history_df = update_ranking_history(lake, rerun_df, [hour(1), hour(2)])
    assert sorted(collect_tuples(history_df, "date", "hour", "repo_name")) == [
        (*hour(0), "ann/app"),
        (*hour(1), "new/app"),
        (*hour(24), "ann/app"),
    ]
