"""Test account erasure and date partition expiration."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forgelake.plans import compaction, queries, retention
from forgelake.plans.bronze import import_history
from forgelake.plans.silver import build_silver
from forgelake.session import scoped_settings, create_small_df
from tests.builders import SimulatedCrash, bronze, event, list_parquet_files, stop
from tests.comparison import collect_tuples
from tests.shuffles import measure_shuffle_bytes

DAY_SECONDS = 86_400
SAMPLE_EVENTS = [
    event("ann"),
    event("bob"),
    event("ann", repo=None, second=DAY_SECONDS),
    event("Ann", second=DAY_SECONDS + 3600),
    event(None, second=DAY_SECONDS + 3600),
    event("bob", second=2 * DAY_SECONDS),
]


@pytest.fixture
def loaded(spark, lake):
    """Return a lake loaded with the sample events, with the first day compacted."""
    build_silver(lake, import_history(lake, bronze(spark, SAMPLE_EVENTS)))
    for table in (lake.bronze, lake.silver):
        compaction.compact_days(table, ["2024-01-01"])
    return lake


def test_erasure_recovers_from_crash_and_deletes_all_copies(spark, loaded, monkeypatch):
    requests = create_small_df(
        spark, [("ann",), ("ann",), (None,)], "actor_login string"
    )
    unaffected_files = {
        path
        for path in list_parquet_files(loaded.root)
        if "hour=1" in str(path) or "01-03" in str(path)
    }
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(loaded.bronze.daily, "replace_hours", stop)
        retention.erase_accounts(loaded, requests)

    report = retention.erase_accounts(loaded, requests)

    assert sorted(
        collect_tuples(report, "date", "hour", "bronze_rows", "silver_rows")
    ) == [
        ("2024-01-01", 0, 1, 1),
        ("2024-01-02", 0, 0, 0),
        ("2024-01-02", 1, 2, 1),
        ("2024-01-03", 0, 1, 1),
    ]
    stored_rows = [
        row
        for path in list_parquet_files(loaded.root)
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert {row.get("actor_login") for row in stored_rows} == {"bob", "Ann", None}
    assert unaffected_files and unaffected_files <= list_parquet_files(loaded.root)


@pytest.fixture
def erasure_tables(spark, tmp_path):
    """Write two hours of 2,000 events each with long, incompressible IDs, and a request to erase half of them."""
    events = bronze(
        spark,
        [
            event(actor, second=second)
            for actor in ("ann", "bob")
            for second in (0, 3600)
        ],
    )
    events = events.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(1000))))
    events = events.withColumn(
        "id", F.sha2(F.concat_ws("/", "actor_login", "hour", "copy"), 512)
    ).drop("copy")
    events.write.parquet(str(tmp_path / "in/bronze_events.parquet"))
    requests = create_small_df(
        spark, [(1, "ann")], "request_id bigint, actor_login string"
    )
    requests.write.parquet(str(tmp_path / "in/erasure_requests.parquet"))
    return str(tmp_path / "in")


ERASURE_REPORT = [("2024-01-01", hour, True, 1000, 1000, 1000, 1) for hour in (0, 1)]


def test_import_and_erasure_shuffle_events_once(spark, lake, erasure_tables):
    def run_erasure() -> None:
        assert (
            sorted(collect_tuples(queries.erase_accounts(spark, erasure_tables, lake)))
            == ERASURE_REPORT
        )

    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}, override=True
    ):
        assert measure_shuffle_bytes(spark, run_erasure) < 1.5 * 4000 * 128


def test_erasure_handles_requests_above_broadcast_threshold(spark, loaded):
    retention.erase_accounts(
        loaded,
        create_small_df(spark, [("ann",)], "actor_login string"),
        broadcast_bytes=0,
    )
    stored_rows = [
        row
        for path in list_parquet_files(loaded.root)
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert {row.get("actor_login") for row in stored_rows} == {"bob", "Ann", None}
    assert (loaded.bronze.read().count(), loaded.silver.read().count()) == (4, 3)


@pytest.mark.parametrize("layer", ["bronze", "silver"])
def test_rerun_completes_interrupted_history_import(
    spark, lake, erasure_tables, monkeypatch, layer
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(getattr(lake, layer), "replace", stop)
        queries.erase_accounts(spark, erasure_tables, lake)
    assert (
        sorted(collect_tuples(queries.erase_accounts(spark, erasure_tables, lake)))
        == ERASURE_REPORT
    )
    assert (
        queries.erase_accounts(spark, erasure_tables, lake)
        .filter("rewritten")
        .isEmpty()
    )


def test_expiration_recovers_from_crash_without_duplicating_summaries(
    spark, loaded, monkeypatch
):
    today = date(2024, 1, 3)
    files_before = list_parquet_files(loaded.bronze.hourly.folder)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(loaded.bronze, "expire", stop)
        retention.expire_days(loaded, today, 1)

    assert sorted(collect_tuples(retention.expire_days(loaded, today, 1))) == [
        ("2024-01-01", "expired", 2, 0, 0, 1, 2),
        ("2024-01-02", "expired", 3, 0, 0, 1, 1),
        ("2024-01-03", "kept", 0, 1, 1, 0, 0),
    ]
    obsolete_paths = [
        path.split("bronze/")[1]
        for (path,) in collect_tuples(
            compaction.obsolete_folders_table(loaded.bronze).read()
        )
    ]
    assert sorted(obsolete_paths) == [
        "daily/date=2024-01-01",
        "hourly/date=2024-01-01",
        "hourly/date=2024-01-02",
    ]
    assert list_parquet_files(loaded.bronze.hourly.folder) == files_before
    with pytest.raises(ValueError, match="expired 2024-01-01"):
        import_history(loaded, bronze(spark, SAMPLE_EVENTS[:1]))


def test_all_time_totals_include_expired_days(spark, loaded):
    def refresh_total_events() -> int:
        return (
            queries.gold_incremental_refresh(spark, loaded.root.path, loaded)
            .first()
            .total_events
        )

    assert refresh_total_events() == 4
    retention.expire_days(loaded, date(2024, 1, 3), 1)
    import_history(loaded, bronze(spark, [event(second=3 * DAY_SECONDS)]))
    assert refresh_total_events() == 5
    import_history(loaded, bronze(spark, [event("bob", second=3 * DAY_SECONDS)]))
    with pytest.raises(ValueError, match="2024-01-04-0 changed"):
        refresh_total_events()
