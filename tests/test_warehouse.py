"""Test warehouse rebuilds and serving queries."""

import pytest
from pyspark.sql import functions as F

from forgelake import Lake, Warehouse, schemas
from forgelake.plans.gold import TableReplaceError, build_gold
from forgelake.warehouse import dashboard, queries, serving
from forgelake.warehouse.catalog import WarehouseNotBuilt
from forgelake.warehouse.star import ReferentialIntegrityError, StarSchema
from tests.builders import event, list_parquet_files, silver
from tests.comparison import collect_tuples

EVENTS = [
    *[event(f"user{i:03d}", f"repo{i:03d}", "WatchEvent", 7200) for i in range(120)],
    event("user119", "repo119", "PushEvent"),
    event("user119", "repo118", "ForkEvent", created_at=None),
]


@pytest.fixture(scope="module")
def served_lake(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("served") / "ann's lake"))
    build_gold(lake, silver=silver(spark, EVENTS))
    Warehouse(lake).rebuild()
    return lake


@pytest.fixture
def warehouse(served_lake):
    return Warehouse(served_lake)


def test_serving_results_are_sorted(warehouse):
    assert collect_tuples(serving.top_repos(warehouse, 3), "repo_name") == [
        ("repo118",),
        ("repo119",),
        ("repo000",),
    ]
    assert collect_tuples(serving.top_contributors(warehouse, 2), "actor_login") == [
        ("user119",),
        ("user000",),
    ]
    assert collect_tuples(serving.event_distribution(warehouse), "type") == [
        ("WatchEvent",),
        ("ForkEvent",),
        ("PushEvent",),
    ]
    assert collect_tuples(serving.hourly_activity(warehouse), "hour_of_day") == [
        (0,),
        (2,),
        (None,),
    ]
    assert collect_tuples(serving.category_totals(warehouse)) == [
        ("social", 121),
        ("code", 1),
    ]


def test_tracked_totals_are_capped_at_ranking_size(warehouse):
    assert collect_tuples(serving.summary_stats(warehouse)) == [
        (122, 100, 100, "WatchEvent")
    ]


@pytest.mark.parametrize("limit", [0, 101, "5", 2.5, True])
@pytest.mark.parametrize("ranking", [serving.top_repos, serving.top_contributors])
def test_rankings_require_integer_limit_from_1_to_100(warehouse, ranking, limit):
    with pytest.raises(ValueError, match="1 to 100"):
        ranking(warehouse, limit)


def test_dashboard_shows_5_to_50_repositories(warehouse):
    assert (
        dashboard.dashboard_panels(warehouse, 50).filter("panel = 'repos'").count()
        == 50
    )
    for repo_limit in (4, 51):
        with pytest.raises(ValueError, match="5 to 50"):
            dashboard.dashboard_panels(warehouse, repo_limit)


def test_sql_binds_parameters_and_restores_the_current_database(spark, warehouse):
    query = "SELECT total_events FROM top_repos WHERE repo_name = :name"
    assert collect_tuples(warehouse.sql(query, {"name": "repo119"})) == [(2,)]
    assert collect_tuples(warehouse.sql(query, {"name": "' OR ''='"})) == []
    assert collect_tuples(
        warehouse.sql("SELECT total_events + ? FROM org_summary", [1])
    ) == [(123,)]
    assert spark.catalog.currentDatabase() == "default"


def test_new_catalog_discovers_existing_lake_tables(served_lake):
    assert (
        Warehouse(served_lake, "another_catalog").sql("SELECT * FROM top_repos").count()
        == 100
    )


def test_unbuilt_warehouse_reports_missing_tables(lake, caplog):
    unbuilt_warehouse = Warehouse(lake)
    assert set(collect_tuples(unbuilt_warehouse.rebuild(), "status", "row_count")) == {
        ("skipped", 0)
    }
    assert "gold has no org_summary" in caplog.text
    assert unbuilt_warehouse.missing_tables() == list(schemas.GOLD_TABLES)
    with pytest.raises(WarehouseNotBuilt, match="rebuild the warehouse"):
        dashboard.dashboard_panels(unbuilt_warehouse)


def test_gold_updates_are_served_only_after_rebuild(spark, lake):
    warehouse = Warehouse(lake)
    build_gold(lake, silver=silver(spark, []))
    warehouse.rebuild()
    build_gold(lake, silver=silver(spark, [event()]))
    assert collect_tuples(serving.summary_stats(warehouse)) == [(0, 0, 0, None)]
    warehouse.rebuild()
    assert collect_tuples(serving.summary_stats(warehouse)) == [(1, 1, 1, "PushEvent")]


def test_failed_writes_preserve_existing_gold_and_warehouse_rows(spark, lake):
    # The failures are injected for this test.
    warehouse = Warehouse(lake)
    updated_df = silver(spark, [event("bob")])
    build_gold(lake, silver=silver(spark, [event()]))
    warehouse.rebuild()
    with pytest.raises(TableReplaceError) as exc_info:
        build_gold(
            lake,
            silver=updated_df.repartition(2).withColumn(
                "is_org_event", F.raise_error("type").cast("boolean")
            ),
        )
    assert {"top_contributors", "org_summary"} <= set(exc_info.value.errors)
    assert collect_tuples(lake.gold.read("top_contributors"), "actor_login") == [
        ("ann",)
    ]

    build_gold(lake, silver=updated_df)
    for path in list_parquet_files(lake.gold.table("top_contributors").current()):
        path.write_bytes(b"not a table")
    with pytest.raises(TableReplaceError, match="top_contributors"):
        warehouse.rebuild()
    assert collect_tuples(
        spark.table(f"{warehouse.database}.top_contributors"), "actor_login"
    ) == [("ann",)]

    build_gold(lake, silver=updated_df)
    warehouse.rebuild()
    assert collect_tuples(
        spark.table(f"{warehouse.database}.top_contributors"), "actor_login"
    ) == [("bob",)]


def test_named_queries_on_lake_read_warehouse_without_rebuilding(spark, served_lake):
    served_lake.bronze.folder.create()
    files_before = list_parquet_files(served_lake.root)
    assert collect_tuples(queries.summary_stats(spark, served_lake.root.path)) == [
        (122, 100, 100, "WatchEvent")
    ]
    assert list_parquet_files(served_lake.root) == files_before
    with pytest.raises(ValueError, match="1 to 100"):
        queries.serve_top_repos(spark, "no such folder", 0)


def test_surrogate_keys_are_stable_and_rerun_overwrites_only_target_date(spark, lake):
    star = StarSchema(lake)
    events = silver(
        spark,
        [
            event("zed"),
            event("zed", org=""),
            event("", second=86_400),
            event("zed", second=86_400),
        ],
    )
    star.load(events, ["2024-01-01"])
    first_day_files = list_parquet_files(star.facts.folder)
    for _ in range(2):
        star.load(events, ["2024-01-02"])

    facts = Warehouse(lake).sql(queries.DENORMALIZED_FACTS_SQL)
    expected = [
        ("2024-01-01", 1, "zed", 2, 1),
        ("2024-01-02", 1, "zed", 1, 0),
        ("2024-01-02", 2, "", 1, 0),
    ]
    assert (
        sorted(
            collect_tuples(
                facts, "date", "actor_key", "actor_login", "events", "org_events"
            )
        )
        == expected
    )
    assert first_day_files < list_parquet_files(star.facts.folder)
    with pytest.raises(ReferentialIntegrityError, match="actor_key 9"):
        star.dimensions["dim_accounts"].check(facts.withColumn("actor_key", F.lit(9)))
