"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from forgelake.operators.joins import with_group_size
from forgelake.operators.sequences import with_previous
from forgelake.plans import gold
from forgelake.plans.bronze import import_history, to_bronze
from forgelake.plans.ranking_history import hourly_rankings
from forgelake.plans.silver import read_silver_history, drop_null_timestamps, to_silver
from forgelake.registry import named_queries
from forgelake.session import scoped_settings
from forgelake.sources.archives import select_valid_events, parse_lines, scan_archives
from forgelake.storage.scratch import materialize
from tests.builders import bronze, event, hour, write_archive, line


def get_formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_raw_to_silver_parses_json_once_without_shuffle(lake):
    write_archive(lake.raw, hour(0), [line()])
    plan = get_formatted_plan(
        to_silver(
            to_bronze(
                select_valid_events(parse_lines(scan_archives(lake.raw, [hour(0)])))
            )
        )
    )
    assert plan.count("from_json(StructField") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_single_hour_read_lists_one_day_and_prunes_partitions(spark, lake):
    import_history(
        lake,
        bronze(spark, [event(second=3600 * hour_offset) for hour_offset in (0, 1, 24)]),
    )
    hour_df = lake.bronze.read([hour(1)])
    assert all("date=2024-01-01" in path for path in hour_df.inputFiles())
    assert re.search(r"PartitionFilters: .*2024-01-01/1", get_formatted_plan(hour_df))


def test_top_repos_uses_column_pruning_filter_pushdown_and_top_k(spark, odd_tables):
    plan = get_formatted_plan(gold.top_repos(read_silver_history(spark, odd_tables)))
    assert "ReadSchema: struct<type:string,actor_login:string,repo_name:string>" in plan
    assert (
        "PushedFilters: [IsNotNull(type), IsNotNull(actor_login), IsNotNull(repo_name)]"
        in plan
    )
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["actor_sessions", "push_before_pull_request"])
def test_sequence_queries_shuffle_once_without_hot_keys(spark, odd_tables, name):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange",
                get_formatted_plan(named_queries()[name](spark, odd_tables)),
            )
        )
        == 1
    )


def test_hot_key_windows_are_partitioned_by_hour(spark, odd_tables):
    lagged_df = with_previous(
        drop_null_timestamps(read_silver_history(spark, odd_tables)),
        ["actor_login"],
        ["created_at"],
        hot_rows=100,
    )
    assert re.search(
        r"hashpartitioning\(actor_login#\d+, step_hour", get_formatted_plan(lagged_df)
    )


@pytest.mark.parametrize("name", ["trending_repos", "scan_requested_hours"])
def test_date_filters_are_pushed_down_to_every_bronze_scan(spark, odd_tables, name):
    scans = re.findall(
        r"bronze_events.parquet\]\n(.*)",
        get_formatted_plan(named_queries()[name](spark, odd_tables)),
    )
    assert scans and all(
        "GreaterThanOrEqual(date," in scan and "LessThanOrEqual(date," in scan
        for scan in scans
    )


def test_skew_join_optimization_applies_between_aggregations_on_join_key(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    skewed_df = materialize(
        spark.range(0, 100_000, 1, 8).selectExpr("id", "if(id % 20 > 0, 0, id) AS key")
    )
    with scoped_settings(spark, skew_join_conf, override=True):
        totals = (
            with_group_size(skewed_df, "key", "size")
            .groupBy("key", "size")
            .agg(F.max("id"))
        )
        assert (0, 95_001, 99_999) in totals.collect()
    assert "skew=true" in get_formatted_plan(totals)


def test_hourly_rankings_apply_group_limit_before_shuffle(spark, odd_tables):
    assert "row_number(), 100, Partial" in get_formatted_plan(
        hourly_rankings(read_silver_history(spark, odd_tables))
    )


@pytest.mark.parametrize(
    "name",
    [
        "summary_stats",
        "scan_requested_hours",
        "rolling_active_actors",
        "activity_concentration",
        "activity_cube",
        "actor_sessions",
        "push_before_pull_request",
    ],
)
def test_range_and_aggregate_queries_avoid_nested_loop_joins_and_python_udfs(
    spark, odd_tables, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python",
        get_formatted_plan(named_queries()[name](spark, odd_tables)),
    )
