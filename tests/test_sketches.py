"""Test that sketch estimates stay within their stated error bounds."""

from datetime import timedelta

import pytest

from forgelake.analytics import sketches
from tests.builders import event, hour, silver
from tests.comparison import collect_tuples


@pytest.fixture(params=["odd_tables", "medium_sample"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rollup_merges_new_hours_with_stored_sketches(spark, lake):
    sketches.store_hourly_sketches(lake, silver(spark, [event("ann"), event("")]))
    next_hour_df = silver(spark, [event("ann", second=3600), event("bob", second=3600)])
    rollup = sketches.roll_up_distinct_counts(
        sketches.store_hourly_sketches(lake, next_hour_df, [hour(1)])
    )
    assert collect_tuples(rollup.filter("level = 'all'")) == [("all", None, 4, 3, 1)]


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    login_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1100 = 1 THEN 'light' ELSE string(id) END AS actor_login"
    events = spark.range(400_000).selectExpr(
        login_expr, "string(id) AS repo_name", "string(NULL) AS org"
    )
    [(dimension, name, estimate, _)] = collect_tuples(
        sketches.find_heavy_hitters(events)
    )
    assert (dimension, name, estimate) == (
        "actor",
        "heavy",
        pytest.approx(800, abs=400),
    )
