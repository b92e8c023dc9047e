"""Test the generic operators against brute-force reference implementations in plain Python."""

from datetime import timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from forgelake.analytics.accounts import sessions
from forgelake.operators.frames import explode_range
from forgelake.operators.joins import tiled_join
from forgelake.operators.ranking import with_position, with_rank
from forgelake.operators.sequences import (
    asof_join,
    aggregate_slot_spans,
    with_next,
    with_previous,
    with_session_start,
)
from forgelake.session import scoped_settings, create_small_df
from tests.builders import START
from tests.comparison import assert_same_rows, collect_tuples

STEPS_SCHEMA = "key string, time timestamp_ntz, label string"

parametrize_hot_key_threshold = pytest.mark.parametrize("hot_rows", [0, 40, 10_000])


def generate_random_steps(seed: int, num_samples: int = 200) -> list[tuple]:
    """Generate distinct rows clustered around midnight, with date gaps, tied timestamps and skew towards one key."""
    rng = Random(seed)

    def generate_row():
        offset = timedelta(
            days=rng.choice([0, 1, 2, 9]),
            seconds=rng.choice([-1, 0, 1, 600, 1200, 1801, 40000]),
        )
        return (
            rng.choice(["hot", "hot", "", "b", f"k{rng.randrange(20)}"]),
            START + offset,
            rng.choice("xyz"),
        )

    return sorted({generate_row() for _ in range(num_samples)})


@pytest.mark.parametrize("operator, direction", [(with_previous, 1), (with_next, -1)])
@parametrize_hot_key_threshold
def test_lag_and_lead_cross_hour_boundaries(spark, operator, direction, hot_rows):
    rows = generate_random_steps(1)[::direction]
    expected = [
        (*row, prev[1:] if prev and prev[0] == row[0] else None)
        for prev, row in zip([None, *rows], rows)
    ]
    result_df = operator(
        create_small_df(spark, rows + rows[::7], STEPS_SCHEMA),
        ["key"],
        ["time", "label"],
        hot_rows,
    )
    assert sorted(collect_tuples(result_df)) == sorted(expected)


@parametrize_hot_key_threshold
def test_asof_join_matches_latest_row_and_breaks_ties_by_smallest_value(
    spark, hot_rows
):
    left = generate_random_steps(2)
    right = generate_random_steps(3, 60)

    def find_asof_match(key, timestamp):
        candidates = [row[1:] for row in right if row[0] == key and row[1] <= timestamp]
        return min(
            candidates, key=lambda row: (timestamp - row[0], row[1]), default=None
        )

    joined_df = asof_join(
        create_small_df(spark, left * 2, STEPS_SCHEMA),
        create_small_df(spark, right, STEPS_SCHEMA),
        "key",
        "time",
        hot_rows,
    )
    assert sorted(collect_tuples(joined_df)) == sorted(
        (*row, find_asof_match(*row[:2])) for row in left
    )


def test_new_session_starts_only_when_inactivity_gap_is_exceeded(spark):
    rows = generate_random_steps(4)
    expected = {
        row[:2]
        for prev, row in zip([None, *rows], rows)
        if not prev or prev[0] != row[0] or row[1] - prev[1] > timedelta(seconds=600)
    }
    spans_df = aggregate_slot_spans(
        create_small_df(spark, rows, STEPS_SCHEMA), ["key"], "time", 600
    )
    assert (
        set(
            collect_tuples(
                with_session_start(spans_df, ["key"], 600), "key", "session_start"
            )
        )
        == expected
    )


def test_positions_are_consecutive_across_partitions(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        positions_df = with_position(spark.range(500), [F.desc("id")])
    assert sorted(collect_tuples(positions_df)) == [(i, 500 - i) for i in range(500)]


def test_ties_share_a_rank(spark):
    df = create_small_df(
        spark, zip("abcde", [5, 9, 5, 1, 9]), "name string, size bigint"
    )
    assert dict(collect_tuples(with_rank(df, "size", "rank"), "name", "rank")) == dict(
        a=3, b=1, c=3, d=5, e=1
    )


def test_tiled_join_emits_each_matching_pair_exactly_once(spark):
    rows = [
        (key, size, i) for key, size in (("big", 23), ("small", 2)) for i in range(size)
    ]
    left_df, right_df = (
        create_small_df(spark, rows, f"key string, size bigint, {column} int")
        for column in "ab"
    )
    expected = [(a[0], a[2], b[2]) for a, b in product(rows, rows) if a[0] == b[0]]
    assert_same_rows(
        collect_tuples(tiled_join(left_df, right_df, ["key"], "size", tile_rows=5)),
        expected,
    )
    left_df, right_df = (df.withColumn("few", F.lit(7)) for df in (left_df, right_df))
    assert_same_rows(
        collect_tuples(
            tiled_join(left_df, right_df, ["key"], "size", tile_rows=5, left_size="few")
        ),
        expected,
    )


def test_explode_range_handles_single_and_multiple_blocks(spark):
    limits = [1, 4, 5, 8, 9]
    exploded_df = explode_range(
        create_small_df(spark, zip(limits), "limit bigint"), "limit", "number", block=4
    )
    assert sorted(collect_tuples(exploded_df)) == [
        (limit, i + 1) for limit in limits for i in range(limit)
    ]
