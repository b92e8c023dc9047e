"""Operators over each key's time-ordered rows: lag and lead, as-of joins and sessionization.

Regular keys use a single window. That would send a hot account or repository to one task, so hot keys are
processed in time buckets, which are then linked by a summary whose size depends only on the time range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.times import (
    calendar_day,
    hour_number,
    seconds_between,
    time_slot,
)
from forgelake.operators.skew import (
    HOT_KEY_ROWS,
    Repartitioner,
    apply_with_skew_handling,
)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return the distinct `keys` and `order` rows, with the preceding row's `order` values in the struct `previous`.

    `previous` is null for each key's first row. The first `order` column must be a timestamp, and none may be null.
    """
    return _with_adjacent_row(rows, keys, order, "previous", F.asc, hot_rows)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Like `with_previous`, but with the following row's values in `next`."""
    return _with_adjacent_row(rows, keys, order, "next", F.desc, hot_rows)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join each distinct left row to the latest right row with the same key at or before its `time_col`.

    The right row is returned in the struct `match`, which is null if there is none. Timestamp ties resolve to the
    right row whose remaining columns sort first. Keys and timestamps must not be null.
    """
    left_packed = left.select(
        key, time_col, F.struct(*left.drop(key, time_col).columns).alias("question")
    )
    right_packed = right.select(
        key,
        time_col,
        F.struct(time_col, *right.drop(key, time_col).columns).alias("match"),
    )
    latest_match = F.last("match", ignorenulls=True)

    def process_regular_keys(rows: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(key).orderBy(
            time_col, F.desc_nulls_last("match")
        )
        cumulative_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
        return (
            rows.distinct()
            .withColumn("match", latest_match.over(cumulative_window))
            .filter(F.isnotnull("question"))
        )

    def process_hot_keys(rows: DataFrame, repartition: Repartitioner) -> DataFrame:
        rows = repartition(rows, key, time_col)
        per_timestamp = rows.groupBy(key, time_col).agg(F.min("match").alias("match"))
        timeline = repartition(
            per_timestamp.withColumn("day", calendar_day(time_col)), key, "day"
        )
        forward_filled = timeline.withColumn(
            "match", latest_match.over(Window.partitionBy(key, "day").orderBy(time_col))
        )
        prior_days_window = (
            Window.partitionBy(key)
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        daily_latest = timeline.groupBy(key, "day").agg(F.max("match").alias("match"))
        carried_forward = repartition(daily_latest, key).select(
            key, "day", latest_match.over(prior_days_window).alias("carried")
        )
        matches = forward_filled.join(carried_forward, [key, "day"]).select(
            key, time_col, F.coalesce("match", "carried").alias("match")
        )
        return (
            rows.filter(F.isnotnull("question"))
            .drop("match")
            .distinct()
            .join(matches, [key, time_col])
        )

    joined = apply_with_skew_handling(
        left_packed.unionByName(right_packed, allowMissingColumns=True),
        key,
        process_regular_keys,
        process_hot_keys,
        hot_rows,
    )
    return joined.select("*", "question.*").select(*left.columns, "match")


def aggregate_slot_spans(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *agg_exprs: Column
) -> DataFrame:
    """Aggregate each key's rows into one span, from `start` to `end`, per time `slot` of `gap_seconds`.

    No gap within a slot can exceed `gap_seconds`, so a span never crosses a session boundary.
    """
    slot = time_slot(time_col, gap_seconds).alias("slot")
    return rows.groupBy(*keys, slot).agg(
        F.min(time_col).alias("start"), F.max(time_col).alias("end"), *agg_exprs
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Label each span with `session_start`. Spans that overlap or are at most `gap_seconds` apart share a session."""
    key_window = Window.partitionBy(*keys).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.isnull("reach") | (
        seconds_between("reach", "start") > gap_seconds
    )
    return (
        spans.withColumn("reach", max_previous_end)
        .withColumn(
            "session_start",
            F.max(F.when(is_new_session, F.col("start"))).over(key_window),
        )
        .drop("reach")
    )


def _with_adjacent_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    direction: Callable[[str], Column],
    hot_rows: int,
) -> DataFrame:
    sort_cols = [direction(column) for column in order]
    adjacent_row = F.lag(F.struct(*order))
    key_window = Window.partitionBy(*keys).orderBy(sort_cols)

    def process_regular_keys(df: DataFrame) -> DataFrame:
        return df.distinct().withColumn(output_col, adjacent_row.over(key_window))

    def process_hot_keys(df: DataFrame, repartition: Repartitioner) -> DataFrame:
        hour_window = Window.partitionBy(*keys, "step_hour").orderBy(sort_cols)
        window_cols = {
            output_col: adjacent_row.over(hour_window),
            "ends_hour": F.lead(order[0]).over(hour_window).isNull(),
        }
        by_hour = repartition(
            df.withColumn("step_hour", hour_number(order[0])), *keys, "step_hour"
        )
        lagged = by_hour.distinct().withColumns(window_cols)
        is_first_in_hour = F.isnull(output_col)
        boundary_rows = (
            repartition(lagged.filter(is_first_in_hour | F.col("ends_hour")), *keys)
            .withColumn("bridge", adjacent_row.over(key_window))
            .filter(is_first_in_hour)
            .select(*df.columns, F.col("bridge").alias(output_col))
        )
        return (
            lagged.filter(~is_first_in_hour)
            .select(boundary_rows.columns)
            .unionByName(boundary_rows)
        )

    return apply_with_skew_handling(
        rows.select(*keys, *order),
        keys[0],
        process_regular_keys,
        process_hot_keys,
        hot_rows,
    )
