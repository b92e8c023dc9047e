"""Data skew handling, so that hot keys do not overload individual tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import ColumnOrName, zero_if_null, sum_columns
from forgelake.operators.joins import lookup_join
from forgelake.storage.scratch import materialize_with_metrics

# A key with at most this many rows is small enough to sort in a single task.
HOT_KEY_ROWS = 20_000

# Target number of rows for one task to group and sort in memory.
TASK_ROWS = 250_000

Transform = Callable[[DataFrame], DataFrame]
# `spread_by` with `row_count` already bound.
Repartitioner = Callable[..., DataFrame]
HotKeyTransform = Callable[[DataFrame, Repartitioner], DataFrame]


def spread_by(rows: DataFrame, *keys: ColumnOrName, row_count: int) -> DataFrame:
    """Repartition by `keys`, scaling the number of partitions with the estimated `row_count`.

    Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's shuffle partition
    count, so on its own it lets the rows per task grow with the input.
    """
    num_partitions = ceil(row_count / TASK_ROWS)
    if num_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def apply_with_skew_handling(
    rows: DataFrame,
    key: str,
    regular_transform: Transform,
    hot_transform: HotKeyTransform,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply `regular_transform` to regular keys and `hot_transform` to hot keys, then union the results.

    The transforms must be logically equivalent. `regular_transform` receives rows partitioned by `key`, so its
    windows and aggregations need no further shuffle. Only the few hot keys incur the extra shuffles of
    `hot_transform`. The hot key list is materialized, so Spark broadcasts it only if it is small enough.

    `hot_transform` also receives a `repartition(rows, *keys)` function for those shuffles, which scales the number
    of partitions with the hot keys' row count. Over a long history, hot keys can account for most rows.
    """
    key_counts = (
        rows.groupBy(key).count().withColumn("is_hot", F.col("count") > hot_rows)
    )
    is_hot = F.col("is_hot")
    # Collapse all regular keys into one row, so a single pass lists the hot keys and counts the remaining rows.
    key_stats = key_counts.groupBy(is_hot, F.when(is_hot, F.col(key)).alias(key)).agg(
        *sum_columns("count")
    )
    hot_row_count, regular_row_count = (
        zero_if_null(F.sum(F.when(condition, F.col("count"))))
        for condition in (is_hot, ~is_hot)
    )
    key_stats, metrics = materialize_with_metrics(
        key_stats, hot=hot_row_count, ordinary=regular_row_count
    )
    if not metrics["hot"]:
        return regular_transform(spread_by(rows, key, row_count=metrics["ordinary"]))
    hot_keys = key_stats.filter(is_hot).select(key)
    regular_df, hot_df = (
        lookup_join(rows, hot_keys, key, how=how).select(rows.columns)
        for how in ("anti", "semi")
    )
    repartition = partial(spread_by, row_count=metrics["hot"])
    return regular_transform(
        spread_by(regular_df, key, row_count=metrics["ordinary"])
    ).unionByName(hot_transform(hot_df, repartition))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Remove duplicate rows from a stream.

    Streaming `dropDuplicates` has no partial aggregation, so all duplicates of a hot row would go to one task.
    To avoid this, rows are first deduplicated within each Arrow batch, before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
