"""Row numbering and ranking operators that never sort an unbounded group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.columns import ColumnOrName
from forgelake.operators.joins import lookup_join
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize


def top_positions(
    rows: DataFrame, order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top `count` rows by `order`, with a 1-based `position`."""
    return (
        rows.orderBy(*order)
        .limit(count)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top `count` rows per group, with a 1-based `position`.

    For a count below 1,000, Spark also applies the limit before the shuffle, so a group receives at most
    `count` rows from each task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= count)


def with_position(
    rows: DataFrame, order: Sequence[ColumnOrName], scratch: Folder | None = None
) -> DataFrame:
    """Add `position`, a global 1-based row number sorted by `order`.

    Rows are numbered within each range partition, then offset by the sizes of the preceding partitions.
    The numbering is materialized because recomputing the sort may produce different partition boundaries.
    """
    id_cols = {
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    numbered = materialize(rows.orderBy(*order).withColumns(id_cols), scratch)
    partition_stats = numbered.groupBy("part").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    offsets = partition_stats.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("last")).alias("shift"),
    )
    position = (F.col("serial") + F.col("shift")).alias("position")
    return numbered.join(F.broadcast(offsets), "part").select(*rows.columns, position)


def size_histogram(members: DataFrame, keys: Sequence[str], size_col: str) -> DataFrame:
    """Count `members` per group and `size_col`, and add the count and total size of all larger members.

    Sizes that sum to N have at most sqrt(2N) distinct values, so the histogram of a trillion events
    has fewer than 1.5 million rows. Ranks, medians and shares are derived from it to avoid a full sort.
    """
    return with_larger_totals(
        members.groupBy(*keys, size_col).agg(F.count("*").alias("members")),
        keys,
        size_col,
    )


def with_larger_totals(
    histogram: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Add `larger_members` and `larger_total` to a histogram of `members` per group and `size_col`."""
    cumulative_window = Window.partitionBy(*keys).orderBy(F.desc(size_col))
    bucket_total = F.col("members") * F.col(size_col)
    return histogram.withColumns(
        {
            "larger_members": F.sum("members").over(cumulative_window)
            - F.col("members"),
            "larger_total": F.sum(bucket_total).over(cumulative_window) - bucket_total,
        }
    )


def with_rank(members: DataFrame, size_col: str, output_col: str) -> DataFrame:
    """Add a rank as `output_col`: 1 plus the number of rows with a larger `size_col`, so ties share a rank."""
    ranks = size_histogram(members, [], size_col).select(
        size_col, (F.col("larger_members") + 1).alias(output_col)
    )
    return lookup_join(members, ranks, size_col).select(*members.columns, output_col)
