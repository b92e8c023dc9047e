"""Skew-aware joins that distribute large groups across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 1024


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, with a `lookup_df` that has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. An aggregation on the join key before or after the join
    silently disables this. Recomputing the key before and after the join hides the partitioning from the planner.
    """
    recomputed_key = F.when(F.isnotnull(keys[0]), F.col(keys[0]))
    return df.join(
        lookup_df.withColumn(keys[0], recomputed_key), list(keys), how
    ).withColumn(keys[0], recomputed_key)


def with_group_size(
    df: DataFrame, key: str, output_col: str, at_least: int = 1
) -> DataFrame:
    """Add the row count per `key` as `output_col`, dropping groups with fewer than `at_least` rows."""
    return lookup_join(
        df,
        df.groupBy(key)
        .agg(F.count("*").alias(output_col))
        .filter(F.col(output_col) >= at_least),
        key,
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    group_size: str,
    tile_rows: int = TILE_ROWS,
    left_size: str | None = None,
) -> DataFrame:
    """Inner join on `keys`, salting both sides to split large groups into tiles of about `tile_rows` by `tile_rows`.

    AQE splits partitions with a large input, but not those with a small input and a large output. `group_size`
    names a column on both sides that estimates a key's row count per side; it must be equal for equal keys. If the
    left side may be much smaller, `left_size` names the equivalent column for it, which avoids replicating a large
    group for a few left rows. All other column names must differ between the sides.
    """
    size_cols = {"left_tile": left_size or group_size, "right_tile": group_size}
    tile_counts = {
        name: F.greatest(F.ceil(F.col(size_col) / tile_rows), F.lit(1))
        for name, size_col in size_cols.items()
    }

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), tile_counts[salt_col])
        )
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), tile_counts[replica_col] - 1))
        ).drop(*size_cols.values())

    join_keys = [*keys, *size_cols]
    return (
        add_salt(left, "left_tile", "right_tile")
        .join(add_salt(right, "right_tile", "left_tile"), join_keys)
        .drop(*size_cols)
    )
