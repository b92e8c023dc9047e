"""Reshaping helpers."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import ColumnOrName, to_column


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def melt_names(
    df: DataFrame, label_col: str, value_cols: Mapping[str, ColumnOrName], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and `value_cols` entry, with the key in `label_col` and the value in `name`.

    This allows accounts, repositories and organizations to share a single scan and aggregation.
    """
    return df.unpivot(
        list(id_cols),
        [to_column(value).alias(key) for key, value in value_cols.items()],
        label_col,
        "name",
    )


def suffix_columns(df: DataFrame, suffix: str, *shared_cols: str) -> DataFrame:
    """Prepare one side of a self-join by appending `_<suffix>` to every column except `shared_cols`."""
    return df.toDF(
        *[name if name in shared_cols else f"{name}_{suffix}" for name in df.columns]
    )


def explode_range(
    df: DataFrame, limit_col: str, output_col: str, block: int = 100_000
) -> DataFrame:
    """Repeat each row with `output_col` ranging from 1 to `limit_col`, which must be positive.

    Ranges longer than `block` are split across tasks.
    """
    short_ranges = df.filter(F.col(limit_col) <= block).withColumn(output_col, F.lit(1))
    block_starts = F.explode(F.sequence(F.lit(1), limit_col, F.lit(block)))
    long_ranges = (
        df.filter(F.col(limit_col) > block)
        .withColumn(output_col, block_starts)
        .repartition(output_col)
    )
    block_values = F.sequence(
        output_col, F.least(F.col(output_col) + (block - 1), F.col(limit_col))
    )
    return short_ranges.unionByName(long_ranges).withColumn(
        output_col, F.explode(block_values)
    )
