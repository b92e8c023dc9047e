"""Column expressions shared by the text operators."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import ColumnOrName, to_column

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(to_column(text).cast("string"), F.lit("")))


def matches(text: Column, pattern: str) -> Column:
    """Count the matches of `pattern` in `text`."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def deterministic_uniform(*cols: ColumnOrName) -> Column:
    """Hash `cols` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given fields of `struct_col` as top-level columns.

    The struct is passed through `explode` to stop the optimizer from inlining an expensive expression into
    every filter and projection that reads one of its fields.
    """
    temp_col = temp_column_name()
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return (
        df.withColumn(temp_col, F.explode(F.array(struct_col)))
        .withColumns(fields)
        .drop(temp_col)
    )
