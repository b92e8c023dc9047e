"""General column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in names]


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def leader(name: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate to the non-null `name` with the highest `count`, breaking ties in ascending code point order."""
    sort_key = F.struct(
        (-to_column(count)).alias("rank"), to_column(name).alias("name")
    )
    return F.min(F.when(to_column(name).isNotNull(), sort_key))["name"]


def nulls_last_key(*names: str) -> Column:
    """Build a struct sort key that orders by the given columns with nulls last, for use in `min`."""
    fields = [
        field
        for name in names
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]
    return F.struct(*fields)
