"""Daily profiling of event columns to monitor data quality over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelake.functions.columns import zero_if_null
from forgelake.functions.times import epoch_seconds
from forgelake.operators.frames import melt_names

TEXT_COLUMNS = ("id", "type", "actor_login", "repo_name", "org")


def column_profile(bronze: DataFrame) -> DataFrame:
    """Return row, null and distinct counts per date and column, plus empty count and max length for strings.

    Pre-aggregates to one row per distinct value, so all statistics come from a single scan.
    """
    values = {name: F.col(name) for name in TEXT_COLUMNS}
    values |= {
        "created_at": epoch_seconds("created_at").cast("string"),
        "public": F.col("public").cast("string"),
    }
    value_counts = (
        melt_names(bronze, "column_name", values, "date")
        .groupBy("date", "column_name", "name")
        .count()
    )
    is_text = F.col("column_name").isin(*TEXT_COLUMNS)
    return value_counts.groupBy("date", "column_name").agg(
        F.sum("count").alias("row_count"),
        zero_if_null(F.sum(F.when(F.isnull("name"), F.col("count")))).alias(
            "null_count"
        ),
        F.count("name").alias("distinct_count"),
        F.when(
            is_text, zero_if_null(F.sum(F.when(F.col("name") == "", F.col("count"))))
        ).alias("empty_count"),
        F.when(is_text, F.max(F.length("name"))).alias("max_length"),
    )
