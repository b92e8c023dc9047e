"""Forecast a week of hourly event volume per category, for capacity planning."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelake.functions.events import CATEGORIES, category_counts
from forgelake.functions.times import archive_hour_number, hour_columns, iso_weekday
from forgelake.operators.frames import melt_names
from forgelake.schemas import HOUR_COLUMNS
from forgelake.storage.folders import Folder
from forgelake.storage.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)

WEEK_HOURS = 7 * 24
HALF_LIFE_DAYS = 90
_FULL_WEIGHT = 2**20


def forecast_volume(
    silver: DataFrame,
    today: date,
    folder: Folder,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast each hour of the week ending `today` from earlier data, and return it alongside the actuals.

    The forecast is the weighted median of the same hour on all earlier days of the same type (weekday or weekend),
    which is robust to spikes and outages. A day's weight halves every `half_life_days`. The mean absolute error is
    saved in `folder`, along with that of a baseline that repeats the previous week. To forecast the coming week,
    pass a `today` seven days ahead.
    """
    first_hour = archive_hour_number(F.lit(today), F.lit(24)) - WEEK_HOURS
    join_keys = ["hour_number", "event_category"]
    with scratch_folder(silver.sparkSession) as scratch:
        volume = materialize(_hourly_volume(silver), scratch)
        slot_medians = _median_volume_by_slot(
            volume.filter(F.col("hour_number") < first_hour), half_life_days
        )
        horizon = slot_medians.withColumn(
            "hour_number",
            F.explode(F.sequence(first_hour, first_hour + WEEK_HOURS - 1)),
        )
        actuals = volume.select(*join_keys, F.col("events").alias("actual_events"))
        week_ago = volume.withColumn("hour_number", F.col("hour_number") + WEEK_HOURS)
        week_ago = week_ago.select(*join_keys, F.col("events").alias("week_ago_events"))
        joined = (
            horizon.join(actuals, join_keys, "left")
            .join(week_ago, join_keys, "left")
            .select("*", *hour_columns("hour_number"))
        )
        slot = _weekly_slot()
        estimate = F.coalesce(
            F.col("medians")[slot], F.col("medians")[(slot + 24) % 48]
        ).alias("forecast_events")
        columns = [
            *HOUR_COLUMNS,
            "event_category",
            "actual_events",
            "week_ago_events",
            estimate,
        ]
        forecast = materialize(joined.select(columns).fillna(0))
    _report_errors(forecast, folder)
    return forecast


def _weekly_slot() -> Column:
    """Return the slot index: 0 to 23 for weekday hours and 24 to 47 for weekend hours."""
    return F.col("hour") + 24 * (iso_weekday("date") > 5).cast("int")


def _hourly_volume(silver: DataFrame) -> DataFrame:
    """Count `events` per hour and category. Each hour in the input gets a row per category, even if the count is 0."""
    hourly_counts = silver.groupBy(*HOUR_COLUMNS).agg(*category_counts())
    unpivoted = melt_names(
        hourly_counts,
        "event_category",
        {category: f"{category}_events" for category in CATEGORIES},
        *HOUR_COLUMNS,
    )
    return unpivoted.withColumnRenamed("name", "events").withColumn(
        "hour_number", archive_hour_number()
    )


def _median_volume_by_slot(history: DataFrame, half_life_days: float) -> DataFrame:
    """Build a `medians` map from weekly slot to recency-weighted median volume for each category with events."""
    age_days = F.datediff(
        F.max("date").over(Window.partitionBy("event_category", "slot")), "date"
    )
    slot_stats = (
        history.withColumn("slot", _weekly_slot())
        .withColumn(
            "weight",
            F.floor(_FULL_WEIGHT * F.pow(F.lit(0.5), age_days / half_life_days)) + 1,
        )
        .groupBy("event_category", "slot")
        .agg(
            F.percentile("events", 0.5, F.col("weight")).alias("median"),
            F.sum("events").alias("events"),
        )
    )
    medians = F.map_from_entries(F.collect_list(F.struct("slot", "median"))).alias(
        "medians"
    )
    return (
        slot_stats.groupBy("event_category")
        .agg(medians, F.sum("events").alias("seen"))
        .filter("seen > 0")
    )


def _report_errors(forecast: DataFrame, folder: Folder) -> None:
    prediction_cols = {
        "forecast_error": "forecast_events",
        "baseline_error": "week_ago_events",
    }
    mae_exprs = [
        F.avg(F.abs(F.col(column) - F.col("actual_events"))).alias(name)
        for name, column in prediction_cols.items()
    ]
    [metrics] = (folder / "quality").write_table(forecast.agg(*mae_exprs)).collect()
    log.info(
        "mean absolute error is %s for the forecast and %s for repeating the week before",
        *metrics,
    )
