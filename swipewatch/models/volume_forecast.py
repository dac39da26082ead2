"""Hourly warehouse row count forecasts for detecting silent data loss."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.functions.columns import floor_div, safe_divide
from swipewatch.operators.hours import count_rows_per_hour
from swipewatch.sources.scratch import materialize

_HOURS_PER_WEEK = utc.WEEK // utc.HOUR

# Treat an empty hour as an outage if the median count for that time of day is at least this high.
_OUTAGE_MIN_BASELINE = 4
# Treat an hour as a spike if its count exceeds this multiple of (median + _OUTAGE_MIN_BASELINE).
_SPIKE_FACTOR = 3


def _with_calendar_features(hours: DataFrame) -> DataFrame:
    weekday = F.pmod(floor_div("slot", 24), F.lit(7))
    return hours.withColumns(
        {"time_of_day": F.pmod("slot", F.lit(24)), "weekday": weekday}
    )


def _get_baseline_hours(counts: DataFrame) -> DataFrame:
    """Return every hour of the days that have data, excluding outages and spikes."""
    midnight = F.col("day") * 24
    hours = (
        counts.select(floor_div("slot", 24).alias("day"))
        .distinct()
        .select(F.explode(F.sequence(midnight, midnight + 23)).alias("slot"))
        .join(counts, "slot", "left")
        .fillna(0)
    )
    row_count = F.col("row_count")
    median_count = F.col("typical")
    is_outage = (row_count == 0) & (median_count >= _OUTAGE_MIN_BASELINE)
    is_spike = row_count > _SPIKE_FACTOR * (median_count + _OUTAGE_MIN_BASELINE)
    return (
        _with_calendar_features(hours)
        .withColumn(
            "typical", F.median(row_count).over(Window.partitionBy("time_of_day"))
        )
        .filter(~is_outage & ~is_spike)
    )


def forecast_week(txns: DataFrame, start: datetime) -> DataFrame:
    """Return actual, previous-week and forecast row counts for the 168 hours from ``start``.

    The forecast is the historical hour-of-day mean scaled by a day-of-week factor. Each of these 31
    parameters averages over far more observations than 168 separate hourly means would.
    """
    start_slot = (utc.to_utc(start) - utc.EPOCH) // utc.HOUR
    counts = materialize(count_rows_per_hour(txns))
    history = _get_baseline_hours(counts.filter(F.col("slot") < start_slot)).withColumn(
        "usual", F.avg("row_count").over(Window.partitionBy("time_of_day"))
    )
    hourly_means = history.groupBy("time_of_day").agg(F.max("usual").alias("usual"))
    weekday_factors = history.groupBy("weekday").agg(
        safe_divide(F.sum("row_count"), F.sum("usual")).alias("busyness")
    )

    week = txns.sparkSession.range(
        start_slot, start_slot + _HOURS_PER_WEEK, numPartitions=1
    ).toDF("slot")
    last_week = counts.select(F.col("slot") + _HOURS_PER_WEEK, "row_count")
    return (
        _with_calendar_features(week)
        .join(counts.toDF("slot", "actual_count"), "slot", "left")
        .join(last_week.toDF("slot", "last_week_count"), "slot", "left")
        .join(hourly_means, "time_of_day", "left")
        .join(weekday_factors, "weekday", "left")
        .fillna(
            {"actual_count": 0, "last_week_count": 0, "usual": 0.0, "busyness": 1.0}
        )
        .select(
            utc.slot_start("slot", utc.HOUR).alias("hour_start"),
            "actual_count",
            "last_week_count",
            (F.col("usual") * F.col("busyness")).alias("expected_count"),
        )
    )
