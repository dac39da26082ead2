"""Hourly warehouse partitioning and detection of hours with no data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import money, utc
from swipewatch.functions.columns import ColumnOrName, floor_div
from swipewatch.operators.skew import pair_consecutive_rows
from swipewatch.schemas import TXN_FIELDS, WAREHOUSE_PARTITION_COLUMNS

_HOURS_PER_WEEK = utc.WEEK // utc.HOUR


def partition_columns(time_col: ColumnOrName = "event_time") -> list[Column]:
    return [
        utc.utc_date(time_col).cast("string").alias("date"),
        utc.utc_hour(time_col).alias("hour"),
    ]


def partition_path(keys: Sequence[str] = WAREHOUSE_PARTITION_COLUMNS) -> Column:
    """The folder of a row's keys relative to its table, like ``date=2025-03-01/hour=7``."""
    segments = [F.concat(F.lit(f"{key}="), F.col(key).cast("string")) for key in keys]
    return F.concat_ws("/", *segments)


def collect_partition_paths(
    partitions: DataFrame, keys: Sequence[str] = WAREHOUSE_PARTITION_COLUMNS
) -> list[str]:
    """Collect partition paths to the driver. Expects one row per partition, so at most 24 a day."""
    return [path for (path,) in partitions.select(partition_path(keys)).collect()]


def partition_ends_by(
    cutoff: datetime | None, keys: Sequence[str] = WAREHOUSE_PARTITION_COLUMNS
) -> Column:
    """True if the partition's hour or day ends at or before ``cutoff``, or ``cutoff`` is None."""
    if cutoff is None:
        return F.lit(True)
    return F.struct(*keys) < F.struct(
        *partition_columns(utc.timestamp_literal(cutoff))[: len(keys)]
    )


def to_warehouse_rows(txns: DataFrame) -> DataFrame:
    """Select the transaction fields and partition columns. Supports streaming DataFrames."""
    return txns.select(*TXN_FIELDS, *partition_columns())


def compute_partition_totals(warehouse: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``total_amount`` for each non-empty partition."""
    return warehouse.groupBy(*WAREHOUSE_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"), money.total("amount").alias("total_amount")
    )


def count_rows_per_hour(txns: DataFrame) -> DataFrame:
    """Compute ``row_count`` per ``slot`` (the hour index), omitting empty hours."""
    hour_slot = utc.slot("event_time", utc.HOUR).alias("slot")
    return txns.groupBy(hour_slot).agg(F.count("*").alias("row_count"))


def compute_hourly_coverage(txns: DataFrame) -> DataFrame:
    """Count rows for every hour in the data's time range, with the gap length for empty hours."""
    hourly_counts_df = count_rows_per_hour(txns)
    previous_slot = F.col("previous.slot")
    current_slot = F.col("current.slot")
    # An outlier date can create a gap of centuries, so repartition gaps by week to avoid skew.
    week_starts = F.sequence(
        previous_slot + 1, current_slot - 1, F.lit(_HOURS_PER_WEEK)
    )
    week_end = F.least(F.col("week") + _HOURS_PER_WEEK, current_slot)
    missing_hours_df = (
        pair_consecutive_rows(
            hourly_counts_df,
            keys=[],
            order=["slot"],
            block=floor_div("slot", _HOURS_PER_WEEK),
        )
        .filter(current_slot - previous_slot > 1)
        .withColumn("week", F.explode(week_starts))
        .repartition(txns.sparkSession.sparkContext.defaultParallelism, "week")
        .select(
            F.explode(F.sequence("week", week_end - 1)).alias("slot"),
            (current_slot - previous_slot - 1).alias("gap_hours"),
        )
    )
    return (
        hourly_counts_df.unionByName(missing_hours_df, allowMissingColumns=True)
        .fillna(0)
        .select(
            *partition_columns(utc.slot_start("slot", utc.HOUR)),
            "row_count",
            "gap_hours",
        )
        .select(
            *WAREHOUSE_PARTITION_COLUMNS,
            partition_path().alias("folder"),
            "row_count",
            "gap_hours",
        )
    )
