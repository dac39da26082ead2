"""Data quality checks on the typed feed: conflicting duplicates and late or future-dated rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.functions.columns import concat_matching_names, safe_divide
from swipewatch.operators.quantiles import compute_duration_profile
from swipewatch.operators.rules import is_high_spend
from swipewatch.operators.skew import skew_join, with_running_aggregates
from swipewatch.policy import ALLOWED_LATENESS, TRIGGER_INTERVAL
from swipewatch.schemas import TXN_FIELDS

_COMPARED_FIELDS = [field for field in TXN_FIELDS if field != "txn_id"]


def conflicting_copies(feed: DataFrame) -> DataFrame:
    """Find transaction ids with conflicting duplicates and list the fields that differ.

    ``hides_high_spend`` is true when a later duplicate is high spend but the first arrival is not.
    """
    duplicate_ids_df = (
        feed.filter(F.col("txn_id").isNotNull())
        .groupBy("txn_id")
        .agg(F.count("*").alias("copy_count"))
        .filter(F.col("copy_count") > 1)
    )
    versions_df = (
        skew_join(feed, duplicate_ids_df, ["txn_id"], "inner")
        .groupBy("txn_id", "copy_count", *_COMPARED_FIELDS)
        .agg(F.min("arrival_id").alias("arrival_id"))
    )
    # Wrap each field in a struct so that min and max do not ignore nulls.
    field_differs = {
        c: F.min(F.struct(c)) != F.max(F.struct(c)) for c in _COMPARED_FIELDS
    }
    hides_high_spend = F.bool_or(is_high_spend()) & ~F.min_by(
        is_high_spend(), "arrival_id"
    )
    return (
        versions_df.groupBy("txn_id", "copy_count")
        .agg(
            F.count("*").alias("version_count"),
            concat_matching_names(field_differs).alias("differing_fields"),
            hides_high_spend.alias("hides_high_spend"),
        )
        .filter(F.col("version_count") > 1)
    )


def compute_delay_profile(
    feed: DataFrame, period: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Compute ingestion delay percentiles and late and future-dated row counts per arrival period."""
    delays_df = feed.select(
        utc.window_start("received_at", period).alias("window_start"),
        utc.micros_between("event_time", "received_at").alias("delay_us"),
    )
    return compute_duration_profile(
        delays_df,
        keys=["window_start"],
        duration_us="delay_us",
        percentiles={"median_delay_us": 50, "p99_delay_us": 99, "max_delay_us": 100},
        counts={
            "future_count": F.col("delay_us") < 0,
            "late_count": F.col("delay_us") >= utc.to_micros(ALLOWED_LATENESS),
        },
    )


def sweep_allowed_lateness(
    feed: DataFrame, delays_minutes: Sequence[int] = (1, 5, 15, 60, 360, 1440)
) -> DataFrame:
    """Count the total and high-spend rows that each allowed lateness setting would have dropped.

    Rows are replayed in micro-batches by arrival time. Each batch measures lateness against the
    maximum event time of earlier batches, with future-dated rows capped at their arrival time.
    """
    batched_df = feed.withColumn("delivery", utc.slot("received_at", TRIGGER_INTERVAL))
    batch_progress_df = batched_df.groupBy("delivery").agg(
        F.max(F.least("event_time", "received_at")).alias("progress")
    )
    watermarks_df = with_running_aggregates(
        batch_progress_df,
        keys=[],
        position=F.col("delivery"),
        block_size=utc.DAY // TRIGGER_INTERVAL,
        maxima={"mark": F.col("progress")},
    )

    # The watermark never exceeds the arrival time, so only rows delayed this long can be late.
    min_delay_us = utc.to_micros(min(delays_minutes) * utc.MINUTE)
    delayed_df = batched_df.filter(
        utc.micros_between("event_time", "received_at") >= min_delay_us
    )
    lateness_us = utc.micros_between("event_time", "mark")
    metric_structs = []
    for minutes in delays_minutes:
        is_late = lateness_us >= utc.to_micros(minutes * utc.MINUTE)
        metric_structs.append(
            F.struct(
                F.lit(minutes).alias("delay_minutes"),
                F.count_if(is_late).alias("late_rows"),
                F.count_if(is_late & is_high_spend()).alias("late_high_spend_rows"),
                safe_divide(F.count_if(is_late), F.max("all_rows")).alias("late_share"),
            )
        )
    return (
        skew_join(delayed_df, watermarks_df, ["delivery"], "inner")
        .unionByName(feed.agg(F.count("*").alias("all_rows")), allowMissingColumns=True)
        .agg(F.array(*metric_structs).alias("outcomes"))
        .select(F.inline("outcomes"))
    )
