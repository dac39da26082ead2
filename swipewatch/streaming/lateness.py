"""Late data handling: drop or quarantine rows that fall behind the watermark."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import money, utc
from swipewatch.functions.columns import ColumnOrName, is_true
from swipewatch.policy import ALLOWED_LATENESS, CLOCK_TOLERANCE
from swipewatch.schemas import ARRIVAL_SCHEMA, FUTURE, LATE
from swipewatch.sources.parquet import ParquetTable
from swipewatch.streaming.runtime import MicroBatch, Stage, StreamJob

LATENESS_SUMMARY_SCHEMA = (
    "delivery_date date, mark timestamp, accepted_count bigint, late_count bigint, "
    "accepted_amount decimal(38,2)"
)
REJECTED_ARRIVAL_SCHEMA = f"{ARRIVAL_SCHEMA}, reason string"


def with_watermark_column(
    stream: DataFrame, time_col: ColumnOrName = "event_time"
) -> DataFrame:
    """Add the event-time column ``clock`` and define the watermark on it.

    Spark's initial watermark is the epoch, which would drop rows dated 1970-01-01 or earlier even
    in the first micro-batch. For such rows ``clock`` is clamped to just after the epoch, and the
    watermark is treated as unset until it has passed the epoch.
    """
    clamped_time = F.greatest(time_col, F.timestamp_millis(F.lit(1)))
    df = stream.withColumn("clock", clamped_time)
    return df.withWatermark("clock", utc.format_interval(ALLOWED_LATENESS))


def on_time(watermarked: DataFrame, *key_cols: str) -> DataFrame:
    """Drop rows at or before the watermark, and rows redelivered by the source.

    The input must come from ``with_watermark_column``. ``key_cols`` uniquely identify a row, so
    the work is evenly distributed.
    """
    return watermarked.dropDuplicates([*key_cols, "clock"])


def is_future(tolerance: timedelta | None) -> Column:
    """Check whether event time exceeds arrival time by more than ``tolerance``; false if None."""
    if tolerance is None:
        return F.lit(False)
    return is_true(
        utc.micros_between("received_at", "event_time") > utc.to_micros(tolerance)
    )


def rejection_reason(batch: MicroBatch, tolerance: timedelta | None) -> Column:
    """Return FUTURE or LATE for rejected rows, and null for accepted rows."""
    return F.when(is_future(tolerance), FUTURE).when(batch.is_late(), LATE)


def late_rows_job(
    feed: DataFrame, accepted: ParquetTable, tallies: ParquetTable, checkpoint: str
) -> StreamJob:
    """Append on-time rows, along with a summary of accepted and late rows per micro-batch."""

    def process_batch(batch: MicroBatch) -> None:
        is_late = batch.is_late()
        summary = batch.rows.agg(
            utc.utc_date(F.max("received_at")).alias("delivery_date"),
            batch.mark.alias("mark"),
            F.count_if(~is_late).alias("accepted_count"),
            F.count_if(is_late).alias("late_count"),
            money.total(F.when(~is_late, F.col("amount"))).alias("accepted_amount"),
        )
        accepted.append_once(
            batch.rows.filter(~is_late).select(*feed.columns), batch.id
        )
        tallies.append_once(summary, batch.id)

    return StreamJob(Stage(with_watermark_column(feed), process_batch, checkpoint))


def future_guard_job(
    feed: DataFrame, accepted: ParquetTable, held_back: ParquetTable, checkpoint: str
) -> StreamJob:
    """Quarantine FUTURE and LATE rows with their rejection reason, and append the rest.

    Future-dated rows do not advance the watermark, so one producer's clock skew cannot make other
    producers' rows late.
    """

    def process_batch(batch: MicroBatch) -> None:
        reason = rejection_reason(batch, CLOCK_TOLERANCE)
        df = batch.rows.select(*feed.columns)
        accepted.append_once(df.filter(reason.isNull()), batch.id)
        rejected = df.filter(reason.isNotNull()).withColumn("reason", reason)
        held_back.append_once(rejected, batch.id)

    valid_time = F.when(~is_future(CLOCK_TOLERANCE), F.col("event_time"))
    return StreamJob(
        Stage(with_watermark_column(feed, valid_time), process_batch, checkpoint)
    )
