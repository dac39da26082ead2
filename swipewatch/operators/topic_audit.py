"""Audits of the raw topic: payload formats, partition load, offset gaps and message outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions import money, utc
from swipewatch.functions.columns import floor_div, safe_divide
from swipewatch.functions.event_time import detect_time_format
from swipewatch.operators.messages import decode, is_parseable, payload_text
from swipewatch.operators.numbering import rank_top_rows
from swipewatch.operators.rules import is_high_spend
from swipewatch.operators.skew import ROWS_PER_BLOCK, pair_consecutive_rows
from swipewatch.policy import HIGH_SPEND_THRESHOLD
from swipewatch.schemas import MESSAGE_ORDER, MESSAGE_POSITION


def _received_date() -> Column:
    return utc.utc_date("received_at").alias("received_date")


def peek(messages: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` messages of the topic, with their payloads as text."""
    return rank_top_rows(messages, count, MESSAGE_ORDER).select(
        "line_no",
        *MESSAGE_POSITION,
        "received_at",
        payload_text().alias("payload_text")
    )


def summarise_time_formats(messages: DataFrame) -> DataFrame:
    """Return the message count and event-time range per day and timestamp format."""
    time_format = detect_time_format(
        F.col("event_time_text"), F.col("event_time")
    ).alias("time_format")
    return (
        decode(messages)
        .filter(F.col("event_time_text").isNotNull())
        .groupBy(_received_date(), time_format)
        .agg(
            F.count("*").alias("message_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Return message count, bytes and load relative to the daily average, per day and partition."""
    payload_size = F.coalesce(F.octet_length("payload"), F.lit(0))
    partition_stats = messages.groupBy(_received_date(), "msg_partition").agg(
        F.count("*").alias("message_count"), F.sum(payload_size).alias("payload_bytes")
    )
    daily_avg = F.avg("message_count").over(Window.partitionBy("received_date"))
    return partition_stats.withColumn(
        "load_factor", safe_divide("message_count", daily_avg)
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages in each partition."""
    pairs = pair_consecutive_rows(
        messages.select(*MESSAGE_POSITION, "received_at"),
        keys=["msg_partition"],
        order=["msg_offset"],
        block=floor_div("msg_offset", ROWS_PER_BLOCK),
    )
    prev_offset = F.col("previous.msg_offset")
    curr_offset = F.col("current.msg_offset")
    return pairs.filter(curr_offset - prev_offset > 1).select(
        "msg_partition",
        (prev_offset + 1).alias("first_missing"),
        (curr_offset - 1).alias("last_missing"),
        (curr_offset - prev_offset - 1).alias("missing_count"),
        F.col("previous.received_at").alias("last_seen_at"),
        F.col("current.received_at").alias("resumed_at"),
    )


def count_message_outcomes(
    messages: DataFrame, threshold: float = HIGH_SPEND_THRESHOLD
) -> DataFrame:
    """Count each day's unreadable, duplicate, no_amount, high_spend and validated messages.

    Messages are pre-aggregated by id and day, so even a heavily duplicated id yields only one row
    per day. Each id's first message is then split out of its day's row; the rest are duplicates.
    """
    daily_id_totals = (
        decode(messages)
        .withColumn("amount", F.when(is_parseable(), F.col("amount")))
        .groupBy("txn_id", is_parseable().alias("readable"), _received_date())
        .agg(
            F.count("*").alias("copies"),
            money.total("amount").alias("copies_amount"),
            F.min_by("amount", F.struct(*MESSAGE_ORDER)).alias("amount"),
        )
    )
    id_window = Window.partitionBy("txn_id", "readable").orderBy("received_date")
    has_first_message = F.col("readable") & (F.row_number().over(id_window) == 1)
    flagged = daily_id_totals.withColumn(
        "kept", has_first_message.cast("bigint")
    ).withColumn(
        "kept_amount",
        money.amount_or_zero(F.when(F.col("kept") == 1, money.cents("amount"))),
    )

    retained_outcome = (
        F.when(F.col("amount").isNull(), "no_amount")
        .when(is_high_spend(threshold), "high_spend")
        .otherwise("validated")
    )
    retained_cols = (retained_outcome, F.col("kept"), F.col("kept_amount"))
    dropped_cols = (
        F.when(F.col("readable"), "duplicate").otherwise("unreadable"),
        F.col("copies") - F.col("kept"),
        F.col("copies_amount") - F.col("kept_amount"),
    )
    stacked = F.stack(F.lit(2), *retained_cols, *dropped_cols).alias(
        "fate", "messages", "subtotal"
    )
    return (
        flagged.select("received_date", stacked)
        .filter(F.col("messages") > 0)
        .groupBy("received_date", "fate")
        .agg(
            F.sum("messages").alias("message_count"),
            money.sum_subtotals("subtotal").alias("total_amount"),
        )
    )
