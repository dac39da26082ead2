"""Streaming queries over the typed feed or the alerts that return each job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.functions import utc
from swipewatch.plans.sql_parts import (
    ALERTS_CTE,
    IS_TRAVEL_MATCH,
    FEED_CTE,
    FEED_TXNS_CTE,
    TXN_COLUMNS,
    IS_FUTURE,
    SIX_HOUR_BUCKET,
    TEN_MINUTE_BUCKET,
    total,
)
from swipewatch.schemas import ARRIVAL_SCHEMA
from swipewatch.sources.parquet import ParquetTable
from swipewatch.sources.scratch import new_scratch_path
from swipewatch.sources.tables import read_table, stream_table
from swipewatch.streaming import dedupe, lateness, totals, travel
from swipewatch.streaming.replay import ReplayStream


def _daily_batches_cte(moves_mark: str = "true") -> str:
    return f"""{FEED_CTE},
marked AS (
    SELECT *, received_at::DATE AS delivery_date,
           date_trunc('millisecond', max(event_time) FILTER ({moves_mark}) OVER (
               ORDER BY received_at::DATE
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))
           - INTERVAL 15 MINUTE AS mark
    FROM feed),
delivered AS (SELECT *, coalesce(event_time <= mark, false) AS late FROM marked)"""


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by transaction ID with unbounded state.

    The whole feed arrives in the first batch, so the result is the first arrival of each ID.
    """
    output_dir = new_scratch_path(spark, "dedupe")
    output_table = ParquetTable(f"{output_dir}/first_copies", ARRIVAL_SCHEMA)
    feed_stream = stream_table(spark, data_dir, "card_txns")
    dedupe.dedupe_job(feed_stream, output_table, f"{output_dir}/checkpoint").drain()
    return output_table.read(spark).drop("received_at")


STREAM_DEDUPE_SQL = f"WITH {FEED_TXNS_CTE} SELECT arrival_id, {TXN_COLUMNS} FROM txns"


def stream_dedupe_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate daily batches with bounded state, evicting IDs as the watermark advances.

    Returns the emitted rows. An ID can be emitted again if a duplicate with a newer event time
    arrives after its state was evicted.
    """
    output_dir = new_scratch_path(spark, "bounded-dedupe")
    output_table = ParquetTable(f"{output_dir}/first_copies", ARRIVAL_SCHEMA)
    replay = ReplayStream(read_table(spark, data_dir, "card_txns"))
    replay.play(
        dedupe.bounded_dedupe_job(
            replay.stream, output_table, f"{output_dir}/checkpoint"
        )
    )
    delivery_date = utc.utc_date("received_at").alias("delivery_date")
    return output_table.read(spark).select(
        "arrival_id", "txn_id", "event_time", "amount", delivery_date
    )


STREAM_DEDUPE_BOUNDED_STATE_SQL = f"""
WITH RECURSIVE {_daily_batches_cte()},
emitted AS (
    (SELECT * FROM delivered WHERE NOT late
     QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY delivery_date, arrival_id) = 1)
    UNION ALL
    (SELECT d.* FROM emitted e JOIN delivered d ON d.txn_id IS NOT DISTINCT FROM e.txn_id
     WHERE NOT d.late AND d.delivery_date > e.delivery_date
       AND e.event_time + INTERVAL 15 MINUTE <= d.mark
     QUALIFY row_number() OVER (PARTITION BY d.txn_id ORDER BY d.delivery_date, d.arrival_id) = 1))
SELECT arrival_id, txn_id, event_time, amount, delivery_date FROM emitted"""


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the watermark across daily batches and summarize the late rows it drops.

    Returns one row per batch with its watermark and its accepted and late counts. Future-dated rows
    also advance the watermark.
    """
    output_dir = new_scratch_path(spark, "late-rows")
    accepted_table = ParquetTable(f"{output_dir}/accepted", ARRIVAL_SCHEMA)
    summary_table = ParquetTable(
        f"{output_dir}/tallies", lateness.LATENESS_SUMMARY_SCHEMA
    )
    replay = ReplayStream(read_table(spark, data_dir, "card_txns"))
    replay.play(
        lateness.late_rows_job(
            replay.stream, accepted_table, summary_table, f"{output_dir}/checkpoint"
        )
    )
    return summary_table.read(spark)


STREAM_LATE_ROWS_SQL = f"""
WITH {_daily_batches_cte()}
SELECT delivery_date, mark, count(*) FILTER (NOT late) AS accepted_count,
       count(*) FILTER (late) AS late_count, {total(where="NOT late")} AS accepted_amount
FROM delivered GROUP BY ALL"""


def stream_future_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject future-dated and late rows in daily batches, and return the rejected rows.

    A row is FUTURE if its event time is more than two minutes after its arrival. Such rows do not
    advance the watermark, so they cannot make other rows LATE.
    """
    output_dir = new_scratch_path(spark, "future-guard")
    accepted_table = ParquetTable(f"{output_dir}/accepted", ARRIVAL_SCHEMA)
    rejected_table = ParquetTable(
        f"{output_dir}/held_back", lateness.REJECTED_ARRIVAL_SCHEMA
    )
    replay = ReplayStream(read_table(spark, data_dir, "card_txns"))
    replay.play(
        lateness.future_guard_job(
            replay.stream, accepted_table, rejected_table, f"{output_dir}/checkpoint"
        )
    )
    rejected_df = rejected_table.read(spark)
    return rejected_df.select(
        "arrival_id", "txn_id", "event_time", "received_at", "reason"
    )


STREAM_FUTURE_GUARD_SQL = f"""
WITH {_daily_batches_cte(moves_mark=f"NOT {IS_FUTURE}")}
SELECT arrival_id, txn_id, event_time, received_at, if({IS_FUTURE}, 'FUTURE', 'LATE') AS reason
FROM delivered WHERE late OR {IS_FUTURE}"""


def stream_travel_within_ten_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each user's transactions made in different countries within ten minutes.

    The feed is replayed in daily batches. Each on-time row with a match is returned once, even if
    the match arrives in a later batch. Duplicates are treated as separate rows.
    """
    output_dir = new_scratch_path(spark, "travel")
    matches_table = ParquetTable(f"{output_dir}/matches", travel.MATCH)
    replay = ReplayStream(read_table(spark, data_dir, "card_txns"))
    replay.play(
        travel.partners_job(replay.stream, matches_table, f"{output_dir}/checkpoint")
    )
    return matches_table.read(spark)


STREAM_TRAVEL_WITHIN_TEN_MINUTES_SQL = f"""
WITH {_daily_batches_cte()}, on_time AS (SELECT * FROM delivered WHERE NOT late)
SELECT arrival_id, txn_id, user_id, event_time, country
FROM on_time a SEMI JOIN on_time b ON {IS_TRAVEL_MATCH}"""


def stream_suspect_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct countries per user and ten-minute window, and return multi-country windows.

    Each window is written once, after the watermark passes its end, so the latest ones are omitted.
    """
    output_dir = new_scratch_path(spark, "suspect-windows")
    windows_table = ParquetTable(f"{output_dir}/windows", travel.SUSPECT_WINDOW)
    feed_stream = stream_table(spark, data_dir, "card_txns")
    travel.suspect_windows_job(
        feed_stream, windows_table, f"{output_dir}/checkpoint"
    ).drain()
    return windows_table.read(spark)


STREAM_SUSPECT_WINDOWS_SQL = f"""
WITH {FEED_CTE}
SELECT user_id, {TEN_MINUTE_BUCKET} AS window_start, {TEN_MINUTE_BUCKET} + INTERVAL 10 MINUTE AS window_end,
       count(DISTINCT country) AS country_count,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM feed
WHERE user_id IS NOT NULL AND country IS NOT NULL
  AND {TEN_MINUTE_BUCKET} + INTERVAL 25 MINUTE <= (SELECT max(event_time) FROM feed)
GROUP BY ALL HAVING country_count > 1"""


def stream_category_trailing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the 24-hour category report from the alert stream.

    Windows slide every six hours to match the report schedule, so each alert falls in four. Late
    alerts are never dropped, and open windows are included.
    """
    output_dir = new_scratch_path(spark, "trailing-day")
    report_table = totals.trailing_day_table(f"{output_dir}/report")
    alerts_stream = stream_table(spark, data_dir, "fraud_alerts")
    totals.trailing_day_job(
        alerts_stream, report_table, f"{output_dir}/checkpoint"
    ).drain()
    return report_table.read(spark).drop("month")


STREAM_CATEGORY_TRAILING_DAY_SQL = f"""
WITH {ALERTS_CTE},
listed AS (SELECT *, {SIX_HOUR_BUCKET} - to_hours(unnest([0, 6, 12, 18])) AS window_start FROM alerts)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, merchant_category,
       count(*) AS fraud_count, {total()} AS fraud_amount
FROM listed GROUP BY ALL"""
