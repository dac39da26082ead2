"""Queries on duplicates and arrival delays in the typed feed."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import feed_audit
from swipewatch.operators.dedupe import deduplicate_arrivals
from swipewatch.plans.sql_parts import FEED_CTE, TXN_COLUMNS
from swipewatch.sources.tables import read_table


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the typed feed, returning each transaction's first arrival and its row count.

    The entire row with the lowest ``arrival_id`` is kept, even if later duplicates differ. Rows
    with a null id are treated as duplicates of each other. All batch rules use these rows as input.
    """
    return deduplicate_arrivals(
        read_table(spark, data_dir, "card_txns"), count_as="copy_count"
    )


DEDUPE_TRANSACTIONS_SQL = f"""
WITH {FEED_CTE}
SELECT arrival_id, {TXN_COLUMNS}, count(*) OVER (PARTITION BY txn_id) AS copy_count
FROM feed QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY txn_id)"""


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting duplicates, where keeping the first arrival discards a change.

    Returns one row per such id, listing the fields that differ. ``hides_high_spend`` flags ids
    where only a later duplicate exceeds the threshold, so no alert is ever raised.
    """
    return feed_audit.conflicting_copies(read_table(spark, data_dir, "card_txns"))


CONFLICTING_COPIES_SQL = f"""
WITH {FEED_CTE}
SELECT txn_id, count(*) AS copy_count, count(DISTINCT ({TXN_COLUMNS})) AS version_count,
       concat_ws(',', if(count(DISTINCT [user_id]) > 1, 'user_id', NULL),
                 if(count(DISTINCT [event_time]) > 1, 'event_time', NULL),
                 if(count(DISTINCT [merchant_category]) > 1, 'merchant_category', NULL),
                 if(count(DISTINCT [amount]) > 1, 'amount', NULL),
                 if(count(DISTINCT [country]) > 1, 'country', NULL),
                 if(count(DISTINCT [city]) > 1, 'city', NULL)) AS differing_fields,
       coalesce(min(arrival_id) FILTER (amount > 5000) > min(arrival_id), false) AS hides_high_spend
FROM feed WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING version_count > 1"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays against the stream's allowed lateness.

    Returns one row per six-hour arrival window, including duplicates, with counts of future-dated
    rows and rows at least 15 minutes late, and the exact median, 99th percentile and maximum delay.
    """
    return feed_audit.compute_delay_profile(read_table(spark, data_dir, "card_txns"))


ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH {FEED_CTE},
delays AS (
    SELECT time_bucket(INTERVAL 6 HOUR, received_at) AS window_start,
           epoch_us(received_at) - epoch_us(event_time) AS delay FROM feed)
SELECT window_start, count(*) AS row_count, count(*) FILTER (delay < 0) AS future_count,
       count(*) FILTER (delay >= 900000000) AS late_count,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_us,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_us,
       max(delay) AS max_delay_us
FROM delays GROUP BY window_start"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and high-spend rows that different watermark delays would drop.

    The feed is replayed in ten-second micro-batches. Always returns six rows, for delays from one
    minute to one day, to show the trade-off between dropped rows and how long windows stay open.
    """
    return feed_audit.sweep_allowed_lateness(read_table(spark, data_dir, "card_txns"))


WATERMARK_DELAY_SWEEP_SQL = f"""
WITH {FEED_CTE},
marked AS (
    SELECT *, max(least(event_time, received_at)) OVER (
               ORDER BY time_bucket(INTERVAL 10 SECOND, received_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 10 SECOND PRECEDING) AS mark
    FROM feed)
SELECT delay_minutes, count(mark) AS late_rows,
       count(mark) FILTER (amount > 5000) AS late_high_spend_rows,
       count(mark) / nullif((SELECT count(*) FROM feed), 0) AS late_share
FROM unnest([1, 5, 15, 60, 360, 1440]) AS limits(delay_minutes)
LEFT JOIN marked ON event_time <= mark - to_minutes(delay_minutes)
GROUP BY delay_minutes"""
