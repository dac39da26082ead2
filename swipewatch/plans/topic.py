"""Queries on the raw topic."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.jobs.messages import quarantine
from swipewatch.operators import messages, topic_audit
from swipewatch.plans.sql_parts import (
    DECODED_CTE,
    TXN_COLUMNS,
    IS_FIRST_MESSAGE,
    MESSAGES_CTE,
    total,
)
from swipewatch.sources.scratch import new_scratch_path
from swipewatch.sources.tables import read_table


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic's readable messages into typed transactions, without deduplicating.

    A message is readable if it is a single JSON object whose ``event_time`` is a valid ISO date or
    timestamp. Any other field that is missing or has the wrong type is parsed as null.
    """
    return messages.parse_messages(
        read_table(spark, data_dir, "transactions_raw")
    ).drop("received_at")


PARSE_TRANSACTIONS_SQL = (
    f"WITH {DECODED_CTE} SELECT msg_partition, msg_offset, {TXN_COLUMNS} FROM readable"
)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed and incomplete messages to a quarantine table and list them.

    The table retains the raw payload so that producers can be shown what was received. ``reason``
    is the first of EMPTY, NOT_JSON_OBJECT, NO_EVENT_TIME, BAD_EVENT_TIME and INCOMPLETE that
    applies. For INCOMPLETE, ``missing_fields`` lists the null fields.
    """
    raw_df = read_table(spark, data_dir, "transactions_raw")
    table = quarantine(raw_df, new_scratch_path(spark, "quarantine"))
    return table.read(spark).drop("received_at", "payload")


QUARANTINE_MESSAGES_SQL = f"""
WITH {DECODED_CTE},
checked AS (
    SELECT *, coalesce(octet_length(payload), 0) AS payload_bytes,
           concat_ws(',', if(txn_id IS NULL, 'txn_id', NULL), if(user_id IS NULL, 'user_id', NULL),
                     if(merchant_category IS NULL, 'merchant_category', NULL),
                     if(amount IS NULL, 'amount', NULL), if(country IS NULL, 'country', NULL),
                     if(city IS NULL, 'city', NULL)) AS missing,
           CASE WHEN payload_bytes = 0 THEN 'EMPTY'
                WHEN doc IS NULL THEN 'NOT_JSON_OBJECT'
                WHEN time_text IS NULL THEN 'NO_EVENT_TIME'
                WHEN event_time IS NULL THEN 'BAD_EVENT_TIME'
                WHEN missing <> '' THEN 'INCOMPLETE' END AS reason
    FROM decoded)
SELECT msg_partition, msg_offset, reason,
       if(reason = 'INCOMPLETE', missing, NULL) AS missing_fields, payload_bytes
FROM checked WHERE reason IS NOT NULL"""


def event_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day and event-time format, including unparseable timestamps.

    Producers should send second or millisecond precision with a time zone; any other parseable
    format counts as ``fallback``. Messages without an event time are excluded.
    """
    return topic_audit.summarise_time_formats(
        read_table(spark, data_dir, "transactions_raw")
    )


EVENT_TIME_FORMATS_SQL = rf"""
WITH {DECODED_CTE}
SELECT received_at::DATE AS received_date,
       CASE WHEN event_time IS NULL THEN 'unreadable'
            WHEN regexp_matches(time_text, 'T..:..:..\.\d\d\d[Z+-]') THEN 'millis_zone'
            WHEN regexp_matches(time_text, 'T..:..:..[Z+-]') THEN 'seconds_zone'
            ELSE 'fallback' END AS time_format,
       count(*) AS message_count,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM decoded WHERE time_text IS NOT NULL GROUP BY ALL"""


def peek_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five messages by arrival time, to preview what producers send.

    Payloads are returned in full and unparsed, or as null if they are not valid UTF-8.
    """
    return topic_audit.peek(read_table(spark, data_dir, "transactions_raw"))


PEEK_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}
SELECT row_number() OVER (ORDER BY received_at, msg_partition, msg_offset)::INT AS line_no,
       msg_partition, msg_offset, received_at, TRY(decode(payload)) AS payload_text
FROM messages QUALIFY line_no <= 5"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges of lost messages, which the streaming job skips silently.

    Returns one row per gap in a partition's offsets. The arrival times before and after the gap
    identify the period that producers need to resend.
    """
    return topic_audit.find_offset_gaps(read_table(spark, data_dir, "transactions_raw"))


TOPIC_OFFSET_GAPS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER w - 1 AS missing_count,
       lag(received_at) OVER w AS last_seen_at, received_at AS resumed_at
FROM messages WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily message skew across the topic's partitions.

    Returns one row per day and non-empty partition. ``load_factor`` is 1 for an average partition;
    a much higher value indicates a hot partition that delays every consumer.
    """
    return topic_audit.compute_partition_load(
        read_table(spark, data_dir, "transactions_raw")
    )


TOPIC_PARTITION_LOAD_SQL = f"""
WITH {MESSAGES_CTE}
SELECT received_at::DATE AS received_date, msg_partition, count(*) AS message_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) / (sum(count(*)) OVER day / count(*) OVER day) AS load_factor
FROM messages GROUP BY received_date, msg_partition WINDOW day AS (PARTITION BY received_date)"""


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per day and processing outcome, so that totals reconcile with the topic.

    Each message gets the first outcome that applies: unreadable, duplicate of an earlier message on
    any day, missing amount, high spend or validated. Late data is not filtered out.
    """
    return topic_audit.count_message_outcomes(
        read_table(spark, data_dir, "transactions_raw")
    )


MESSAGE_ACCOUNTING_SQL = f"""
WITH {DECODED_CTE},
fates AS (
    SELECT received_at, amount,
           CASE WHEN NOT ({IS_FIRST_MESSAGE}) THEN 'duplicate'
                WHEN amount IS NULL THEN 'no_amount'
                WHEN amount > 5000 THEN 'high_spend' ELSE 'validated' END AS fate
    FROM readable
    UNION ALL SELECT received_at, NULL, 'unreadable' FROM decoded WHERE event_time IS NULL)
SELECT received_at::DATE AS received_date, fate, count(*) AS message_count,
       {total()} AS total_amount
FROM fates GROUP BY ALL"""
