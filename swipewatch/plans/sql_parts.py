"""SQL fragments shared by the queries' DuckDB equivalents. Timestamps are timezone-naive UTC."""

TXN_COLUMNS = "txn_id, user_id, event_time, merchant_category, amount, country, city"
PARTITION_COLUMNS = (
    "strftime(event_time, '%Y-%m-%d') AS date, hour(event_time)::INT AS hour"
)
SIX_HOUR_BUCKET = "time_bucket(INTERVAL 6 HOUR, event_time)"
TEN_MINUTE_BUCKET = "time_bucket(INTERVAL 10 MINUTE, event_time)"
IS_TRAVEL_MATCH = """a.user_id = b.user_id AND a.country <> b.country
    AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 600000000"""


def cents(amount: str = "amount") -> str:
    return f"TRY_CAST(({amount})::VARCHAR AS DECIMAL(18,2))"


def total(amount: str = "amount", where: str = "true") -> str:
    return f"coalesce(sum({cents(amount)}) FILTER ({where}), 0)::DECIMAL(38,2)"


# True if the transaction satisfies the alert table's constraints.
HAS_REQUIRED_FIELDS = f"txn_id || user_id || merchant_category || country || city || {cents()} IS NOT NULL"


def _utc_subquery(table: str, *timestamp_columns: str) -> str:
    replacements = ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}"
        for column in timestamp_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


MESSAGES_CTE = f"messages AS {_utc_subquery('transactions_raw', 'received_at')}"
FEED_CTE = f"feed AS {_utc_subquery('card_txns', 'event_time', 'received_at')}"
WAREHOUSE_CTE = f"warehouse AS {_utc_subquery('validated_txns', 'event_time')}"
ALERTS_CTE = f"alerts AS {_utc_subquery('fraud_alerts', 'event_time', 'detected_at')}"
METRICS_CTE = f"metrics AS {_utc_subquery('ingress_metrics', 'window_start', 'window_end', 'updated_at')}"
RUNS_CTE = f"runs AS {_utc_subquery('report_runs', 'started_at')}"

DECODED_CTE = rf"""{MESSAGES_CTE},
texts AS (SELECT *, TRY(decode(payload)) AS body FROM messages),
objects AS (
    SELECT *, CASE WHEN TRY(json_type(body)) = 'OBJECT' THEN body END AS doc,
           doc ->> 'event_time' AS time_text,
           regexp_extract(time_text, '([+-])(\d\d):(\d\d)$', ['sign', 'hh', 'mm']) AS utc_offset
    FROM texts),
decoded AS (
    SELECT *, doc ->> 'txn_id' AS txn_id, doc ->> 'user_id' AS user_id,
           doc ->> 'merchant_category' AS merchant_category,
           doc ->> 'country' AS country, doc ->> 'city' AS city,
           CASE WHEN json_type(doc, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount,
           CASE WHEN regexp_full_match(time_text, '\d\d\d\d-\d\d-\d\d' ||
                         '([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?)?')
                THEN TRY_CAST(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - to_minutes(coalesce(TRY_CAST(utc_offset.sign || utc_offset.hh AS INT) * 60
                                           + TRY_CAST(utc_offset.sign || utc_offset.mm AS INT), 0))
           END AS event_time
    FROM objects),
readable AS (SELECT * FROM decoded WHERE event_time IS NOT NULL)"""

IS_FIRST_MESSAGE = "row_number() OVER (PARTITION BY txn_id ORDER BY received_at, msg_partition, msg_offset) = 1"

DAILY_BATCH_ID = "received_at::DATE - DATE '1970-01-01'"
IS_FUTURE = "event_time > received_at + INTERVAL 2 MINUTE"


def topic_batches_cte(
    batch_id_expr: str = DAILY_BATCH_ID, moves_mark: str = "true"
) -> str:
    """Build the CTEs that define ``marked``.

    It holds the parsed messages with their batch ID (``delivery``), watermark (``mark``) and
    ``late`` flag. Only rows matching ``moves_mark`` advance the watermark.
    """
    return f"""{DECODED_CTE},
delivered AS (SELECT *, {batch_id_expr} AS delivery FROM readable),
marked AS (
    SELECT *, date_trunc('millisecond', max(event_time) FILTER ({moves_mark}) OVER (
               ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           - INTERVAL 15 MINUTE AS mark, coalesce(event_time <= mark, false) AS late
    FROM delivered)"""


# Both fragments define txns: deduplicated transactions from the topic or from the typed feed.
TOPIC_TXNS_CTE = (
    f"{DECODED_CTE}, txns AS (SELECT * FROM readable QUALIFY {IS_FIRST_MESSAGE})"
)
FEED_TXNS_CTE = f"""{FEED_CTE},
txns AS (
    SELECT * FROM feed QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY arrival_id) = 1)"""

# Requires a preceding txns CTE.
FRAUD_RULES_CTE = f"""
judged AS (
    SELECT *, coalesce(amount > 5000, false) AS high_spend,
           user_id IS NOT NULL
           AND count(DISTINCT country) OVER (PARTITION BY user_id, {TEN_MINUTE_BUCKET}) > 1 AS travel
    FROM txns),
candidates AS (
    SELECT {TXN_COLUMNS}, 'HIGH_SPEND' AS fraud_type FROM judged WHERE high_spend
    UNION ALL SELECT {TXN_COLUMNS}, 'IMPOSSIBLE_TRAVEL' FROM judged WHERE travel),
raised AS (
    SELECT * FROM (SELECT * REPLACE ({cents()} AS amount) FROM candidates)
    WHERE COLUMNS(*) IS NOT NULL)"""

# Requires a preceding TOPIC_TXNS_CTE.
WINDOWS_CTE = f"""
windows AS (
    SELECT *, total_ingress_amount - validated_amount AS difference,
           window_end + INTERVAL 15 MINUTE <= (SELECT max(event_time) FROM readable) AS is_closed
    FROM (SELECT {SIX_HOUR_BUCKET} AS window_start, {SIX_HOUR_BUCKET} + INTERVAL 6 HOUR AS window_end,
                 count(*) AS txn_count, {total()} AS total_ingress_amount,
                 {total(where="amount <= 5000")} AS validated_amount
          FROM txns GROUP BY ALL))"""

FIRST_ALERTS_CTE = f"""{ALERTS_CTE},
first_alerts AS (
    SELECT *, count(*) OVER (PARTITION BY txn_id, fraud_type) - 1 AS removed_count FROM alerts
    QUALIFY row_number() OVER (PARTITION BY txn_id, fraud_type
                               ORDER BY detected_at, alert_id) = 1)"""

CURRENT_METRICS_CTE = f"""{METRICS_CTE},
current_metrics AS (
    SELECT *, count(*) OVER (PARTITION BY window_start, window_end) AS version_count FROM metrics
    QUALIFY row_number() OVER (PARTITION BY window_start, window_end
                               ORDER BY updated_at DESC, metric_id DESC) = 1),
came_in AS (
    SELECT window_start, total_amount::DECIMAL(38,2) AS ingress FROM current_metrics
    WHERE window_start = time_bucket(INTERVAL 6 HOUR, window_start)
      AND window_end = window_start + INTERVAL 6 HOUR)"""

VERDICTS_CTE = """
verdicts AS (
    SELECT txn_id, is_fraud FROM txn_reviews WHERE is_fraud IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id
                               ORDER BY reviewed_at DESC, review_id DESC) = 1)"""
