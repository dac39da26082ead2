"""Schemas of the pipeline's datasets, as Spark DDL strings."""

# Required transaction fields, in storage order.
TXN_FIELDS = (
    "txn_id",
    "user_id",
    "event_time",
    "merchant_category",
    "amount",
    "country",
    "city",
)

TRANSACTION_SCHEMA = (
    "txn_id string, user_id string, event_time timestamp, merchant_category string, "
    "amount double, country string, city string"
)

# The JSON payload sent by producers, with the event time as an unparsed string.
RAW_TRANSACTION_SCHEMA = (
    "txn_id string, user_id string, event_time string, merchant_category string, "
    "amount double, country string, city string"
)

MESSAGE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, received_at timestamp, payload binary"
)
# A message's unique key, and the sort key that defines arrival order.
MESSAGE_POSITION = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("received_at", "msg_partition", "msg_offset")

# A parsed message that a stream rejected as future-dated (FUTURE) or late-arriving (LATE).
REJECTED_MESSAGE_SCHEMA = f"msg_partition bigint, msg_offset bigint, received_at timestamp, {TRANSACTION_SCHEMA}, reason string"
FUTURE = "FUTURE"
LATE = "LATE"

# A row of the typed feed: one arrival of a transaction, before deduplication.
ARRIVAL_SCHEMA = f"arrival_id bigint, {TRANSACTION_SCHEMA}, received_at timestamp"

REVIEW_SCHEMA = (
    "review_id bigint, txn_id string, is_fraud boolean, reviewed_at timestamp"
)

HIGH_SPEND = "HIGH_SPEND"
IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"
FRAUD_TYPES = (HIGH_SPEND, IMPOSSIBLE_TRAVEL)

ALERT_SCHEMA = (
    "alert_id bigint, txn_id string, user_id string, event_time timestamp, "
    "merchant_category string, amount decimal(18,2), country string, city string, "
    "fraud_type string, detected_at timestamp"
)
# A transaction should have one alert per rule; further rows with the same key are replays.
ALERT_KEY = ("txn_id", "fraud_type")
REJECTED_ALERT_SCHEMA = f"{TRANSACTION_SCHEMA}, fraud_type string, violations string"

METRIC_SCHEMA = (
    "metric_id bigint, window_start timestamp, window_end timestamp, "
    "total_amount decimal(18,2), txn_count bigint, updated_at timestamp"
)
# The storage schema for metrics, widened because sums can overflow decimal(18,2).
WIDE_METRIC_SCHEMA = METRIC_SCHEMA.replace("decimal(18,2)", "decimal(38,2)")
WINDOW_BOUNDS = ("window_start", "window_end")

WAREHOUSE_SCHEMA = f"{TRANSACTION_SCHEMA}, date string, hour int"
WAREHOUSE_PARTITION_COLUMNS = ("date", "hour")

REPORT_RUN_SCHEMA = "run_id bigint, started_at timestamp, run_kind string"

RECONCILIATION_REPORT_SCHEMA = (
    "window_start string, window_end string, total_ingress_amount decimal(38,2), "
    "validated_amount decimal(38,2), difference decimal(38,2)"
)
CATEGORY_REPORT_SCHEMA = (
    "merchant_category string, fraud_count bigint, fraud_amount decimal(38,2)"
)
