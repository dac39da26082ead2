"""Queries that build, maintain and summarise the alert table."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions import money
from swipewatch.jobs import alerts as alert_jobs
from swipewatch.operators import alert_reports
from swipewatch.plans.sql_parts import (
    ALERTS_CTE,
    FEED_TXNS_CTE,
    TXN_COLUMNS,
    FIRST_ALERTS_CTE,
    FRAUD_RULES_CTE,
    total,
)
from swipewatch.schemas import ALERT_KEY
from swipewatch.session import is_local_mode
from swipewatch.sources import stores
from swipewatch.sources.scratch import new_scratch_path
from swipewatch.sources.tables import read_table, table_path

DATABASE_URL_SETTING = "spark.swipewatch.jdbc.url"


def batch_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the alert table from the typed feed with both rules, and return it.

    Produces one alert per transaction and matching rule, with the amount rounded to cents. Alerts
    with a null field or an out-of-range amount are quarantined, but their transactions are still
    used for travel detection.
    """
    output_dir = new_scratch_path(spark, "rebuilt-alerts")
    table = stores.alert_parquet_table(f"{output_dir}/alerts")
    feed = read_table(spark, data_dir, "card_txns")
    alert_jobs.rebuild(
        feed, table, stores.rejected_alert_table(f"{output_dir}/refused")
    )
    return table.read(spark).drop("alert_id", "detected_at")


BATCH_FRAUD_ALERTS_SQL = f"WITH {FEED_TXNS_CTE}, {FRAUD_RULES_CTE} SELECT * FROM raised"


def alerts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's alerts into a copy of the alert table, inserting only new ones.

    Returns one row per transaction and rule in the merged table; ``inserted`` flags those added by
    the merge. Existing rows are left unchanged, including duplicates from replays.
    """
    output_dir = new_scratch_path(spark, "merged-alerts")
    table = stores.alert_parquet_table(f"{output_dir}/alerts")
    table.append(read_table(spark, data_dir, "fraud_alerts"))
    feed = read_table(spark, data_dir, "card_txns")
    first_new_id = alert_jobs.merge(
        feed, table, stores.rejected_alert_table(f"{output_dir}/refused")
    )
    merged = table.read(spark)
    return merged.groupBy(*ALERT_KEY).agg(
        F.count("*").alias("row_count"),
        money.total("amount").alias("total_amount"),
        (F.min("alert_id") >= first_new_id).alias("inserted"),
    )


ALERTS_MERGE_SQL = f"""
WITH {FEED_TXNS_CTE}, {FRAUD_RULES_CTE}, {ALERTS_CTE}
SELECT txn_id, fraud_type, count(*) AS row_count, {total()} AS total_amount, false AS inserted
FROM alerts GROUP BY txn_id, fraud_type
UNION ALL
SELECT txn_id, fraud_type, 1, amount, true
FROM raised ANTI JOIN alerts USING (txn_id, fraud_type)"""


def alerts_replay_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the alert table without duplicates from replayed writes.

    Keeps the earliest alert for each transaction and rule; ``removed_count`` is the number of
    duplicates dropped.
    """
    source = stores.alert_table(table_path(data_dir, "fraud_alerts"))
    deduped = alert_jobs.deduplicate_alerts(
        spark, source, new_scratch_path(spark, "cleaned-alerts")
    )
    return deduped.read(spark)


ALERTS_REPLAY_CLEANUP_SQL = f"""
WITH {FIRST_ALERTS_CTE}
SELECT alert_id, {TXN_COLUMNS}, fraud_type, detected_at, removed_count FROM first_alerts"""


def get_database_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL, falling back to a new in-memory database in local mode."""
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        return url
    if not is_local_mode(spark):
        raise ValueError(
            f"set {DATABASE_URL_SETTING}: executors cannot see an in-process database"
        )
    return f"jdbc:derby:memory:alerts-{uuid4().hex};create=true"


def alerts_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the alerts into a database twice to simulate a retry, and summarise the table.

    Connects to ``spark.swipewatch.jdbc.url``. If that is unset, a local-mode session uses a new
    in-memory database. Returns one row per rule and day.
    """
    table = stores.alert_table(get_database_url(spark))
    alerts = read_table(spark, data_dir, "fraud_alerts")
    table.append(alerts)
    table.append(alerts)
    return alert_reports.by_type_and_day(table.read(spark))


ALERTS_DATABASE_LOAD_SQL = f"""
WITH {ALERTS_CTE}
SELECT fraud_type, event_time::DATE AS event_date, count(*) AS alert_count,
       {total()} AS total_amount,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(DISTINCT city) AS city_count
FROM alerts GROUP BY ALL"""


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts per rule, replays included, to see that both rules fire."""
    return alert_reports.by_type(read_table(spark, data_dir, "fraud_alerts"))


FRAUD_BY_TYPE_SQL = """
SELECT fraud_type, count(*) AS alert_count,
       row_number() OVER (ORDER BY count(*) DESC, fraud_type)::INT AS line_no
FROM fraud_alerts GROUP BY fraud_type"""


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently raised alerts, as a liveness check for the job."""
    return alert_reports.latest(read_table(spark, data_dir, "fraud_alerts"))


LATEST_ALERTS_SQL = f"""
WITH {ALERTS_CTE}
SELECT row_number() OVER (ORDER BY detected_at DESC, alert_id DESC)::INT AS line_no,
       alert_id, {TXN_COLUMNS}, fraud_type, detected_at
FROM alerts QUALIFY line_no <= 5"""


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latency from purchase to first alert, per day and rule.

    The median, 95th percentile and maximum are exact, in microseconds. An alert counts as slow if
    its latency exceeds one minute.
    """
    return alert_reports.latency(read_table(spark, data_dir, "fraud_alerts"))


ALERT_LATENCY_SQL = f"""
WITH {FIRST_ALERTS_CTE},
timed AS (SELECT *, epoch_us(detected_at) - epoch_us(event_time) AS latency FROM first_alerts)
SELECT event_time::DATE AS event_date, fraud_type, count(*) AS alert_count,
       count(*) FILTER (latency > 60000000) AS slow_count,
       list(latency ORDER BY latency)[(count(*) + 1) // 2] AS median_latency_us,
       list(latency ORDER BY latency)[(95 * count(*) + 99) // 100] AS p95_latency_us,
       max(latency) AS max_latency_us
FROM timed GROUP BY event_date, fraud_type"""
