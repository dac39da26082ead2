"""Queries that run row-level data quality checks on the warehouse, alert and metrics tables."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import store_audit
from swipewatch.operators.dedupe import deduplicate_arrivals
from swipewatch.plans.sql_parts import (
    ALERTS_CTE,
    FEED_TXNS_CTE,
    WAREHOUSE_CTE,
    HAS_REQUIRED_FIELDS,
    cents,
)
from swipewatch.schemas import TXN_FIELDS, WINDOW_BOUNDS
from swipewatch.sources.tables import read_table


def _checks_sql(
    table_name: str,
    relation: str,
    required_columns: list[str],
    **violation_conditions: str,
) -> str:
    checks = {
        f"null_{column}": f"{column} IS NULL" for column in required_columns
    } | violation_conditions
    flags = ", ".join(f"{condition} AS {check}" for check, condition in checks.items())
    counts = ", ".join(f"count(*) FILTER ({check})" for check in checks)
    return f"""
SELECT '{table_name}' AS table_name, unnest({list(checks)}) AS check_name, count(*) AS row_count,
       unnest([{counts}]) AS violation_count
FROM (SELECT {flags} FROM {relation})"""


def _is_duplicate_sql(*keys: str) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"{keys_not_null} AND row_number() OVER (PARTITION BY {', '.join(keys)}) > 1"


def _integrity_sql(alerts_relation: str, metrics_relation: str) -> str:
    warehouse_sql = _checks_sql(
        "warehouse",
        "validated_txns",
        ["txn_id", "event_time", "amount"],
        high_spend="amount > 5000",
        repeated_id=_is_duplicate_sql("txn_id"),
    )
    alerts_sql = _checks_sql(
        "alerts",
        alerts_relation,
        ["alert_id", *TXN_FIELDS, "fraud_type", "detected_at"],
        repeated_key=_is_duplicate_sql("alert_id"),
        unknown_type="coalesce(fraud_type, '') NOT IN ('HIGH_SPEND', 'IMPOSSIBLE_TRAVEL')",
        below_threshold="fraud_type = 'HIGH_SPEND' AND amount < 5000",
        raised_before_purchase="detected_at < event_time",
        replayed=_is_duplicate_sql("txn_id", "fraud_type"),
    )
    metrics_sql = _checks_sql(
        "metrics",
        metrics_relation,
        ["metric_id", *WINDOW_BOUNDS, "total_amount", "txn_count", "updated_at"],
        repeated_key=_is_duplicate_sql("metric_id"),
        irregular_window="""epoch_us(window_start) % 21600000000 <> 0
            OR epoch_us(window_end) - epoch_us(window_start) <> 21600000000""",
        written_while_open="updated_at < window_end",
        superseded=_is_duplicate_sql(*WINDOW_BOUNDS),
    )
    return " UNION ALL ".join([warehouse_sql, alerts_sql, metrics_sql])


def store_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate a table constraint or a pipeline invariant.

    Always returns one row per table and check, such as null fields, duplicate keys, high spend in
    the warehouse or replayed alerts. Use it to decide which repair jobs to run.
    """
    return store_audit.check_integrity(
        read_table(spark, data_dir, "validated_txns"),
        read_table(spark, data_dir, "fraud_alerts"),
        read_table(spark, data_dir, "ingress_metrics"),
    )


STORE_INTEGRITY_CHECK_SQL = _integrity_sql("fraud_alerts", "ingress_metrics")


def unchecked_rows_import_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations that would exist after importing another writer's unvalidated rows.

    Runs the same checks as ``store_integrity_check``, so the difference between the results shows
    the violations an import would introduce, including conflicts with existing keys.
    """

    def union_tables(stored_table: str, unchecked_table: str) -> DataFrame:
        return read_table(spark, data_dir, stored_table).union(
            read_table(spark, data_dir, unchecked_table)
        )

    return store_audit.check_integrity(
        read_table(spark, data_dir, "validated_txns"),
        union_tables("fraud_alerts", "unchecked_alerts"),
        union_tables("ingress_metrics", "unchecked_metrics"),
    )


UNCHECKED_ROWS_IMPORT_CHECK_SQL = _integrity_sql(
    "(FROM fraud_alerts UNION ALL BY NAME FROM unchecked_alerts)",
    "(FROM ingress_metrics UNION ALL BY NAME FROM unchecked_metrics)",
)


def lost_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual transactions that cause a reconciliation difference.

    Looks up every feed transaction in its target table and returns one row for each that is missing
    or has a different amount. ``problem`` distinguishes between gaps in the stored data, a stopped
    stream and rows that no table would accept.
    """
    return store_audit.reconcile_transactions(
        deduplicate_arrivals(read_table(spark, data_dir, "card_txns")),
        read_table(spark, data_dir, "validated_txns"),
        read_table(spark, data_dir, "fraud_alerts"),
    )


LOST_TRANSACTIONS_SQL = f"""
WITH {FEED_TXNS_CTE}, {WAREHOUSE_CTE}, {ALERTS_CTE},
expected AS (
    SELECT txn_id, event_time, {cents()} AS cents,
           CASE WHEN amount > 5000 THEN 'alerts' WHEN amount <= 5000 THEN 'warehouse' END AS store,
           CASE WHEN amount IS NULL THEN 'no_amount'
                WHEN txn_id IS NULL THEN 'no_id'
                WHEN amount > 5000 AND NOT ({HAS_REQUIRED_FIELDS}) THEN 'refused'
                WHEN event_time < (SELECT min(event_time) FROM warehouse) THEN 'before_stored'
                WHEN event_time > (SELECT max(event_time) FROM warehouse) THEN 'after_stored'
                ELSE 'missing' END AS if_absent
    FROM txns),
stored AS (
    SELECT txn_id AS stored_id, 'warehouse' AS held_in, {cents()} AS stored_cents FROM warehouse
    UNION ALL SELECT txn_id, 'alerts', amount FROM alerts WHERE fraud_type = 'HIGH_SPEND')
SELECT DISTINCT txn_id, event_time, store, cents AS amount,
       if(stored_id IS NULL, if_absent, 'changed') AS problem
FROM expected LEFT JOIN stored ON txn_id = stored_id AND store = held_in
WHERE stored_id IS NULL OR cents IS DISTINCT FROM stored_cents"""
