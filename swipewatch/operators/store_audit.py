"""Data quality audits of stored output: integrity checks and source-to-target reconciliation."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import money
from swipewatch.operators import ingress
from swipewatch.operators.alerts import has_valid_alert_fields, has_unknown_fraud_type
from swipewatch.operators.rules import is_high_spend, is_valid
from swipewatch.policy import HIGH_SPEND_THRESHOLD
from swipewatch.schemas import ALERT_KEY, HIGH_SPEND, WINDOW_BOUNDS


def _run_checks(
    table_name: str, df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per check. Each check is an aggregate expression that counts violations."""
    counts = df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        *[violation_count.alias(name) for name, violation_count in checks.items()],
    )
    results = counts.unpivot(
        ["table_name", "row_count"], None, "check_name", "violation_count"
    )
    return results.select("table_name", "check_name", "row_count", "violation_count")


def _count_duplicates(*keys: str) -> Column:
    """Count rows beyond the first for each key, ignoring keys that contain a null."""
    return F.call_function("count", *map(F.col, keys)) - F.count_distinct(*keys)


def _build_null_checks(columns: Sequence[str]) -> dict[str, Column]:
    return {f"null_{column}": F.count_if(F.col(column).isNull()) for column in columns}


def check_integrity(
    warehouse: DataFrame,
    alerts: DataFrame,
    metrics: DataFrame,
    threshold: float = HIGH_SPEND_THRESHOLD,
) -> DataFrame:
    """Return the violation count for each table and integrity check.

    Covers the alert and metric table constraints (not null, unique key, known fraud type) and the
    additional invariants that the jobs guarantee. A row is counted in every check that it fails.
    """
    # Stored amounts are rounded, so a valid high-spend alert can equal the threshold.
    is_below_threshold = (F.col("fraud_type") == HIGH_SPEND) & (
        F.col("amount") < threshold
    )
    warehouse_checks = {
        **_build_null_checks(["txn_id", "event_time", "amount"]),
        "high_spend": F.count_if(is_high_spend(threshold)),
        "repeated_id": _count_duplicates("txn_id"),
    }
    alert_checks = {
        **_build_null_checks(alerts.columns),
        "repeated_key": _count_duplicates("alert_id"),
        "unknown_type": F.count_if(has_unknown_fraud_type()),
        "below_threshold": F.count_if(is_below_threshold),
        "raised_before_purchase": F.count_if(
            F.col("detected_at") < F.col("event_time")
        ),
        "replayed": _count_duplicates(*ALERT_KEY),
    }
    metric_checks = {
        **_build_null_checks(metrics.columns),
        "repeated_key": _count_duplicates("metric_id"),
        "irregular_window": F.count_if(~ingress.is_aligned_window()),
        "written_while_open": F.count_if(F.col("updated_at") < F.col("window_end")),
        "superseded": _count_duplicates(*WINDOW_BOUNDS),
    }
    results = [
        _run_checks("warehouse", warehouse, warehouse_checks),
        _run_checks("alerts", alerts, alert_checks),
        _run_checks("metrics", metrics, metric_checks),
    ]
    return reduce(DataFrame.union, results)


def reconcile_transactions(
    txns: DataFrame,
    warehouse: DataFrame,
    alerts: DataFrame,
    threshold: float = HIGH_SPEND_THRESHOLD,
) -> DataFrame:
    """Return transactions that are missing from their target table or stored with another amount.

    High-spend transactions belong in the alert table and all other amounts in the warehouse.
    ``problem`` is ``changed`` for an amount mismatch. For a missing transaction it is the first
    match among ``no_amount``, ``no_id``, ``refused`` (violates the alert table's constraints),
    ``before_stored`` or ``after_stored`` (outside the warehouse's time range) and ``missing``.
    """
    store = F.when(is_high_spend(threshold), "alerts").when(
        is_valid(threshold), "warehouse"
    )
    amount = money.cents("amount").alias("amount")
    event_time = F.col("event_time")
    min_time, max_time = (
        warehouse.agg(agg_fn("event_time")).scalar() for agg_fn in (F.min, F.max)
    )
    missing_reason = (
        F.when(store.isNull(), "no_amount")
        .when(F.col("txn_id").isNull(), "no_id")
        .when(is_high_spend(threshold) & ~has_valid_alert_fields(), "refused")
        .when(event_time < min_time, "before_stored")
        .when(event_time > max_time, "after_stored")
        .otherwise("missing")
    )
    expected = txns.select(
        "txn_id",
        event_time,
        store.alias("store"),
        amount,
        missing_reason.alias("if_absent"),
    )

    high_spend_alerts = alerts.filter(F.col("fraud_type") == HIGH_SPEND)
    # Wrap the amount in a struct so that min and max do not skip nulls.
    amount_struct = F.struct("amount")
    stored = (
        warehouse.select("txn_id", F.lit("warehouse").alias("store"), amount)
        .union(high_spend_alerts.select("txn_id", F.lit("alerts"), amount))
        .groupBy("txn_id", "store")
        .agg(
            F.min(amount_struct).alias("least"), F.max(amount_struct).alias("greatest")
        )
    )
    is_mismatch = (F.col("least") != amount_struct) | (
        F.col("greatest") != amount_struct
    )
    problem = F.when(F.col("least").isNull(), F.col("if_absent")).when(
        is_mismatch, "changed"
    )
    return (
        expected.join(stored, ["txn_id", "store"], "left")
        .select("txn_id", "event_time", "store", "amount", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )
