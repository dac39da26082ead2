"""Batch layer that backfills late-arriving data dropped by the streaming monitor job.

The topic and the stream's held-back messages together determine the expected table contents. Each
step appends only missing rows, so recovery is idempotent and can be rerun after an interruption.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.jobs.alerts import append_new_alerts
from swipewatch.jobs.reports import write_reconciliations
from swipewatch.operators import ingress
from swipewatch.operators.alerts import build_candidate_alerts
from swipewatch.operators.dedupe import first_per_key, first_per_new_key
from swipewatch.operators.hours import to_warehouse_rows
from swipewatch.operators.messages import parse_messages
from swipewatch.operators.numbering import first_id_at, serial_id
from swipewatch.operators.rules import is_high_spend, is_valid
from swipewatch.policy import HIGH_SPEND_THRESHOLD
from swipewatch.schemas import (
    HIGH_SPEND,
    LATE,
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    TXN_FIELDS,
)
from swipewatch.sources import stores
from swipewatch.sources.parquet import ParquetTable
from swipewatch.sources.scratch import materialize, materialize_split
from swipewatch.streaming.monitor import MonitorLocations


def _recover_transactions(messages: DataFrame, held_back: DataFrame) -> DataFrame:
    """Return each id's stream-accepted message, or else its first late one (``is_recovered``)."""
    join_keys = list(MESSAGE_POSITION)
    reason = F.col("reason")
    eligible = (
        parse_messages(messages)
        .join(held_back.select(*join_keys, reason), join_keys, "left")
        .filter(reason.isNull() | (reason == LATE))
        .withColumn("is_recovered", reason.isNotNull())
    )
    deduplicated = first_per_key(eligible, ["txn_id"], ["is_recovered", *MESSAGE_ORDER])
    return deduplicated.select(*TXN_FIELDS, "is_recovered")


def _backfill_warehouse(valid_txns: DataFrame, warehouse: ParquetTable) -> None:
    warehouse.finish_interrupted(valid_txns.sparkSession)
    existing = stores.read_date_partitions(warehouse, valid_txns, "event_time")
    warehouse.append(
        to_warehouse_rows(first_per_new_key(valid_txns, existing, ["txn_id"]))
    )


def _build_candidate_alerts(txns: DataFrame, threshold: float) -> DataFrame:
    """Apply both fraud rules. Travel needs a full scan; high spend uses partition pruning."""
    is_high_spend_alert = F.col("fraud_type") == HIGH_SPEND
    high_spend = build_candidate_alerts(txns.filter("is_high_spend"), threshold).filter(
        is_high_spend_alert
    )
    return high_spend.union(
        build_candidate_alerts(txns, threshold).filter(~is_high_spend_alert)
    )


def _build_metric_corrections(
    txns: DataFrame, metrics: DataFrame, now: datetime
) -> DataFrame:
    """Build a new metric row for each window whose current row is missing or has stale totals."""
    totals = ingress.totals(txns)
    first_id = first_id_at((now - utc.EPOCH) // timedelta(milliseconds=1))
    return totals.join(ingress.current(metrics), totals.columns, "anti").select(
        serial_id(["window_start"], first_id).alias("metric_id"),
        *totals.columns,
        utc.timestamp_literal(now).alias("updated_at"),
    )


def recover(
    spark: SparkSession,
    messages: DataFrame,
    locations: MonitorLocations,
    reports_dir: str,
    threshold: float = HIGH_SPEND_THRESHOLD,
) -> DataFrame:
    """Correct the warehouse, alerts and metrics, regenerate reports and return the recovered rows.

    ``messages`` must be everything the monitor job has consumed, and the job must have retained its
    late messages. The travel rule is evaluated across all micro-batches, so already streamed
    transactions can also get alerts. Open windows get a metric row too; after the stream closes
    them, the next recovery corrects them again.
    """
    held_back = locations.held_back_messages.read(spark)
    flagged_txns = _recover_transactions(messages, held_back).withColumn(
        "is_high_spend", is_high_spend(threshold)
    )
    txns = materialize_split(flagged_txns, "is_recovered", "is_high_spend")
    recovered = txns.filter("is_recovered").select(*TXN_FIELDS)
    warehouse = stores.warehouse_table(locations.warehouse)
    metrics = stores.metrics_table(locations.metrics)

    _backfill_warehouse(recovered.filter(is_valid(threshold)), warehouse)
    alert_tables = stores.alert_table(locations.alerts), stores.rejected_alert_table(
        locations.refused_alerts
    )
    append_new_alerts(
        materialize(_build_candidate_alerts(txns, threshold)), *alert_tables
    )

    corrections = materialize(
        _build_metric_corrections(txns, metrics.read(spark), datetime.now(UTC))
    )
    # Write the metrics last: until they are corrected, a retry regenerates the reports.
    warehouse_txns = stores.read_date_partitions(warehouse, corrections, "window_start")
    if write_reconciliations(corrections, warehouse_txns, reports_dir):
        metrics.append(corrections)
    return recovered
