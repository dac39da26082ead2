"""Maintain a metrics table with one row per window, upserted from the typed feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.operators import ingress
from swipewatch.operators.dedupe import deduplicate_arrivals
from swipewatch.schemas import WINDOW_BOUNDS
from swipewatch.sources.keyed import KeyedTable
from swipewatch.sources.parquet import ParquetTable
from swipewatch.sources.scratch import materialize

_CURRENT_METRICS_SCHEMA = (
    "window_start timestamp, window_end timestamp, total_amount decimal(38,2), txn_count bigint, "
    "origin string, updated_at timestamp, month date"
)


def current_metrics_table(path: str) -> KeyedTable:
    """Return the metrics table. ``origin`` is kept (from the stream), inserted or replaced."""
    return KeyedTable(
        ParquetTable(path, _CURRENT_METRICS_SCHEMA, ("month",)), WINDOW_BOUNDS
    )


def initialize(metrics: DataFrame, table: KeyedTable) -> None:
    """Overwrite the table with the latest row per window from the append-only metrics."""
    current = ingress.current(metrics).drop("metric_id", "version_count")
    current = current.withColumn(
        "total_amount", F.col("total_amount").cast("decimal(38,2)")
    )
    table.overwrite(current.select("*", F.lit("kept").alias("origin"), ingress.month()))


def upsert_totals(feed: DataFrame, table: KeyedTable, now: datetime) -> None:
    """Recompute and upsert the feed's window totals. Existing totals are replaced, not added to."""
    existing = table.read_for_update(feed.sparkSession)
    existing_windows = existing.select(
        *WINDOW_BOUNDS, F.lit("replaced").alias("origin")
    )
    updates = (
        ingress.totals(deduplicate_arrivals(feed, ["event_time", "amount"]))
        .join(existing_windows, list(WINDOW_BOUNDS), "left")
        .fillna({"origin": "inserted"})
        .select("*", utc.timestamp_literal(now).alias("updated_at"), ingress.month())
    )
    table.upsert(materialize(updates))
