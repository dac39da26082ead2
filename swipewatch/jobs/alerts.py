"""Batch jobs to rebuild, append to and deduplicate the alert table."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.operators import alerts
from swipewatch.operators.dedupe import (
    first_alerts,
    deduplicate_arrivals,
    first_per_new_key,
)
from swipewatch.operators.numbering import first_id_at
from swipewatch.policy import HIGH_SPEND_THRESHOLD
from swipewatch.schemas import ALERT_SCHEMA, ALERT_KEY, TXN_FIELDS
from swipewatch.sources.parquet import ParquetTable
from swipewatch.sources.scratch import materialize
from swipewatch.sources.stores import DatePartitionedTable, Table

_GENERATED_COLUMNS = ("alert_id", "detected_at")


def _get_next_alert_id(existing: DataFrame) -> int:
    return existing.agg(F.coalesce(F.max("alert_id"), F.lit(0))).first()[0] + 1


def _build_candidate_alerts(feed: DataFrame, threshold: float) -> DataFrame:
    return materialize(
        alerts.build_candidate_alerts(deduplicate_arrivals(feed), threshold)
    )


def rebuild(
    feed: DataFrame,
    table: ParquetTable,
    quarantine: ParquetTable,
    threshold: float = HIGH_SPEND_THRESHOLD,
) -> None:
    """Overwrite the alert and quarantine tables by applying both fraud rules to the full feed.

    Alerts that already exist with the same fields keep their ``alert_id`` and ``detected_at``, so
    downstream copies of the table stay consistent. All others get previously unused ids.
    """
    spark = feed.sparkSession
    candidates = _build_candidate_alerts(feed, threshold)
    quarantine.overwrite(alerts.refused(candidates))

    table.finish_interrupted(spark)
    existing = table.read(spark)
    join_keys = [*TXN_FIELDS, "fraud_type"]
    first_id = max(_get_next_alert_id(existing), first_id_at(time.time_ns() // 10**6))
    valid_alerts = alerts.build_valid_alerts(
        candidates, first_id, F.current_timestamp()
    )
    existing_metadata = first_alerts(existing).select(
        *join_keys, F.struct(*_GENERATED_COLUMNS).alias("stored")
    )
    preserved_columns = {
        name: F.coalesce(f"stored.{name}", name) for name in _GENERATED_COLUMNS
    }
    rebuilt = valid_alerts.join(existing_metadata, join_keys, "left").withColumns(
        preserved_columns
    )
    table.overwrite(rebuilt.select(*valid_alerts.columns))


def merge(
    feed: DataFrame,
    table: Table,
    quarantine: ParquetTable,
    threshold: float = HIGH_SPEND_THRESHOLD,
) -> int:
    """Append the feed's alerts that are not yet in the table and return their starting id."""
    return append_new_alerts(
        _build_candidate_alerts(feed, threshold), table, quarantine
    )


def append_new_alerts(
    candidates: DataFrame, table: Table, quarantine: ParquetTable
) -> int:
    """Append the candidates that are not yet in the table and return their starting id."""
    spark = candidates.sparkSession
    rejected = first_per_new_key(
        alerts.refused(candidates), quarantine.read(spark), ALERT_KEY
    )
    quarantine.append(rejected)

    existing = table.read(spark)
    first_id = _get_next_alert_id(existing)
    new_candidates = first_per_new_key(candidates, existing, ALERT_KEY)
    # Materialize so that a retried load writes the same rows with the same ids.
    table.append(
        materialize(
            alerts.build_valid_alerts(new_candidates, first_id, F.current_timestamp())
        )
    )
    return first_id


def deduplicate_alerts(spark: SparkSession, table: Table, path: str) -> ParquetTable:
    """Write deduplicated alerts to ``path``, which may be the table's own path.

    Keeps the earliest alert per transaction and rule; ``removed_count`` is the number of
    duplicates dropped.
    """
    output_table = DatePartitionedTable(path, f"{ALERT_SCHEMA}, removed_count bigint")
    output_table.finish_interrupted(spark)
    output_table.overwrite(first_alerts(table.read(spark)))
    return output_table
