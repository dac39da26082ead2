"""Batch jobs to rebuild, backfill and purge the warehouse.

Each job is idempotent and modifies only the affected partitions.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.operators.dedupe import deduplicate_arrivals, first_per_new_key
from swipewatch.operators.hours import (
    to_warehouse_rows,
    partition_ends_by,
    partition_path,
    collect_partition_paths,
)
from swipewatch.operators.rules import is_valid, filter_non_fraud
from swipewatch.operators.skew import skew_join
from swipewatch.policy import HIGH_SPEND_THRESHOLD
from swipewatch.schemas import TXN_FIELDS, WAREHOUSE_PARTITION_COLUMNS
from swipewatch.sources.parquet import ParquetTable
from swipewatch.sources.scratch import materialize

# Spread rows with the same id over this many tasks to mitigate skew.
_NUM_SALT_BUCKETS = 256


def rebuild_without_fraud(
    feed: DataFrame, warehouse: ParquetTable, threshold: float = HIGH_SPEND_THRESHOLD
) -> None:
    """Overwrite the warehouse with the feed's transactions that match neither fraud rule."""
    warehouse.overwrite(
        to_warehouse_rows(filter_non_fraud(deduplicate_arrivals(feed), threshold))
    )


def backfill(
    feed: DataFrame, warehouse: ParquetTable, threshold: float = HIGH_SPEND_THRESHOLD
) -> None:
    """Append the feed's valid transactions whose id is not yet in any partition."""
    spark = feed.sparkSession
    warehouse.finish_interrupted(spark)
    arrivals = feed.select("arrival_id", *TXN_FIELDS)
    existing = warehouse.read_files(spark)
    missing = first_per_new_key(
        arrivals, existing, ["txn_id"], ["arrival_id"], where=is_valid(threshold)
    )
    warehouse.append(to_warehouse_rows(missing))


def purge(
    alerts: DataFrame, warehouse: ParquetTable, before: datetime | None = None
) -> DataFrame:
    """Delete rows whose id has an alert and return ``rows_removed`` per affected partition.

    A first pass scans only the ids to find the partitions to rewrite. Whole partitions are
    overwritten, so while the stream is running, pass a ``before`` earlier than its watermark.
    """
    spark = alerts.sparkSession
    warehouse.finish_interrupted(spark)
    existing = warehouse.read_placed(spark).filter(partition_ends_by(before))
    salted = existing.withColumn(
        "salt", F.pmod("place", F.lit(_NUM_SALT_BUCKETS))
    ).drop("place")
    id_counts = salted.groupBy("txn_id", "salt", *WAREHOUSE_PARTITION_COLUMNS).count()
    to_delete = materialize(
        skew_join(id_counts, alerts.select("txn_id").distinct(), ["txn_id"], "semi")
    )
    removed_counts = to_delete.groupBy(*WAREHOUSE_PARTITION_COLUMNS).agg(
        F.sum("count").alias("rows_removed")
    )
    if affected_paths := collect_partition_paths(removed_counts):
        affected_rows = salted.filter(partition_path().isin(affected_paths))
        remaining_rows = skew_join(affected_rows, to_delete, ["txn_id", "salt"], "anti")
        warehouse.replace_folders(remaining_rows.drop("salt"), dropped=affected_paths)
    return removed_counts
