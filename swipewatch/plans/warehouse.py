"""Queries that build, repair and inspect the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions import money
from swipewatch.jobs import warehouse as warehouse_jobs
from swipewatch.operators import hours
from swipewatch.plans.sql_parts import (
    FEED_TXNS_CTE,
    TXN_COLUMNS,
    PARTITION_COLUMNS,
    FRAUD_RULES_CTE,
    WAREHOUSE_CTE,
    total,
)
from swipewatch.schemas import WAREHOUSE_PARTITION_COLUMNS
from swipewatch.sources.parquet import ParquetTable
from swipewatch.sources.scratch import new_scratch_path
from swipewatch.sources.stores import warehouse_table
from swipewatch.sources.tables import read_table


def _copy_warehouse(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Copy the warehouse to a scratch table, partitioned by date and hour, that jobs can modify."""
    warehouse = warehouse_table(new_scratch_path(spark, "warehouse"))
    warehouse.overwrite(
        hours.to_warehouse_rows(read_table(spark, data_dir, "validated_txns"))
    )
    return warehouse


def non_fraud_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the transactions that match neither fraud rule and return its rows.

    Unlike the streaming job's warehouse, this one also excludes impossible travel. Transactions
    with a null amount are excluded as well.
    """
    warehouse = warehouse_table(new_scratch_path(spark, "warehouse"))
    warehouse_jobs.rebuild_without_fraud(
        read_table(spark, data_dir, "card_txns"), warehouse
    )
    return warehouse.read(spark)


NON_FRAUD_TRANSACTIONS_SQL = f"""
WITH {FEED_TXNS_CTE}, {FRAUD_RULES_CTE}
SELECT {TXN_COLUMNS}, {PARTITION_COLUMNS} FROM judged WHERE amount <= 5000 AND NOT travel"""


def warehouse_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the warehouse with missing valid transactions from the feed.

    A transaction is skipped if its ID exists in any partition. Returns one row per resulting
    partition, with the original and added row counts.
    """
    warehouse = _copy_warehouse(spark, data_dir)
    warehouse_jobs.backfill(read_table(spark, data_dir, "card_txns"), warehouse)
    original_counts_df = (
        read_table(spark, data_dir, "validated_txns")
        .groupBy(*hours.partition_columns())
        .agg(F.count("*").alias("rows_before"))
    )
    rows_added = (F.col("row_count") - F.col("rows_before")).alias("rows_added")
    return (
        hours.compute_partition_totals(warehouse.read(spark))
        .join(original_counts_df, list(WAREHOUSE_PARTITION_COLUMNS), "left")
        .fillna({"rows_before": 0})
        .select(*WAREHOUSE_PARTITION_COLUMNS, "rows_before", rows_added, "total_amount")
    )


WAREHOUSE_BACKFILL_MERGE_SQL = f"""
WITH {FEED_TXNS_CTE}, {WAREHOUSE_CTE},
merged AS (
    SELECT event_time, amount, false AS added FROM warehouse
    UNION ALL
    SELECT event_time, amount, true
    FROM txns ANTI JOIN warehouse ON txns.txn_id IS NOT DISTINCT FROM warehouse.txn_id
    WHERE amount <= 5000)
SELECT {PARTITION_COLUMNS}, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       {total()} AS total_amount
FROM merged GROUP BY ALL"""


def warehouse_purge_alerted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete transactions with fraud alerts from a copy of the warehouse.

    The stream stores impossible-travel transactions like any other, and this job removes them
    later. Returns one row per original partition, with the removed and remaining row counts.
    """
    warehouse = _copy_warehouse(spark, data_dir)
    removed_counts_df = warehouse_jobs.purge(
        read_table(spark, data_dir, "fraud_alerts"), warehouse
    )
    return (
        hours.compute_partition_totals(warehouse.read(spark))
        .join(removed_counts_df, list(WAREHOUSE_PARTITION_COLUMNS), "full")
        .fillna({"rows_removed": 0, "row_count": 0})
        .select(
            *WAREHOUSE_PARTITION_COLUMNS,
            "rows_removed",
            F.col("row_count").alias("rows_left"),
            money.amount_or_zero("total_amount").alias("amount_left"),
        )
    )


WAREHOUSE_PURGE_ALERTED_SQL = f"""
WITH {WAREHOUSE_CTE},
marked AS (
    SELECT *, EXISTS (FROM fraud_alerts a WHERE a.txn_id = warehouse.txn_id) AS alerted
    FROM warehouse)
SELECT {PARTITION_COLUMNS}, count(*) FILTER (alerted) AS rows_removed,
       count(*) FILTER (NOT alerted) AS rows_left,
       {total(where="NOT alerted")} AS amount_left
FROM marked GROUP BY ALL"""


def warehouse_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse rows per hour to detect gaps in the data.

    Returns one row per hour from the earliest event to the latest. For an empty hour,
    ``gap_hours`` is the total length of the gap that contains it.
    """
    return hours.compute_hourly_coverage(read_table(spark, data_dir, "validated_txns"))


WAREHOUSE_HOUR_COVERAGE_SQL = f"""
WITH {WAREHOUSE_CTE},
filled AS (
    SELECT date_trunc('hour', event_time) AS event_time, count(*) AS n FROM warehouse GROUP BY 1),
calendar AS (
    SELECT unnest(generate_series(min(event_time), max(event_time), INTERVAL 1 HOUR)) AS event_time
    FROM filled),
stretches AS (
    SELECT *, count(n) OVER (ORDER BY event_time) AS stretch
    FROM calendar LEFT JOIN filled USING (event_time))
SELECT {PARTITION_COLUMNS}, 'date=' || date || '/hour=' || hour AS folder, coalesce(n, 0) AS row_count,
       if(n IS NULL, count(*) OVER (PARTITION BY stretch) - 1, 0) AS gap_hours
FROM stretches"""
