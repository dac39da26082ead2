"""Queries for ingress totals, reconciliation and the CSV reports."""

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions import money, utc
from swipewatch.jobs import metrics as metric_jobs
from swipewatch.jobs import reports
from swipewatch.operators import alert_reports, ingress, reconciliation
from swipewatch.operators.dedupe import deduplicate_arrivals
from swipewatch.plans.sql_parts import (
    ALERTS_CTE,
    CURRENT_METRICS_CTE,
    FEED_TXNS_CTE,
    TXN_COLUMNS,
    FIRST_ALERTS_CTE,
    METRICS_CTE,
    RUNS_CTE,
    SIX_HOUR_BUCKET,
    WAREHOUSE_CTE,
    total,
)
from swipewatch.policy import INGRESS_WINDOW
from swipewatch.schemas import (
    CATEGORY_REPORT_SCHEMA,
    RECONCILIATION_REPORT_SCHEMA,
    WINDOW_BOUNDS,
)
from swipewatch.sources.csv_reports import read_report
from swipewatch.sources.files import basename
from swipewatch.sources.scratch import new_scratch_path
from swipewatch.sources.tables import read_table, table_path

# Default report times, on the last day of the stored sample tables.
REPORT_DAY = datetime(2025, 3, 28, tzinfo=UTC)
REPORT_TIME = datetime(2025, 3, 28, 18, 40, tzinfo=UTC)

_BALANCES_CTE = f"""{CURRENT_METRICS_CTE}, {WAREHOUSE_CTE},
stored AS (SELECT {SIX_HOUR_BUCKET} AS window_start, {total()} AS validated FROM warehouse GROUP BY 1),
balances AS (SELECT * FROM came_in FULL JOIN stored USING (window_start))"""

_BALANCE_COLUMNS = """coalesce(ingress, 0) AS total_ingress_amount,
       coalesce(validated, 0) AS validated_amount,
       coalesce(ingress, 0) - coalesce(validated, 0) AS difference"""

_CATEGORY_ORDER = "ORDER BY fraud_count DESC, fraud_amount DESC, merchant_category"


def _report_locations(spark: SparkSession, data_dir: str) -> reports.ReportLocations:
    return reports.ReportLocations(
        metrics=table_path(data_dir, "ingress_metrics"),
        warehouse=table_path(data_dir, "validated_txns"),
        alerts=table_path(data_dir, "fraud_alerts"),
        reports=new_scratch_path(spark, "reports"),
    )


def ingress_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's total amount and transaction count per six-hour window.

    Matches what the streaming ingress metrics would be with no late rows. High spend is included.
    """
    feed_df = read_table(spark, data_dir, "card_txns")
    return ingress.totals(deduplicate_arrivals(feed_df, ["event_time", "amount"]))


INGRESS_TOTALS_SQL = f"""
WITH {FEED_TXNS_CTE}
SELECT {SIX_HOUR_BUCKET} AS window_start, {SIX_HOUR_BUCKET} + INTERVAL 6 HOUR AS window_end,
       {total()} AS total_amount, count(*) AS txn_count
FROM txns GROUP BY ALL"""


def ingress_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each window in the append-only metrics table.

    The most recently written row is used even if its totals are smaller. ``version_count`` is the
    number of rows stored for the window.
    """
    return ingress.current(read_table(spark, data_dir, "ingress_metrics")).drop(
        "metric_id"
    )


INGRESS_LATEST_SQL = f"""
WITH {CURRENT_METRICS_CTE}
SELECT window_start, window_end, total_amount, txn_count, updated_at, version_count
FROM current_metrics"""


def ingress_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert totals recomputed from the feed into a table with one row per window.

    The table is initialized from the stream's latest metrics. ``origin`` indicates whether a window
    was kept, replaced or inserted. Returned totals are cast to decimal(18,2); stored totals are not
    limited to that range.
    """
    metrics_table = metric_jobs.current_metrics_table(
        new_scratch_path(spark, "current-metrics")
    )
    metric_jobs.initialize(
        read_table(spark, data_dir, "ingress_metrics"), metrics_table
    )
    metric_jobs.upsert_totals(
        read_table(spark, data_dir, "card_txns"), metrics_table, datetime.now(UTC)
    )
    metrics_df = metrics_table.read(spark).drop("updated_at", "month")
    return metrics_df.withColumn("total_amount", money.cents("total_amount"))


INGRESS_METRICS_UPSERT_SQL = f"""
WITH {CURRENT_METRICS_CTE}, fresh AS ({INGRESS_TOTALS_SQL})
SELECT fresh.*, if(metric_id IS NULL, 'inserted', 'replaced') AS origin
FROM fresh LEFT JOIN current_metrics USING (window_start, window_end)
UNION ALL
SELECT window_start, window_end, total_amount, txn_count, 'kept'
FROM current_metrics ANTI JOIN fresh USING (window_start, window_end)"""


def reconciliation_report(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Write and return the reconciliation report for the last completed six-hour window.

    Always returns one row: the ingress total, the warehouse total and their difference, with 0 for
    a side that has no data. The difference includes high spend, which the warehouse never stores.
    """
    path = reports.write_reconciliation(
        spark, _report_locations(spark, data_dir), as_of
    )
    return read_report(spark, path, RECONCILIATION_REPORT_SCHEMA).drop("line_no")


RECONCILIATION_REPORT_SQL = f"""
WITH {_BALANCES_CTE}
SELECT '2025-03-28T12:00:00Z' AS window_start, '2025-03-28T18:00:00Z' AS window_end, {_BALANCE_COLUMNS}
FROM (SELECT TIMESTAMP '2025-03-28 12:00:00' AS window_start)
LEFT JOIN balances USING (window_start)"""


def fraud_by_category_report(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Write and return the report of the last 24 hours of alerts by category.

    Counts every alert with an event time at or after ``as_of`` minus 24 hours, including replays.
    Categories are sorted by descending alert count.
    """
    path = reports.write_categories(spark, _report_locations(spark, data_dir), as_of)
    return read_report(spark, path, CATEGORY_REPORT_SCHEMA)


def _category_report_sql(start_time: str) -> str:
    return f"""
SELECT merchant_category, count(*) AS fraud_count, {total()} AS fraud_amount,
       row_number() OVER ({_CATEGORY_ORDER})::INT AS line_no
FROM alerts WHERE event_time >= TIMESTAMP '{start_time}' GROUP BY merchant_category"""


FRAUD_BY_CATEGORY_REPORT_SQL = (
    f"WITH {ALERTS_CTE} {_category_report_sql('2025-03-27 18:40:00')}"
)


def _read_report_lines(
    spark: SparkSession, paths: Iterable[str], schema: str
) -> DataFrame:
    report_dfs = [
        read_report(spark, path, schema).withColumn("file_name", F.lit(basename(path)))
        for path in paths
    ]
    lines_df = reduce(DataFrame.unionByName, report_dfs)
    return lines_df.select(
        "file_name", "line_no", *lines_df.drop("file_name", "line_no").columns
    )


def scheduled_reports_job(
    spark: SparkSession, data_dir: str, day: datetime = REPORT_DAY
) -> DataFrame:
    """Execute one day's four report runs and return the rows of their output files.

    Each run writes its own reconciliation report and overwrites the day's category report, leaving
    five files. Columns that belong to the other report type are null.
    """
    locations = _report_locations(spark, data_dir)
    run_times = [day + n * INGRESS_WINDOW for n in range(utc.DAY // INGRESS_WINDOW)]
    run_outputs = [
        reports.run_reports(spark, locations, as_of, retry_pause=utc.SECOND)
        for as_of in run_times
    ]
    reconciliation_paths, category_paths = zip(*run_outputs)
    return (
        _read_report_lines(spark, reconciliation_paths, RECONCILIATION_REPORT_SCHEMA)
        .drop(*WINDOW_BOUNDS)
        .unionByName(
            _read_report_lines(spark, set(category_paths), CATEGORY_REPORT_SCHEMA),
            allowMissingColumns=True,
        )
    )


SCHEDULED_REPORTS_JOB_SQL = f"""
WITH {_BALANCES_CTE}, {ALERTS_CTE}
SELECT 'reconciliation_' || strftime(window_start, '%Y%m%dT%H%M%SZ_')
       || strftime(window_start + INTERVAL 6 HOUR, '%Y%m%dT%H%M%SZ.csv') AS file_name,
       1 AS line_no, {_BALANCE_COLUMNS}
FROM range(TIMESTAMP '2025-03-27 18:00:00', TIMESTAMP '2025-03-28 18:00:00', INTERVAL 6 HOUR)
     AS windows(window_start)
LEFT JOIN balances USING (window_start)
UNION ALL BY NAME
SELECT 'fraud_by_category_2025-03-28.csv' AS file_name, *
FROM ({_category_report_sql("2025-03-27 18:00:00")})"""


def reconciliation_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a single reconciliation report covering every six-hour window.

    This backfills skipped runs. ``sides`` indicates whether the window appears in the metrics, the
    warehouse or both.
    """
    path = reports.write_reconciliation_history(
        read_table(spark, data_dir, "ingress_metrics"),
        read_table(spark, data_dir, "validated_txns"),
        new_scratch_path(spark, "reports"),
    )
    report_df = read_report(
        spark, path, f"{RECONCILIATION_REPORT_SCHEMA}, sides string"
    ).drop("line_no")
    return report_df.withColumns(
        {bound: F.to_timestamp(bound) for bound in WINDOW_BOUNDS}
    )


RECONCILIATION_ALL_WINDOWS_SQL = f"""
WITH {_BALANCES_CTE}
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, {_BALANCE_COLUMNS},
       CASE WHEN validated IS NULL THEN 'ingress_only'
            WHEN ingress IS NULL THEN 'warehouse_only' ELSE 'both' END AS sides
FROM balances"""


def reconciliation_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each window's difference into high spend, duplicate rows and a residual.

    High spend is excluded from the warehouse by design, and duplicates inflate the warehouse total.
    Only ``unexplained_amount`` indicates data loss.
    """
    return reconciliation.explained(
        read_table(spark, data_dir, "ingress_metrics"),
        read_table(spark, data_dir, "validated_txns"),
        read_table(spark, data_dir, "fraud_alerts"),
    )


RECONCILIATION_EXPLAINED_SQL = f"""
WITH {CURRENT_METRICS_CTE}, {WAREHOUSE_CTE}, {FIRST_ALERTS_CTE},
copies AS (SELECT *, row_number() OVER (PARTITION BY {TXN_COLUMNS}) AS copy_no FROM warehouse),
parts AS (
    SELECT window_start,
           ingress - (SELECT {total()} FROM copies WHERE {SIX_HOUR_BUCKET} = window_start) AS difference,
           (SELECT {total()} FROM copies
            WHERE {SIX_HOUR_BUCKET} = window_start AND copy_no > 1) AS repeated_amount,
           (SELECT {total()} FROM first_alerts
            WHERE {SIX_HOUR_BUCKET} = window_start AND fraud_type = 'HIGH_SPEND') AS high_spend_amount
    FROM came_in)
SELECT *, difference + repeated_amount - high_spend_amount AS unexplained_amount FROM parts"""


def reconciliation_as_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which report runs read a stale ingress total and whether a delay would have helped.

    Returns two rows per past run, comparing the final total with the one available at the start of
    the run and 30 minutes later. Use it to choose the reports' grace period.
    """
    return reconciliation.as_run(
        read_table(spark, data_dir, "ingress_metrics"),
        read_table(spark, data_dir, "report_runs"),
    )


RECONCILIATION_AS_RUN_SQL = f"""
WITH {METRICS_CTE}, {RUNS_CTE},
attempts AS (
    SELECT *, unnest([0, 30]) AS wait_minutes,
           time_bucket(INTERVAL 6 HOUR, started_at) AS window_end,
           window_end - INTERVAL 6 HOUR AS window_start
    FROM runs),
found AS (
    SELECT run_id, wait_minutes, window_start, window_end,
           first(total_amount ORDER BY updated_at DESC, metric_id DESC)
               FILTER (updated_at <= started_at + to_minutes(wait_minutes)) AS seen,
           first(total_amount ORDER BY updated_at DESC, metric_id DESC) AS newest
    FROM attempts LEFT JOIN metrics USING (window_start, window_end) GROUP BY ALL)
SELECT run_id, wait_minutes, window_start, window_end, seen IS NOT NULL AS metric_found,
       coalesce(seen, 0) AS seen_amount, coalesce(newest, 0) AS final_amount,
       seen_amount <> final_amount AS is_stale
FROM found"""


def category_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the category report as of each past run, since later runs overwrite its file.

    Each run covers alerts detected by its start time, with event times at most 24 hours earlier.
    """
    return alert_reports.category_history(
        read_table(spark, data_dir, "fraud_alerts"),
        read_table(spark, data_dir, "report_runs"),
    )


CATEGORY_REPORT_HISTORY_SQL = f"""
WITH {ALERTS_CTE}, {RUNS_CTE}
SELECT run_id, merchant_category, count(*) AS fraud_count, {total()} AS fraud_amount,
       row_number() OVER (PARTITION BY run_id {_CATEGORY_ORDER})::INT AS line_no
FROM runs JOIN alerts ON detected_at <= started_at AND event_time >= started_at - INTERVAL 24 HOUR
GROUP BY run_id, merchant_category"""
