"""CLI command implementations. Each function's docstring is used as its help text."""

import inspect
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.jobs import alerts as alert_jobs
from swipewatch.jobs import compaction, recovery
from swipewatch.jobs import messages as message_jobs
from swipewatch.jobs import metrics as metric_jobs
from swipewatch.jobs import reports as report_jobs
from swipewatch.jobs import warehouse as warehouse_jobs
from swipewatch.models import fraud_score
from swipewatch.operators import alert_reports, topic_audit
from swipewatch.plans import named_queries
from swipewatch.policy import TRIGGER_INTERVAL, HIGH_SPEND_THRESHOLD
from swipewatch.schemas import ARRIVAL_SCHEMA, REVIEW_SCHEMA
from swipewatch.sources import stores
from swipewatch.sources.parquet import ParquetTable
from swipewatch.sources.tables import stream_parquet
from swipewatch.sources.topic import read_messages, stream_messages
from swipewatch.streaming import totals, travel
from swipewatch.streaming.intake import topic_job
from swipewatch.streaming.monitor import MonitorLocations, monitor_job
from swipewatch.streaming.runtime import StreamJob


def _run(job: StreamJob, every: timedelta, once: bool) -> None:
    if once:
        job.drain()
    else:
        job.run(every)


def _read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(path)


def monitor(
    spark: SparkSession,
    source: str,
    alerts: str,
    refused_alerts: str,
    warehouse: str,
    metrics: str,
    checkpoint: str,
    threshold: float = HIGH_SPEND_THRESHOLD,
    id_memory: timedelta | None = None,
    exact_travel: bool = False,
    clean_warehouse: bool = False,
    clock_tolerance: timedelta | None = None,
    held_back: str | None = None,
    every: timedelta = TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Stream the topic into fraud alerts, the warehouse and six-hour ingress metrics."""
    outputs = alerts, refused_alerts, warehouse, metrics
    job = monitor_job(
        spark,
        MonitorLocations(
            source, *outputs, checkpoint, held_back or f"{checkpoint}/held_back"
        ),
        threshold,
        id_memory,
        exact_travel=exact_travel,
        clean_warehouse=clean_warehouse,
        clock_tolerance=clock_tolerance,
        keep_late=held_back is not None,
    )
    _run(job, every, once)


def recover(
    spark: SparkSession,
    source: str,
    alerts: str,
    refused_alerts: str,
    warehouse: str,
    metrics: str,
    checkpoint: str,
    output: str,
    held_back: str | None = None,
    threshold: float = HIGH_SPEND_THRESHOLD,
) -> None:
    """Backfill late messages into the monitor job's tables and regenerate the affected reports.

    Run with the monitor job's locations, after that job has consumed the whole topic and stopped.
    """
    outputs = alerts, refused_alerts, warehouse, metrics
    locations = MonitorLocations(
        source, *outputs, checkpoint, held_back or f"{checkpoint}/held_back"
    )
    recovery.recover(spark, read_messages(spark, source), locations, output, threshold)


def reports(
    spark: SparkSession,
    metrics: str,
    warehouse: str,
    alerts: str,
    output: str,
    as_of: datetime | None = None,
    grace: timedelta = timedelta(),
) -> None:
    """Write the reconciliation and category reports and print their paths."""
    locations = report_jobs.ReportLocations(metrics, warehouse, alerts, output)
    print(
        *report_jobs.run_reports(spark, locations, as_of or datetime.now(UTC), grace),
        sep="\n",
    )


def live_balance(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    id_memory: timedelta | None = None,
    every: timedelta = TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Maintain a live table of ingress versus validated totals, including open windows."""
    balance = totals.live_balance_output(
        spark, totals.live_balance_table(output), checkpoint
    )
    job = topic_job(
        stream_messages(spark, source), checkpoint, balance, id_memory=id_memory
    )
    _run(job, every, once)


def watch_travel(
    spark: SparkSession,
    feed: str,
    output: str,
    checkpoint: str,
    every: timedelta = TRIGGER_INTERVAL,
    once: bool = False,
) -> None:
    """Stream the typed feed and detect impossible travel across batch and window boundaries."""
    matches = ParquetTable(output, travel.MATCH)
    job = travel.partners_job(
        stream_parquet(spark, feed, ARRIVAL_SCHEMA), matches, checkpoint
    )
    _run(job, every, once)


def peek(spark: SparkSession, source: str, count: int = 5) -> None:
    """Show the first messages in the topic."""
    topic_audit.peek(read_messages(spark, source), count).show(count, truncate=False)


def status(spark: SparkSession, alerts: str, count: int = 5) -> None:
    """Show alert counts per rule and the latest alerts."""
    alerts_df = stores.alert_table(alerts).read(spark)
    alert_reports.by_type(alerts_df).show(truncate=False)
    alert_reports.latest(alerts_df, count).show(count, truncate=False)


def quarantine(spark: SparkSession, source: str, output: str) -> None:
    """Write the topic's incomplete and malformed messages with their rejection reason."""
    message_jobs.quarantine(read_messages(spark, source), output)


def rebuild_alerts(
    spark: SparkSession,
    feed: str,
    output: str,
    refused_alerts: str,
    threshold: float = HIGH_SPEND_THRESHOLD,
) -> None:
    """Overwrite a Parquet alert table by applying both fraud rules to the typed feed."""
    rejected_table = stores.rejected_alert_table(refused_alerts)
    alert_jobs.rebuild(
        _read_feed(spark, feed),
        stores.alert_parquet_table(output),
        rejected_table,
        threshold,
    )


def merge_alerts(
    spark: SparkSession,
    feed: str,
    alerts: str,
    refused_alerts: str,
    threshold: float = HIGH_SPEND_THRESHOLD,
) -> None:
    """Append alerts from the typed feed that are missing from the alert table."""
    rejected_table = stores.rejected_alert_table(refused_alerts)
    alert_jobs.merge(
        _read_feed(spark, feed), stores.alert_table(alerts), rejected_table, threshold
    )


def clean_alerts(spark: SparkSession, alerts: str, output: str) -> None:
    """Deduplicate the alert table. The output may be the table's own directory."""
    alert_jobs.deduplicate_alerts(spark, stores.alert_table(alerts), output)


def load_alerts(spark: SparkSession, alerts: str, database: str) -> None:
    """Load alerts into a database, skipping those already present."""
    stores.alert_database_table(database).append(stores.alert_table(alerts).read(spark))


def compact_alerts(
    spark: SparkSession,
    alerts: str,
    before: datetime | None = None,
    since: datetime | None = None,
) -> None:
    """Compact small files in the daily partitions of a Parquet alert table."""
    compaction.compact(spark, stores.alert_parquet_table(alerts), before, since)


def upsert_metrics(spark: SparkSession, feed: str, output: str) -> None:
    """Recompute the typed feed's six-hour totals and upsert one row per window."""
    table = metric_jobs.current_metrics_table(output)
    metric_jobs.upsert_totals(_read_feed(spark, feed), table, datetime.now(UTC))


def backfill(
    spark: SparkSession,
    feed: str,
    warehouse: str,
    threshold: float = HIGH_SPEND_THRESHOLD,
) -> None:
    """Append valid transactions from the typed feed that are missing from the warehouse."""
    warehouse_jobs.backfill(
        _read_feed(spark, feed), stores.warehouse_table(warehouse), threshold
    )


def purge(
    spark: SparkSession, alerts: str, warehouse: str, before: datetime | None = None
) -> None:
    """Delete transactions with a fraud alert from the warehouse."""
    alerts_df = stores.alert_table(alerts).read(spark)
    warehouse_jobs.purge(alerts_df, stores.warehouse_table(warehouse), before)


def compact(
    spark: SparkSession,
    warehouse: str,
    before: datetime | None = None,
    since: datetime | None = None,
) -> None:
    """Compact small files in the warehouse's hourly partitions."""
    compaction.compact(spark, stores.warehouse_table(warehouse), before, since)


def train(
    spark: SparkSession, feed: str, reviews: str, model: str, cutoff: datetime
) -> None:
    """Train a fraud scoring model on the review labels and save it to a new directory."""
    history = fraud_score.with_history(_read_feed(spark, feed))
    if not fraud_score.train(
        history, spark.read.schema(REVIEW_SCHEMA).parquet(reviews), cutoff, model
    ):
        raise SystemExit(
            "no model was fitted: there is no verdict from before the cutoff"
        )


def score(
    spark: SparkSession, feed: str, model: str, since: datetime, output: str
) -> None:
    """Score the typed feed's recent transactions with a saved model; write to a new directory."""
    history = fraud_score.with_history(_read_feed(spark, feed))
    recent = history.filter(F.col("event_time") >= utc.timestamp_literal(since))
    fraud_score.score(recent, model).write.parquet(output)


def queries(spark: SparkSession) -> None:
    """List the named queries."""
    for name, query_fn in sorted(named_queries().items()):
        print(f"{name:34}{inspect.getdoc(query_fn).splitlines()[0]}")


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a data directory; preview the result or write it to a new directory."""
    result = named_queries()[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


COMMANDS = (
    monitor,
    recover,
    reports,
    live_balance,
    watch_travel,
    peek,
    status,
    quarantine,
    rebuild_alerts,
    merge_alerts,
    clean_alerts,
    load_alerts,
    compact_alerts,
    upsert_metrics,
    backfill,
    purge,
    compact,
    train,
    score,
    queries,
    query,
)
