"""Factories and readers for the system's tables, addressed by location.

Alerts and metrics are stored as Parquet or, if the location is a JDBC URL, in a database.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import schemas
from swipewatch.functions import utc
from swipewatch.sources.database import DatabaseTable
from swipewatch.sources.files import HadoopFileSystem
from swipewatch.sources.parquet import SINK_LOG, ParquetTable

Table = ParquetTable | DatabaseTable


@dataclass(frozen=True)
class Locations:
    """Base class for job settings. Validates that no setting is missing or empty."""

    def __post_init__(self) -> None:
        empty_fields = [
            f.name for f in fields(self) if not (getattr(self, f.name) or "").strip()
        ]
        if empty_fields:
            raise ValueError(
                f"these settings must not be empty: {', '.join(empty_fields)}"
            )


@dataclass(frozen=True)
class DatePartitionedTable(ParquetTable):
    """A table partitioned by the UTC date of ``event_time``.

    The partition column is derived on write and dropped on read, so the schema matches that of the
    equivalent database table.
    """

    partition_by: tuple[str, ...] = ("date",)

    def read(
        self, spark: SparkSession, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        return super().read(spark, partitions).drop("date")

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return super()._arranged(rows.withColumn("date", utc.utc_date("event_time")))


def alert_database_table(url: str) -> DatabaseTable:
    return DatabaseTable(
        url,
        "fraud_alerts",
        schemas.ALERT_SCHEMA,
        key="alert_id",
        indexed=("event_time", "user_id", "merchant_category"),
        allowed_values={"fraud_type": schemas.FRAUD_TYPES},
    )


def alert_parquet_table(path: str) -> DatePartitionedTable:
    return DatePartitionedTable(path, schemas.ALERT_SCHEMA)


def alert_table(location: str) -> Table:
    return (
        alert_database_table(location)
        if location.startswith("jdbc:")
        else alert_parquet_table(location)
    )


def metrics_database_table(url: str) -> DatabaseTable:
    return DatabaseTable(
        url,
        "ingress_metrics",
        schemas.WIDE_METRIC_SCHEMA,
        key="metric_id",
        indexed=("window_start",),
    )


def metrics_parquet_table(path: str) -> ParquetTable:
    return ParquetTable(path, schemas.WIDE_METRIC_SCHEMA)


def metrics_table(location: str) -> Table:
    return (
        metrics_database_table(location)
        if location.startswith("jdbc:")
        else metrics_parquet_table(location)
    )


def rejected_message_table(path: str) -> DatePartitionedTable:
    return DatePartitionedTable(path, schemas.REJECTED_MESSAGE_SCHEMA)


def rejected_alert_table(path: str) -> DatePartitionedTable:
    return DatePartitionedTable(path, schemas.REJECTED_ALERT_SCHEMA)


def warehouse_table(path: str) -> ParquetTable:
    return ParquetTable(
        path, schemas.WAREHOUSE_SCHEMA, schemas.WAREHOUSE_PARTITION_COLUMNS
    )


def read_recent_alerts(spark: SparkSession, table: Table, since: datetime) -> DataFrame:
    """Read a superset of the alerts at or after ``since``, without listing older partitions' files.

    An unpartitioned Parquet table is returned in full for the caller to filter.
    """
    if isinstance(table, DatabaseTable):
        return table.read_where(
            spark, F.col("event_time") >= utc.timestamp_literal(since)
        )
    partitions = HadoopFileSystem(spark, table.path).find(table.path, "date=*")
    cutoff = f"date={utc.to_utc(since).date()}"
    # Five-digit years are written with a leading sign, which sorts before all digits.
    recent = [
        p for p in partitions if p >= cutoff or not p.removeprefix("date=")[0].isdigit()
    ]
    return table.read(spark, recent if partitions else None)


def read_date_partitions(
    table: ParquetTable, df: DataFrame, time_col: str
) -> DataFrame:
    """Read the partitions of ``table`` that match the UTC dates of ``time_col`` in ``df``."""
    spark = df.sparkSession
    dates = df.select(utc.utc_date(time_col).cast("string")).distinct().collect()
    existing = HadoopFileSystem(spark, table.path).find(table.path, "date=*")
    return table.read(
        spark, sorted({f"date={date}" for (date,) in dates}.intersection(existing))
    )


def read_warehouse_hours(
    spark: SparkSession, warehouse: ParquetTable, window: utc.TimeWindow
) -> DataFrame:
    """Read a superset of an hour-aligned window's rows, without listing other partitions' files.

    An unpartitioned warehouse is returned in full.
    """
    fs = HadoopFileSystem(spark, warehouse.path)
    if not fs.find(warehouse.path, "date=*"):
        return warehouse.read(spark)
    hours = [
        window.start + n * utc.HOUR
        for n in range((window.end - window.start) // utc.HOUR)
    ]
    if fs.exists(f"{warehouse.path}/{SINK_LOG}"):
        # Spark consults the sink's log of committed files only when reading from the table root.
        in_dates = F.col("date").isin([str(hour.date()) for hour in hours])
        return warehouse.read(spark).filter(
            in_dates & F.col("hour").isin([h.hour for h in hours])
        )
    partitions = [f"date={hour.date()}/hour={hour.hour}" for hour in hours]
    return warehouse.read(
        spark, [p for p in partitions if fs.exists(f"{warehouse.path}/{p}")]
    )
