"""Compact small files from streaming writes in hourly warehouse or daily alert partitions."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.operators.hours import partition_ends_by, collect_partition_paths
from swipewatch.sources.files import HadoopFileSystem
from swipewatch.sources.parquet import ParquetTable, empty_dataframe
from swipewatch.sources.scratch import materialize

TARGET_FILE_BYTES = 96 * 1024 * 1024
# Limits how many days of file listings Spark holds in memory at once.
DAYS_PER_BATCH = 16


def _list_date_partitions(
    spark: SparkSession, table: ParquetTable, since: datetime | None = None
) -> list[str]:
    date_dirs = HadoopFileSystem(spark, table.path).find(table.path, "date=*")
    return [
        name
        for name in date_dirs
        if since is None or name >= f"date={utc.to_utc(since).date()}"
    ]


def get_partition_file_stats(
    spark: SparkSession, table: ParquetTable, date_dirs: Sequence[str] | None = None
) -> DataFrame:
    """Return per-partition ``files`` and ``bytes`` by listing ``date_dirs`` (default: all)."""
    listing = empty_dataframe(spark, "date string, hour int, length bigint")
    if paths := [
        f"{table.path}/{name}"
        for name in (
            _list_date_partitions(spark, table) if date_dirs is None else date_dirs
        )
    ]:
        files = (
            spark.read.format("binaryFile").option("basePath", table.path).load(paths)
        )
        if "date" in files.columns:
            listing = files.withColumn("date", F.col("date").cast("string"))
    by_partition = listing.groupBy(*table.partition_by)
    return by_partition.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))


def _compact_partitions(
    table: ParquetTable, partition_stats: DataFrame, target_bytes: int
) -> None:
    """Read and rewrite only the partitions that have too many files."""
    spark = partition_stats.sparkSession
    partition_keys = list(table.partition_by)
    with_targets = partition_stats.withColumn(
        "files_wanted", F.ceil(F.col("bytes") / target_bytes)
    )
    fragmented = with_targets.filter(F.col("files") > F.col("files_wanted"))
    if partition_paths := collect_partition_paths(fragmented, partition_keys):
        (total_bytes,) = fragmented.agg(F.sum("bytes")).first()
        num_tasks = max(
            total_bytes // target_bytes, spark.sparkContext.defaultParallelism
        )
        repartitioned = (
            table.read_placed(spark, partition_paths)
            .join(fragmented.select(*partition_keys, "files_wanted"), partition_keys)
            .repartition(num_tasks, *partition_keys, F.pmod("place", "files_wanted"))
            .drop("place", "files_wanted")
        )
        table.replace_folders(repartitioned, dropped=partition_paths, rearrange=False)


def compact(
    spark: SparkSession,
    table: ParquetTable,
    before: datetime | None = None,
    since: datetime | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite partitions that have more files than their size requires.

    Large partitions are split across tasks into files of the target size. Whole partitions are
    overwritten, so while the stream is running, pass a ``before`` earlier than its watermark. Dates
    before ``since`` are pruned from the file listing, so daily runs don't slow down over time.
    Returns ``files_before`` for each partition inspected.
    """
    table.finish_interrupted(spark)
    date_dirs = _list_date_partitions(spark, table, since)
    batch_stats = []
    for start in range(0, max(len(date_dirs), 1), DAYS_PER_BATCH):
        stats = get_partition_file_stats(
            spark, table, date_dirs[start : start + DAYS_PER_BATCH]
        )
        batch_stats.append(
            materialize(stats.filter(partition_ends_by(before, table.partition_by)))
        )
        _compact_partitions(table, batch_stats[-1], target_bytes)
    all_stats = reduce(DataFrame.union, batch_stats)
    return all_stats.select(*table.partition_by, F.col("files").alias("files_before"))
