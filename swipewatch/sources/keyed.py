"""Parquet tables with one row per key, maintained by upserts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.retry import with_retries
from swipewatch.sources.files import HadoopFileSystem
from swipewatch.sources.parquet import ParquetTable
from swipewatch.sources.scratch import materialize

_READ_RETRIES = 10
_READ_RETRY_DELAY = timedelta(milliseconds=500)


class KeyedTable:
    """A table whose ``keys`` determine each row's partition. Supports only one writer at a time."""

    def __init__(self, table: ParquetTable, keys: Sequence[str]):
        self._table, self._keys = table, keys
        self._written_by_this_run: set[str] = set()

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a snapshot, materialized in a scratch directory to isolate it from later upserts.

        Retries if an upsert changes the table mid-copy. These tables are small, so copying is cheap.
        """

        def take_snapshot() -> DataFrame:
            df = self._table.read(spark)
            snapshot_df = materialize(df)
            if set(df.inputFiles()) != set(self._table.read(spark).inputFiles()):
                raise OSError(f"{self._table.path} changed while it was read")
            return snapshot_df

        return with_retries(take_snapshot, _READ_RETRIES, _READ_RETRY_DELAY)

    def read_for_update(self, spark: SparkSession) -> DataFrame:
        """Complete any interrupted upsert, then read the table. For use by the writer only."""
        self._table.finish_interrupted(spark)
        return self._table.read(spark)

    def overwrite(self, df: DataFrame) -> None:
        self._table.overwrite(df)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key, rewriting only the affected partitions."""
        spark = df.sparkSession
        partition_columns = list(self._table.partition_by)
        join_key = F.struct(*self._keys).alias("_key")
        unchanged_df = (
            self.read_for_update(spark)
            .join(df.select(*partition_columns), partition_columns, "semi")
            .select("*", join_key)
            .join(df.select(join_key), "_key", "anti")
            .drop("_key")
        )
        replaced = self._table.replace_folders(df.unionByName(unchanged_df))
        # A stream upserts every few seconds, so discard archived versions written by this run.
        if replaced.folders <= self._written_by_this_run:
            HadoopFileSystem(spark, replaced.archive).remove_own(replaced.archive)
        self._written_by_this_run |= replaced.folders
