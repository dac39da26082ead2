"""Tables stored as plain Parquet directories that any engine can read."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from swipewatch.session import configured
from swipewatch.sources.files import OUTPUT_COMMITTER_V2, HadoopFileSystem
from swipewatch.sources.swap import TableSwap, list_pending_swaps

# Metadata log in which Spark's streaming file sink records its committed files.
SINK_LOG = "_spark_metadata"

_WRITE_SETTINGS = {
    # Unlike the default INT96, this type has row-group statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Opening a file has a fixed cost, so spread a write to many partitions across all cores even when
# the data would fit in a single task.
_WRITE_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}


class MicroBatchId(NamedTuple):
    """Identifies a micro-batch of a stream. Stable across Spark's retries of the batch."""

    number: int
    stream: str


class PartitionOverwrite(NamedTuple):
    """The overwritten partitions and the archive path of their previous contents."""

    folders: set[str]
    archive: str


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    row = F.lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).select(row).select("row.*").limit(0)


def _file_prefix(batch_number: int) -> str:
    return f"delivery-{batch_number:012d}-"


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files with Hive-style partitioning on ``partition_by``."""

    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def read(
        self, spark: SparkSession, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the committed rows of the whole table or of the given partitions."""
        fs = HadoopFileSystem(spark, self.path)
        if list_pending_swaps(fs, self.path):
            raise OSError(
                f"{self.path} is being rewritten; if that job stopped, run it again"
            )
        if partitions == [] or not fs.exists(self._deliveries):
            return self.read_files(spark, partitions)
        last_batch = self._last_delivery(fs)
        file_name = F.col("_metadata.file_name")
        next_batch_prefix = _file_prefix(last_batch.number + 1 if last_batch else 0)
        is_uncommitted = file_name.startswith("delivery-") & (
            file_name >= next_batch_prefix
        )
        return self.read_files(spark, partitions).filter(~is_uncommitted)

    def read_files(
        self, spark: SparkSession, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all data files, committed or not. A table that does not exist reads as empty."""
        if partitions == [] or not HadoopFileSystem(spark, self.path).exists(self.path):
            return empty_dataframe(spark, self.schema)
        reader = spark.read.schema(self.schema)
        if partitions is None:
            return reader.parquet(self.path)
        paths = [f"{self.path}/{partition}" for partition in partitions]
        return reader.option("basePath", self.path).parquet(*paths)

    def read_placed(
        self, spark: SparkSession, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Like ``read_files``, plus ``place``: a file and row index hash to salt identical rows."""
        if partitions == [] or not HadoopFileSystem(spark, self.path).exists(self.path):
            return empty_dataframe(spark, f"{self.schema}, place bigint")
        position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        return self.read_files(spark, partitions).withColumn("place", position_hash)

    def type_of(self, spark: SparkSession, column: str) -> DataType:
        return StructType.fromDDL(self.schema)[column].dataType

    def append(self, rows: DataFrame) -> None:
        self._check_layout(HadoopFileSystem(rows.sparkSession, self.path))
        self._write(self._arranged(rows), self.path, "append")

    def append_once(self, rows: DataFrame, batch_id: MicroBatchId) -> None:
        """Append a micro-batch exactly once, regardless of retries.

        Tasks write files under their final names to a hidden staging directory, one call merges it
        into the table, and a commit marker then makes them visible to ``read`` atomically. A retry
        resumes after the last completed step. Spark's own file sink is not available inside
        ``foreachBatch``, and its log would rule out compacting, purging or backfilling the table.
        """
        fs = HadoopFileSystem(rows.sparkSession, self.path)
        last_batch = self._last_delivery(fs)
        if last_batch is None:
            self._check_layout(fs)
        elif last_batch.stream != batch_id.stream:
            raise ValueError(
                f"{self.path} is filled by a stream with another checkpoint"
            )
        elif last_batch.number >= batch_id.number:
            return

        staging_dir = f"{self._deliveries}/{batch_id.number}_{batch_id.stream}"
        needs_write = not fs.exists(f"{staging_dir}/written")
        if needs_write:
            options = dict([OUTPUT_COMMITTER_V2]) | {
                "mapreduce.output.basename": f"{_file_prefix(batch_id.number)}part",
                "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            }
            self._write(
                self._arranged(rows), f"{staging_dir}/rows", "overwrite", **options
            )
            fs.write_text(f"{staging_dir}/written", "")

        fs.merge(f"{staging_dir}/rows", self.path)
        if last_batch:
            fs.move(self._receipt(last_batch), self._receipt(batch_id))
        else:
            fs.write_text(self._receipt(batch_id), "")
        if needs_write:
            fs.remove_own(staging_dir)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows. Existing data stays readable until the new data is fully written.

        Raises ``ValueError`` if the directory contains files that do not belong to the table.
        """
        fs = HadoopFileSystem(rows.sparkSession, self.path)
        if not fs.exists(self.path):
            self._write(self._arranged(rows), self.path)
            return
        self.finish_interrupted(rows.sparkSession)
        names = fs.find(self.path)
        existing = [
            name
            for name in names
            if name == SINK_LOG or not name.startswith(("_", "."))
        ]
        data_prefixes = (
            "part-",
            "delivery-",
            *[f"{column}=" for column in self.partition_by[:1]],
        )
        if unexpected := [
            name for name in existing if not name.startswith(data_prefixes)
        ]:
            raise ValueError(
                f"not replacing {self.path}: {unexpected[0]} is not part of the table"
            )
        swap = TableSwap(fs, self.path)
        self._write(self._arranged(rows), swap.draft)
        swap.commit(fs.find(swap.draft), dropped=existing)

    def replace_folders(
        self, rows: DataFrame, dropped: Collection[str] = (), rearrange: bool = True
    ) -> PartitionOverwrite:
        """Overwrite the partitions present in ``rows``, leaving the others untouched.

        ``dropped`` lists partitions to remove even if ``rows`` has no data for them. ``rows`` may
        be read from this table, after calling ``finish_interrupted``. If ``rearrange`` is false,
        the data is not rebalanced and each task writes one file per table partition.
        """
        fs = HadoopFileSystem(rows.sparkSession, self.path)
        self._check_layout(fs)
        swap = TableSwap(fs, self.path)
        self._write(self._arranged(rows) if rearrange else rows, swap.draft)
        written = fs.find(swap.draft, "/".join(f"{key}=*" for key in self.partition_by))
        swap.commit(written, dropped)
        return PartitionOverwrite(set(written), swap.archive)

    def finish_interrupted(self, spark: SparkSession) -> None:
        """Complete any swaps left pending by an interrupted run."""
        for swap in list_pending_swaps(HadoopFileSystem(spark, self.path), self.path):
            swap.resume()

    def _check_layout(self, fs: HadoopFileSystem) -> None:
        """Reject a write that would cause Spark to ignore either the new or the existing files."""
        if fs.exists(f"{self.path}/{SINK_LOG}"):
            raise ValueError(
                f"{self.path} can be changed only by its streaming file sink"
            )
        if self.partition_by and fs.find(self.path, "*.parquet"):
            raise ValueError(
                f"{self.path} is not laid out in {self.partition_by[0]} folders"
            )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance on the partition columns to avoid small files and split skewed partitions."""
        return rows.hint("rebalance", *self.partition_by)

    def _write(
        self, rows: DataFrame, path: str, mode: str = "error", **options: str
    ) -> None:
        writer = (
            rows.write.mode(mode).partitionBy(*self.partition_by).options(**options)
        )
        settings = _WRITE_SETTINGS | (
            _WRITE_PARALLELISM_SETTINGS if self.partition_by else {}
        )
        with configured(rows.sparkSession, settings):
            writer.parquet(path)

    @property
    def _deliveries(self) -> str:
        return f"{self.path}/_deliveries"

    def _receipt(self, batch_id: MicroBatchId) -> str:
        return f"{self._deliveries}/done_{batch_id.number}_{batch_id.stream}"

    def _last_delivery(self, fs: HadoopFileSystem) -> MicroBatchId | None:
        commit_markers = [
            name.split("_", 2) for name in fs.find(self._deliveries, "done_*")
        ]
        return max(
            (MicroBatchId(int(n), stream) for _, n, stream in commit_markers),
            default=None,
        )
