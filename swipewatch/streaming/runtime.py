"""Utilities for starting and supervising streaming queries.

The watermark of a micro-batch is the maximum event time across all earlier micro-batches,
truncated to milliseconds, minus the allowed lateness.
"""

import json
import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipewatch.functions import utc
from swipewatch.functions.columns import ColumnOrName, as_column, is_true
from swipewatch.policy import ALLOWED_LATENESS
from swipewatch.session import configured, is_local_mode, persisted
from swipewatch.sources.files import HadoopFileSystem
from swipewatch.sources.parquet import MicroBatchId, ParquetTable

log = logging.getLogger(__name__)

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query copies the session config on start, so temporary overrides must not overlap.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its metadata. All fields are identical when replayed after a failure."""

    rows: DataFrame
    id: MicroBatchId
    started_ms: int
    mark_ms: int | None

    @property
    def started_at(self) -> Column:
        return F.timestamp_millis(F.lit(self.started_ms))

    @property
    def mark(self) -> Column:
        """The watermark as a timestamp column. Null in the first micro-batch."""
        return F.timestamp_millis(F.lit(self.mark_ms))

    def is_late(self, time_col: ColumnOrName = "event_time") -> Column:
        """Check if ``time_col`` is at or before the watermark. Always false in the first batch."""
        return is_true(as_column(time_col) <= self.mark)

    def will_be_late(self, time_col: ColumnOrName, accepted_df: DataFrame) -> Column:
        """Check if ``time_col`` is at or before the watermark once ``accepted_df`` advances it."""
        (max_event_ms,) = accepted_df.agg(F.unix_millis(F.max("event_time"))).first()
        candidate_ms = (max_event_ms or 0) - ALLOWED_LATENESS // timedelta(
            milliseconds=1
        )
        return replace(
            self, mark_ms=max(self.mark_ms or 0, candidate_ms) or None
        ).is_late(time_col)


def _build_micro_batch(df: DataFrame, batch_id: int, checkpoint: str) -> MicroBatch:
    # foreachBatch does not expose the watermark, but Spark checkpoints it before the batch starts.
    fs = HadoopFileSystem(df.sparkSession, checkpoint)
    query_meta = json.loads(fs.read_text(f"{checkpoint}/metadata"))
    batch_meta = json.loads(
        fs.read_text(f"{checkpoint}/offsets/{batch_id}").splitlines()[1]
    )
    started_ms = batch_meta["batchTimestampMs"]
    watermark_ms = batch_meta["batchWatermarkMs"] or None
    return MicroBatch(
        df, MicroBatchId(batch_id, query_meta["id"]), started_ms, watermark_ms
    )


def _state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions.

    The checkpoint fixes this value permanently, and a cluster may still be scaling up at startup.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    )


def _defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for large state and short-lived caches, omitting keys the session sets."""
    defaults = {
        _SHUFFLE_PARTITIONS_KEY: str(_state_partitions(spark)),
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        # Avoid preallocating 4 MB of disk per open store; stores linger after their query stops.
        f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def materialize_cache(df: DataFrame) -> int:
    """Materialize a persisted DataFrame in a single stage and return its row count.

    AQE is disabled because it would launch a concurrent stage for each scan of an unpopulated
    cache, recomputing the same partitions on different executors.
    """
    with configured(df.sparkSession, {_AQE_ENABLED_KEY: "false"}):
        return df.count()


@dataclass(frozen=True)
class Stage:
    """A streaming query that writes to a Parquet file sink or a foreachBatch handler."""

    rows: DataFrame
    sink: ParquetTable | Callable[[MicroBatch], None]
    checkpoint: str
    mode: str = "append"
    # Whether to emit windows as soon as the watermark advances, without waiting for new data.
    closes_windows: bool = False
    settings: Mapping[str, str] = field(default_factory=dict)
    # Builds the DataFrame to cache and pass to the sink. Must read the whole batch exactly once.
    prepare: Callable[[MicroBatch], DataFrame] | None = None

    def start(self, **trigger: object) -> StreamingQuery:
        spark = self.rows.sparkSession
        if isinstance(self.sink, ParquetTable):
            writer = self.rows.writeStream.format("parquet").option(
                "path", self.sink.path
            )
            writer.partitionBy(*self.sink.partition_by)
        else:
            # If a batch is partitioned by one of its columns, a plan that reads it twice misses the
            # cache and reruns the stateful operators. Packing the columns in a struct avoids this.
            packed_df = self.rows.select(F.struct("*").alias("row"))
            writer = packed_df.writeStream.foreachBatch(self._deliver)
        writer.option("checkpointLocation", self.checkpoint)
        writer.outputMode(self.mode).trigger(**trigger)
        settings = {
            # By default Spark drops late rows using the previous micro-batch's watermark.
            "spark.sql.streaming.statefulOperator.allowMultiple": "false",
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                self.closes_windows
            ).lower(),
            **self.settings,
        }
        with _START_LOCK, configured(spark, _defaults(spark) | settings):
            return writer.start()

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch = _build_micro_batch(batch_df.select("row.*"), batch_id, self.checkpoint)
        df = self.prepare(batch) if self.prepare else batch.rows
        # Spark disables AQE for streaming queries, but the sinks rely on it to handle skew.
        with configured(spark, {_AQE_ENABLED_KEY: "true"}), persisted(df):
            # Read the whole batch even if no sink needs it, or state and watermark won't advance.
            if row_count := materialize_cache(df):
                log.info("%s has %d rows", batch.id, row_count)
                self.sink(replace(batch, rows=df))


class StreamJob:
    """Streaming stages run as one job. A stage may read the output of an upstream stage."""

    def __init__(self, *stages: Stage):
        self.stages = stages

    def drain(self) -> None:
        """Process all available source data, then stop."""
        for stage in self.stages:
            query = stage.start(availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    @contextmanager
    def running(self, every: timedelta = timedelta()) -> Iterator[list[StreamingQuery]]:
        """Run all stages with trigger interval ``every`` until the context exits."""
        with ExitStack() as stack:
            queries = []
            for stage in self.stages:
                queries.append(stage.start(processingTime=utc.format_interval(every)))
                stack.callback(queries[-1].stop)
            yield queries

    def run(self, every: timedelta) -> None:
        """Run until any stage stops or fails, then stop the others and propagate any failure."""
        with self.running(every) as queries:
            while not any(query.awaitTermination(timeout=1) for query in queries):
                continue
