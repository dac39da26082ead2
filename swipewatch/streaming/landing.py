"""Ingestion of a topic into a landing table, starting from the latest offsets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.operators.messages import decode, is_parseable
from swipewatch.schemas import MESSAGE_POSITION, TRANSACTION_SCHEMA, TXN_FIELDS
from swipewatch.sources.files import HadoopFileSystem
from swipewatch.sources.parquet import ParquetTable
from swipewatch.sources.topic import is_kafka, read_messages, stream_messages
from swipewatch.streaming.runtime import MicroBatch, Stage, StreamJob

LANDED_SCHEMA = f"msg_partition bigint, msg_offset bigint, {TRANSACTION_SCHEMA}"
CONSUMED_OFFSETS_SCHEMA = "msg_partition bigint, first_offset bigint, next_offset bigint, message_count bigint"


def _get_initial_end_offsets(
    spark: SparkSession, source: str, now: datetime, state_dir: str
) -> DataFrame:
    """Return each partition's ``end_offset`` as of the job's first run, saving it for restarts."""
    fs = HadoopFileSystem(spark, state_dir)
    start_marker = f"{state_dir}/started_at"
    offsets_table = ParquetTable(
        f"{state_dir}/ends", "msg_partition bigint, end_offset bigint"
    )
    if not fs.exists(start_marker):
        backlog = read_messages(spark, source).filter(
            F.col("received_at") < utc.timestamp_literal(now)
        )
        end_offset = F.max("msg_offset").alias("end_offset")
        offsets_table.overwrite(backlog.groupBy("msg_partition").agg(end_offset))
        fs.write_text(f"{start_marker}.draft", utc.to_utc(now).isoformat())
        fs.move(f"{start_marker}.draft", start_marker)
    return offsets_table.read(spark)


def _stream_from_latest(
    spark: SparkSession, source: str, now: datetime, state_dir: str
) -> DataFrame:
    """Stream from the latest offsets: natively for Kafka, or using saved end offsets for files."""
    messages = stream_messages(spark, source)
    if is_kafka(source):
        return messages
    is_newer = F.col("end_offset").isNull() | (
        F.col("msg_offset") > F.col("end_offset")
    )
    end_offsets = _get_initial_end_offsets(spark, source, now, state_dir)
    return messages.join(end_offsets, "msg_partition", "left").filter(is_newer)


def landing_job(
    spark: SparkSession,
    source: str,
    now: datetime,
    landing_table: ParquetTable,
    offsets_table: ParquetTable,
    checkpoint: str,
) -> StreamJob:
    """Ingest parseable messages past each partition's initial end offset and log consumed offsets.

    ``now`` is used only on the first run; a restart resumes from the checkpoint.
    """

    def process_batch(batch: MicroBatch) -> None:
        offsets = batch.rows.groupBy("msg_partition").agg(
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            F.count("*").alias("message_count"),
        )
        landing_table.append_once(batch.rows.filter(is_parseable()), batch.id)
        offsets_table.append_once(offsets, batch.id)

    messages = _stream_from_latest(spark, source, now, f"{checkpoint}/subscription")
    decoded = decode(messages).select(*MESSAGE_POSITION, *TXN_FIELDS)
    return StreamJob(Stage(decoded, process_batch, f"{checkpoint}/progress"))


def partition_progress(landed: DataFrame, offsets: DataFrame) -> DataFrame:
    """Summarize the consumed offsets and ingested messages for each topic partition."""
    return (
        offsets.unionByName(
            landed.select("msg_partition", "event_time"), allowMissingColumns=True
        )
        .groupBy("msg_partition")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("next_offset").alias("next_offset"),
            F.sum("message_count").alias("message_count"),
            F.count("event_time").alias("readable_count"),
            F.max("event_time").alias("last_event_time"),
        )
    )
