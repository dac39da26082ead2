"""Readers for the raw message topic: ``kafka://broker:port[,broker:port]/topic`` or Parquet files.

Kafka requires the ``spark-sql-kafka`` package on Spark's classpath. Session settings named
``spark.swipewatch.topic.<option>`` are forwarded to the Spark source, for example
``kafka.security.protocol``, or ``maxOffsetsPerTrigger`` to process a backlog incrementally.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.schemas import MESSAGE_SCHEMA
from swipewatch.session import get_conf_by_prefix
from swipewatch.sources.tables import stream_parquet

_KAFKA_SCHEME = "kafka://"
_OPTION_PREFIX = "spark.swipewatch.topic."


def is_kafka(source: str) -> bool:
    return source.startswith(_KAFKA_SCHEME)


def kafka_options(source: str, starting_offsets: str) -> dict[str, str]:
    """Build the options for Spark's Kafka source. Data loss in Kafka does not fail the job."""
    brokers, _, topic = source.removeprefix(_KAFKA_SCHEME).partition("/")
    if not brokers or not topic:
        raise ValueError(f"expected kafka://broker:port/topic, got {source}")
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("payload"),
    )


def _kafka_settings(
    spark: SparkSession, source: str, starting_offsets: str
) -> dict[str, str]:
    # By default one task reads a whole Kafka partition, regardless of skew.
    parallelism = {"minPartitions": str(spark.sparkContext.defaultParallelism)}
    return (
        kafka_options(source, starting_offsets)
        | parallelism
        | get_conf_by_prefix(spark, _OPTION_PREFIX)
    )


def stream_messages(spark: SparkSession, source: str) -> DataFrame:
    """Read the topic as a stream.

    On a job's first run, Kafka is read from the latest offsets and files from the beginning.
    """
    if not is_kafka(source):
        return stream_parquet(
            spark, source, MESSAGE_SCHEMA, **get_conf_by_prefix(spark, _OPTION_PREFIX)
        )
    options = _kafka_settings(spark, source, "latest")
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def read_messages(spark: SparkSession, source: str) -> DataFrame:
    """Read all messages currently in the topic as a batch."""
    if not is_kafka(source):
        return spark.read.schema(MESSAGE_SCHEMA).parquet(source)
    options = _kafka_settings(spark, source, "earliest")
    return from_kafka(spark.read.format("kafka").options(**options).load())
