"""Input tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch import schemas
from swipewatch.sources.files import HadoopFileSystem

TABLE_SCHEMAS = {
    "transactions_raw": schemas.MESSAGE_SCHEMA,
    "card_txns": schemas.ARRIVAL_SCHEMA,
    "txn_reviews": schemas.REVIEW_SCHEMA,
    "validated_txns": schemas.TRANSACTION_SCHEMA,
    "fraud_alerts": schemas.ALERT_SCHEMA,
    "ingress_metrics": schemas.METRIC_SCHEMA,
    "report_runs": schemas.REPORT_RUN_SCHEMA,
    "unchecked_alerts": schemas.ALERT_SCHEMA,
    "unchecked_metrics": schemas.METRIC_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a stream. Existing files form the first micro-batch; new files follow."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source accepts only a directory or a glob, so wrap a single file in a glob.
        parent_dir, slash, file_name = path.rpartition("/")
        path = f"{parent_dir}{slash}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)
