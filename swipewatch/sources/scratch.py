"""Scratch directories on shared storage, for results that must survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from swipewatch.session import configured
from swipewatch.sources.files import HadoopFileSystem

_RUN_DIR = f"swipewatch-{uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``.

    A cluster must name that folder. Only a session on a single machine falls back to a temporary
    one.
    """
    if not _get_checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="swipewatch-"))
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{_RUN_DIR}/{prefix}-{uuid4().hex[:12]}"


def clear_scratch(spark: SparkSession) -> None:
    """Remove the working folders of this process, once nothing is left to read from them."""
    if root := _get_checkpoint_dir(spark):
        HadoopFileSystem(spark, root).remove_own(f"{root.rstrip('/')}/{_RUN_DIR}")


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    This truncates its lineage and gives the planner accurate size statistics, so a later join
    broadcasts it only if it really is small.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_split(df: DataFrame, *flags: str) -> DataFrame:
    """Like ``materialize``, but partitioned by boolean columns to enable partition pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    # Allowing more concurrent writers than possible partitions avoids a sort in each task.
    with configured(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(3 ** len(flags) + 1)}
    ):
        df.write.partitionBy(*flags).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
