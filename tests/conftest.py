import os
import time
from itertools import count
from pathlib import Path

import pytest

from swipewatch.schemas import MESSAGE_SCHEMA
from swipewatch.session import build_session

_BULKY_EVENTS = [
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]

# The tests write thousands of tiny files, and a checksum file for each would double the cost.
_NO_CHECKSUM_FILES = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


def _event_log_settings(log_dir):
    """Return settings for a single uncompressed event log, used by skew tests for task metrics."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(_BULKY_EVENTS),
    }


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # collect() returns timestamps in the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "swipewatch tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            # A half-hour offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            # The tests run many short queries, where JIT compilation costs more than execution.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m "
                f"-Dderby.stream.error.file={spark_dir / 'derby.log'}"
            ),
            **_NO_CHECKSUM_FILES,
            **_event_log_settings(tmp_path_factory.mktemp("events")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of a sample dataset with about 10,000 transactions."""
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(data_root) / "sf0.01")
