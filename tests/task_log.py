"""Helpers for extracting per-task read metrics from the Spark event log."""

import json
from pathlib import Path

# The test tables are small, so lower the thresholds to make Spark treat small partitions as large.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


def capture_task_events(spark, action):
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("[!.]*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    action()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        return [
            json.loads(line)
            for line in log_file
            if b'"SparkListenerTaskEnd"' in line[:40]
        ]


def rows_scanned(spark, action):
    """Return the number of rows read from files. Cache reads count each batch as one row."""
    events = capture_task_events(spark, action)
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"] for event in events
    )


def count_scan_stages(spark, action):
    """Count the stages that read rows from files or from a cache."""
    events = capture_task_events(spark, action)
    scans = [
        event
        for event in events
        if event["Task Metrics"]["Input Metrics"]["Records Read"]
    ]
    return len({event["Stage ID"] for event in scans})


def rows_read_per_task(spark, query):
    events = capture_task_events(
        spark, lambda: query().write.format("noop").mode("overwrite").save()
    )
    return [
        event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
        for event in events
    ]
