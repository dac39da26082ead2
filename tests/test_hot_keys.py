"""Data skew tests: no task reads all rows of a hot key.

The hot key is a user, transaction ID or topic partition that holds a third of the rows.
"""

import pytest
from pyspark.sql import functions as F

from swipewatch.jobs.warehouse import purge
from swipewatch.operators.hours import to_warehouse_rows, compute_hourly_coverage
from swipewatch.plans import named_queries
from swipewatch.schemas import REVIEW_SCHEMA, TXN_FIELDS
from swipewatch.session import configured
from swipewatch.sources.stores import warehouse_table
from swipewatch.sources.tables import read_table
from tests.builders import write_parquet
from tests.task_log import LARGE_SCALE_SETTINGS, rows_read_per_task

ROWS = 150_000
HOT_ROWS = ROWS // 3


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write skewed tables and return their directory.

    A third of the rows share one user and timestamp, a third are duplicates of one
    transaction, and the rest are evenly distributed.
    """
    data_dir = tmp_path_factory.mktemp("hot")
    row_id = F.col("id")
    is_hot_user = row_id % 3 == 0
    is_duplicate = row_id % 3 == 1
    original_id = F.when(is_duplicate, 1).otherwise(row_id)
    event_time = F.timestamp_millis(
        1_740_787_200_000 + F.when(is_hot_user, 0).otherwise(original_id * 500)
    )
    txns_df = spark.range(0, ROWS, 1, 8).withColumns(
        {
            "txn_id": F.md5(original_id.cast("string")),
            "user_id": F.when(is_hot_user, "busy").otherwise(
                (original_id % 5000).cast("string")
            ),
            "event_time": event_time,
            "merchant_category": F.lit("food"),
            "amount": (original_id % 7000).cast("double"),
            "country": (original_id % 7).cast("string"),
            "city": F.lit("Oslo"),
        }
    )
    alert_columns = {
        "alert_id": row_id,
        "amount": F.col("amount").cast("decimal(18,2)"),
        "fraud_type": F.lit("HIGH_SPEND"),
        "detected_at": event_time,
    }
    partition = F.when(is_hot_user, 0).otherwise(row_id % 100)
    message_columns = {
        "msg_partition": partition,
        "msg_offset": row_id * 2,
        "received_at": event_time,
    }
    message_columns["payload"] = F.to_json(F.struct(*TXN_FIELDS)).cast("binary")
    tables = {
        "card_txns": txns_df.withColumns(
            {"arrival_id": row_id, "received_at": event_time}
        ),
        "validated_txns": txns_df,
        "fraud_alerts": txns_df.withColumns(alert_columns),
        "transactions_raw": txns_df.withColumns(message_columns),
    }
    write_parquet(data_dir / "txn_reviews.parquet", [], REVIEW_SCHEMA)
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_repartition_by_user_shows_skew(spark, hot_dir):
    repartitioned_df = read_table(spark, hot_dir, "card_txns").repartition("user_id")
    with configured(spark, LARGE_SCALE_SETTINGS):
        assert max(rows_read_per_task(spark, lambda: repartitioned_df)) >= HOT_ROWS


@pytest.mark.parametrize(
    "name",
    [
        "dedupe_transactions",
        "conflicting_copies",
        "flag_travel",
        "travel_within_ten_minutes",
        "travel_corridors",
        "travel_evidence",
        "fraud_score_model",
        "alert_cases",
        "alert_spend_context",
        "topic_offset_gaps",
        "missed_travel_alerts",
        "stream_dedupe",
    ],
)
def test_query_avoids_task_skew_on_hot_key(spark, hot_dir, name):
    with configured(spark, LARGE_SCALE_SETTINGS):
        rows_per_task = rows_read_per_task(
            spark, lambda: named_queries()[name](spark, hot_dir)
        )
    assert 0 < max(rows_per_task) < HOT_ROWS / 2


def test_purge_avoids_task_skew_on_hot_txn_id(spark, hot_dir, tmp_path):
    warehouse = warehouse_table(str(tmp_path / "warehouse"))
    warehouse_df = to_warehouse_rows(read_table(spark, hot_dir, "validated_txns"))
    warehouse_df.write.partitionBy(*warehouse.partition_by).parquet(warehouse.path)
    alerts_df = read_table(spark, hot_dir, "fraud_alerts")
    with configured(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.files.maxPartitionBytes": "1m"}
    ):
        rows_per_task = rows_read_per_task(spark, lambda: purge(alerts_df, warehouse))
    assert 0 < max(rows_per_task) < HOT_ROWS / 2


def test_hourly_coverage_distributes_long_gap_across_partitions(spark):
    event_time = F.timestamp_seconds(F.col("id") * 3600 * 99_999)
    endpoints_df = spark.range(2).select(event_time.alias("event_time"))
    partition_sizes = (
        compute_hourly_coverage(endpoints_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes)
        == 100_000
        > 1.5 * max(size for _, size in partition_sizes)
    )
