"""Test jobs against database tables they create and pre-existing tables with identity columns."""

from dataclasses import replace
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from swipewatch.jobs import alerts as alert_jobs
from swipewatch.schemas import ALERT_SCHEMA, ARRIVAL_SCHEMA
from swipewatch.sources import stores
from swipewatch.sources.database import DatabaseTable
from tests.builders import alert, make_arrivals, at, make_df, txn, values
from tests.faults import SimulatedCrash, stop_at_call

EXISTING_TABLES_DDL = (
    """CREATE TABLE fraud_alerts (
        id INT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, txn_id VARCHAR(40), user_id VARCHAR(40),
        event_time TIMESTAMP, merchant_category CLOB, amount DECIMAL(18,2), country CLOB, city CLOB,
        fraud_type VARCHAR(20) NOT NULL, detected_at TIMESTAMP)""",
    """CREATE TABLE ingress_metrics (
        id INT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, window_start TIMESTAMP,
        window_end TIMESTAMP, total_amount DECIMAL(18,2) NOT NULL, txn_count BIGINT,
        updated_at TIMESTAMP)""",
)
HUGE_AMOUNT_TXNS = txn("x", "11:00", amount=9e15), txn("y", "11:20", amount=9e15)


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture
def existing(spark, url):
    table = stores.alert_database_table(url)
    table.execute(spark, *EXISTING_TABLES_DDL)
    return table


def test_append_retry_is_idempotent_after_crash_before_commit(spark, existing):
    alerts_df = make_df(spark, [alert(1, "a"), alert(2, "b")], ALERT_SCHEMA)
    with stop_at_call(DatabaseTable, "execute", 3), pytest.raises(SimulatedCrash):
        existing.append(alerts_df)
    assert existing.read(spark).isEmpty()
    for _ in range(2):
        existing.append(alerts_df)
    assert values(existing.read(spark), "txn_id") == ["a", "b"]


def test_database_matches_parquet_table_after_rebuild_and_reload(spark, url, tmp_path):
    table = stores.alert_parquet_table(f"{tmp_path}/alerts")
    database = stores.alert_database_table(url)
    quarantine = stores.rejected_alert_table(f"{tmp_path}/refused")
    txns = [txn(str(i), amount=6000.0) for i in range(1500)]
    for size in (700, 1500):
        alert_jobs.rebuild(
            make_df(spark, make_arrivals(*txns[:size]), ARRIVAL_SCHEMA),
            table,
            quarantine,
        )
        database.append(table.read(spark))
    loaded = sorted(database.read(spark).collect())
    assert loaded == sorted(table.read(spark).collect())
    assert sorted(int(row.txn_id) for row in loaded) == list(range(1500))


def test_append_raises_on_key_conflict(spark, url):
    database = stores.alert_database_table(url)
    database.append(make_df(spark, [alert(1, "a")], ALERT_SCHEMA))
    with pytest.raises(ValueError, match="different row with alert_id 1"):
        database.append(make_df(spark, [alert(1, "b"), alert(2, "c")], ALERT_SCHEMA))
    assert values(database.read(spark), "txn_id") == ["a"]


def test_recent_alerts_are_balanced_across_jdbc_partitions(spark, url):
    database = stores.alert_database_table(url)
    recent_alerts = [alert(10**12 + i, str(i), "2025-03-20 12:00") for i in range(80)]
    database.append(make_df(spark, [alert(-5, "old"), *recent_alerts], ALERT_SCHEMA))
    recent_df = stores.read_recent_alerts(spark, database, at("2025-03-20 00:00"))
    assert (
        values(recent_df.groupBy(F.spark_partition_id()).count(), "count") == [10] * 8
    )
