"""Tests for Parquet tables, database tables and CSV reports, including interrupted writes."""

from decimal import Decimal
from pathlib import Path
from threading import Timer
from types import SimpleNamespace
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError

from swipewatch.functions import utc
from swipewatch.operators.hours import to_warehouse_rows
from swipewatch.schemas import ALERT_SCHEMA, TRANSACTION_SCHEMA
from swipewatch.sources import stores
from swipewatch.sources.files import HadoopFileSystem
from swipewatch.sources.keyed import KeyedTable
from swipewatch.sources.parquet import MicroBatchId, ParquetTable
from swipewatch.sources.scratch import materialize, new_scratch_path
from swipewatch.sources.tables import stream_parquet
from swipewatch.streaming.runtime import Stage, StreamJob
from tests.builders import (
    alert,
    at,
    list_data_files,
    make_df,
    txn,
    values,
    write_parquet,
)
from tests.faults import SimulatedCrash, stop_at_call


@pytest.fixture
def warehouse(tmp_path):
    return stores.warehouse_table(str(tmp_path / "warehouse"))


@pytest.fixture
def database():
    return stores.alert_table(f"jdbc:derby:memory:{uuid4().hex};create=true")


def make_warehouse_df(spark, *event_times, **overrides):
    txns = [txn(event_time, event_time, **overrides) for event_time in event_times]
    return to_warehouse_rows(make_df(spark, txns, TRANSACTION_SCHEMA))


def test_unwritten_table_reads_as_empty(spark, warehouse):
    assert warehouse.read(spark).isEmpty()
    assert warehouse.read(spark).dtypes == make_warehouse_df(spark).dtypes


@pytest.mark.parametrize(
    ("failing_step", "files_merged"),
    [("write_text", 0), ("merge", 0), ("merge", 1), ("move", 0)],
)
def test_interrupted_batch_is_not_visible_and_retry_is_idempotent(
    spark, warehouse, failing_step, files_merged
):
    warehouse.append_once(make_warehouse_df(spark, "01:00"), MicroBatchId(0, "s"))
    second_batch_df = make_warehouse_df(spark, "01:30", "02:00")
    with stop_at_call(HadoopFileSystem, failing_step, 1), pytest.raises(SimulatedCrash):
        warehouse.append_once(second_batch_df, MicroBatchId(1, "s"))
    staging_dir = Path(warehouse.path, "_deliveries/1_s/rows")
    for file in sorted(staging_dir.glob("*/*/delivery-*"))[:files_merged]:
        file.rename(warehouse.path / file.relative_to(staging_dir))
    assert values(warehouse.read(spark), "txn_id") == ["01:00"]

    for _ in range(2):
        warehouse.append_once(second_batch_df, MicroBatchId(1, "s"))
    assert values(warehouse.read(spark), "txn_id") == ["01:00", "01:30", "02:00"]
    assert spark.read.parquet(warehouse.path).count() == 3


def test_multi_partition_batch_is_not_moved_file_by_file(spark, warehouse):
    with stop_at_call(HadoopFileSystem, "move", 1):
        batch_df = make_warehouse_df(spark, *[f"{hour:02}:00" for hour in range(24)])
        warehouse.append_once(batch_df, MicroBatchId(0, "s"))
    assert warehouse.read(spark).count() == len(list_data_files(warehouse.path)) == 24


def test_small_batch_from_many_tasks_writes_single_file(spark, tmp_path):
    table = ParquetTable(str(tmp_path), "id long")
    table.append_once(spark.range(0, 99, 1, 20), MicroBatchId(0, "s"))
    assert len(list_data_files(tmp_path)) == 1


def test_append_once_rejects_batch_id_reused_by_new_checkpoint(spark, warehouse):
    warehouse.append_once(make_warehouse_df(spark, "01:00"), MicroBatchId(0, "old"))
    with pytest.raises(ValueError, match="another checkpoint"):
        warehouse.append_once(make_warehouse_df(spark, "02:00"), MicroBatchId(0, "new"))


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="notes.txt is not part of the table"):
        stores.warehouse_table(str(tmp_path)).overwrite(
            make_warehouse_df(spark, "01:00")
        )
    assert (tmp_path / "notes.txt").exists()


def test_upsert_replaces_matching_keys_and_preserves_other_partitions(spark, warehouse):
    warehouse.append(make_warehouse_df(spark, "01:00", "01:30", "05:00"))
    files_before = list_data_files(warehouse.path)
    KeyedTable(warehouse, ["event_time"]).upsert(
        make_warehouse_df(spark, "01:30", "02:00", amount=7.0)
    )
    amounts_by_txn_id = dict(values(warehouse.read(spark), "txn_id", "amount"))
    assert amounts_by_txn_id == {
        "01:00": 10.0,
        "01:30": 7.0,
        "02:00": 7.0,
        "05:00": 10.0,
    }
    (unchanged_file,) = files_before.items() & list_data_files(warehouse.path).items()
    assert "hour=5" in unchanged_file[0]


def test_reads_started_before_or_during_upsert_succeed(spark, warehouse):
    warehouse.append(make_warehouse_df(spark, "01:00"))
    table = KeyedTable(warehouse, ["event_time"])
    pre_upsert_df = table.read(spark)
    with stop_at_call(HadoopFileSystem, "move", 2), pytest.raises(SimulatedCrash):
        table.upsert(make_warehouse_df(spark, "01:00", amount=7.0))
    Timer(1, warehouse.finish_interrupted, [spark]).start()
    assert values(table.read(spark), "amount") == [7.0]
    assert values(pre_upsert_df, "amount") == [10.0]


def test_upserts_back_up_data_from_previous_runs_but_not_intermediate_versions(
    spark, warehouse
):
    warehouse.append(make_warehouse_df(spark, "01:00"))
    table = KeyedTable(warehouse, ["event_time"])
    for amount in (1.0, 2.0, 3.0):
        table.upsert(make_warehouse_df(spark, "01:00", amount=amount))
    assert values(table.read(spark), "amount") == [3.0]
    (backup_dir,) = Path(warehouse.path).glob("_replaced/*")
    assert values(spark.read.parquet(str(backup_dir)), "amount") == [10.0]
    assert not any(Path(warehouse.path).glob("_drafts/*"))


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    warehouse.overwrite(make_warehouse_df(spark, "01:00"))
    with stop_at_call(HadoopFileSystem, "write_text", 2), pytest.raises(SimulatedCrash):
        warehouse.overwrite(make_warehouse_df(spark, "2025-03-05 02:00"))
    assert values(warehouse.read(spark), "txn_id") == ["01:00"]


def test_partitioned_append_rejects_directory_with_unpartitioned_files(spark, tmp_path):
    write_parquet(tmp_path / "old.parquet", [alert(1, "a")], ALERT_SCHEMA)
    table = stores.alert_parquet_table(str(tmp_path))
    with pytest.raises(ValueError, match="not laid out in date folders"):
        table.append(make_df(spark, [alert(2, "b")], ALERT_SCHEMA))
    assert values(table.read(spark), "alert_id") == [1]


def test_file_sink_warehouse_is_read_via_metadata_log_and_rejects_writes(
    spark, warehouse, tmp_path
):
    write_parquet(
        tmp_path / "in" / "0.parquet", [txn("a", "01:00"), txn("b")], TRANSACTION_SCHEMA
    )
    stream_df = to_warehouse_rows(
        stream_parquet(spark, str(tmp_path / "in"), TRANSACTION_SCHEMA)
    )
    StreamJob(Stage(stream_df, warehouse, str(tmp_path / "checkpoint"))).drain()
    uncommitted_path = f"{warehouse.path}/date=2025-03-01/hour=1/part-unlisted.parquet"
    write_parquet(
        uncommitted_path, [txn("never completed", "01:00")], TRANSACTION_SCHEMA
    )

    window = utc.last_completed_window(at("06:00"), 6 * utc.HOUR)
    assert values(stores.read_warehouse_hours(spark, warehouse, window), "txn_id") == [
        "a"
    ]
    for write in (warehouse.append, warehouse.replace_folders, warehouse.overwrite):
        with pytest.raises(ValueError, match="file sink|_spark_metadata"):
            write(make_warehouse_df(spark, "01:30"))


def test_alerts_round_trip_through_database_without_duplicates(spark, database):
    texts = ["Oslo", "Oslo ", "", "o'霧\n", "x" * 70_000]
    event_time = "02:30:00.000001"
    rows = [
        alert(i * 2**40 - 3, text, event_time, city=text)
        for i, text in enumerate(texts)
    ]
    rows.append(alert(7, "large", amount=Decimal("9999999999999999.99")))
    assert database.read(spark).isEmpty() and not database.exists(spark)
    database.append(make_df(spark, rows[1:3], ALERT_SCHEMA))
    database.append(make_df(spark, rows, ALERT_SCHEMA))
    assert sorted(database.read(spark).collect()) == sorted(
        make_df(spark, rows, ALERT_SCHEMA).collect()
    )


@pytest.mark.parametrize(
    "rows",
    [[alert(1, "a", amount=None)], [alert(1, "a", fraud_type="HUNCH")]],
    ids=["null field", "unknown type"],
)
def test_database_enforces_constraints(spark, database, rows):
    with pytest.raises(Py4JJavaError, match="NULL value|check constraint"):
        database.append(make_df(spark, rows, ALERT_SCHEMA), retries=0)
    assert database.read(spark).isEmpty()


def test_postgres_ddl_includes_text_columns_and_all_indexes(spark):
    table_ddl, *index_ddls = stores.alert_database_table(
        "jdbc:postgresql:cards"
    ).definition()
    assert (
        '"city" TEXT NOT NULL' in table_ddl
        and '"amount" DECIMAL(18,2) NOT NULL' in table_ddl
    )
    assert len(index_ddls) == 3


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
