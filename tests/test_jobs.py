"""Tests for batch job output, preservation of unaffected data, and idempotency."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from swipewatch.jobs import alerts, metrics
from swipewatch.jobs.compaction import compact, get_partition_file_stats
from swipewatch.jobs.warehouse import backfill, purge, rebuild_without_fraud
from swipewatch.operators.hours import to_warehouse_rows
from swipewatch.schemas import (
    ALERT_SCHEMA,
    ARRIVAL_SCHEMA,
    METRIC_SCHEMA,
    TRANSACTION_SCHEMA,
)
from swipewatch.sources import stores
from swipewatch.sources.files import HadoopFileSystem
from tests.builders import (
    alert,
    make_arrivals,
    at,
    list_data_files,
    make_df,
    txn,
    values,
)
from tests.faults import SimulatedCrash, stop_at_call

NO_RETRY_DELAY = timedelta()


def feed(spark, *txns):
    return make_df(spark, make_arrivals(*txns), ARRIVAL_SCHEMA)


def store(spark, warehouse, *txns):
    warehouse.append(to_warehouse_rows(make_df(spark, txns, TRANSACTION_SCHEMA)))


def unchanged_hour_partitions(files_before, warehouse):
    unchanged_files = files_before.items() & list_data_files(warehouse.path).items()
    return sorted({path.split("/")[1] for path, _ in unchanged_files})


def metric(metric_id, start, end, amount, updated_at="23:00"):
    timestamps = {
        "window_start": at(start),
        "window_end": at(end),
        "updated_at": at(updated_at),
    }
    return {
        "metric_id": metric_id,
        "total_amount": Decimal(amount),
        "txn_count": 1,
        **timestamps,
    }


@pytest.fixture
def warehouse(tmp_path):
    return stores.warehouse_table(str(tmp_path / "warehouse"))


@pytest.fixture
def alert_tables(tmp_path):
    quarantine = stores.rejected_alert_table(f"{tmp_path}/refused")
    return stores.alert_table(f"{tmp_path}/alerts"), quarantine


def test_alert_rebuild_overwrites_table_and_quarantine(spark, alert_tables):
    table, quarantine = alert_tables
    for txn_id in "ab":
        txns_df = feed(
            spark,
            txn(txn_id, amount=6000.0),
            txn(f"{txn_id}?", amount=6000.0, city=None),
        )
        alerts.rebuild(txns_df, table, quarantine)
    assert values(table.read(spark).dropna(), "txn_id") == ["b"]
    assert values(quarantine.read(spark), "txn_id", "violations") == [("b?", "city")]


def test_alert_merge_assigns_unused_ids_and_is_idempotent(spark, alert_tables):
    table, quarantine = alert_tables
    table.append(make_df(spark, [alert(40, "old"), alert(7, "old")], ALERT_SCHEMA))
    txns_df = feed(
        spark, *[txn(txn_id, amount=7000.0) for txn_id in ("old", "new", "newer", None)]
    )
    assert alerts.merge(txns_df, table, quarantine) == 41
    files_before = list_data_files(table.path), list_data_files(quarantine.path)

    alerts.merge(txns_df, table, quarantine)
    assert (
        list_data_files(table.path),
        list_data_files(quarantine.path),
    ) == files_before
    stored_alerts = dict(values(table.read(spark).dropna(), "alert_id", "txn_id"))
    assert sorted(
        txn_id for alert_id, txn_id in stored_alerts.items() if alert_id > 40
    ) == ["new", "newer"]
    assert len(stored_alerts) == 4
    assert values(quarantine.read(spark), "violations") == ["txn_id"]


def test_alert_deduplication_works_in_place_and_is_idempotent(
    spark, alert_tables, tmp_path
):
    table, _ = alert_tables
    table.append(
        make_df(
            spark, [alert(1, "a", detected_at=at("13:00")), alert(2, "a")], ALERT_SCHEMA
        )
    )
    first_output = alerts.deduplicate_alerts(spark, table, table.path)
    second_output = alerts.deduplicate_alerts(spark, first_output, f"{tmp_path}/twice")
    assert values(first_output.read(spark), "alert_id", "removed_count") == [(2, 1)]
    assert values(second_output.read(spark), "alert_id", "removed_count") == [(2, 0)]
    (backup_path,) = Path(table.path).glob("_replaced/*")
    assert values(
        stores.alert_parquet_table(str(backup_path)).read(spark), "alert_id"
    ) == [1, 2]


def test_upsert_totals_replaces_existing_rows_and_is_idempotent(spark, tmp_path):
    table = metrics.current_metrics_table(str(tmp_path / "current"))
    existing_rows = [
        metric(1, "12:00", "18:00", "99"),
        metric(2, "12:00", "13:00", "3"),
    ]
    metrics.initialize(make_df(spark, existing_rows, METRIC_SCHEMA), table)
    for _ in range(2):
        txns_df = feed(spark, txn("a"), txn("a"), txn("b", "18:00"))
        metrics.upsert_totals(txns_df, table, at("23:30"))
    assert values(table.read(spark), "window_end", "total_amount", "updated_at") == [
        (at("13:00"), 3, at("23:00")),
        (at("18:00"), 10, at("23:30")),
        (at("2025-03-02 00:00"), 10, at("23:30")),
    ]


def test_warehouse_rebuild_overwrites_all_partitions(spark, warehouse):
    for event_time in ("01:00", "07:00"):
        rebuild_without_fraud(
            feed(spark, txn("a", event_time), txn("b", amount=6000.0)), warehouse
        )
    partitions = [path.rpartition("/")[0] for path in list_data_files(warehouse.path)]
    assert partitions == ["date=2025-03-01/hour=7"]


def test_backfill_appends_only_new_ids_and_is_idempotent(spark, warehouse):
    store(spark, warehouse, txn("a", "01:00"), txn(None, "02:00"))
    txns_df = feed(
        spark, txn("a", "09:00"), txn(None), txn("b", "03:00"), txn("c", amount=None)
    )
    files_before = list_data_files(warehouse.path)
    backfill(txns_df, warehouse)
    assert values(warehouse.read(spark), "hour", "txn_id") == [
        (1, "a"),
        (2, None),
        (3, "b"),
    ]
    assert unchanged_hour_partitions(files_before, warehouse) == ["hour=1", "hour=2"]
    files_before = list_data_files(warehouse.path)
    backfill(txns_df, warehouse)
    assert list_data_files(warehouse.path) == files_before


def test_purge_rewrites_only_affected_partitions_and_clears_fully_purged_ones(
    spark, warehouse
):
    ids_by_hour = {
        "01:00": ["bad", "good", None],
        "02:00": ["bad", "bad"],
        "03:00": ["ok"],
        "10:00": ["bad"],
    }
    store(
        spark,
        warehouse,
        *[
            txn(txn_id, hour)
            for hour, txn_ids in ids_by_hour.items()
            for txn_id in txn_ids
        ],
    )
    alerts_df = make_df(spark, [alert(1, "bad"), alert(2, "bad")], ALERT_SCHEMA)
    files_before = list_data_files(warehouse.path)
    summary_df = purge(alerts_df, warehouse, at("10:59"))
    assert values(summary_df, "hour", "rows_removed") == [(1, 1), (2, 2)]
    assert unchanged_hour_partitions(files_before, warehouse) == ["hour=10", "hour=3"]
    remaining_rows = set(values(warehouse.read(spark), "hour", "txn_id"))
    assert remaining_rows == {(1, "good"), (1, None), (3, "ok"), (10, "bad")}

    files_before = list_data_files(warehouse.path)
    assert purge(alerts_df, warehouse, at("10:59")).isEmpty()
    assert list_data_files(warehouse.path) == files_before


def test_compaction_merges_small_files_and_skips_compacted_or_open_partitions(
    spark, warehouse
):
    store(spark, warehouse, txn("a", "01:00"), txn("b", "02:00"), txn("c", "09:00"))
    store(spark, warehouse, txn("a", "01:00"), txn("d", "09:10"))
    rows_before = sorted(warehouse.read(spark).collect())
    files_before = list_data_files(warehouse.path)
    compact(spark, warehouse, before=at("09:30"))
    assert values(get_partition_file_stats(spark, warehouse), "hour", "files") == [
        (1, 1),
        (2, 1),
        (9, 2),
    ]
    assert unchanged_hour_partitions(files_before, warehouse) == ["hour=2", "hour=9"]
    assert sorted(warehouse.read(spark).collect()) == rows_before


def test_compaction_reads_only_partitions_it_rewrites(spark, warehouse):
    for txn_id in "ab":
        store(spark, warehouse, txn(txn_id, "2025-01-01 01:00"), txn(txn_id, "01:00"))
    # These files are deliberately corrupt, so reading either one would fail.
    for partition in ("date=2025-01-01/hour=1", "date=2025-03-01/hour=5"):
        Path(warehouse.path, partition).mkdir(exist_ok=True)
        Path(warehouse.path, partition, "part-broken.parquet").write_text("not Parquet")
    summary_df = compact(spark, warehouse, since=at("00:00"))
    assert values(summary_df, "hour", "files_before") == [(1, 2), (5, 1)]
    assert values(get_partition_file_stats(spark, warehouse), "hour", "files") == [
        (1, 1),
        (1, 3),
        (5, 1),
    ]


def test_compaction_preserves_rows_across_many_partitions(spark, warehouse):
    days = [f"2025-03-{day:02} 01:00" for day in range(1, 21)]
    for txn_id in ("a", None):
        store(spark, warehouse, *[txn(txn_id, day) for day in days * 2])
    rows_before = values(warehouse.read(spark), "txn_id", "date")
    assert values(compact(spark, warehouse), "files_before") == [2] * 20
    assert values(warehouse.read(spark), "txn_id", "date") == rows_before
    assert len(list_data_files(warehouse.path)) == 20


def test_compaction_splits_large_partition_of_identical_rows_into_multiple_files(
    spark, warehouse
):
    for _ in range(6):
        store(spark, warehouse, *[txn("same")] * 500)
    partition_bytes = get_partition_file_stats(spark, warehouse).first()["bytes"]
    compact(spark, warehouse, target_bytes=partition_bytes // 3 + 1)
    rows_per_file = values(
        warehouse.read(spark).groupBy(F.input_file_name()).count(), "count"
    )
    assert sum(rows_per_file) == 3000 and 1 < len(rows_per_file) <= 3


@pytest.mark.parametrize("failing_move", [1, 2, 3, 4])
def test_interrupted_compaction_blocks_reads_and_recovers_on_rerun(
    spark, warehouse, failing_move
):
    for txn_id in "ab":
        store(spark, warehouse, txn(txn_id, "01:00"), txn(txn_id, "02:00"))
    rows_before = sorted(warehouse.read(spark).collect())
    with stop_at_call(HadoopFileSystem, "move", failing_move), pytest.raises(
        SimulatedCrash
    ):
        compact(spark, warehouse)
    with pytest.raises(OSError, match="being rewritten"):
        warehouse.read(spark)

    compact(spark, warehouse)
    assert sorted(warehouse.read(spark).collect()) == rows_before
    store(spark, warehouse, txn("c", "01:00"))
    compact(spark, warehouse)
    assert (
        warehouse.read(spark).count() == 5 and len(list_data_files(warehouse.path)) == 2
    )


def test_compaction_supports_date_partitioned_alert_table(spark, alert_tables):
    table, _ = alert_tables
    for alert_id in (1, 2):
        rows = [alert(alert_id, "a"), alert(alert_id + 2, "b", "2025-03-02 01:00")]
        table.append(make_df(spark, rows, ALERT_SCHEMA))
    rows_before = sorted(table.read(spark).collect())
    compact(spark, table, before=at("2025-03-02 12:00"))
    file_counts = values(get_partition_file_stats(spark, table), "date", "files")
    assert file_counts == [("2025-03-01", 1), ("2025-03-02", 2)]
    assert sorted(table.read(spark).collect()) == rows_before


def test_compaction_and_purge_are_noops_on_missing_warehouse(spark, warehouse):
    assert compact(spark, warehouse).isEmpty()
    assert purge(make_df(spark, [alert(1, "a")], ALERT_SCHEMA), warehouse).isEmpty()
    assert not Path(warehouse.path).exists()
