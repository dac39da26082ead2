"""Tests that skew-resistant operators match naive implementations and plans stay distributed."""

import math
import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from swipewatch.functions.columns import floor_div
from swipewatch.operators import rules, travel
from swipewatch.operators.hours import to_warehouse_rows
from swipewatch.operators.numbering import serial_id
from swipewatch.operators.quantiles import compute_duration_profile
from swipewatch.operators.skew import pair_consecutive_rows, with_running_aggregates
from swipewatch.plans import named_queries
from swipewatch.schemas import ALERT_SCHEMA, METRIC_SCHEMA, TRANSACTION_SCHEMA
from swipewatch.session import configured
from swipewatch.sources import stores
from swipewatch.sources.tables import read_table
from tests.builders import alert, at, make_df, txn, values


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def points():
    rng = random.Random(3)
    return [
        {
            "id": n,
            "key": rng.choice(["hot"] * 5 + ["a", "b", None]),
            "at": rng.randint(-40, 40),
        }
        for n in range(200)
    ]


def test_consecutive_row_pairs_match_full_sort(spark, points):
    points_df = make_df(spark, points, "id int, key string, at bigint")
    pairs_df = pair_consecutive_rows(
        points_df, ["key"], ["at", "id"], floor_div("at", 7)
    )
    sorted_points = sorted(
        points, key=lambda point: (str(point["key"]), point["at"], point["id"])
    )
    expected = [
        (a["id"], b["id"]) for a, b in pairwise(sorted_points) if a["key"] == b["key"]
    ]
    assert sorted(values(pairs_df, "previous.id", "current.id")) == sorted(expected)


def test_running_aggregates_match_full_scan(spark, points):
    points_df = make_df(spark, points, "id int, key string, at bigint")
    sums = {"sum": F.col("id")}
    maxima = {"top": F.col("id")}
    running_df = with_running_aggregates(
        points_df, ["key"], F.col("at"), 7, sums, maxima
    )
    expected = []
    for point in points:
        preceding_ids = [
            p["id"]
            for p in points
            if p["key"] == point["key"] and p["at"] < point["at"]
        ]
        total = sum(preceding_ids) if preceding_ids else None
        expected.append((point["id"], total, max(preceding_ids, default=None)))
    assert sorted(values(running_df, "id", "sum", "top")) == expected


def test_percentiles_match_full_sort(spark):
    rng = random.Random(4)
    groups = {
        "one": [5],
        "equal": [0] * 50,
        "close": [10**12 + rng.randrange(500) for _ in range(300)],
        "wide": [
            rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 17)) for _ in range(301)
        ],
    }
    rows = [
        {"name": name, "us": us}
        for name, durations in groups.items()
        for us in durations
    ]
    percentiles = {f"p{p}": p for p in (1, 50, 51, 99, 100)}
    durations_df = make_df(spark, rows, "name string, us bigint")
    profile_df = compute_duration_profile(durations_df, ["name"], "us", percentiles, {})
    assert {
        name: actual for name, *actual in values(profile_df, "name", *percentiles)
    } == {
        name: [
            sorted(group)[math.ceil(p * len(group) / 100) - 1]
            for p in percentiles.values()
        ]
        for name, group in groups.items()
    }


def test_serial_ids_are_unique_and_independent_of_partitioning(spark):
    single_partition_ids, multi_partition_ids = (
        dict(
            spark.range(0, 20_000, 1, num_partitions)
            .select("id", serial_id(["id"], 50))
            .collect()
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_ids == multi_partition_ids
    assert (
        len(set(single_partition_ids.values())) == 20_000
        and min(single_partition_ids.values()) >= 50
    )


@pytest.mark.parametrize("rule", [rules.impossible_travel, travel.with_partner])
@pytest.mark.parametrize(
    "join, hash_up_to", [("SortMergeJoin", "0"), ("ShuffledHashJoin", "1m")]
)
def test_hot_user_in_single_window_triggers_aqe_skew_join(
    spark, rule, join, hash_up_to
):
    is_hot = F.col("id") % 3 == 0
    txns_df = spark.range(0, 60_000, 1, 8).select(
        F.md5(F.col("id").cast("string")).alias("txn_id"),
        F.when(is_hot, "hot").otherwise(F.col("id").cast("string")).alias("user_id"),
        F.timestamp_millis("id").alias("event_time"),
        (F.col("id") % 2).cast("string").alias("country"),
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": hash_up_to,
    }
    with configured(spark, skew_join_settings):
        flagged_df = rule(txns_df)
        assert len(flagged_df.collect()) == 20_000
    assert f"{join}(skew=true)" in get_executed_plan(flagged_df)


@pytest.mark.parametrize(
    "name", ["flag_travel", "fraud_rate_rollup", "travel_within_ten_minutes"]
)
def test_rules_scan_and_deduplicate_feed_once(spark, sample_dir, name):
    result_df = named_queries()[name](spark, sample_dir)
    result_df.collect()
    assert get_executed_plan(result_df).count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["parse_transactions", "event_time_formats", "message_accounting"]
)
def test_payloads_are_parsed_once(spark, sample_dir, name):
    plan = get_executed_plan(named_queries()[name](spark, sample_dir))
    # The second from_json call only sees records that the first one marked as corrupt.
    first_fields = re.findall(r"from_json\(StructField\((\w+)", plan)
    assert sorted(first_fields) == ["event_time", "txn_id"]


@pytest.mark.parametrize(
    "name",
    [
        "alert_constraint_check",
        "alert_spend_context",
        "category_report_history",
        "high_spend_threshold_sweep",
        "reconciliation_as_run",
        "rule_precision",
        "travel_rule_comparison",
        "warehouse_hour_coverage",
        "watermark_delay_sweep",
    ],
)
def test_range_and_sweep_queries_avoid_cross_joins_and_python_udfs(
    spark, sample_dir, name
):
    plan = get_executed_plan(named_queries()[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_category_report_prunes_partitions_outside_date_range(spark, tmp_path):
    table = stores.alert_parquet_table(str(tmp_path / "alerts"))
    days = ["1999-12-31", "2025-03-01", "2025-03-02", "2025-04-01"]
    table.append(
        make_df(spark, [alert(n, "a", day) for n, day in enumerate(days)], ALERT_SCHEMA)
    )
    recent_df = stores.read_recent_alerts(spark, table, at("2025-03-02 18:00"))
    assert (
        sorted(path.split("/")[-2][5:] for path in recent_df.inputFiles()) == days[2:]
    )
