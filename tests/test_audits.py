"""Test the audit and tuning queries on small inputs against hand-computed results."""

from datetime import date
from decimal import Decimal

from swipewatch.plans import named_queries
from tests.builders import (
    alert,
    make_arrivals,
    at,
    make_data_dir,
    messages,
    txn,
    values,
)


def run(spark, base_dir, name, **tables):
    return named_queries()[name](spark, make_data_dir(base_dir, **tables))


def metric(metric_id, day, **overrides):
    times = {"window_start": "00:00", "window_end": "06:00", "updated_at": "06:15"}
    timestamps = {name: at(f"2025-03-{day:02} {time}") for name, time in times.items()}
    return (
        {"metric_id": metric_id, "total_amount": Decimal(1), "txn_count": 1}
        | timestamps
        | overrides
    )


def test_integrity_check_detects_each_constraint_violation(spark, tmp_path):
    alert_columns = list(alert(0, ""))
    metric_columns = list(metric(0, 1))
    alerts = [
        alert(100 + n, name) | {name: None} for n, name in enumerate(alert_columns)
    ]
    alerts += [
        alert(1, "a"),
        alert(1, "same key"),
        alert(2, "a"),
        alert(3, "padded", fraud_type="HIGH_SPEND "),
        alert(4, "small", amount=Decimal("4999.99")),
        alert(5, "foreseen", detected_at=at("11:59")),
    ]
    metrics = [
        metric(100 + n, 10 + n) | {name: None} for n, name in enumerate(metric_columns)
    ]
    metrics += [
        metric(1, 1),
        metric(1, 2),
        metric(2, 1),
        metric(3, 3, window_end=at("2025-03-03 06:00:00.000001")),
        metric(4, 4, updated_at=at("2025-03-04 05:00")),
    ]
    warehouse = [
        txn("a"),
        txn("a"),
        txn(None),
        txn("rich", amount=5000.01),
        txn("b", amount=None),
    ]
    warehouse.append(txn("undated") | {"event_time": None})

    tables = {
        "fraud_alerts": alerts,
        "ingress_metrics": metrics,
        "validated_txns": warehouse,
    }
    checks = run(spark, tmp_path, "store_integrity_check", **tables).collect()
    violations = {
        (row.table_name, row.check_name): row.violation_count for row in checks
    }
    assert violations.pop(("alerts", "unknown_type")) == 2
    assert len(violations) == 29 and set(violations.values()) == {1}


def test_import_check_validates_rows_against_existing_keys(spark, tmp_path):
    tables = {
        "fraud_alerts": [alert(1, "a")],
        "unchecked_alerts": [alert(1, "b", city=None)],
    }
    checks = run(spark, tmp_path, "unchecked_rows_import_check", **tables)
    failed = values(
        checks.filter("violation_count > 0"), "check_name", "violation_count"
    )
    assert failed == [("null_city", 1), ("repeated_key", 1)]


def test_lost_transactions_are_classified_by_cause(spark, tmp_path):
    stored = [txn("first", "10:00"), txn("changed", "11:00"), txn("last", "14:00")]
    feed = make_arrivals(
        txn("changed", "11:00", amount=10.01),
        *stored,
        txn("alerted", "15:00", amount=6000.0),
        txn("missing"),
        txn("unalerted", amount=6000.0),
        txn("refused", amount=6000.0, city=None),
        txn("before_stored", "09:59"),
        txn("after_stored", "14:01"),
        txn("no_amount", amount=None),
        txn(None),
    )
    tables = {
        "card_txns": feed,
        "validated_txns": stored,
        "fraud_alerts": [alert(1, "alerted")],
    }
    actual = dict(
        values(run(spark, tmp_path, "lost_transactions", **tables), "txn_id", "problem")
    )
    problems = [
        "changed",
        "missing",
        "refused",
        "before_stored",
        "after_stored",
        "no_amount",
    ]
    assert actual == dict(zip(problems, problems)) | {
        "unalerted": "missing",
        None: "no_id",
    }


def test_all_transactions_are_missing_when_warehouse_is_empty(spark, tmp_path):
    lost_df = run(
        spark,
        tmp_path,
        "lost_transactions",
        card_txns=make_arrivals(txn("a"), txn("b")),
    )
    assert values(lost_df, "txn_id", "problem") == [("a", "missing"), ("b", "missing")]


def test_backlog_uses_latest_non_null_verdict(spark, tmp_path):
    flagged = [
        txn(name, amount=6000.5) for name in ("fraud", "revised", "undecided", "unseen")
    ]
    verdicts = [
        ("fraud", True),
        ("revised", True),
        ("revised", False),
        ("undecided", None),
    ]
    reviews = [
        {
            "review_id": n,
            "txn_id": name,
            "is_fraud": is_fraud,
            "reviewed_at": at(f"13:0{n}"),
        }
        for n, (name, is_fraud) in enumerate(
            [*verdicts, ("fraud", None), ("small", True)]
        )
    ]
    feed = make_arrivals(*flagged, txn("small"))
    (row,) = run(
        spark, tmp_path, "verdict_backlog", card_txns=feed, txn_reviews=reviews
    ).collect()
    assert tuple(row) == (date(2025, 3, 1), 4, 1, 1, 2, Decimal("12001.00"))


def test_travel_window_sweep_counts_detections_per_window_size(spark, tmp_path):
    feed = make_arrivals(
        txn("a", "12:03"),
        txn("b", "12:07", country="FR"),
        txn("c", "12:15"),
        txn("d", "12:25", user_id="bo"),
        txn("e", "12:35", user_id="bo", country="FR"),
    )
    rows = run(spark, tmp_path, "travel_window_sweep", card_txns=feed).collect()
    assert sorted(map(tuple, rows)) == [
        (1, 0, 0, 0),
        (5, 0, 0, 0),
        (10, 1, 2, 1),
        (20, 2, 5, 2),
        (30, 1, 3, 1),
        (60, 2, 5, 2),
    ]


def test_partition_load_is_relative_to_daily_average(spark, tmp_path):
    topic = messages("ab", "cde", None) + messages("f", partition=1)
    topic += messages("", first_offset=9, received="2025-03-02 00:00")
    rows = run(
        spark, tmp_path, "topic_partition_load", transactions_raw=topic
    ).collect()
    assert sorted(map(tuple, rows)) == [
        (date(2025, 3, 1), 0, 3, 5, 1.5),
        (date(2025, 3, 1), 1, 1, 1, 0.5),
        (date(2025, 3, 2), 0, 1, 0, 1.0),
    ]
