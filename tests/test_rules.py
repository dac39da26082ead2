import math
from decimal import Decimal

from swipewatch.functions import utc
from swipewatch.operators import alerts, rules, travel
from swipewatch.operators.dedupe import deduplicate_arrivals
from swipewatch.schemas import ALERT_SCHEMA, ARRIVAL_SCHEMA, TRANSACTION_SCHEMA
from tests.builders import alert, make_arrivals, at, make_df, txn, values


def feed(spark, *txns):
    return make_df(spark, make_arrivals(*txns), ARRIVAL_SCHEMA)


def test_non_null_amounts_are_either_high_spend_or_valid(spark):
    amounts = {
        "at": 5000.0,
        "above": 5000.004,
        "nan": math.nan,
        "none": None,
        "refund": -5.0,
    }
    txns_df = feed(
        spark, *[txn(txn_id, amount=amount) for txn_id, amount in amounts.items()]
    )
    assert values(txns_df.filter(rules.is_high_spend()), "txn_id") == ["above", "nan"]
    assert values(txns_df.filter(rules.is_valid()), "txn_id") == ["at", "refund"]
    assert values(txns_df.filter(rules.is_valid(threshold=100)), "txn_id") == ["refund"]


def test_deduplication_keeps_first_arrival_and_treats_null_ids_as_equal(spark):
    txns_df = feed(
        spark,
        txn("a", city=None),
        txn("a", "11:00", amount=9000.0),
        txn(None, amount=9000.0),
        txn(None),
    )
    assert values(deduplicate_arrivals(txns_df), "arrival_id", "city") == [
        (1, None),
        (3, "Oslo"),
    ]
    assert values(
        deduplicate_arrivals(txns_df, where=rules.is_high_spend()), "arrival_id"
    ) == [3]


def test_only_elapsed_time_rule_matches_across_window_boundaries(spark):
    times_by_user = {
        "inside": ("12:00", "12:09:59.999999"),
        "edge": ("12:09:59", "12:10:01"),
        "exactly": ("12:05", "12:15"),
        "beyond": ("12:05", "12:15:00.000001"),
        "midnight": ("23:55", "2025-03-02 00:05"),
    }
    txns_df = feed(
        spark,
        *[
            txn(user + country, event_time, user_id=user, country=country)
            for user, times in times_by_user.items()
            for event_time, country in zip(times, ["FR", "MV"])
        ],
    )
    assert values(rules.impossible_travel(txns_df), "user_id") == ["inside"] * 2
    assert values(rules.find_suspect_windows_approx(txns_df), "user_id") == ["inside"]
    assert values(travel.with_partner(txns_df), "user_id") == sorted(
        [*times_by_user.keys() - {"beyond"}] * 2
    )


def test_travel_rule_skips_null_users_and_flags_null_countries_without_counting_them(
    spark,
):
    txns_df = feed(
        spark,
        *[txn(f"ann {c}", country=c) for c in ("NO", "no", None)],
        *[txn(f"bo {c}", user_id="bo", country=c) for c in ("NO", None)],
        *[txn(f"nobody {c}", user_id=None, country=c) for c in ("NO", "FR")],
    )
    flagged_df = rules.flag_travel(txns_df).filter("is_impossible_travel")
    assert values(flagged_df, "txn_id") == ["ann NO", "ann None", "ann no"]


def test_nearest_travel_match_can_be_non_adjacent_and_breaks_ties_by_first_arrival(
    spark,
):
    txns_df = feed(
        spark,
        txn("later", "12:04", country="FR"),
        txn("earlier", "12:00", country="DE"),
        txn("between", "12:01"),
        txn("middle", "12:02"),
    )
    matches = values(
        travel.find_nearest_travel_matches(txns_df),
        "arrival_id",
        "other_arrival_id",
        "gap_us",
    )
    minute_us = utc.to_micros(utc.MINUTE)
    assert matches == [
        (1, 4, -2 * minute_us),
        (2, 3, minute_us),
        (3, 2, -minute_us),
        (4, 1, 2 * minute_us),
    ]


def test_missed_alerts_exclude_self_matches_on_txn_id(spark):
    txn_rows = [
        txn("a", "12:08"),
        txn("a", "12:09", country="FR"),
        txn("b", "12:11", country="FR"),
    ]
    alert_rows = [alert(1, "b", "12:11", country="FR", fraud_type="IMPOSSIBLE_TRAVEL")]
    missed_df = travel.find_missed_alerts(
        make_df(spark, txn_rows, TRANSACTION_SCHEMA),
        make_df(spark, alert_rows, ALERT_SCHEMA),
    )
    assert values(missed_df, "txn_id", "country", "same_window") == [("a", "NO", False)]


def test_invalid_alerts_are_rejected_but_still_count_as_travel_evidence(spark):
    txns_df = feed(
        spark, txn("a", amount=5000.004), txn("b", country="FR", city=None, amount=3e18)
    )
    candidates_df = alerts.build_candidate_alerts(txns_df)
    valid_df = alerts.build_valid_alerts(
        candidates_df, 100, utc.timestamp_literal(at("13:00"))
    )
    assert values(valid_df, "txn_id", "fraud_type", "amount", "detected_at") == [
        ("a", "HIGH_SPEND", Decimal("5000.00"), at("13:00")),
        ("a", "IMPOSSIBLE_TRAVEL", Decimal("5000.00"), at("13:00")),
    ]
    rejected_rows = values(alerts.refused(candidates_df), "txn_id", "violations")
    assert rejected_rows == [("b", "city,amount_range")] * 2


def test_unknown_fraud_type_violates_constraint(spark):
    alerts_df = make_df(
        spark, [alert(1, "a"), alert(2, "b", fraud_type="HUNCH")], ALERT_SCHEMA
    )
    assert values(alerts_df, alerts.violations()) == ["", "fraud_type"]
