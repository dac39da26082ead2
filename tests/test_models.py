"""Tests that validate the models against held-out data or reference implementations."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.models import anomaly, segments, spend_limits, volume_forecast
from swipewatch.plans import models
from swipewatch.plans.sql_parts import FEED_TXNS_CTE, VERDICTS_CTE, WAREHOUSE_CTE
from swipewatch.schemas import TRANSACTION_SCHEMA
from swipewatch.sources.tables import read_table
from tests.awkward import make_edge_case_tables
from tests.builders import (
    make_arrivals,
    at,
    make_data_dir,
    connect_duckdb,
    make_df,
    txn,
    values,
)


def area_under_curve(scores, labels):
    """Return ROC AUC: the probability that a positive outscores a negative, with ties as half."""
    is_positive = np.array(labels)
    ranks = pd.Series(scores).rank()[is_positive]
    num_positives = is_positive.sum()
    return (ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~is_positive).sum()
    )


@pytest.fixture(scope="module")
def fraud_scores(spark, sample_dir):
    return values(
        models.fraud_score_model(spark, sample_dir), "arrival_id", "fraud_score"
    )


def test_fraud_scores_meet_auc_threshold_on_holdout(sample_dir, fraud_scores):
    sql = f"""
        WITH {FEED_TXNS_CTE}, {VERDICTS_CTE}
        SELECT arrival_id, is_fraud FROM txns LEFT JOIN verdicts USING (txn_id)
        WHERE event_time >= TIMESTAMP '2025-04-05'"""
    labels = dict(connect_duckdb(sample_dir).execute(sql).fetchall())
    assert sorted(key for key, _ in fraud_scores) == sorted(labels)
    assert all(0 <= score <= 1 for _, score in fraud_scores)
    labelled_scores = [
        (score, labels[key]) for key, score in fraud_scores if labels[key] is not None
    ]
    assert area_under_curve(*zip(*labelled_scores)) >= 0.85


def test_fraud_scores_have_no_leakage_from_future_labels_or_transactions(
    spark, sample_dir, fraud_scores, tmp_path
):
    cutoff = utc.timestamp_literal(models.TRAINING_CUTOFF)
    reviews_df, txns_df = (
        read_table(spark, sample_dir, name) for name in ("txn_reviews", "card_txns")
    )
    flipped_reviews_df = reviews_df.withColumn(
        "is_fraud", F.col("is_fraud") == (F.col("reviewed_at") < cutoff)
    )
    flipped_reviews_df.repartition(3).write.parquet(
        str(tmp_path / "txn_reviews.parquet")
    )
    is_future = F.col("event_time") >= utc.shift_timestamp(cutoff, utc.DAY)
    modified_txns_df = txns_df.withColumn(
        "amount", F.when(is_future, 1.0).otherwise(F.col("amount"))
    )
    modified_txns_df.repartition(5).write.parquet(str(tmp_path / "card_txns.parquet"))

    new_scores = values(
        models.fraud_score_model(spark, str(tmp_path)), "arrival_id", "fraud_score"
    )
    changed_ids = {key for key, _ in set(new_scores) ^ set(fraud_scores)}
    assert changed_ids and changed_ids <= set(
        values(txns_df.where(is_future), "arrival_id")
    )


@pytest.mark.parametrize(
    "verdicts", [[], [False]], ids=["no verdict", "one kind of verdict"]
)
def test_edge_case_transactions_get_valid_fraud_scores(spark, tmp_path, verdicts):
    null_fields = dict.fromkeys(
        ["user_id", "merchant_category", "amount", "country", "city"]
    )
    holdout_txns = [
        txn(None, **null_fields),
        txn("nan", amount=math.nan),
        txn("new", merchant_category="?"),
    ]
    reviews = [
        {
            "review_id": 1,
            "txn_id": "old",
            "is_fraud": verdict,
            "reviewed_at": at("02:00"),
        }
        for verdict in verdicts
    ]
    arrivals = make_arrivals(txn("old", "01:00"), *holdout_txns)
    data_dir = make_data_dir(tmp_path, card_txns=arrivals, txn_reviews=reviews)
    scores = values(
        models.fraud_score_model(spark, data_dir, at("12:00")), "fraud_score"
    )
    assert len(scores) == 3 and all(0 <= score <= 1 for score in scores)


def test_spend_limits_apply_sigma_clipping_until_convergence(spark):
    skewed_amounts = [10.0] * 60 + [20.0, 1e2, 1e4, 1e9, 1e30]
    amounts = {"stairs": skewed_amounts, "flat": [0.1] * 3, "none": [0.0]}
    invalid_amounts = [-1.0, math.nan, math.inf]
    rows = [
        txn("t", merchant_category=c, amount=a)
        for c in amounts
        for a in amounts[c] + invalid_amounts
    ]
    log_amounts = np.log(amounts["stairs"])
    iterations = 0
    while (
        log_amounts.max()
        > (upper_bound := log_amounts.mean() + 3 * log_amounts.std()) + 1e-9
    ):
        log_amounts = log_amounts[log_amounts <= upper_bound + 1e-9]
        iterations = iterations + 1
    assert iterations > 3
    limits_df = spend_limits.compute_category_limits(
        make_df(spark, rows, TRANSACTION_SCHEMA)
    )
    assert sorted(map(tuple, limits_df.collect())) == [
        ("flat", 3, 3, 0, 0.1),
        (
            "stairs",
            65,
            len(log_amounts),
            iterations,
            pytest.approx(math.exp(upper_bound)),
        ),
    ]


def test_segment_features_match_sql_and_form_compact_clusters(spark, sample_dir):
    users_pdf = (
        models.user_spend_segments(spark, sample_dir).toPandas().sort_values("user_id")
    )
    sql = f"""
        WITH {WAREHOUSE_CTE}
        SELECT ln(count(*)), avg(ln(1 + amount)), avg((hour(event_time) < 6)::INT),
               ln(1 + count(DISTINCT country))
        FROM warehouse WHERE user_id IS NOT NULL AND isfinite(amount) AND amount > 0
        GROUP BY user_id ORDER BY user_id"""
    features = users_pdf[segments.FEATURES].to_numpy()
    labels = users_pdf.segment.to_numpy()
    assert features == pytest.approx(
        np.array(connect_duckdb(sample_dir).execute(sql).fetchall())
    )

    assert set(labels) == set(range(5))
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.5 * (
        scaled_features**2
    ).sum()


@pytest.mark.parametrize("users", [[], ["ann"], ["ann", "bo", None]])
def test_few_users_with_identical_features_share_a_segment(spark, users):
    txns_df = make_df(
        spark,
        [txn("t", user_id=user, country=None) for user in users],
        TRANSACTION_SCHEMA,
    )
    assert values(segments.segment_users(txns_df), "segment") == [0] * len(
        set(users) - {None}
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    forecast_pdf = models.hourly_volume_forecast(spark, sample_dir).toPandas()
    assert len(forecast_pdf) == 168
    absolute_error = (
        (forecast_pdf.expected_count - forecast_pdf.actual_count).abs().sum()
    )
    assert (
        absolute_error
        <= 0.9 * (forecast_pdf.last_week_count - forecast_pdf.actual_count).abs().sum()
    )


def test_forecast_ignores_outages_spikes_and_target_week_data(spark):
    start = at("2025-03-22")
    counts = {hour: 5 + hour % 24 // 12 for hour in range(-336, 0)} | {
        -200: 0,
        -160: 400,
        3: 90,
    }
    rows = [
        txn("t", start + hour * utc.HOUR)
        for hour in counts
        for _ in range(counts[hour])
    ]
    forecast_rows = sorted(
        volume_forecast.forecast_week(
            make_df(spark, rows, TRANSACTION_SCHEMA), start
        ).collect()
    )
    assert [tuple(row) for row in forecast_rows] == [
        (
            start + h * utc.HOUR,
            counts.get(h, 0),
            counts[h - 168],
            pytest.approx(5 + h % 24 // 12),
        )
        for h in range(168)
    ]


def test_anomaly_scores_use_per_user_baselines(spark):
    rng = random.Random(7)
    ann = {"user_id": "ann", "time": "12:00", "amount": 10.0}
    bo = {"user_id": "bo", "time": "03:00", "amount": 900.0}
    bo |= {"country": "FR", "merchant_category": "art"}

    def make_purchase(txn_id, time, amount, **fields):
        event_time = at(time) + timedelta(days=rng.randrange(20))
        return txn(txn_id, event_time, amount=amount * rng.uniform(0.9, 1.1), **fields)

    rows = [
        make_purchase("usual", **profile) for profile in (ann, bo) for _ in range(60)
    ] + [
        make_purchase("place", **ann | {"country": "FR"}),
        make_purchase("hour", **ann | {"time": "03:00"}),
        make_purchase(
            "category", **ann | {"merchant_category": "art", "amount": 900.0}
        ),
        make_purchase("amount", **ann | {"amount": 900.0}),
    ]
    scored_df = anomaly.score_transactions(make_df(spark, rows, TRANSACTION_SCHEMA))
    top_anomalies_df = scored_df.orderBy(F.desc("anomaly_score")).limit(4)
    reasons = ["amount", "category", "hour", "place"]
    assert values(top_anomalies_df, "txn_id", "main_reason") == list(
        zip(reasons, reasons)
    )


def test_edge_case_rows_get_finite_anomaly_scores(spark):
    rows = make_edge_case_tables()["validated_txns"]
    scores = values(
        anomaly.score_transactions(make_df(spark, rows, TRANSACTION_SCHEMA)),
        "anomaly_score",
    )
    assert len(scores) == len(rows) and all(0 <= score < math.inf for score in scores)


def test_unsupervised_anomaly_scores_rank_travel_alerts_higher(spark, sample_dir):
    alerted_ids = set(values(read_table(spark, sample_dir, "fraud_alerts"), "txn_id"))
    scored_df = models.spend_anomaly_scores(spark, sample_dir)
    txn_ids, scores = zip(*values(scored_df, "txn_id", "anomaly_score"))
    # Only one of the two transactions in a travel alert is abroad, so AUC is capped at 0.75.
    assert (
        area_under_curve(scores, [txn_id in alerted_ids for txn_id in txn_ids]) > 0.65
    )
