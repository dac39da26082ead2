"""Queries that fit models to the stored data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.models import (
    anomaly,
    fraud_score,
    segments,
    spend_limits,
    volume_forecast,
)
from swipewatch.sources.scratch import new_scratch_path
from swipewatch.sources.tables import read_table

# By default, the last days of the sample feed and warehouse are the holdout period.
TRAINING_CUTOFF = datetime(2025, 4, 5, tzinfo=UTC)
FORECAST_START = datetime(2025, 3, 22, tzinfo=UTC)


def fraud_score_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on review labels before the cutoff and score every transaction at or after it.

    If there are no training labels, every score is 0.5.
    """
    features_df = fraud_score.with_history(read_table(spark, data_dir, "card_txns"))
    holdout_df = features_df.filter(
        F.col("event_time") >= utc.timestamp_literal(cutoff)
    )
    model_dir = new_scratch_path(spark, "fraud-model")
    reviews_df = read_table(spark, data_dir, "txn_reviews")
    if not fraud_score.train(features_df, reviews_df, cutoff, model_dir):
        return holdout_df.select(
            "arrival_id", "txn_id", F.lit(0.5).alias("fraud_score")
        )
    return fraud_score.score(holdout_df, model_dir)


def category_spend_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a high-spend limit for each merchant category from the warehouse.

    The limit is three standard deviations above the mean log amount, after iterative sigma clipping
    has removed all outliers. A single threshold fits categories like groceries and travel poorly.
    """
    return spend_limits.compute_category_limits(
        read_table(spark, data_dir, "validated_txns")
    )


CATEGORY_SPEND_LIMITS_SQL = """
WITH RECURSIVE logs AS (
    SELECT merchant_category, ln(amount) AS x FROM validated_txns
    WHERE merchant_category IS NOT NULL AND isfinite(amount) AND amount > 0),
passes(merchant_category, pass, kept, bound) AS (
    SELECT merchant_category, 0, count(*), avg(x) + 3 * stddev_pop(x) FROM logs GROUP BY 1
    UNION ALL
    SELECT merchant_category, pass + 1, count(*), avg(x) + 3 * stddev_pop(x)
    FROM passes JOIN logs USING (merchant_category) WHERE x <= bound + 1e-9
    GROUP BY merchant_category, pass, kept HAVING count(*) < kept)
SELECT merchant_category, max(kept) AS row_count, min(kept) AS kept_count, max(pass) AS round_count,
       exp(arg_max(bound, pass)) AS spend_limit
FROM passes GROUP BY merchant_category"""


def user_spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five spending segments so alerts can be compared with peer behavior.

    Returns one row per user with four features (activity, spend, share of night purchases and
    spread across countries) and the segment that k-means assigns from them.
    """
    return segments.segment_users(read_table(spark, data_dir, "validated_txns"))


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Compare a week of forecast and actual hourly warehouse row counts to detect silent data loss.

    Always returns 168 rows, beginning at ``start``. The model is trained only on earlier hours.
    """
    return volume_forecast.forecast_week(
        read_table(spark, data_dir, "validated_txns"), start
    )


def spend_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each validated transaction is for its user, by feature.

    Every warehouse row gets an anomaly score for its location, hour, category and amount, plus
    their sum. No review labels are needed.
    """
    return anomaly.score_transactions(read_table(spark, data_dir, "validated_txns"))
