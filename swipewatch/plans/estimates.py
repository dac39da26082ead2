"""Approximate queries based on sketches, with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import rules, sketches
from swipewatch.operators.dedupe import deduplicate_arrivals
from swipewatch.sources.tables import read_table


def suspect_windows_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-country windows using an approximate distinct count (standard error at most 2%).

    Single-country windows are never reported; multi-country windows can be missed in rare cases.
    """
    feed = read_table(spark, data_dir, "card_txns")
    return rules.find_suspect_windows_approx(
        deduplicate_arrivals(feed, rules.TRAVEL_FIELDS)
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active users per country, the denominator for alert rates.

    ``row_count`` is exact. The user counts have a standard error of about 1%.
    """
    return sketches.estimate_active_users(read_table(spark, data_dir, "validated_txns"))


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per merchant category, for comparison with the threshold.

    Returns four rows per category, from the median to the 99.9th percentile. Each is an observed
    amount with a rank error of at most 0.01% of the category's row count.
    """
    feed = read_table(spark, data_dir, "card_txns")
    return sketches.estimate_amount_quantiles(
        deduplicate_arrivals(feed, ["merchant_category", "amount"])
    )


def heavy_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who account for more than 1% of a day's feed, with estimated row counts.

    There are no false negatives, and no user below 0.5% is reported.
    """
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "card_txns"))
