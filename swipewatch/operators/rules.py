"""The two fraud rules that raise alerts, and the validity check for warehouse transactions.

High spend is an amount above a threshold. Impossible travel is one user paying in several countries
within one ten-minute tumbling window. All operators expect deduplicated transactions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.functions.columns import is_true
from swipewatch.operators.skew import skew_join
from swipewatch.policy import HIGH_SPEND_THRESHOLD, TRAVEL_WINDOW

# The fields that the two rules read.
TRAVEL_FIELDS = ("user_id", "event_time", "country")
RULE_FIELDS = (*TRAVEL_FIELDS, "amount")

_USER_WINDOW_KEYS = ("win10m_start", "user_id")


def is_high_spend(threshold: float = HIGH_SPEND_THRESHOLD) -> Column:
    """True if the unrounded amount is strictly above the threshold or NaN; false if it is null."""
    return is_true(F.col("amount") > threshold)


def is_valid(threshold: float = HIGH_SPEND_THRESHOLD) -> Column:
    """True if the transaction belongs in the warehouse: its amount is non-null and not high spend."""
    return is_true(F.col("amount") <= threshold)


def has_multiple_countries() -> Column:
    """Aggregate that is true if the group has multiple countries. Exact, using only min and max."""
    return is_true(F.min("country") != F.max("country"))


def with_travel_window(txns: DataFrame) -> DataFrame:
    """Add ``win10m_start`` and ``win10m_end``, the bounds of the travel rule's window."""
    windowed_df = txns.withColumn(
        "win10m_start", utc.window_start("event_time", TRAVEL_WINDOW)
    )
    return windowed_df.withColumn(
        "win10m_end", utc.shift_timestamp("win10m_start", TRAVEL_WINDOW)
    )


def _find_multi_country_windows(windowed_df: DataFrame) -> DataFrame:
    window_flags_df = windowed_df.groupBy(*_USER_WINDOW_KEYS).agg(
        has_multiple_countries().alias("is_impossible_travel")
    )
    return window_flags_df.filter("is_impossible_travel")


def flag_travel(txns: DataFrame) -> DataFrame:
    """Add the travel window and ``is_impossible_travel``. A null ``user_id`` is never flagged."""
    windowed_df = with_travel_window(txns)
    flagged_df = skew_join(
        windowed_df, _find_multi_country_windows(windowed_df), _USER_WINDOW_KEYS
    )
    return flagged_df.withColumn(
        "is_impossible_travel", is_true("is_impossible_travel")
    )


def impossible_travel(txns: DataFrame) -> DataFrame:
    """Return the transactions that match the travel rule."""
    windowed_df = with_travel_window(txns)
    return skew_join(
        windowed_df, _find_multi_country_windows(windowed_df), _USER_WINDOW_KEYS, "semi"
    ).select(*txns.columns)


def flag_rules(txns: DataFrame, threshold: float = HIGH_SPEND_THRESHOLD) -> DataFrame:
    """Add ``is_high_spend``, ``is_impossible_travel`` and ``is_flagged`` (either of the two)."""
    high_spend = is_high_spend(threshold)
    return flag_travel(txns).select(
        *txns.columns,
        high_spend.alias("is_high_spend"),
        "is_impossible_travel",
        (high_spend | F.col("is_impossible_travel")).alias("is_flagged"),
    )


def filter_non_fraud(
    txns: DataFrame, threshold: float = HIGH_SPEND_THRESHOLD
) -> DataFrame:
    """Return valid transactions that do not match the travel rule, evaluated over all input rows."""
    non_fraud_df = flag_travel(txns).filter(
        is_valid(threshold) & ~F.col("is_impossible_travel")
    )
    return non_fraud_df.select(*txns.columns)


def _aggregate_user_windows(txns: DataFrame, country_agg: Column) -> DataFrame:
    window_start = utc.window_start("event_time", TRAVEL_WINDOW).alias("window_start")
    return (
        txns.filter(F.col("user_id").isNotNull())
        .groupBy(window_start, "user_id")
        .agg(country_agg.alias("countries"), F.count("*").alias("txn_count"))
        .withColumn("window_end", utc.shift_timestamp("window_start", TRAVEL_WINDOW))
    )


def suspect_windows(txns: DataFrame) -> DataFrame:
    """Return user windows that match the travel rule, with their countries and transaction count."""
    return (
        _aggregate_user_windows(txns, F.collect_set("country"))
        .filter(F.size("countries") > 1)
        .select(
            "user_id",
            "window_start",
            "window_end",
            F.size("countries").cast("bigint").alias("country_count"),
            F.array_join(F.sort_array("countries"), ",").alias("countries"),
            "txn_count",
        )
    )


def find_suspect_windows_approx(
    txns: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Find suspect windows using a HyperLogLog count of countries with the given standard error.

    Nearly all windows have few countries, so the sketch takes only a few bytes, whereas
    ``approx_count_distinct`` would use 3 KB per window.
    """
    precision = math.ceil(2 * math.log2(1.04 / relative_error))
    # Hash the values because the sketch ignores empty strings, which count as a country here.
    country_hash = F.when(F.col("country").isNotNull(), F.xxhash64("country"))
    estimate = F.hll_sketch_estimate("countries").alias("country_estimate")
    return (
        _aggregate_user_windows(txns, F.hll_sketch_agg(country_hash, precision))
        .select("user_id", "window_start", "window_end", estimate, "txn_count")
        .filter((F.col("txn_count") > 1) & (F.col("country_estimate") > 1))
    )
