"""Approximate traffic metrics from fixed-size, mergeable sketches, which avoid shuffling raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.functions.columns import is_finite

# 2^13 registers give a standard error of about 1.1%.
_HLL_PRECISION = 13
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def estimate_active_users(txns: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users per day and country."""
    daily_sketches_df = (
        txns.filter(F.col("user_id").isNotNull())
        .groupBy(utc.utc_date("event_time").alias("day"), "country")
        .agg(
            F.count("*").alias("rows"),
            # Hash the ids because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_PRECISION).alias("users"),
        )
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches_df.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("day", "age").alias("event_date"), "country")
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "day_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("week_users"),
        )
        .filter(F.col("row_count").isNotNull())
    )


def estimate_amount_quantiles(
    txns: DataFrame, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of the finite amounts in each merchant category."""
    fractions = [value / 1000 for value in per_mille]
    return (
        txns.filter(is_finite("amount"))
        .groupBy("merchant_category")
        .agg(
            F.count("*").alias("txn_count"),
            F.percentile_approx("amount", fractions, _QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
        .select("*", F.posexplode("amounts").alias("index", "quantile_amount"))
        .select(
            "merchant_category",
            F.get(F.lit(list(per_mille)), F.col("index")).alias("per_mille"),
            "txn_count",
            "quantile_amount",
        )
    )


def find_heavy_hitters(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users who send more than ``min_share`` of a day's rows, using a frequent-items sketch.

    The sketch is sized for an error below a quarter of that share, and the reporting threshold is
    three quarters of it. This guarantees no false negatives, and no false positives below half of it.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    top_users = F.call_function(
        "approx_top_k", F.col("user_id"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        feed.filter(F.col("user_id").isNotNull())
        .groupBy(utc.utc_date("received_at").alias("received_date"))
        .agg(top_users.alias("top"), F.count("*").alias("day_rows"))
        .select(
            "received_date",
            F.inline("top").alias("user_id", "row_estimate"),
            "day_rows",
        )
        .filter(F.col("row_estimate") > 0.75 * min_share * F.col("day_rows"))
    )
