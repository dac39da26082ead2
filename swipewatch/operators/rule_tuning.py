"""Fraud rule evaluation: alert volume, hit rate and agreement with review verdicts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import money, utc
from swipewatch.functions.columns import floor_div, safe_divide
from swipewatch.operators.dedupe import last_per_key
from swipewatch.operators.rules import flag_rules
from swipewatch.schemas import HIGH_SPEND, IMPOSSIBLE_TRAVEL

SWEPT_THRESHOLDS = range(1000, 15_001, 1000)
SWEPT_WINDOW_MINUTES = (1, 5, 10, 20, 30, 60)


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null verdict per reviewed transaction: ``txn_id`` and ``is_fraud``."""
    decided_df = reviews.filter(F.col("is_fraud").isNotNull())
    latest_df = last_per_key(decided_df, ["txn_id"], ["reviewed_at", "review_id"])
    return latest_df.select("txn_id", "is_fraud")


def _pad_with_all_settings(
    flagged_df: DataFrame, column: str, settings: Sequence[int]
) -> DataFrame:
    """Add a placeholder row per setting, so that settings which flag nothing are still reported."""
    single_row_df = flagged_df.sparkSession.range(1, numPartitions=1)
    placeholders_df = single_row_df.select(
        F.explode(F.lit(list(settings))).alias(column)
    )
    return flagged_df.unionByName(placeholders_df, allowMissingColumns=True)


def sweep_thresholds(
    txns: DataFrame, thresholds: Sequence[int] = SWEPT_THRESHOLDS
) -> DataFrame:
    """Compute the flagged transaction count, user count and amount per high-spend threshold."""
    flagged_df = (
        txns.filter(F.col("amount") > min(thresholds))
        .select("user_id", "amount", money.cents("amount").alias("cents"))
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .filter(F.col("amount") > F.col("threshold"))
    )
    return (
        _pad_with_all_settings(flagged_df, "threshold", thresholds)
        .groupBy("threshold")
        .agg(
            F.count("amount").alias("txn_count"),
            F.count_distinct("user_id").alias("user_count"),
            money.total("cents").alias("total_amount"),
        )
    )


def sweep_travel_windows(
    txns: DataFrame, window_minutes: Sequence[int] = SWEPT_WINDOW_MINUTES
) -> DataFrame:
    """Count the windows, transactions and users that each travel window length would flag.

    Rows are grouped into periods of the lengths' least common multiple, and only a user's
    multi-country periods are evaluated for each length. Pre-aggregation limits a period to one
    entry per minute, regardless of the user's transaction volume.
    """
    country_aggs = [F.min("least").alias("least"), F.max("greatest").alias("greatest")]
    is_multi_country = F.col("least") != F.col("greatest")
    minute_stats = F.struct("minute", "least", "greatest", "txns")
    candidate_periods_df = (
        txns.filter(F.col("user_id").isNotNull())
        .withColumns({"least": F.col("country"), "greatest": F.col("country")})
        .groupBy(utc.slot("event_time", utc.MINUTE).alias("minute"), "user_id")
        .agg(*country_aggs, F.count("*").alias("txns"))
        .groupBy(floor_div("minute", math.lcm(*window_minutes)), "user_id")
        .agg(*country_aggs, F.collect_list(minute_stats).alias("entries"))
        .filter(is_multi_country)
    )
    flagged_windows_df = (
        candidate_periods_df.select("user_id", F.inline("entries"))
        .withColumn("window_minutes", F.explode(F.lit(list(window_minutes))))
        .groupBy(
            "window_minutes",
            "user_id",
            F.col("minute") - F.pmod("minute", "window_minutes"),
        )
        .agg(*country_aggs, F.sum("txns").alias("txns"))
        .filter(is_multi_country)
        .select("window_minutes", "user_id", "txns")
    )
    return (
        _pad_with_all_settings(flagged_windows_df, "window_minutes", window_minutes)
        .groupBy("window_minutes")
        .agg(
            F.count("user_id").alias("window_count"),
            F.coalesce(F.sum("txns"), F.lit(0)).alias("txn_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def compute_flagged_rollup(txns: DataFrame) -> DataFrame:
    """Aggregate flagged and total transactions by category and country, by each alone, and overall."""
    subtotals_df = (
        flag_rules(txns)
        .groupBy("merchant_category", "country")
        .agg(
            F.count("*").alias("txns"),
            F.count_if("is_flagged").alias("flagged"),
            money.total(F.when(F.col("is_flagged"), F.col("amount"))).alias("subtotal"),
        )
    )
    grains = F.lit(["category_country", "category", "country", "total"])
    cube_df = subtotals_df.cube("merchant_category", "country").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("txns").alias("txn_count"),
        F.sum("flagged").alias("flagged_count"),
        money.sum_subtotals("subtotal").alias("flagged_amount"),
        safe_divide(F.sum("flagged"), F.sum("txns")).alias("flagged_share"),
    )
    return cube_df.select("grain", *[c for c in cube_df.columns if c != "grain"])


def compute_precision_and_recall(txns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute precision and recall on reviewed rows for each rule, either rule and both rules."""
    high_spend = F.col("is_high_spend")
    travel = F.col("is_impossible_travel")
    rules = {
        HIGH_SPEND: high_spend,
        IMPOSSIBLE_TRAVEL: travel,
        "EITHER": high_spend | travel,
        "BOTH": high_spend & travel,
    }
    is_fraud = F.col("is_fraud")
    metric_structs = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(is_flagged).alias("flagged_count"),
            F.count_if(is_flagged & is_fraud).alias("true_positives"),
            F.count_if(is_flagged & ~is_fraud).alias("false_positives"),
            F.count_if(~is_flagged & is_fraud).alias("false_negatives"),
        )
        for name, is_flagged in rules.items()
    ]
    true_positives = F.col("true_positives")
    return (
        flag_rules(txns.join(verdicts(reviews), "txn_id", "left"))
        .agg(F.array(*metric_structs).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn(
            "precision_share",
            safe_divide(true_positives, true_positives + F.col("false_positives")),
        )
        .withColumn(
            "recall_share",
            safe_divide(true_positives, true_positives + F.col("false_negatives")),
        )
    )


def compute_review_backlog(txns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count flagged transactions per day by review status: confirmed, cleared or open."""
    is_fraud = F.col("is_fraud")
    return (
        flag_rules(txns)
        .filter("is_flagged")
        .join(verdicts(reviews), "txn_id", "left")
        .groupBy(utc.utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("flagged_count"),
            F.count_if(is_fraud).alias("confirmed_count"),
            F.count_if(~is_fraud).alias("cleared_count"),
            F.count_if(is_fraud.isNull()).alias("open_count"),
            money.total(F.when(is_fraud.isNull(), F.col("amount"))).alias(
                "open_amount"
            ),
        )
    )
