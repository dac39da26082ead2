"""Queries that apply the two fraud rules to the typed feed and evaluate their performance."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import alerts, rule_tuning, rules
from swipewatch.operators.dedupe import deduplicate_arrivals
from swipewatch.operators.hours import to_warehouse_rows
from swipewatch.plans.sql_parts import (
    FEED_TXNS_CTE,
    TXN_COLUMNS,
    PARTITION_COLUMNS,
    FRAUD_RULES_CTE,
    TEN_MINUTE_BUCKET,
    VERDICTS_CTE,
    cents,
    total,
)
from swipewatch.policy import HIGH_SPEND_THRESHOLD
from swipewatch.sources.tables import read_table


def high_spend_transactions(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_SPEND_THRESHOLD
) -> DataFrame:
    """Return the transactions above the high-spend threshold.

    Compares the unrounded amount of each transaction's first arrival. NaN counts as above the
    threshold; null amounts and amounts equal to the threshold do not.
    """
    feed_df = read_table(spark, data_dir, "card_txns")
    return deduplicate_arrivals(feed_df, where=rules.is_high_spend(threshold))


HIGH_SPEND_TRANSACTIONS_SQL = f"""
WITH {FEED_TXNS_CTE} SELECT arrival_id, {TXN_COLUMNS} FROM txns WHERE amount > 5000"""


def valid_transactions(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_SPEND_THRESHOLD
) -> DataFrame:
    """Return the transactions the streaming job would store, with date and hour partition columns.

    Keeps first arrivals with an amount at or below the threshold. The travel rule is not applied.
    """
    feed_df = read_table(spark, data_dir, "card_txns")
    return to_warehouse_rows(
        deduplicate_arrivals(feed_df, where=rules.is_valid(threshold))
    )


VALID_TRANSACTIONS_SQL = f"""
WITH {FEED_TXNS_CTE} SELECT {TXN_COLUMNS}, {PARTITION_COLUMNS} FROM txns WHERE amount <= 5000"""


def suspect_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows in which a user transacted in more than one country.

    There is one row per user and tumbling window, listing its countries. ``txn_count`` includes
    transactions with a null country.
    """
    feed_df = read_table(spark, data_dir, "card_txns")
    return rules.suspect_windows(deduplicate_arrivals(feed_df, rules.TRAVEL_FIELDS))


SUSPECT_WINDOWS_SQL = f"""
WITH {FEED_TXNS_CTE}
SELECT user_id, {TEN_MINUTE_BUCKET} AS window_start, {TEN_MINUTE_BUCKET} + INTERVAL 10 MINUTE AS window_end,
       count(DISTINCT country) AS country_count,
       string_agg(DISTINCT country, ',' ORDER BY country) AS countries, count(*) AS txn_count
FROM txns WHERE user_id IS NOT NULL GROUP BY ALL HAVING country_count > 1"""


def flag_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its ten-minute window and an impossible-travel flag.

    All of a user's transactions in a multi-country window are flagged. Transactions are not
    compared across window boundaries.
    """
    feed_df = read_table(spark, data_dir, "card_txns")
    return rules.flag_travel(deduplicate_arrivals(feed_df, rules.TRAVEL_FIELDS))


FLAG_TRAVEL_SQL = f"""
WITH {FEED_TXNS_CTE}, {FRAUD_RULES_CTE}
SELECT arrival_id, txn_id, user_id, event_time, country, {TEN_MINUTE_BUCKET} AS win10m_start,
       win10m_start + INTERVAL 10 MINUTE AS win10m_end, travel AS is_impossible_travel
FROM judged"""


def impossible_travel_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that match the travel rule, with all their fields.

    Unlike the alert table, this includes transactions that lack the fields required for an alert.
    """
    return rules.impossible_travel(
        deduplicate_arrivals(read_table(spark, data_dir, "card_txns"))
    )


IMPOSSIBLE_TRAVEL_TRANSACTIONS_SQL = f"""
WITH {FEED_TXNS_CTE}, {FRAUD_RULES_CTE} SELECT arrival_id, {TXN_COLUMNS} FROM judged WHERE travel"""


def alert_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate alerts that the alert table would reject, per rule and constraint.

    Always returns 18 rows. Each rule has a null check per field, ``amount_range`` for amounts that
    do not fit decimal(18,2), and ``any``. Nothing is written, so it can run before a load.
    """
    txns_df = deduplicate_arrivals(read_table(spark, data_dir, "card_txns"))
    return alerts.count_constraint_violations(alerts.build_candidate_alerts(txns_df))


ALERT_CONSTRAINT_CHECK_SQL = f"""
WITH {FEED_TXNS_CTE}, {FRAUD_RULES_CTE},
counts AS (
    SELECT types.fraud_type, count(c.fraud_type) AS candidate_count,
           candidate_count - count(c.txn_id) AS txn_id,
           candidate_count - count(c.user_id) AS user_id,
           candidate_count - count(c.event_time) AS event_time,
           candidate_count - count(c.merchant_category) AS merchant_category,
           candidate_count - count(c.amount) AS amount,
           candidate_count - count(c.country) AS country,
           candidate_count - count(c.city) AS city,
           count(c.amount) - count({cents("c.amount")}) AS amount_range,
           candidate_count
           - (SELECT count(*) FROM raised WHERE raised.fraud_type = types.fraud_type) AS "any"
    FROM unnest(['HIGH_SPEND', 'IMPOSSIBLE_TRAVEL']) AS types(fraud_type)
    LEFT JOIN candidates c ON c.fraud_type = types.fraud_type GROUP BY types.fraud_type)
SELECT fraud_type, check_name, candidate_count, violation_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (fraud_type, candidate_count))
      INTO NAME check_name VALUE violation_count)"""


def high_spend_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert volume for high-spend thresholds from 1000 to 15000.

    Always returns 15 rows, with the count, distinct user count and total amount of the transactions
    above each threshold.
    """
    feed_df = read_table(spark, data_dir, "card_txns")
    return rule_tuning.sweep_thresholds(
        deduplicate_arrivals(feed_df, ["user_id", "amount"])
    )


HIGH_SPEND_THRESHOLD_SWEEP_SQL = f"""
WITH {FEED_TXNS_CTE}
SELECT level::INT AS threshold, count(amount) AS txn_count, count(DISTINCT user_id) AS user_count,
       {total()} AS total_amount
FROM range(1000, 15001, 1000) AS levels(level) LEFT JOIN txns ON amount > level GROUP BY level"""


def travel_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert volume for travel windows of 1 to 60 minutes.

    Always returns six rows, with counts of suspect windows, their transactions and their distinct
    users. The ten-minute row corresponds to the current rule.
    """
    feed_df = read_table(spark, data_dir, "card_txns")
    return rule_tuning.sweep_travel_windows(
        deduplicate_arrivals(feed_df, rules.TRAVEL_FIELDS)
    )


TRAVEL_WINDOW_SWEEP_SQL = f"""
WITH {FEED_TXNS_CTE},
lengths AS (SELECT unnest([1, 5, 10, 20, 30, 60]) AS window_minutes),
suspect AS (
    SELECT window_minutes, user_id, count(*) AS n FROM txns JOIN lengths ON user_id IS NOT NULL
    GROUP BY window_minutes, user_id, time_bucket(to_minutes(window_minutes), event_time)
    HAVING count(DISTINCT country) > 1)
SELECT window_minutes, count(n) AS window_count, coalesce(sum(n), 0)::BIGINT AS txn_count,
       count(DISTINCT user_id) AS user_count
FROM lengths LEFT JOIN suspect USING (window_minutes) GROUP BY window_minutes"""


def fraud_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of flagged transactions by merchant category and country, with subtotals.

    A transaction that matches both rules counts once. ``grain`` distinguishes subtotals from groups
    with a null category or country.
    """
    feed_df = read_table(spark, data_dir, "card_txns")
    txns_df = deduplicate_arrivals(feed_df, [*rules.RULE_FIELDS, "merchant_category"])
    return rule_tuning.compute_flagged_rollup(txns_df)


FRAUD_RATE_ROLLUP_SQL = f"""
WITH {FEED_TXNS_CTE}, {FRAUD_RULES_CTE}
SELECT list_extract(['category_country', 'category', 'country', 'total'],
                    grouping(merchant_category, country) + 1) AS grain,
       merchant_category, country, count(*) AS txn_count,
       count(*) FILTER (high_spend OR travel) AS flagged_count,
       {total(where="high_spend OR travel")} AS flagged_amount,
       flagged_count / txn_count AS flagged_share
FROM judged GROUP BY CUBE (merchant_category, country) HAVING txn_count > 0"""


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the fraud rules against the review labels.

    Always returns four rows: one per rule, EITHER and BOTH. Uses each transaction's latest non-null
    label; unlabeled transactions contribute only to ``flagged_count``.
    """
    txns_df = deduplicate_arrivals(
        read_table(spark, data_dir, "card_txns"), rules.RULE_FIELDS
    )
    return rule_tuning.compute_precision_and_recall(
        txns_df, read_table(spark, data_dir, "txn_reviews")
    )


RULE_PRECISION_SQL = f"""
WITH {FEED_TXNS_CTE}, {FRAUD_RULES_CTE}, {VERDICTS_CTE},
outcomes AS (
    SELECT rule_name, is_fraud,
           CASE rule_name WHEN 'HIGH_SPEND' THEN high_spend WHEN 'IMPOSSIBLE_TRAVEL' THEN travel
                WHEN 'EITHER' THEN high_spend OR travel ELSE high_spend AND travel END AS flagged
    FROM unnest(['HIGH_SPEND', 'IMPOSSIBLE_TRAVEL', 'EITHER', 'BOTH']) AS rules(rule_name)
    LEFT JOIN (judged LEFT JOIN verdicts USING (txn_id)) ON true)
SELECT rule_name, count(*) FILTER (flagged) AS flagged_count,
       count(*) FILTER (flagged AND is_fraud) AS true_positives,
       count(*) FILTER (flagged AND NOT is_fraud) AS false_positives,
       count(*) FILTER (NOT flagged AND is_fraud) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_share,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_share
FROM outcomes GROUP BY rule_name"""


def verdict_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the backlog of flagged transactions awaiting a review decision.

    Returns one row per day with flagged transactions: the number confirmed as fraud, the number
    cleared, and the count and total amount of those still pending.
    """
    txns_df = deduplicate_arrivals(
        read_table(spark, data_dir, "card_txns"), rules.RULE_FIELDS
    )
    return rule_tuning.compute_review_backlog(
        txns_df, read_table(spark, data_dir, "txn_reviews")
    )


VERDICT_BACKLOG_SQL = f"""
WITH {FEED_TXNS_CTE}, {FRAUD_RULES_CTE}, {VERDICTS_CTE}
SELECT event_time::DATE AS event_date, count(*) AS flagged_count,
       count(*) FILTER (is_fraud) AS confirmed_count,
       count(*) FILTER (NOT is_fraud) AS cleared_count,
       count(*) - count(is_fraud) AS open_count, {total(where="is_fraud IS NULL")} AS open_amount
FROM judged LEFT JOIN verdicts USING (txn_id) WHERE high_spend OR travel GROUP BY event_date"""
