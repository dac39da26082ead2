"""Queries that help analysts triage and investigate alerts."""

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import casework
from swipewatch.operators.dedupe import deduplicate_arrivals
from swipewatch.operators.rules import is_high_spend
from swipewatch.plans.sql_parts import (
    ALERTS_CTE,
    FEED_TXNS_CTE,
    TXN_COLUMNS,
    FIRST_ALERTS_CTE,
    VERDICTS_CTE,
    WAREHOUSE_CTE,
    total,
)
from swipewatch.sources.tables import read_table

# Requires a preceding ``purchases`` CTE.
_LINKS_CTE = """
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM purchases a JOIN purchases b USING (country, city, merchant_category, amount)
    WHERE a.event_time::DATE = b.event_time::DATE AND a.user_id <> b.user_id)"""


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's alerts into cases.

    A gap of more than ten minutes starts a new case, so an analyst reviews a burst of alerts as a
    single case. Replayed alerts are excluded.
    """
    return casework.group_alerts_into_cases(read_table(spark, data_dir, "fraud_alerts"))


ALERT_CASES_SQL = f"""
WITH {FIRST_ALERTS_CTE},
paused AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                           + INTERVAL 10 MINUTE AS after_pause
    FROM first_alerts),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time)
              AS case_no
    FROM paused)
SELECT user_id, min(event_time) AS case_start, max(event_time) AS case_end, count(*) AS alert_count,
       count(DISTINCT txn_id) AS txn_count, count(DISTINCT country) AS country_count,
       count(DISTINCT fraud_type) = 2 AS both_rules
FROM numbered GROUP BY user_id, case_no"""


def alert_spend_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the user's validated purchases from the preceding 24 hours.

    Returns one row per stored alert, with the count and total of those purchases and the time and
    country of the latest, to help assess whether the alerted purchase is anomalous.
    """
    return casework.compute_spend_context(
        read_table(spark, data_dir, "fraud_alerts"),
        read_table(spark, data_dir, "validated_txns"),
    )


ALERT_SPEND_CONTEXT_SQL = f"""
WITH {ALERTS_CTE}, {WAREHOUSE_CTE}
SELECT a.alert_id, a.user_id, count(w.event_time) AS prior_count,
       {total("w.amount")} AS prior_amount, max(w.event_time) AS last_event_time,
       first(w.country ORDER BY w.event_time DESC, w.country NULLS LAST) AS last_country
FROM alerts a LEFT JOIN warehouse w ON w.user_id = a.user_id
     AND w.event_time >= a.event_time - INTERVAL 24 HOUR AND w.event_time < a.event_time
GROUP BY a.alert_id, a.user_id"""


def user_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise validated spend and alerts per user.

    Returns one row per user in either table, with zeros where the user is absent from one of them.
    Replayed alerts are excluded.
    """
    return casework.summarise_users(
        read_table(spark, data_dir, "fraud_alerts"),
        read_table(spark, data_dir, "validated_txns"),
    )


USER_RISK_SUMMARY_SQL = f"""
WITH {FIRST_ALERTS_CTE}, {WAREHOUSE_CTE}
SELECT user_id, count(*) FILTER (fraud_type IS NULL) AS validated_count,
       {total(where="fraud_type IS NULL")} AS validated_amount,
       count(*) FILTER (fraud_type = 'HIGH_SPEND') AS high_spend_alerts,
       count(*) FILTER (fraud_type = 'IMPOSSIBLE_TRAVEL') AS travel_alerts,
       count(DISTINCT txn_id) AS alerted_txns, max(event_time) AS last_alert_time
FROM (SELECT user_id, amount FROM warehouse
      UNION ALL BY NAME SELECT user_id, txn_id, event_time, fraud_type FROM first_alerts)
WHERE user_id IS NOT NULL GROUP BY user_id"""


def alert_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fraud rings: groups of users linked by identical high-spend purchases.

    Two users are linked by alerts with the same amount, category, location and day, which suggests
    that one actor controls both cards. A ring is a connected component of these links, identified
    by its minimum user id.
    """
    return casework.find_fraud_rings(read_table(spark, data_dir, "fraud_alerts"))


ALERT_RINGS_SQL = f"""
WITH RECURSIVE {ALERTS_CTE},
purchases AS (SELECT * FROM alerts WHERE fraud_type = 'HIGH_SPEND'), {_LINKS_CTE},
reach(user_id, other) AS (
    SELECT user_id, other FROM links
    UNION SELECT reach.user_id, links.other FROM reach JOIN links ON links.user_id = reach.other)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY user_id"""


def fraud_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users linked to confirmed fraud by identical purchases, for further investigation.

    The traversal starts from users with a high-spend purchase confirmed as fraud, and follows
    purchases with the same amount, category, location and day. Returns one row per reachable user,
    with the minimum hop count and the nearest source user.
    """
    txns = deduplicate_arrivals(
        read_table(spark, data_dir, "card_txns"), where=is_high_spend()
    )
    return casework.compute_fraud_exposure(
        txns, read_table(spark, data_dir, "txn_reviews")
    )


FRAUD_EXPOSURE_HOPS_SQL = f"""
WITH RECURSIVE {FEED_TXNS_CTE}, {VERDICTS_CTE},
purchases AS (
    SELECT * FROM (SELECT {TXN_COLUMNS} FROM txns WHERE amount > 5000 AND isfinite(amount))
    WHERE COLUMNS(*) IS NOT NULL), {_LINKS_CTE},
reach(user_id, hops, source_user_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM purchases JOIN verdicts USING (txn_id) WHERE is_fraud
    UNION ALL
    SELECT other, min(hops) + 1, min(source_user_id) FROM reach JOIN links USING (user_id)
    WHERE other NOT IN (SELECT user_id FROM recurring.reach) GROUP BY other)
SELECT * FROM reach"""
