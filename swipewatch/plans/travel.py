"""Queries that detect impossible travel by elapsed time rather than by tumbling windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swipewatch.operators import travel
from swipewatch.operators.dedupe import deduplicate_arrivals
from swipewatch.operators.rules import TRAVEL_FIELDS
from swipewatch.plans.sql_parts import (
    ALERTS_CTE,
    IS_TRAVEL_MATCH,
    FEED_TXNS_CTE,
    TXN_COLUMNS,
    WAREHOUSE_CTE,
)
from swipewatch.schemas import TXN_FIELDS
from swipewatch.sources.tables import read_table

_LOCATED_TXNS_CTE = f"""{FEED_TXNS_CTE},
located AS (SELECT * FROM txns WHERE user_id IS NOT NULL AND country IS NOT NULL)"""

_SAME_WINDOW = "time_bucket(INTERVAL 10 MINUTE, a.event_time) = time_bucket(INTERVAL 10 MINUTE, b.event_time)"


def _read_located_txns(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    feed_df = read_table(spark, data_dir, "card_txns")
    return deduplicate_arrivals(feed_df, fields, where=travel.has_user_and_country())


def travel_within_ten_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose user also transacted in another country within ten minutes.

    Matching uses elapsed time (up to and including ten minutes), so it also finds pairs that the
    alerting rule misses at window boundaries. Both sides of a match are returned, each once.
    """
    return travel.with_partner(_read_located_txns(spark, data_dir, TXN_FIELDS))


TRAVEL_WITHIN_TEN_MINUTES_SQL = f"""
WITH {_LOCATED_TXNS_CTE}
SELECT arrival_id, {TXN_COLUMNS} FROM located a SEMI JOIN located b ON {IS_TRAVEL_MATCH}"""


def travel_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each impossible-travel transaction with its nearest match in time.

    A match is a transaction by the same user in another country within ten minutes. Ties are broken
    by earliest arrival. ``gap_us`` is negative if the match has the earlier event time.
    """
    return travel.find_nearest_travel_matches(
        _read_located_txns(spark, data_dir, [*TRAVEL_FIELDS, "city"])
    )


TRAVEL_EVIDENCE_SQL = f"""
WITH {_LOCATED_TXNS_CTE}
SELECT a.arrival_id, a.user_id, a.event_time, a.country, b.arrival_id AS other_arrival_id,
       b.country AS other_country, b.city AS other_city,
       epoch_us(b.event_time) - epoch_us(a.event_time) AS gap_us
FROM located a JOIN located b ON {IS_TRAVEL_MATCH}
QUALIFY row_number() OVER (PARTITION BY a.arrival_id ORDER BY abs(gap_us), b.arrival_id) = 1"""


def travel_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count country changes within ten minutes for each origin and destination pair.

    Only a user's consecutive transactions are compared. A corridor with many users is more likely a
    shared border or a misconfigured terminal than fraud.
    """
    return travel.aggregate_travel_corridors(
        _read_located_txns(spark, data_dir, TRAVEL_FIELDS)
    )


TRAVEL_CORRIDORS_SQL = f"""
WITH {_LOCATED_TXNS_CTE},
steps AS (
    SELECT user_id, lag(country) OVER w AS from_country, country AS to_country,
           epoch_us(event_time) - epoch_us(lag(event_time) OVER w) AS gap
    FROM located WINDOW w AS (PARTITION BY user_id ORDER BY event_time, arrival_id))
SELECT from_country, to_country, count(*) AS jump_count, count(DISTINCT user_id) AS user_count,
       min(gap) AS min_gap_us
FROM steps WHERE from_country <> to_country AND gap <= 600000000 GROUP BY ALL"""


def travel_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per day, what the streaming travel rule misses at micro-batch and window boundaries.

    Each count is a subset of the previous one: all transactions, those with a match in another
    country within ten minutes, in the same window, and in the same window and ten-second batch.
    """
    return travel.compare_rules(
        _read_located_txns(spark, data_dir, [*TRAVEL_FIELDS, "received_at"])
    )


TRAVEL_RULE_COMPARISON_SQL = f"""
WITH {_LOCATED_TXNS_CTE}
SELECT a.event_time::DATE AS event_date, count(DISTINCT a.arrival_id) AS txn_count,
       count(DISTINCT a.arrival_id) FILTER (b.arrival_id IS NOT NULL) AS within_ten_minutes_count,
       count(DISTINCT a.arrival_id) FILTER ({_SAME_WINDOW}) AS same_window_count,
       count(DISTINCT a.arrival_id) FILTER (
           {_SAME_WINDOW} AND time_bucket(INTERVAL 10 SECOND, a.received_at)
                              = time_bucket(INTERVAL 10 SECOND, b.received_at))
           AS same_delivery_count
FROM located a LEFT JOIN located b ON {IS_TRAVEL_MATCH} GROUP BY ALL"""


def missed_travel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impossible travel in historical data that the stream did not alert on.

    The warehouse and alerts are unioned because high spend is stored only as alerts.
    ``same_window`` is true if a micro-batch boundary caused the miss, false if a window boundary did.
    """
    return travel.find_missed_alerts(
        read_table(spark, data_dir, "validated_txns"),
        read_table(spark, data_dir, "fraud_alerts"),
    )


MISSED_TRAVEL_ALERTS_SQL = f"""
WITH {WAREHOUSE_CTE}, {ALERTS_CTE},
pooled AS (
    SELECT * FROM (SELECT txn_id, user_id, event_time, country FROM warehouse
                   UNION SELECT txn_id, user_id, event_time, country FROM alerts)
    WHERE COLUMNS(*) IS NOT NULL)
SELECT a.*, bool_or({_SAME_WINDOW}) AS same_window
FROM pooled a JOIN pooled b ON {IS_TRAVEL_MATCH} AND a.txn_id <> b.txn_id
WHERE a.txn_id NOT IN (SELECT txn_id FROM alerts WHERE fraud_type = 'IMPOSSIBLE_TRAVEL')
GROUP BY ALL"""
