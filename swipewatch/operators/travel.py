"""Detect impossible travel by elapsed time: one user in two countries at most ten minutes apart.

Unlike the alerting rule, this also matches purchases across a window boundary. A transaction's
*travel match* (or *partner*) is such a purchase in another country. These operators avoid a
self-join of each user's transactions by pre-aggregating them into *visits*, one row per user, time
slot and country. The work per user in one task is therefore bounded by the number of slots in a
day, regardless of that user's transaction volume.

All operators expect a non-null user and country; see ``has_user_and_country``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.functions.columns import floor_div, is_true
from swipewatch.operators.rules import has_multiple_countries
from swipewatch.operators.skew import (
    ROWS_PER_BLOCK,
    skew_join,
    pair_consecutive_rows,
    with_position,
)
from swipewatch.policy import TRIGGER_INTERVAL, TRAVEL_WINDOW
from swipewatch.schemas import IMPOSSIBLE_TRAVEL
from swipewatch.sources.scratch import materialize

_TRAVEL_WINDOW_US = utc.to_micros(TRAVEL_WINDOW)

# Timestamp sign per search direction, so that the nearest purchase has the greatest value.
_DIRECTIONS = {"back": 1, "ahead": -1}


def has_user_and_country() -> Column:
    return F.col("user_id").isNotNull() & F.col("country").isNotNull()


def _replicate_to_adjacent_days(visits: DataFrame) -> DataFrame:
    """Add a ``day`` partition key, replicating visits near midnight to the adjacent day."""
    first_day, last_day = (
        utc.slot(utc.shift_timestamp("slot", offset), utc.DAY)
        for offset in (-TRAVEL_WINDOW, TRAVEL_WINDOW)
    )
    return visits.withColumn("day", F.explode(F.sequence(first_day, last_day)))


def _is_original_day() -> Column:
    return F.col("day") == utc.slot("slot", utc.DAY)


def _within_travel_window(start_col: str, end_col: str) -> Column:
    return utc.micros_between(start_col, end_col) <= _TRAVEL_WINDOW_US


def flag_travel_matches(txns: DataFrame) -> DataFrame:
    """Add the flags ``has_partner`` (any match) and ``same_window`` (a match in the same window).

    In a ten-minute window with multiple countries, every purchase has a match. Otherwise matches
    can only be in the adjacent windows, so it is enough to compare each row with the last foreign
    purchase before its window and the first one after it.
    """
    visit_keys = ["slot", "user_id", "country"]
    windowed_txns = txns.withColumn(
        "slot", utc.window_start("event_time", TRAVEL_WINDOW)
    )
    visits = windowed_txns.groupBy(*visit_keys).agg(
        F.min("event_time").alias("arrived"), F.max("event_time").alias("left")
    )

    def get_nearest_foreign_time(time_col: str, window: WindowSpec) -> Column:
        # A slot has one visit per country, so at most one of the nearest two is not foreign.
        is_foreign = [
            F.lag("country", n).over(window) != F.col("country") for n in (1, 2)
        ]
        lagged_times = [F.lag(time_col, n).over(window) for n in (1, 2)]
        return F.coalesce(*map(F.when, is_foreign, lagged_times))

    by_user_day = Window.partitionBy("user_id", "day")
    asc_window = by_user_day.orderBy("left")
    desc_window = by_user_day.orderBy(F.desc("arrived"))
    adjacent_slots = F.lag("slot").over(asc_window), F.lead("slot").over(asc_window)
    enriched_visits = _replicate_to_adjacent_days(visits).withColumns(
        {
            "same_window": F.col("slot").isin(*adjacent_slots),
            "abroad_before": get_nearest_foreign_time("left", asc_window),
            "abroad_after": get_nearest_foreign_time("arrived", desc_window),
        }
    )

    def has_match(start_col: str, end_col: str) -> Column:
        in_range = _within_travel_window(
            "abroad_before", start_col
        ) | _within_travel_window(end_col, "abroad_after")
        return is_true(F.col("same_window") | in_range)

    matched_visits = enriched_visits.filter(
        _is_original_day() & has_match("arrived", "left")
    )
    return skew_join(windowed_txns, matched_visits, visit_keys).select(
        *txns.columns,
        has_match("event_time", "event_time").alias("has_partner"),
        is_true("same_window").alias("same_window"),
    )


def with_partner(txns: DataFrame) -> DataFrame:
    """Return only the transactions that have a travel match."""
    return flag_travel_matches(txns).filter("has_partner").select(*txns.columns)


def _with_two_nearest_purchases(
    df: DataFrame, window: WindowSpec, time_col: str, include_same_time: bool
) -> DataFrame:
    """Replace ``back`` and ``ahead`` with the two nearest candidate purchases in each direction.

    The candidates are the nearest purchase and the nearest one in a different country from it, so
    they always include the row's nearest foreign purchase, whatever the row's own country.
    """
    for direction, sign in _DIRECTIONS.items():
        sort_key = F.unix_micros(time_col) * sign
        purchase = F.col(direction)
        ordered_window = window.orderBy(
            sort_key, purchase["nearness"], purchase["priority"]
        )
        previous = F.lag(purchase).over(ordered_window)
        before_country_change = F.when(
            previous["country"] != purchase["country"], previous
        )
        running_frame = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        candidates = F.array(
            purchase, F.last("border", ignorenulls=True).over(running_frame)
        )
        search_frame = window.orderBy(sort_key).rangeBetween(
            Window.unboundedPreceding, Window.currentRow if include_same_time else -1
        )
        df = (
            df.withColumn("border", before_country_change)
            .withColumn(direction, candidates)
            .withColumn(direction, F.max(direction).over(search_frame))
        )
    return df.drop("border")


def find_nearest_travel_matches(txns: DataFrame) -> DataFrame:
    """Return the nearest match in time for each matched transaction; ties go to the first arrival.

    Purchases with the same user, timestamp and country are aggregated into one row. Timestamps in
    the same second are searched row by row, and all others through one-second visits, so even a
    burst from one user is distributed across many tasks.
    """
    event_keys = ["user_id", "event_time", "country"]
    matched_txns = materialize(
        with_partner(txns.select("arrival_id", *event_keys, "city"))
    )

    def build_candidate(direction: str) -> Column:
        """Build a purchase struct that sorts higher for better matches in ``direction``."""
        proximity = F.unix_micros("event_time") * _DIRECTIONS[direction]
        sort_keys = proximity.alias("nearness"), F.bitwise_not("arrival_id").alias(
            "priority"
        )
        return F.struct(*sort_keys, "event_time", "arrival_id", "country", "city")

    purchases = (
        matched_txns.groupBy(*event_keys)
        .agg(
            *[
                F.max(build_candidate(direction)).alias(direction)
                for direction in _DIRECTIONS
            ]
        )
        .withColumn("slot", utc.window_start("event_time", utc.SECOND))
    )

    visits = purchases.groupBy("slot", "user_id", "country").agg(
        *[F.max(direction).alias(direction) for direction in _DIRECTIONS]
    )
    by_user_day = Window.partitionBy("user_id", "day")
    by_user_slot = Window.partitionBy("slot", "user_id")
    cross_slot_candidates = (
        _with_two_nearest_purchases(
            _replicate_to_adjacent_days(visits),
            by_user_day,
            "slot",
            include_same_time=False,
        )
        .filter(_is_original_day())
        .groupBy("slot", "user_id")
        .agg(
            *[F.first(direction).alias(f"far_{direction}") for direction in _DIRECTIONS]
        )
    )
    same_slot_candidates = _with_two_nearest_purchases(
        purchases, by_user_slot, "event_time", include_same_time=True
    )

    def build_match(purchase: Column) -> Column:
        gap_us = utc.micros_between("event_time", purchase["event_time"])
        match_struct = F.struct(
            F.abs(gap_us).alias("distance"),
            *[
                purchase[c].alias(f"other_{c}")
                for c in ("arrival_id", "country", "city")
            ],
            gap_us.alias("gap_us"),
        )
        return F.when(purchase["country"] != F.col("country"), match_struct)

    candidates = F.flatten(
        F.array_compact(F.array("back", "ahead", "far_back", "far_ahead"))
    )
    nearest_matches = same_slot_candidates.join(
        cross_slot_candidates, ["slot", "user_id"]
    ).select(
        *event_keys, F.array_min(F.transform(candidates, build_match)).alias("nearest")
    )
    joined = skew_join(matched_txns, nearest_matches, event_keys, "inner")
    return joined.select("arrival_id", *event_keys, "nearest.*").drop("distance")


def aggregate_travel_corridors(txns: DataFrame) -> DataFrame:
    """Count transitions and users per country pair, for consecutive purchases within 10 minutes."""
    sort_cols = ["user_id", "event_time", "arrival_id"]
    transitions = pair_consecutive_rows(
        with_position(txns.select(*sort_cols, "country"), sort_cols),
        keys=["user_id"],
        order=["position"],
        block=floor_div("position", ROWS_PER_BLOCK),
    ).select(
        "user_id",
        F.col("previous.country").alias("from_country"),
        F.col("current.country").alias("to_country"),
        utc.micros_between("previous.event_time", "current.event_time").alias("gap_us"),
    )
    return (
        transitions.filter(
            (F.col("from_country") != F.col("to_country"))
            & (F.col("gap_us") <= _TRAVEL_WINDOW_US)
        )
        .groupBy("from_country", "to_country")
        .agg(
            F.count("*").alias("jump_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.min("gap_us").alias("min_gap_us"),
        )
    )


def compare_rules(txns: DataFrame) -> DataFrame:
    """Count daily transactions with any match, a same-window match and a same-micro-batch match.

    The streaming job alerts only on the last group; the differences show what it misses and why.
    """
    dated_txns = txns.withColumn("event_date", utc.utc_date("event_time"))
    event_time_counts = (
        flag_travel_matches(dated_txns)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if("has_partner").alias("within_ten_minutes_count"),
            F.count_if("same_window").alias("same_window_count"),
        )
    )
    micro_batch_counts = (
        dated_txns.groupBy(
            utc.slot("received_at", TRIGGER_INTERVAL),
            utc.slot("event_time", TRAVEL_WINDOW),
            "user_id",
            "event_date",
        )
        .agg(
            F.when(has_multiple_countries(), F.count("*")).otherwise(0).alias("caught")
        )
        .groupBy("event_date")
        .agg(F.sum("caught").alias("same_delivery_count"))
    )
    return event_time_counts.join(micro_batch_counts, "event_date")


def find_missed_alerts(warehouse: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return stored transactions that have a travel match with a different id but no travel alert.

    One id may be stored with multiple locations or timestamps and must not match itself. Each
    window therefore keeps the two nearest ids per country as candidates, from itself and from each
    adjacent window; at most one of the two is the row's own id.
    """
    columns = ["txn_id", "user_id", "event_time", "country"]
    stored = warehouse.select(*columns).unionByName(alerts.select(*columns)).dropna()
    matched_txns = materialize(with_partner(stored.distinct()))
    windowed_txns = matched_txns.withColumn(
        "slot", utc.slot("event_time", TRAVEL_WINDOW)
    )

    group_keys = ["slot", "user_id", "step", "country"]
    nearest_first = Window.partitionBy(*group_keys).orderBy(
        F.desc("nearness"), "txn_id"
    )
    candidates = (
        windowed_txns.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .withColumn("slot", F.col("slot") + F.col("step"))
        .groupBy(*group_keys, "txn_id")
        .agg(F.max(F.unix_micros("event_time") * F.col("step")).alias("nearness"))
        .withColumn("place", F.row_number().over(nearest_first))
        .filter(F.col("place") <= 2)
        .groupBy("slot", "user_id")
        .agg(
            F.collect_list(F.struct("step", "country", "txn_id", "nearness")).alias(
                "witnesses"
            )
        )
    )

    def is_match(candidate: Column) -> Column:
        gap_us = F.unix_micros("event_time") * candidate["step"] - candidate["nearness"]
        is_eligible = (candidate["country"] != F.col("country")) & (
            candidate["txn_id"] != F.col("txn_id")
        )
        return is_eligible & (gap_us <= _TRAVEL_WINDOW_US)

    alerted_ids = (
        alerts.filter(F.col("fraud_type") == IMPOSSIBLE_TRAVEL)
        .select("txn_id")
        .distinct()
    )
    unalerted_txns = skew_join(windowed_txns, alerted_ids, ["txn_id"], "anti")
    same_window = F.exists("witnesses", lambda x: (x["step"] == 0) & is_match(x))
    return (
        skew_join(unalerted_txns, candidates, ["slot", "user_id"], "inner")
        .filter(F.exists("witnesses", is_match))
        .select(*columns, same_window.alias("same_window"))
    )
