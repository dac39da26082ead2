"""Alert investigation datasets for analysts: cases, context, user summaries and linked users."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions import money, utc
from swipewatch.functions.columns import is_finite, is_true
from swipewatch.operators.dedupe import first_alerts
from swipewatch.operators.graph import connected_components, find_nearest_sources
from swipewatch.operators.rule_tuning import verdicts
from swipewatch.operators.rules import is_high_spend
from swipewatch.operators.skew import (
    ROWS_PER_BLOCK,
    skew_join,
    with_position,
    with_running_aggregates,
)
from swipewatch.schemas import HIGH_SPEND, IMPOSSIBLE_TRAVEL, TXN_FIELDS
from swipewatch.sources.scratch import materialize


def _count_fraud_type(fraud_type: str) -> Column:
    return F.count_if(F.col("fraud_type") == fraud_type)


def group_alerts_into_cases(
    alerts: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Sessionize each user's alerts into cases; a gap longer than ``max_gap`` starts a new case.

    Alerts in the same time slot of that length always share a case, so boundaries are computed from
    one row per user and slot. This avoids sorting all of a hot user's alerts in a single task.
    """
    slotted_alerts = first_alerts(
        alerts, ["user_id", "event_time", "country"]
    ).withColumn("slot", utc.slot("event_time", max_gap))
    slots = slotted_alerts.groupBy("user_id", "slot").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_micros = utc.micros_between(F.lag("last").over(user_window), "first")
    new_case_start = F.when(
        ~is_true(gap_micros <= utc.to_micros(max_gap)), F.col("first")
    )
    slot_to_case = slots.withColumn("opening", new_case_start).select(
        "user_id", "slot", F.max("opening").over(user_window).alias("case_start")
    )
    return (
        skew_join(slotted_alerts, slot_to_case, ["user_id", "slot"])
        .groupBy("user_id", "case_start")
        .agg(
            F.max("event_time").alias("case_end"),
            F.count("*").alias("alert_count"),
            F.count_distinct("txn_id").alias("txn_count"),
            F.count_distinct("country").alias("country_count"),
            (
                (_count_fraud_type(HIGH_SPEND) > 0)
                & (_count_fraud_type(IMPOSSIBLE_TRAVEL) > 0)
            ).alias("both_rules"),
        )
    )


def _compute_lookback_activity(
    alert_times: DataFrame, warehouse: DataFrame, lookback: timedelta
) -> DataFrame:
    """Aggregate purchases in the lookback window of each distinct ``user_id`` and ``moment`` pair.

    Subtracting the user's running totals at the two window boundaries makes the cost scale with the
    sum of alert times and purchases rather than their product. Days outside all windows are skipped.
    """
    start = utc.shift_timestamp("moment", -lookback)
    days = F.sequence(utc.slot(start, utc.DAY), utc.slot("moment", utc.DAY))
    required_days = alert_times.select(
        "user_id", F.explode(days).alias("day")
    ).distinct()
    timestamp_totals = (
        warehouse.groupBy("event_time", "user_id")
        .agg(
            F.count("*").alias("rows"),
            money.total("amount").alias("spent"),
            F.min("country").alias("country"),
        )
        .withColumn("day", utc.slot("event_time", utc.DAY))
    )
    purchases = skew_join(timestamp_totals, required_days, ["day", "user_id"], "semi")
    purchase_event = F.when(F.col("rows") > 0, F.struct("event_time", "country"))
    window_bounds = F.array(start, "moment")
    boundary_rows = alert_times.select(
        "*", F.posexplode(window_bounds).alias("is_end", "event_time")
    )
    # Boundary rows have a null ``rows`` value, so they sort before purchases at the same timestamp.
    timeline = purchases.unionByName(boundary_rows, allowMissingColumns=True)
    running_totals = with_running_aggregates(
        with_position(timeline, ["user_id", "event_time", "rows"]),
        keys=["user_id"],
        position=F.col("position"),
        block_size=ROWS_PER_BLOCK,
        sums={"rows": F.col("rows"), "spent": F.col("spent")},
        maxima={"sighting": purchase_event},
    )

    def compute_delta(total: Column) -> Column:
        return F.sum(F.when(F.col("is_end") == 1, total).otherwise(-total))

    return (
        running_totals.filter(F.col("moment").isNotNull())
        .groupBy("moment", "user_id")
        .agg(
            F.coalesce(compute_delta(F.col("rows")), F.lit(0)).alias("prior_count"),
            money.amount_or_zero(compute_delta(F.col("spent"))).alias("prior_amount"),
            F.max("sighting").alias("sighting"),
        )
    )


def compute_spend_context(
    alerts: DataFrame, warehouse: DataFrame, lookback: timedelta = utc.DAY
) -> DataFrame:
    """Summarise the user's validated activity in the ``lookback`` window before each alert.

    Activity is computed once for all alerts that share a user and timestamp, such as replays.
    """
    join_keys = ["moment", "user_id"]
    alert_times = alerts.select(
        "alert_id", "user_id", F.col("event_time").alias("moment")
    )
    activity = _compute_lookback_activity(
        alert_times.select(*join_keys).distinct(), warehouse, lookback
    )
    last_purchase = F.when(F.col("prior_count") > 0, F.col("sighting"))
    return skew_join(alert_times, activity, join_keys, "inner").select(
        "alert_id",
        "user_id",
        "prior_count",
        "prior_amount",
        last_purchase["event_time"].alias("last_event_time"),
        last_purchase["country"].alias("last_country"),
    )


def summarise_users(alerts: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Summarise validated spend and alerts per user, excluding replayed alerts."""
    spend_summary = (
        warehouse.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("validated_count"),
            money.total("amount").alias("validated_amount"),
        )
    )
    alert_summary = (
        first_alerts(alerts, ["user_id", "event_time"])
        .groupBy("user_id")
        .agg(
            _count_fraud_type(HIGH_SPEND).alias("high_spend_alerts"),
            _count_fraud_type(IMPOSSIBLE_TRAVEL).alias("travel_alerts"),
            F.count_distinct("txn_id").alias("alerted_txns"),
            F.max("event_time").alias("last_alert_time"),
        )
    )
    return spend_summary.join(alert_summary, "user_id", "full").fillna(0)


def _purchase_link_key() -> Column:
    """Build the composite key that links users: amount, day, merchant category and location."""
    day = utc.utc_date("event_time").alias("day")
    return F.struct("amount", day, "merchant_category", "country", "city").alias("link")


def find_fraud_rings(alerts: DataFrame) -> DataFrame:
    """Find connected components of users linked by identical high-spend purchases."""
    high_spend = alerts.filter(F.col("fraud_type") == HIGH_SPEND)
    components = connected_components(
        high_spend.select("user_id", _purchase_link_key())
    )
    return components.withColumnsRenamed({"component": "ring_id", "size": "ring_size"})


def compute_fraud_exposure(txns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each user's hop distance to confirmed fraud via identical high-spend purchases."""
    purchases = materialize(
        txns.filter(is_high_spend() & is_finite("amount"))
        .dropna(subset=TXN_FIELDS)
        .select("txn_id", "user_id", _purchase_link_key())
    )
    confirmed_fraud = purchases.join(
        verdicts(reviews).filter("is_fraud"), "txn_id", "semi"
    )
    return find_nearest_sources(purchases, confirmed_fraud)
