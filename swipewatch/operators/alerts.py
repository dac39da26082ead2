"""Alert generation and pre-write validation against the alert table's constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import money
from swipewatch.functions.columns import is_true, concat_matching_names
from swipewatch.operators.numbering import serial_id
from swipewatch.operators.rules import impossible_travel, is_high_spend
from swipewatch.policy import HIGH_SPEND_THRESHOLD
from swipewatch.schemas import (
    ALERT_KEY,
    FRAUD_TYPES,
    HIGH_SPEND,
    IMPOSSIBLE_TRAVEL,
    TXN_FIELDS,
)


def _field_violations() -> dict[str, Column]:
    out_of_range = F.col("amount").isNotNull() & money.cents("amount").isNull()
    return {field: F.col(field).isNull() for field in TXN_FIELDS} | {
        "amount_range": out_of_range
    }


def has_valid_alert_fields() -> Column:
    """Return whether the transaction's fields satisfy the alert table's constraints."""
    return concat_matching_names(_field_violations()) == ""


def has_unknown_fraud_type() -> Column:
    """Return whether ``fraud_type`` is null or not a known rule name."""
    return ~is_true(F.col("fraud_type").isin(*FRAUD_TYPES))


def violations() -> Column:
    """Return the names of the constraints an alert violates, or an empty string if it is valid."""
    return concat_matching_names(
        _field_violations() | {"fraud_type": has_unknown_fraud_type()}
    )


def union_candidates(high_spend: DataFrame, travel: DataFrame) -> DataFrame:
    """Union the transactions matching each rule, adding ``fraud_type`` and ``violations``."""
    high_spend_candidates, travel_candidates = (
        txns.select(*TXN_FIELDS, F.lit(rule).alias("fraud_type"))
        for rule, txns in ((HIGH_SPEND, high_spend), (IMPOSSIBLE_TRAVEL, travel))
    )
    return high_spend_candidates.union(travel_candidates).withColumn(
        "violations", violations()
    )


def build_candidate_alerts(
    txns: DataFrame, threshold: float = HIGH_SPEND_THRESHOLD
) -> DataFrame:
    """Return one row per transaction and matching rule, with ``fraud_type`` and ``violations``."""
    return union_candidates(
        txns.filter(is_high_spend(threshold)), impossible_travel(txns)
    )


def build_valid_alerts(
    candidates: DataFrame, first_id: int, detected_at: Column
) -> DataFrame:
    """Convert candidates with no constraint violations to the alert table schema."""
    return (
        candidates.filter(F.col("violations") == "")
        .withColumn("amount", money.cents("amount"))
        .select(
            serial_id(ALERT_KEY, first_id).alias("alert_id"),
            *TXN_FIELDS,
            "fraud_type",
            detected_at.alias("detected_at"),
        )
    )


def refused(candidates: DataFrame) -> DataFrame:
    """Return the candidates that violate an alert table constraint, unchanged."""
    return candidates.filter(F.col("violations") != "")


def count_constraint_violations(candidates: DataFrame) -> DataFrame:
    """Count candidates and violations per rule and check, including those with zero violations."""
    checks = [*_field_violations(), "any"]
    violation_counts = candidates.groupBy("fraud_type", "violations").count()
    zero_counts = candidates.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(FRAUD_TYPES))).alias("fraud_type"), F.lit(0).alias("count")
    )
    is_violation = F.when(
        F.col("check_name") == "any", F.col("violations") != ""
    ).otherwise(F.find_in_set("check_name", "violations") > 0)
    return (
        violation_counts.unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("check_name", F.explode(F.lit(checks)))
        .groupBy("fraud_type", "check_name")
        .agg(
            F.sum("count").alias("candidate_count"),
            F.sum(F.when(is_violation, F.col("count")).otherwise(0)).alias(
                "violation_count"
            ),
        )
    )
