"""Random forest fraud scoring from transaction and user history features, labelled by verdicts.

Scores are point-in-time correct. User history features cover only preceding transactions, and the
model is trained only on transactions and verdicts from before its cutoff.
"""

import math
from datetime import datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.functions.columns import is_finite, safe_divide
from swipewatch.operators.dedupe import deduplicate_arrivals
from swipewatch.operators.rule_tuning import verdicts
from swipewatch.operators.rules import RULE_FIELDS
from swipewatch.operators.skew import (
    ROWS_PER_BLOCK,
    with_position,
    with_running_aggregates,
)
from swipewatch.sources.parquet import ParquetTable
from swipewatch.sources.scratch import materialize

_CATEGORY_PROFILE_SCHEMA = "category string, usual_level double, fraud_rate double"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Sentinel for missing features. It is below all real values, so a tree split can isolate it.
_MISSING_SENTINEL = -1e6
# Smooth each category's fraud rate with a prior of one fraud in this many verdicts.
_PRIOR_WEIGHT = 10
_EXAMPLES_PER_TASK = 20_000


def with_history(feed: DataFrame) -> DataFrame:
    """Deduplicate the typed feed and add running aggregates of each user's prior transactions.

    ``level`` is the log amount in integer thousandths, so sums do not depend on addition order.
    """
    has_valid_amount = is_finite("amount") & (F.col("amount") > 0)
    txns = deduplicate_arrivals(feed, [*RULE_FIELDS, "merchant_category"]).select(
        "arrival_id",
        "txn_id",
        "user_id",
        "event_time",
        F.upper(F.trim("country")).alias("country"),
        F.coalesce(F.lower(F.trim("merchant_category")), F.lit("")).alias("category"),
        F.when(has_valid_amount, F.floor(F.log("amount") * 1000)).alias("level"),
    )
    window_options = {"position": F.col("position"), "block_size": ROWS_PER_BLOCK}
    user_history = with_running_aggregates(
        with_position(txns, ["user_id", "event_time", "arrival_id"]),
        ["user_id"],
        **window_options,
        sums={
            "earlier": F.lit(1),
            "earlier_priced": F.col("level").isNotNull().cast("int"),
            "earlier_levels": F.col("level"),
        },
        maxima={"previous": F.struct("event_time", "level", "country")},
    )
    country_sums = {"earlier_here": F.lit(1)}
    return materialize(
        with_running_aggregates(
            user_history, ["user_id", "country"], **window_options, sums=country_sums
        )
    )


def _with_features(history: DataFrame, category_profiles: DataFrame) -> DataFrame:
    log_amount = F.col("level")
    hour = utc.utc_hour("event_time")
    txn_features = [
        log_amount,
        log_amount - F.col("usual_level"),
        F.col("fraud_rate"),
        hour,
    ]
    user_features = [
        log_amount - safe_divide("earlier_levels", "earlier_priced"),
        safe_divide(F.coalesce("earlier_here", F.lit(0)), "earlier"),
        utc.micros_between("previous.event_time", "event_time"),
        F.col("previous.level"),
        F.col("previous.country") != F.col("country"),
    ]
    features = txn_features + [
        F.when(F.col("user_id").isNotNull(), feature) for feature in user_features
    ]
    values = F.array(
        *[
            F.coalesce(feature.cast("double"), F.lit(_MISSING_SENTINEL))
            for feature in features
        ]
    )
    enriched = history.join(category_profiles, "category", "left")
    return enriched.withColumn("features", array_to_vector(values))


def _category_profile_table(model_dir: str) -> ParquetTable:
    return ParquetTable(f"{model_dir}/categories", _CATEGORY_PROFILE_SCHEMA)


def train(
    history: DataFrame, reviews: DataFrame, cutoff: datetime, model_dir: str
) -> int:
    """Fit and save a model on data from before ``cutoff``; return the training example count.

    If there are no training examples, no forest is fitted or saved.
    """
    spark = history.sparkSession
    cutoff_ts = utc.timestamp_literal(cutoff)
    labels = verdicts(reviews.filter(F.col("reviewed_at") < cutoff_ts))
    training_txns = history.filter(F.col("event_time") < cutoff_ts).join(
        labels, "txn_id", "left"
    )
    fraud_rate = (F.count_if("is_fraud") + 1) / (F.count("is_fraud") + _PRIOR_WEIGHT)
    _category_profile_table(model_dir).overwrite(
        training_txns.groupBy("category").agg(
            safe_divide(F.sum("level"), F.count("level")).alias("usual_level"),
            fraud_rate.alias("fraud_rate"),
        )
    )

    labelled = _with_features(
        training_txns.dropna(subset="is_fraud"),
        _category_profile_table(model_dir).read(spark),
    )
    label = (
        F.col("is_fraud").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    )
    examples = materialize(labelled.select("arrival_id", "features", label))
    example_count = examples.count()
    if example_count:
        # Bagging samples by row position, so partitioning and row order must be deterministic.
        num_partitions = math.ceil(example_count / _EXAMPLES_PER_TASK)
        ordered = examples.repartition(
            num_partitions, "arrival_id"
        ).sortWithinPartitions("arrival_id")
        forest = RandomForestClassifier(
            numTrees=40, maxDepth=7, minInstancesPerNode=2, seed=1
        )
        forest.fit(ordered).save(f"{model_dir}/forest")
    return example_count


def score(history: DataFrame, model_dir: str) -> DataFrame:
    """Predict a ``fraud_score`` between 0 and 1 for every row using the saved model."""
    forest = RandomForestClassificationModel.load(f"{model_dir}/forest")
    features = _with_features(
        history, _category_profile_table(model_dir).read(history.sparkSession)
    )
    fraud_score = vector_to_array(F.col("probability"))[1].alias("fraud_score")
    return forest.transform(features).select("arrival_id", "txn_id", fraud_score)
