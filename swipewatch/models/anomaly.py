"""Unsupervised anomaly scoring of transactions against each user's behaviour profile.

A profile holds the user's purchase frequency by location, time of day and category, and their spend
relative to the population in the same category. A transaction's score is the sum of the surprisal
of these four features, in nats. Scoring is leave-one-out: it uses the user's *other* transactions,
smoothed with a population prior so that users with a short history do not all look anomalous.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.functions.columns import floor_div, is_finite
from swipewatch.operators.skew import skew_join
from swipewatch.schemas import TXN_FIELDS
from swipewatch.sources.scratch import materialize

_HOURS_PER_PART_OF_DAY = 3
# Weight of the population prior, as a pseudo-count of the user's own transactions.
_PRIOR_WEIGHT = 3.0
# Variance floor, so a category with near-constant amounts cannot produce infinite scores.
_MIN_VARIANCE = 0.05

_BEHAVIOUR_FEATURES = ("place", "hour", "category")
# Profile grain: one row per user and combination of behaviour features.
_PROFILE_KEYS = ("user", *_BEHAVIOUR_FEATURES)


def _with_features(txns: DataFrame) -> DataFrame:
    """Add the log amount ``x`` and the profile keys, using hashes for compact, non-null keys."""
    return txns.select(
        *TXN_FIELDS,
        F.xxhash64("user_id").alias("user"),
        F.xxhash64("country", "city").alias("place"),
        floor_div(utc.utc_hour("event_time"), _HOURS_PER_PART_OF_DAY).alias("hour"),
        F.xxhash64("merchant_category").alias("category"),
        F.when(is_finite("amount"), F.log1p(F.abs("amount"))).alias("x"),
    )


def _compute_population_stats(features: DataFrame) -> DataFrame:
    """Compute row counts and log-amount stats per feature value; ``habit`` names the feature."""
    grouping_sets = [[feature] for feature in _BEHAVIOUR_FEATURES]
    feature_name = F.coalesce(
        *[F.when(F.grouping(feature) == 0, feature) for feature in _BEHAVIOUR_FEATURES]
    )
    return materialize(
        features.groupingSets(grouping_sets, *_BEHAVIOUR_FEATURES).agg(
            feature_name.alias("habit"),
            F.count("*").alias("rows"),
            F.avg("x").alias("mean_x"),
            F.greatest(F.var_pop("x"), F.lit(_MIN_VARIANCE)).alias("variance_x"),
        )
    )


def _build_user_profiles(features: DataFrame) -> DataFrame:
    """Compute amount statistics and surprisal scores for each user and feature combination.

    The windows run over pre-aggregated rows, so a user's partition size is bounded by the number of
    location, time-of-day and category combinations, regardless of transaction volume.
    """
    x = F.col("x")
    profiles = features.groupBy(*_PROFILE_KEYS).agg(
        F.count("*").alias("rows"),
        F.count(x).alias("priced"),
        F.sum(x).alias("sum_x"),
        F.sum(x * x).alias("sum_xx"),
    )
    population = _compute_population_stats(features)
    for feature in _BEHAVIOUR_FEATURES:
        amount_cols = ["mean_x", "variance_x"] if feature == "category" else []
        feature_stats = population.filter(F.col("habit") == feature)
        population_count = F.col("rows").alias(f"{feature}_rows")
        profiles = profiles.join(
            feature_stats.select(feature, population_count, *amount_cols), feature
        )
    total_count = (
        population.filter(F.col("habit") == "hour").agg(F.sum("rows")).scalar()
    )

    user_window = Window.partitionBy("user")

    def compute_surprisal(feature: str) -> Column:
        match_count = F.sum("rows").over(Window.partitionBy("user", feature)) - 1
        prior = _PRIOR_WEIGHT * F.col(f"{feature}_rows") / total_count
        likelihood = (match_count + prior) / (F.col("user_rows") - 1 + _PRIOR_WEIGHT)
        return F.abs(F.log(likelihood)).alias(f"{feature}_surprise")

    # The offset columns aggregate residuals: the log amount minus its category mean.
    mean = F.col("mean_x")
    amount_count = F.col("priced")
    residual_sum = F.col("sum_x") - amount_count * mean
    squared_residual_sum = (
        F.col("sum_xx") - 2 * mean * F.col("sum_x") + amount_count * mean * mean
    )
    user_totals = {
        "user_rows": F.sum("rows").over(user_window),
        "user_priced": F.sum(amount_count).over(user_window),
        "user_offsets": F.sum(residual_sum).over(user_window),
        "user_squared_offsets": F.sum(squared_residual_sum).over(user_window),
    }
    return profiles.withColumns(user_totals).select(
        *_PROFILE_KEYS,
        "mean_x",
        "variance_x",
        *user_totals,
        *map(compute_surprisal, _BEHAVIOUR_FEATURES),
    )


def _amount_anomaly_score() -> Column:
    """Return half the squared z-score of the amount relative to the user's other amounts."""
    residual = F.col("x") - F.col("mean_x")
    weight = F.col("user_priced") - 1 + _PRIOR_WEIGHT
    mean_residual = (F.col("user_offsets") - residual) / weight
    sum_squares = (
        F.col("user_squared_offsets")
        - residual**2
        + _PRIOR_WEIGHT * F.col("variance_x")
    )
    variance = F.greatest(sum_squares / weight - mean_residual**2, F.lit(_MIN_VARIANCE))
    return F.coalesce((residual - mean_residual) ** 2 / variance / 2, F.lit(0.0))


def score_transactions(txns: DataFrame) -> DataFrame:
    """Return each row with four surprisal scores, their sum ``anomaly_score`` and the top reason.

    Rows with a null user are scored together as a single user.
    """
    features = _with_features(txns)
    scores = {
        reason: F.col(f"{reason}_surprise")
        for reason in (*_BEHAVIOUR_FEATURES, "amount")
    }
    scored_reasons = [
        F.struct(score.alias("size"), F.lit(reason).alias("reason"))
        for reason, score in scores.items()
    ]
    return (
        skew_join(features, _build_user_profiles(features), _PROFILE_KEYS)
        .withColumn("amount_surprise", _amount_anomaly_score())
        .select(
            *TXN_FIELDS,
            *scores.values(),
            sum(scores.values()).alias("anomaly_score"),
            F.greatest(*scored_reasons)["reason"].alias("main_reason"),
        )
    )
