"""User segmentation by spending behaviour, using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.functions.columns import is_finite
from swipewatch.sources.scratch import materialize

FEATURES = ["activity", "spend", "night_share", "reach"]

_NIGHT_END_HOUR = 6


def compute_user_features(txns: DataFrame) -> DataFrame:
    """Compute per-user features for transaction count, spend, night share and country count."""
    return (
        txns.filter(
            F.col("user_id").isNotNull() & is_finite("amount") & (F.col("amount") > 0)
        )
        .groupBy("user_id")
        .agg(
            F.log(F.count("*")).alias("activity"),
            F.avg(F.log1p("amount")).alias("spend"),
            F.avg((utc.utc_hour("event_time") < _NIGHT_END_HOUR).cast("int")).alias(
                "night_share"
            ),
            F.log(F.count_distinct("country") + 1).alias("reach"),
        )
    )


def segment_users(txns: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's features and ``segment``. Clustering weights all four features equally."""
    users = materialize(compute_user_features(txns))
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(users)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled = scaler.transform(vectors)
    # Unlike the block solver, the row solver handles fewer distinct users than segments.
    k_means = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row")
    segment = F.col("prediction").alias("segment")
    return k_means.fit(scaled).transform(scaled).select(*users.columns, segment)
