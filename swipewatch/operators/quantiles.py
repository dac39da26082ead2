"""Exact quantiles of durations, without sorting or collecting a whole group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.functions.columns import floor_div
from swipewatch.sources.scratch import materialize

_BINS_PER_E_FOLD = 64


def _duration_bin(duration: Column) -> Column:
    """Map a duration to a non-decreasing bin index. Bin width is capped at both 2% and one second."""
    log_bin = F.signum(duration) * F.floor(F.log1p(F.abs(duration)) * _BINS_PER_E_FOLD)
    return log_bin.cast("bigint") + floor_div(duration, utc.to_micros(utc.SECOND))


def compute_duration_profile(
    df: DataFrame,
    keys: Sequence[str],
    duration_us: str,
    percentiles: Mapping[str, int],
    counts: Mapping[str, Column],
) -> DataFrame:
    """Compute ``row_count``, the conditional ``counts`` and ``percentiles`` per non-null key.

    Uses the nearest-rank method: percentile p of n durations has ascending rank ceil(p * n / 100),
    so 100 is the maximum. The first pass builds a histogram and finds the bin containing each rank.
    The second pass sorts the distinct values of those bins only.
    """
    binned_df = df.withColumn("bin", _duration_bin(F.col(duration_us)))
    histogram_df = binned_df.groupBy(*keys, "bin").agg(
        F.count("*").alias("size"),
        *[F.count_if(predicate).alias(name) for name, predicate in counts.items()]
    )
    key_window = Window.partitionBy(*keys)
    target_rank = floor_div(F.col("percent") * F.col("row_count") + 99, 100)
    target_bins_df = materialize(
        histogram_df.withColumns(
            {
                "row_count": F.sum("size").over(key_window),
                "below": F.sum("size").over(key_window.orderBy("bin")) - F.col("size"),
                **{name: F.sum(name).over(key_window) for name in counts},
            }
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("place", target_rank - F.col("below"))
        .filter(F.col("place").between(1, F.col("size")))
    )

    value_counts_df = (
        binned_df.select(*keys, "bin", duration_us)
        .join(target_bins_df, [*keys, "bin"])
        .groupBy(*keys, "row_count", *counts, "percent", "place", duration_us)
        .agg(F.count("*").alias("ties"))
    )
    cumulative_count = F.sum("ties").over(
        Window.partitionBy(*keys, "percent").orderBy(duration_us)
    )
    percentile_aggs = [
        F.min(F.when(F.col("percent") == percent, F.col(duration_us))).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        value_counts_df.withColumn("reached", cumulative_count)
        .filter(F.col("reached") >= F.col("place"))
        .groupBy(*keys, "row_count", *counts)
        .agg(*percentile_aggs)
    )
