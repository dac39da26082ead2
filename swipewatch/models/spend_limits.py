"""High-spend limits per merchant category, computed by iterative sigma clipping."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.columns import is_finite
from swipewatch.sources.scratch import materialize, new_scratch_path

_TOLERANCE = 1e-9


def compute_category_limits(txns: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute category limits at ``num_stddevs`` standard deviations above the mean log amount.

    Amounts above the limit are removed and the limit is recomputed until convergence;
    ``round_count`` is the number of iterations that removed rows. Each iteration is one scan of two
    columns with a partial aggregate. Removed rows are never stored, since one cutoff per category
    identifies them all.
    """
    amounts = txns.filter(
        F.col("merchant_category").isNotNull()
        & is_finite("amount")
        & (F.col("amount") > 0)
    ).select("merchant_category", "amount", F.log("amount").alias("x"))
    bound = F.avg("x") + num_stddevs * F.stddev_pop("x")
    limit = F.when(F.min("amount") == F.max("amount"), F.max("amount")).otherwise(
        F.exp(bound)
    )

    scratch_path = new_scratch_path(txns.sparkSession, "clipping")
    remaining = amounts
    for iteration in count():
        stats = remaining.groupBy("merchant_category").agg(
            F.lit(iteration).alias("round_count"),
            F.count("*").alias("kept_count"),
            limit.alias("spend_limit"),
            F.when(F.max("x") > bound + _TOLERANCE, bound + _TOLERANCE).alias("cutoff"),
        )
        unconverged = materialize(stats, f"{scratch_path}/{iteration}").filter(
            F.col("cutoff").isNotNull()
        )
        if unconverged.isEmpty():
            break
        cutoffs = unconverged.select("merchant_category", "cutoff")
        remaining = amounts.join(cutoffs, "merchant_category").filter(
            F.col("x") <= F.col("cutoff")
        )

    all_stats = txns.sparkSession.read.schema(stats.schema).parquet(f"{scratch_path}/*")
    return all_stats.groupBy("merchant_category").agg(
        F.max("kept_count").alias("row_count"),
        F.min("kept_count").alias("kept_count"),
        F.max("round_count").alias("round_count"),
        F.max_by("spend_limit", "round_count").alias("spend_limit"),
    )
