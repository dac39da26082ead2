"""Training label deduplication and holdout fold assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(n_folds: int, fold: int) -> Column:
    """Return true if CRC-32 of the stringified ``doc_id`` maps to ``fold``, or if the id is null."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return F.coalesce(assigned_fold == fold, F.lit(True))


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` (0 or 1) per ``doc_id``, dropping nulls and resolving conflicts to 1."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(F.col("label").cast("int")).alias("label"))
    )
