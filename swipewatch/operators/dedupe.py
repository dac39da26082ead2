"""Deduplication operators that keep one row per key.

Deduplication uses an aggregate, so partial aggregation collapses duplicates before the shuffle,
even for hot keys. Each row is packed into a struct, so values from different duplicates are never
mixed. Null keys are treated as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.schemas import ALERT_KEY, TXN_FIELDS


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    count_as: str | None,
    where: Column | None,
) -> DataFrame:
    row_struct = F.struct(*[c for c in df.columns if c not in keys])
    if where is not None:
        row_struct = F.when(where, row_struct)
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    deduped_df = df.groupBy(*keys).agg(
        agg_func(row_struct, sort_key).alias("_row"), F.count("*").alias("_copies")
    )

    columns = [c if c in keys else F.col("_row")[c].alias(c) for c in df.columns]
    if count_as:
        columns.append(F.col("_copies").alias(count_as))
    return deduped_df.filter(F.col("_row").isNotNull()).select(*columns)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Return the first row per key by ``order``, adding the key's row count as ``count_as`` if set.

    ``where`` filters the deduplicated rows. It is equivalent to filtering afterwards, but avoids
    shuffling the remaining columns of rows that fail the predicate.
    """
    return _deduplicate_by_key(df, keys, order, F.min_by, count_as, where)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key by ``order``, adding the key's row count as ``count_as`` if set."""
    return _deduplicate_by_key(df, keys, order, F.max_by, count_as, None)


def first_per_new_key(
    df: DataFrame,
    seen_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Like ``first_per_key``, but exclude keys already present in ``seen_df``.

    Seen keys are unioned in as rows that sort first, which avoids the second shuffle that an anti
    join would need.
    """
    combined_df = df.withColumn("_unseen", F.lit(True)).unionByName(
        seen_df.select(*keys, F.lit(False).alias("_unseen")), allowMissingColumns=True
    )
    predicate = F.col("_unseen") if where is None else F.col("_unseen") & where
    return first_per_key(combined_df, keys, ["_unseen", *order], where=predicate).drop(
        "_unseen"
    )


def deduplicate_arrivals(
    feed: DataFrame,
    fields: Sequence[str] = TXN_FIELDS,
    count_as: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Return each transaction's first arrival in the typed feed: arrival_id, txn_id and ``fields``."""
    projected_df = feed.select(
        "arrival_id", "txn_id", *[c for c in fields if c != "txn_id"]
    )
    return first_per_key(projected_df, ["txn_id"], ["arrival_id"], count_as, where)


def first_alerts(alerts: DataFrame, fields: Sequence[str] = TXN_FIELDS) -> DataFrame:
    """Keep the earliest row per alert, with the number of dropped duplicates as ``removed_count``."""
    required_cols = {"alert_id", "detected_at", *ALERT_KEY, *fields}
    projected_df = alerts.select(*[c for c in alerts.columns if c in required_cols])
    deduped_df = first_per_key(
        projected_df, ALERT_KEY, ["detected_at", "alert_id"], count_as="row_count"
    )
    return deduped_df.withColumn("removed_count", F.col("row_count") - 1).drop(
        "row_count"
    )
