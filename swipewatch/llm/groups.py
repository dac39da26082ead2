"""Skew-tolerant joins of group aggregates back to rows, where one key may hold a third of the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.sources.scratch import materialize

_NUM_SALT_BUCKETS = 64


def numbered(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``row`` id, so even duplicates spread across salt buckets."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()))


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_NUM_SALT_BUCKETS)).cast("int")
    )


def aggregate_with_salt_mask(
    df: DataFrame, key: str, salt_by: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``key`` and record each group's salt buckets in a bitmask."""
    salt_mask = F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")
    return _add_salt(df, salt_by).groupBy(key).agg(*agg_exprs, salt_mask)


def join_salted_summary(
    df: DataFrame, summary: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join the result of ``aggregate_with_salt_mask`` back to its source rows.

    Each summary row is replicated once per salt in its mask. A large group is therefore spread over
    many tasks, which adaptive execution may split further, while a singleton costs only one row.
    """
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)),
        lambda salt: F.bit_get("_salts", salt) == 1,
    )
    salted_summary = summary.withColumn("_salt", F.explode(used_salts)).drop("_salts")
    return _add_salt(df, salt_by).join(salted_summary, [key, "_salt"]).drop("_salt")


def text_key() -> Column:
    """Return a hash that distinguishes rows with the same ``doc_id`` but different text."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def filter_kept_documents(
    docs: DataFrame, keep_flags: DataFrame, max_broadcast: int = 100_000
) -> DataFrame:
    """Return the rows of ``docs`` flagged as kept, deduplicated and with all their columns.

    ``keep_flags`` has ``doc_id``, ``text_key`` and ``kept`` for every row; a duplicated row is
    retained if any of its copies is flagged. Each text is shuffled at most once.

    Duplicates compress too well for adaptive execution to detect their skew, so the
    ``max_broadcast`` most duplicated rows bypass the shuffle join and each task sends one copy of
    them. No remaining key can then account for more than ``1 / max_broadcast`` of all rows.
    """
    id_key = F.xxhash64("doc_id").alias("id_key")
    join_keys = ["id_key", "text_key"]
    keyed_docs = docs.select(id_key, text_key(), F.struct("*").alias("row"))
    key_counts = materialize(
        keep_flags.groupBy(id_key, "text_key")
        .agg(F.count("*").alias("n_rows"), F.bool_or("kept").alias("kept"))
        .filter("kept OR n_rows > 1")
    )
    kept_keys = key_counts.filter("kept")
    duplicate_keys = key_counts.filter("n_rows > 1")
    if duplicate_keys.isEmpty():
        return keyed_docs.join(kept_keys, join_keys, "semi").select("row.*")

    hot_keys = materialize(
        duplicate_keys.orderBy(F.desc("n_rows")).limit(max_broadcast)
    )
    regular_docs = keyed_docs.join(F.broadcast(hot_keys), join_keys, "anti").join(
        kept_keys, join_keys, "semi"
    )
    skewed_docs = keyed_docs.join(
        F.broadcast(hot_keys.filter("kept")), join_keys, "semi"
    )
    return (
        regular_docs.dropDuplicates(join_keys)
        .union(skewed_docs.dropDuplicates(join_keys))
        .select("row.*")
    )
