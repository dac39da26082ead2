import pytest
from pyspark.sql import functions as F

from swipewatch.llm.groups import (
    join_salted_summary,
    filter_kept_documents,
    aggregate_with_salt_mask,
    text_key,
)
from swipewatch.session import configured
from tests.llm.corpus import documents, sorted_tuples

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(40_000).withColumn("key", F.greatest("id", F.lit(19_999)))
    with configured(spark, SHUFFLE_JOIN_SETTINGS):
        sizes_df = aggregate_with_salt_mask(df, "key", "id", F.count("*").alias("size"))
        joined_df = join_salted_summary(df, sizes_df, "key", "id").withColumn(
            "task", F.spark_partition_id()
        )
        assert dict(joined_df.groupBy("size").count().collect()) == {
            1: 20_000,
            20_000: 20_000,
        }
        assert (
            max(size for _, size in joined_df.groupBy("task").count().collect()) < 5000
        )


@pytest.mark.parametrize(
    ("settings", "max_broadcast"), [({}, 100), (SHUFFLE_JOIN_SETTINGS, 1)]
)
def test_filter_returns_each_kept_document_exactly_once(spark, settings, max_broadcast):
    expected_rows = [(1, "single"), (2, "twice"), (3, "shares its id"), (None, None)]
    dropped_rows = [(3, "drop"), (4, "drop"), (4, "drop"), (None, "drop")]
    ids, texts = zip(*expected_rows, *dropped_rows, (2, "twice"), (None, None))
    docs = documents(spark, texts, ids)
    keep_flags_df = docs.select(
        "doc_id", text_key(), (~F.col("text").eqNullSafe("drop")).alias("kept")
    )
    with configured(spark, settings):
        filtered_df = filter_kept_documents(docs, keep_flags_df, max_broadcast)
        assert filtered_df.dtypes == docs.dtypes
        assert sorted_tuples(
            filtered_df.select("doc_id", "text").collect()
        ) == sorted_tuples(expected_rows)
