"""Skew tests: no task reads a whole hot key when a third of rows share a source, text or row."""

import pytest
from pyspark.sql import functions as F

from swipewatch.llm import exact_dedup, queries, simhash
from swipewatch.session import configured
from swipewatch.sources.scratch import materialize
from tests.task_log import LARGE_SCALE_SETTINGS, rows_read_per_task

ROWS = 60_000
HOT_ROWS = ROWS // 3
SMALL_SPLIT_SETTINGS = LARGE_SCALE_SETTINGS | {
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Write a synthetic skewed dataset and return its directory.

    A third of the rows are identical, a third share a text under distinct IDs, the rest are unique.
    """
    data_dir = tmp_path_factory.mktemp("hot")
    row_id = F.col("id")
    text = F.when(row_id % 3 == 0, "again").when(row_id % 3 == 1, "copy")
    docs = spark.range(0, ROWS, 1, 8).select(
        F.when(row_id % 3 == 0, 0).otherwise(row_id).alias("doc_id"),
        text.otherwise(row_id.cast("string")).alias("text"),
        F.lit("en").alias("lang"),
        F.lit("src0").alias("source"),
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    label = (F.col("doc_id") % 2).cast("int")
    labels_df = docs.select("doc_id", label.alias("quality"), label.alias("toxic"))
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def collect_and_assert_no_skew(spark, query):
    """Return the materialized query result, asserting every task read under ``HOT_ROWS / 2``."""
    results = []

    def materialize_query():
        results.append(materialize(query()))
        return results[0]

    with configured(spark, SMALL_SPLIT_SETTINGS):
        assert 0 < max(rows_read_per_task(spark, materialize_query)) < HOT_ROWS / 2
    return results[0]


@pytest.mark.parametrize(
    "query", [queries.token_counts, queries.quality_scores, queries.exact_copies]
)
def test_query_preserves_row_count_without_skew(spark, hot_dir, query):
    assert (
        collect_and_assert_no_skew(spark, lambda: query(spark, hot_dir)).count() == ROWS
    )


def test_exact_dedup_keeps_one_row_per_text(spark, hot_dir):
    docs = queries.read_documents(spark, hot_dir)
    deduped_df = collect_and_assert_no_skew(
        spark, lambda: exact_dedup.drop_exact_duplicates(docs)
    )
    assert (
        deduped_df.count()
        == deduped_df.select("text").distinct().count()
        == HOT_ROWS + 2
    )


def test_near_dedup_keeps_one_row_per_group(spark, hot_dir):
    docs = queries.read_documents(spark, hot_dir).filter(
        "doc_id % 3 < 2 OR doc_id < 6000"
    )
    deduped_df = collect_and_assert_no_skew(
        spark, lambda: simhash.drop_near_duplicates(docs)
    )
    assert deduped_df.count() == deduped_df.select("text").distinct().count() == 2002


def test_mixes_single_source_without_skew(spark, hot_dir):
    sampled_df = collect_and_assert_no_skew(
        spark, lambda: queries.source_mixture(spark, hot_dir)
    )
    assert 0 < sampled_df.count() <= queries.MIXTURE_BUDGET * ROWS
