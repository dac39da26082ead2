import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swipewatch.llm import queries
from swipewatch.llm.batches import Texts
from swipewatch.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    awkward,
    collect_by_doc_id,
    documents,
    sorted_tuples,
)


def reference_token_counter(path):
    if path.suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def byte_bpe(tokenizer_dir):
    return tokenizer_dir / "byte_bpe_50k.json"


def test_sample_counts_match_reference_tokenizer(
    spark, sample_dir, sample_texts, byte_bpe
):
    reference_count = reference_token_counter(byte_bpe)
    expected = [
        (doc_id, len(text.encode()), (n := reference_count(text)), n > 512)
        for doc_id, text in sample_texts.items()
    ]
    assert sorted_tuples(
        queries.token_counts(spark, sample_dir).collect()
    ) == sorted_tuples(expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_for_each_tokenizer_type(tokenizer_dir, name):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    counts = TokenCounter(tokenizer_dir / name)(Texts.of(pa.array(texts)))
    assert counts.to_pylist() == list(
        map(reference_token_counter(tokenizer_dir / name), texts)
    )


def test_per_word_counting_matches_full_text_tokenization(byte_bpe):
    counter = TokenCounter(byte_bpe)
    reference_count = reference_token_counter(byte_bpe)
    parts = st.sampled_from([*" \n\ta7é\xa0", "  ", "the", "'s", "<|endoftext|>"])

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(parts | st.text(max_size=2)).map("".join), min_size=1, max_size=4
        )
    )
    def assert_counts_match(texts):
        assert counter(Texts.of(pa.array(texts))).to_pylist() == list(
            map(reference_count, texts)
        )

    assert_counts_match()


def test_counts_edge_case_rows_and_caches_each_text_once(spark, tmp_path, byte_bpe):
    docs, rows = awkward(spark)
    reference_count = reference_token_counter(byte_bpe)
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text))
        for doc_id, text in rows
    ]
    assert sorted_tuples(
        count_tokens(docs, byte_bpe, str(tmp_path)).collect()
    ) == sorted_tuples(expected)
    assert spark.read.parquet(str(tmp_path)).count() == len(
        {text or "" for _, text in rows}
    )


def test_reuses_cached_counts_and_appends_only_misses(
    spark, tmp_path, tokenizer_dir, byte_bpe
):
    seed_dir = str(tmp_path / "first")
    cache_dir = str(tmp_path / "cache")
    count_tokens(documents(spark, ["known text"]), byte_bpe, seed_dir)
    # Cache a sentinel count twice. No tokenizer would return it, so it identifies a cache hit.
    sentinel_df = spark.read.parquet(seed_dir).withColumn(
        "n_tokens", F.lit(999).cast("long")
    )
    sentinel_df.union(sentinel_df).write.partitionBy("tokenizer", "run").parquet(
        cache_dir
    )

    docs = documents(spark, ["known text", "new", "new"])
    counts = count_tokens(docs, byte_bpe, cache_dir).collect()
    assert sorted_tuples(counts) == [(0, 10, 999), (1, 3, 1), (2, 3, 1)]
    assert spark.read.parquet(cache_dir).count() == 3
    assert (
        collect_by_doc_id(
            count_tokens(docs, tokenizer_dir / "piece_bpe_32k.model", cache_dir)
        )[0].n_tokens
        == 2
    )


def test_empty_input(spark, tmp_path, byte_bpe):
    assert count_tokens(documents(spark, []), byte_bpe, str(tmp_path)).collect() == []
