import hashlib

import duckdb
import pyarrow as pa
import pytest

from swipewatch.llm import queries
from swipewatch.llm.batches import Texts
from swipewatch.llm.exact_dedup import (
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    awkward,
    collect_by_doc_id,
    documents,
    lower,
    generate_text,
    sorted_tuples,
)


def test_sample_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert sorted_tuples(
        queries.exact_copies(spark, sample_dir).collect()
    ) == sorted_tuples(expected)


def test_chunks_cover_text_and_are_stable_after_insertion():
    text = generate_text(1, 5000).encode()
    texts = Texts.of(pa.array([text, b"", b"new " + text]))
    original, empty, shifted = split_into_chunks(texts, 256).to_pylist()
    assert b"".join(original) == text and empty == [b""]
    assert all(64 <= len(chunk) <= 1024 for chunk in original[:-1])
    assert len(set(original) - set(shifted)) <= 2


@pytest.mark.parametrize("digest_bits", [64, 1])
def test_groups_only_equal_texts_despite_hash_collisions(spark, digest_bits):
    text = generate_text(2, 400)
    texts = [
        text,
        text.encode().upper().decode(),
        text + ".",
        text[1:],
        "É",
        "é",
        "ab",
        "ba",
        "AB",
    ]
    actual = collect_by_doc_id(
        find_exact_duplicates(documents(spark, texts), 64, digest_bits)
    )
    assert [actual[doc_id].keep_id for doc_id in range(9)] == [
        1,
        1,
        2,
        3,
        4,
        5,
        8,
        7,
        8,
    ]
    assert [actual[doc_id].group_size for doc_id in range(9)] == [
        2,
        2,
        1,
        1,
        1,
        1,
        2,
        1,
        2,
    ]


def test_deduplicates_edge_case_rows_by_text(spark):
    docs, rows = awkward(spark)
    expected = []
    for i, (doc_id, text) in enumerate(rows):
        group_ids = [
            other_id
            for other_id, other_text in rows
            if lower(other_text) == lower(text)
        ]
        keep_id = max(
            group_ids, key=lambda other_id: -1 if other_id is None else other_id
        )
        is_kept = doc_id == keep_id and rows.index((doc_id, text)) == i
        digest = hashlib.sha256(lower(text).encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group_ids), is_kept, digest))
    assert sorted_tuples(
        find_exact_duplicates(docs).drop("text_key").collect()
    ) == sorted_tuples(expected)

    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_rows = [row for row, result in zip(rows, expected) if result[3]]
    assert sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == sorted_tuples(expected_rows)


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
