import random
from itertools import product

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from swipewatch.llm import queries
from swipewatch.llm.piece_model import PieceModel
from swipewatch.llm.sentence_pieces import decode, encode_documents, viterbi
from tests.llm.corpus import awkward, collect_by_doc_id, documents


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return sentencepiece.SentencePieceProcessor(
        str(tokenizer_dir / "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, sample_texts, library):
    actual = collect_by_doc_id(queries.piece_encoding(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        ids = library.encode(text)
        assert actual[doc_id][1:] == (ids, len(ids), True)


def test_concatenated_pieces_and_repeated_chars_match_sentencepiece(
    spark, model, library
):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    texts = ["".join(rng.choices(pieces, k=20)) for _ in range(1000)]
    texts += ["".join(rng.choices(" a=-.\n", k=40)) for _ in range(200)]
    texts += [
        char * size + suffix
        for char in " =a*"
        for size in range(70)
        for suffix in ("", "the")
    ]
    texts += [
        "a" * 100_001,
        " " * 1000 + "end",
        "".join(rng.choices("etaoinshr", k=50_000)),
    ]
    for row in encode_documents(documents(spark, texts), model).collect():
        assert row.token_ids == library.encode(row.text) and row.round_trip, row.text


def test_edge_case_rows_round_trip(spark, model, library):
    docs, rows = awkward(spark)
    actual = encode_documents(
        docs.withColumn("n_tokens", F.lit("old")), model
    ).collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    assert all(
        row.round_trip and row.token_ids == library.encode(row.text or "")
        for row in actual
    )
    assert encode_documents(documents(spark, []), model).collect() == []


def test_encoding_plan_has_single_python_pass(spark, model):
    plan = (
        encode_documents(documents(spark, ["a"]), model)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("over_batches") == 1


def test_decode_handles_special_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁the")
    space_byte_id = library.piece_to_id("<0x20>")
    valid_sequences = [
        [],
        [1, word_id, 2],
        [0, word_id],
        [word_id, word_id],
        [space_byte_id, word_id],
        [258, word_id],
        [1],
    ]
    rows = [[ids] for ids in [*valid_sequences, None, [None, word_id, -5, 10**6]]]
    texts = spark.createDataFrame(rows, "ids array<int>").select(
        decode(F.col("ids"), model)
    )
    assert [row[0] for row in texts.collect()] == [
        *map(library.decode, valid_sequences),
        "",
        "the",
    ]


def test_viterbi_finds_highest_scoring_unigram_segmentation():
    rng = random.Random(1)
    pieces = ["a", "b", "ab", "ba", "aa", "bab", "abba"]
    scores = {piece: -rng.uniform(1, 4) for piece in pieces}
    vocab = {piece: (i, scores[piece]) for i, piece in enumerate(pieces)}
    unigram = PieceModel(vocab, range(7, 263), [b""] * 263, merged=False)

    def best_score(word):
        prefixes = (piece for piece in pieces if word.startswith(piece))
        return max(
            (scores[prefix] + best_score(word[len(prefix) :]) for prefix in prefixes),
            default=0,
        )

    words = np.array(list(product([0, 1], repeat=7)))
    for word, token_ids in zip(words, viterbi(unigram, words)):
        text = "".join(pieces[i] for i in word)
        segmentation = [pieces[i] for i in token_ids[token_ids >= 0]]
        assert "".join(segmentation) == text
        assert sum(map(scores.get, segmentation)) == pytest.approx(best_score(text))
