import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm import context_mixing, queries
from swipewatch.llm.batches import Texts
from swipewatch.llm.context_mixing import fit_context_model, score_documents
from swipewatch.llm.gru import sigmoid
from swipewatch.llm.unigram import count_words, score_words
from tests.llm.corpus import (
    awkward,
    collect_by_doc_id,
    documents,
    generate_text,
    sorted_tuples,
    split_words,
)


def reference_unigram(train_texts):
    counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in [*split_words(text), None]]
        probs = [
            (count + 0.1) / (total + 0.1 * (len(counts) + 1)) for count in token_counts
        ]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            math.fsum(map(math.log10, probs)),
        )

    return score


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(
        documents(spark, [generate_text(seed) for seed in range(200)])
    )


def scores(model, texts):
    return model._scores(Texts.of(pa.array(texts))).to_numpy()


def test_sample_matches_reference_unigram_and_compresses_well(
    spark, sample_dir, sample_texts
):
    held_out = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    score = reference_unigram(
        text for doc_id, text in sample_texts.items() if doc_id not in held_out
    )
    actual = collect_by_doc_id(queries.language_model_scores(spark, sample_dir))
    assert actual.keys() == sample_texts.keys()
    for doc_id, row in actual.items():
        assert row[1:6] == pytest.approx(
            (doc_id in held_out, *score(sample_texts[doc_id]))
        )
    assert np.mean([actual[doc_id].bits_per_byte for doc_id in held_out]) < 2.5


@pytest.mark.parametrize("max_frequent", [0, 3])
def test_edge_case_scores_are_independent_of_frequent_word_limit(spark, max_frequent):
    docs, rows = awkward(spark)
    score = reference_unigram(
        text for doc_id, text in rows if doc_id is not None and doc_id % 2 == 0
    )
    actual_df = score_words(
        docs, count_words(docs.filter("doc_id % 2 = 0")), max_frequent=max_frequent
    )
    expected = sorted_tuples((doc_id, *score(text)) for doc_id, text in rows)
    for row, expected_row in zip(
        sorted_tuples(actual_df.collect()), expected, strict=True
    ):
        assert row == pytest.approx(expected_row)


@pytest.mark.parametrize("context", [b" kal", b"zzzz", b"\xff\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(model, context):
    logits, _ = model._predict(np.arange(256) + (int.from_bytes(context) << 8))
    assert sigmoid(logits).prod(axis=1).sum(axis=0) == pytest.approx(1, abs=1e-4)


def test_scores_match_bitwise_reference_coder(model):
    text = generate_text(300, 150)
    padded = b"\xff" * 4 + text.encode().lower() + b"\xff"
    weights = np.full(4, 0.25)
    log_prob = 0
    events = np.array(
        [int.from_bytes(padded[i : i + 5]) for i in range(len(padded) - 4)]
    )
    for start in range(0, len(events), 256):
        gradient = 0
        for inputs in model._predict(events[start : start + 256])[0].reshape(-1, 4):
            prob = sigmoid(inputs @ weights)
            log_prob = log_prob + math.log10(prob)
            gradient = gradient + (1 - prob) * inputs
        weights += np.clip(2e-4 * gradient, -0.02, 0.02)
    assert scores(model, ["other", text, "", "x" * 2000])[1] == pytest.approx(
        log_prob, rel=1e-4
    )


def test_training_and_per_document_adaptation_improve_scores(model, monkeypatch):
    in_domain = [generate_text(seed) for seed in range(300, 320)]
    out_of_domain = [generate_text(1, 2000)[::-1]]
    untrained = context_mixing.ContextModel.untrained(model.counts)
    assert scores(model, in_domain).sum() > scores(untrained, in_domain).sum()
    assert (
        scores(model, in_domain) > scores(model, [text[::-1] for text in in_domain])
    ).all()

    adapted_scores = scores(model, out_of_domain)
    monkeypatch.setattr(context_mixing, "_DOCUMENT_RATE", 0)
    assert adapted_scores > scores(model, out_of_domain)


def reference_bit_contexts(text):
    """Yield ``(context, bit prefix including the current bit)`` for each byte, bit and order."""
    padded = b"\xff" * 4 + text.encode().lower() + b"\xff"
    for i in range(4, len(padded)):
        for shift in range(7, -1, -1):
            for order in range(5):
                yield padded[i - order : i], (padded[i] | 0x100) >> shift


def test_context_counts_do_not_collide(spark):
    # Synthetic strings of random characters produce many distinct contexts.
    rng = random.Random(0)
    seen, unseen = (
        "".join(rng.choices("abcdefgh éßжя語🙂\0", k=size)) for size in (4000, 300)
    )
    counts = Counter(reference_bit_contexts(seen))
    text = seen[:300] + unseen
    expected = [
        math.log((counts[context, bits] + 0.3) / (counts[context, bits ^ 1] + 0.3))
        for context, bits in reference_bit_contexts(text)
    ]
    events, _ = context_mixing._encode_events(Texts.of(pa.array([text])))
    _, ((_, inputs), *_) = fit_context_model(documents(spark, [seen]))._predict(events)
    np.testing.assert_allclose(inputs.ravel(), expected, atol=1e-5)


@pytest.mark.parametrize("max_frequent", [0, 300])
def test_edge_case_scores_are_independent_of_frequent_context_limit(
    spark, monkeypatch, max_frequent
):
    monkeypatch.setattr(context_mixing, "_SCORING_BYTES", 20_000)
    monkeypatch.setattr(context_mixing, "_EVENTS_PER_SHARD", 1000)
    docs = awkward(spark)[0].union(
        documents(spark, [generate_text(seed) for seed in range(20)])
    )
    train_df = docs.filter("doc_id % 2 = 0")
    model = fit_context_model(train_df, max_frequent)
    assert len(model.counts.grams) <= max_frequent < model.rare.count()

    actual_df = score_documents(docs, train_df, max_frequent)
    expected_df = score_documents(docs, train_df)
    assert actual_df.dtypes == expected_df.dtypes
    for row, expected_row in zip(
        sorted_tuples(actual_df.collect()),
        sorted_tuples(expected_df.collect()),
        strict=True,
    ):
        assert row == pytest.approx(expected_row)


def test_empty_input_with_joined_contexts(spark):
    assert score_documents(documents(spark, []), awkward(spark)[0], 0).collect() == []


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs, rows = awkward(spark)
    actual = score_documents(docs, documents(spark, [])).collect()
    assert [row.bits_per_byte for row in actual] == pytest.approx(
        [8] * len(rows), rel=1e-4
    )
    assert {(row.n_known, row.train_tokens, row.base_score) for row in actual} == {
        (0, 0, 0)
    }


def test_empty_input(spark):
    assert score_documents(documents(spark, []), awkward(spark)[0]).collect() == []
