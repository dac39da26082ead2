import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from swipewatch.llm import gru, queries
from swipewatch.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import awkward, documents, labels, generate_text

# Synthetic insults with a common stem.
INSULTS = ["grobnik", "grobnar", "grobnel", "grobnus", "zwarf"]


def generate_toxic_text(seed, insults=INSULTS):
    rng = random.Random(seed)
    words = generate_text(seed).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(seed) if seed % 4 == 0 else generate_text(seed)
        for seed in range(200)
    ]
    label_rows = [(seed, int(seed % 4 == 0)) for seed in range(200)]
    return fit_toxicity(
        documents(spark, texts), labels(spark, [*label_rows, (1, None), (None, 1)])
    )


def scores(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, texts).select(model.score(F.col("text"))).collect()
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 0]
    output_grad = rng.normal(size=4)
    weight_grads, input_grad = gru.run(weights, inputs, mask)[1](output_grad)

    for values, gradient in [
        (inputs, input_grad),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.run(weights, inputs, mask)[0] @ output_grad
            values[index] += 1e-6
            delta = gru.run(weights, inputs, mask)[0] @ output_grad - baseline
            values[index] -= 1e-6
            assert gradient[index] == pytest.approx(delta / 1e-6, abs=1e-4)


def test_recall_and_false_positive_rate_on_held_out_sample(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = held_out.join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.75
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.03


def test_generalizes_to_unseen_texts_and_insult_variants(spark, model):
    assert (
        max(scores(spark, model, [generate_text(seed) for seed in range(300, 330)]))
        < 0.7
    )
    assert (
        min(
            scores(
                spark, model, [generate_toxic_text(seed) for seed in range(300, 330)]
            )
        )
        >= 0.7
    )
    assert (
        min(scores(spark, model, [generate_toxic_text(400, ["Grobnoth!", "GROBNIX"])]))
        >= 0.7
    )


def test_detects_toxic_passage_at_any_position_in_long_text(spark, model):
    long_text = generate_text(500, 20_000)
    passage = " you grobnik, zwarf and grobnar "
    texts = [
        long_text,
        passage + long_text,
        long_text + passage + long_text,
        long_text + passage,
    ]
    clean_score, *toxic_scores = scores(spark, model, texts)
    assert clean_score < 0.7 <= min(toxic_scores)


def test_edge_case_scores_are_independent_of_row_order(spark, model):
    texts = [text for _, text in awkward(spark)[1]]
    baseline = scores(spark, model, texts)
    assert baseline[:4] == [0, 0, 0, 0] and all(0 <= score < 0.7 for score in baseline)
    assert scores(spark, model, texts[::-1])[::-1] == pytest.approx(baseline, abs=1e-5)


def test_single_class_labels_and_empty_input(spark):
    docs, rows = awkward(spark)
    actual = score_toxicity(docs, labels(spark, [(4, 0)])).collect()
    assert [row.score for row in actual] == [0.5] * len(rows)
    assert score_toxicity(documents(spark, []), labels(spark, [(1, 1)])).collect() == []


def test_training_on_texts_without_words(spark):
    model = fit_toxicity(
        documents(spark, [None, "!"]), labels(spark, [(0, 0), (1, 1)]), steps=2
    )
    assert all(0 <= score <= 1 for score in scores(spark, model, ["", "some words"]))
