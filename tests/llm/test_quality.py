import numpy as np
import pyarrow as pa
import pytest

from swipewatch.llm import queries
from swipewatch.llm.batches import Texts
from swipewatch.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    drop_low_quality,
    fit_quality,
    fit_isotonic_curve,
    score_quality,
)
from swipewatch.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, awkward, documents, labels, generate_text

GOOD_TEXTS = [generate_text(seed, 40 + seed) for seed in range(40)]
JUNK_TEXTS = [
    generate_text(seed).replace(" ", " $$$ ") if seed % 2 else "buy " * seed
    for seed in range(40, 60)
]
KNOWN_LABELS = [(doc_id, int(doc_id < 40)) for doc_id in range(60)]


def compute_statistics(texts):
    return compute_text_statistics(Texts.of(pa.array([text or "" for text in texts])))


def test_accuracy_on_held_out_sample(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out = queries.quality_scores(spark, sample_dir).filter("held_out")
    rows = held_out.join(labels_df, "doc_id").collect()
    assert len(rows) > 100
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.98


def test_statistics_for_short_text():
    stats = dict(zip(STATISTICS, compute_statistics(["a b c\nA b c\n42 x"])[0]))
    assert np.expm1(stats["log_words"]) == pytest.approx(8)
    assert stats["repeated_words"] ** 2 == pytest.approx(3 / 8)
    assert stats["repeated_triples"] ** 2 == pytest.approx(1 / 8)
    assert stats["words_without_letters"] ** 2 == pytest.approx(1 / 8)
    assert stats["digits"] ** 2 == pytest.approx(2 / 16)


def test_statistics_are_independent_of_batching():
    unbatched = np.vstack([compute_statistics([text]) for text in EDGE_CASE_TEXTS])
    assert np.allclose(compute_statistics(EDGE_CASE_TEXTS), unbatched)


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 8192, seed=0)(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert abs(features @ features.T - kernel).max() < 0.05


def test_distributed_ridge_fit_matches_local_solution(spark):
    model = fit_quality(
        compute_document_statistics(documents(spark, GOOD_TEXTS + JUNK_TEXTS)),
        labels(spark, KNOWN_LABELS),
        32,
    )
    features = model.features(compute_statistics(GOOD_TEXTS + JUNK_TEXTS))
    target = np.array([label for _, label in KNOWN_LABELS]) - 2 / 3
    expected = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(32), features.T @ target
    )
    assert np.allclose(model.weights, expected)


def test_isotonic_calibration_pools_adjacent_violators():
    scores, probabilities = fit_isotonic_curve(
        [(0.1, 2, 0), (0.4, 2, 2), (0.5, 6, 2), (0.9, 1, 1)]
    )
    assert list(zip(scores, probabilities)) == [
        (0.1, 0),
        (0.4, 0.5),
        (0.5, 0.5),
        (0.9, 1),
    ]


def test_filter_drops_unlabelled_junk_and_preserves_columns(spark):
    docs = documents(
        spark, [*GOOD_TEXTS, *JUNK_TEXTS, generate_text(99), "spam " * 70, None]
    )
    filtered_df = drop_low_quality(
        docs, labels(spark, [*KNOWN_LABELS, (0, 1), (1, None), (None, 0), (999, 0)])
    )
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} - {62} == {*range(40), 60}


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(4, 1), (100, 1)], 1.0)])
def test_edge_case_rows_get_constant_score_when_a_class_is_missing(spark, known, score):
    docs, rows = awkward(spark)
    scores = score_quality(docs, labels(spark, known)).collect()
    assert [row.score for row in scores] == [score] * len(rows)


def test_empty_input(spark):
    assert (
        score_quality(documents(spark, []), labels(spark, KNOWN_LABELS)).collect() == []
    )
