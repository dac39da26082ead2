"""Quality classifier using kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Training uses every
labelled document: each task computes partial sums of the normal equations, Spark aggregates them,
and only one small matrix is collected and solved on the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import Texts, build_list_array, map_texts, text_or_empty
from swipewatch.llm.labels import deduplicate_labels
from swipewatch.llm.text_statistics import STATISTICS, compute_text_statistics
from swipewatch.operators.skew import skew_join
from swipewatch.sources.scratch import materialize

# Added to each standard deviation so that low-variance statistics do not amplify noise.
_MIN_STDDEV = 0.05
_NUM_SCORE_BINS = 200


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return build_list_array(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner product approximates ``exp(-|(x - y) / width|^2 / 2)``."""

    frequencies: np.ndarray

    @classmethod
    def draw(cls, width: np.ndarray, n_features: int, seed: int) -> "FourierFeatures":
        samples = np.random.default_rng(seed).normal(size=(len(width), n_features // 2))
        return cls(samples / width[:, None])

    def __call__(self, points: np.ndarray) -> np.ndarray:
        angles = points @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """The ridge score is ``base_rate + features @ weights``; ``curve`` maps it to a probability."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    curve: tuple[np.ndarray, np.ndarray]

    def _probabilities(self, statistics: np.ndarray) -> pa.Array:
        ridge_scores = self.base_rate + self.features(statistics) @ self.weights
        return pa.array(np.interp(ridge_scores, *self.curve))

    def score_text(self, text: Column) -> Column:
        """Return the probability that a text is high quality, including null and empty texts."""
        return map_texts(
            lambda texts: self._probabilities(compute_text_statistics(texts)),
            text,
            "double",
        )

    def score_statistics(self, statistics: Column) -> Column:
        """Score the output of ``compute_document_statistics`` to avoid rereading the texts."""

        def score(values: pa.Array) -> pa.Array:
            return self._probabilities(_to_matrix(values))

        return F.arrow_udf(score, "double")(statistics)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for each row, materialized to shared storage."""

    def compute_statistics(texts: Texts) -> pa.Array:
        return _to_list_array(compute_text_statistics(texts))

    statistics_col = map_texts(compute_statistics, text_or_empty(), "array<double>")
    return materialize(docs.select("doc_id", statistics_col.alias("statistics")))


def _accumulate_normal_equations(
    features: FourierFeatures, base_rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of one partition's ``Z'Z``, with ``Z'y`` appended as the last column."""
    total = None
    for batch in batches:
        design = features(_to_matrix(batch["statistics"]))
        batch_sum = design.T @ np.column_stack(
            [design, batch["label"].to_numpy() - base_rate]
        )
        total = batch_sum if total is None else total + batch_sum
    if total is not None:
        yield pa.record_batch(
            {"row": np.arange(len(total)), "sums": _to_list_array(total)}
        )


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> np.ndarray:
    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                batch["sums"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
        yield pa.record_batch(
            {"row": batch["row"][:1], "sums": _to_list_array(total[None])}
        )

    schema = "row long, sums array<double>"
    n_features = 2 * features.frequencies.shape[1]
    partial_sums = examples.mapInArrow(
        partial(_accumulate_normal_equations, features, base_rate), schema
    )
    equations = np.zeros((n_features, n_features + 1))
    for row, sums in (
        partial_sums.groupBy("row").applyInArrow(merge_sums, schema).collect()
    ):
        equations[row] = sums
    return equations


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix by Gauss-Jordan elimination (no pivoting needed).

    Multithreaded ``np.linalg.inv`` can hang in a process that has forked to start the JVM.
    """
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for i in range(len(matrix)):
        pivot_row = augmented[i] / augmented[i, i]
        augmented -= augmented[:, i, None] * pivot_row
        augmented[i] = pivot_row
    return augmented[:, len(matrix) :].copy()


def fit_isotonic_curve(
    bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm.

    Takes (score, example count, positive count) bins and returns the knots of the fitted curve.
    """
    pools = []
    for score, n_examples, n_positives in sorted(bins):
        min_score = score
        while pools and pools[-1][3] * n_examples >= n_positives * pools[-1][2]:
            min_score, _, prev_examples, prev_positives = pools.pop()
            n_examples, n_positives = (
                n_examples + prev_examples,
                n_positives + prev_positives,
            )
        pools.append((min_score, score, n_examples, n_positives))
    knots = {
        x: n_positives / n_examples
        for *bounds, n_examples, n_positives in pools
        for x in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def fit_quality(
    doc_statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    kernel_width: float = 6.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on all labelled rows of ``compute_document_statistics``.

    Labels are joined on ``doc_id``, and a ``label`` of 1 means high quality. ``kernel_width`` is
    measured in corpus-wide standard deviations. Calibration uses leave-one-out scores, which have a
    closed form in ridge regression, so no holdout set is needed. Duplicate rows count once. If only
    one class is present, every text gets that class; with no examples, every text scores 0.5.
    """
    stddev_exprs = [
        F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS))
    ]
    stddevs = np.nan_to_num(np.array(doc_statistics.agg(*stddev_exprs).first(), float))
    features = FourierFeatures.draw(
        kernel_width * (stddevs + _MIN_STDDEV), n_features, seed
    )

    labelled = skew_join(
        doc_statistics.distinct(), deduplicate_labels(labels), ["doc_id"], "inner"
    )
    examples = materialize(labelled.drop("doc_id"))
    base_rate = examples.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]
    equations = _build_normal_equations(examples, features, base_rate)
    inverse = _invert_matrix(equations[:, :-1] + ridge * np.eye(len(equations)))
    weights = inverse @ equations[:, -1]

    def bin_leave_one_out_scores(statistics: pa.Array, label: pa.Array) -> pa.Array:
        design = features(_to_matrix(statistics))
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        scores = (base_rate + design @ weights - leverage * label.to_numpy()) / (
            1 - leverage
        )
        return pa.array(
            np.round(np.clip(scores, -1, 2) * _NUM_SCORE_BINS) / _NUM_SCORE_BINS
        )

    score_bin = F.arrow_udf(bin_leave_one_out_scores, "double")("statistics", "label")
    bins = (
        examples.withColumn("step", score_bin)
        .groupBy("step")
        .agg(F.count("*"), F.sum("label"))
    )
    curve = fit_isotonic_curve(
        [tuple(row) for row in bins.collect()] or [(base_rate, 2, 1)]
    )
    return QualityModel(features, weights, base_rate, curve)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents and return ``doc_id`` and ``score`` (0 to 1) for every row.

    Scores depend only on the text. Null and duplicate ids are passed through.
    """
    doc_statistics = compute_document_statistics(docs)
    score = fit_quality(doc_statistics, labels).score_statistics(F.col("statistics"))
    return doc_statistics.select("doc_id", score.alias("score"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns. No text is shuffled."""
    return docs.filter(
        fit_quality(compute_document_statistics(docs), labels).score_text(
            text_or_empty()
        )
        >= threshold
    )
