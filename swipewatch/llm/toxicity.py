"""Toxicity scoring with a bidirectional GRU over overlapping sliding windows of a text.

Each word's input vector concatenates a learned word embedding, the mean of its learned character
embeddings, and the log-odds features of its cues. Attention pooling reduces each window to a logit,
and log-sum-exp pooling over the windows gives the document score, so a toxic passage contributes
regardless of its position.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm import gru
from swipewatch.llm.batches import (
    Texts,
    map_texts,
    lengths_to_offsets,
    get_parent_indices,
    text_or_empty,
)
from swipewatch.llm.labels import deduplicate_labels
from swipewatch.llm.word_cues import N_CUES, CueCounts, hash_cues, split_words
from swipewatch.sources.scratch import materialize

WINDOW_WORDS, STRIDE_WORDS = 32, 24

_HIDDEN, _EMBEDDING, _WORD_BUCKETS = 8, 4, 4096
_WINDOW_BATCH_SIZE = 512
# Weight of the log(window count) penalty: long texts have more windows that score high by chance.
_LENGTH_DISCOUNT = 0.75
_TEXTS_PER_STEP = 8
_NETWORK_RATE = 0.03
_EMBEDDING_RATE = 0.01


class _WindowBatch:
    """A batch of texts split into sliding word windows. A text with no words has one empty window."""

    def __init__(self, texts: Texts):
        self.words, word_indices, word_offsets = split_words(texts)
        excess_words = np.maximum(np.diff(word_offsets) - WINDOW_WORDS, 0)
        self.first = lengths_to_offsets(1 + -(-excess_words // STRIDE_WORDS))
        self.text = get_parent_indices(self.first)
        window_idx = np.arange(len(self.text)) - self.first[self.text]
        pos = (
            word_offsets[self.text]
            + STRIDE_WORDS * window_idx
            + np.arange(WINDOW_WORDS)[:, None]
        )
        # Indices into the distinct words, with shape (position, window); -1 marks padding.
        self.places = np.append(word_indices, -1)[
            np.where(pos < word_offsets[self.text + 1], pos, -1)
        ]
        self.cues = hash_cues(self.words)
        self.buckets = self.cues[:, 0] % _WORD_BUCKETS

    def pool(self, logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability and each window's softmax weight within its text."""
        max_logits = np.maximum.reduceat(logits, self.first[:-1])
        weights = np.exp(logits - max_logits[self.text])
        total = np.add.reduceat(weights, self.first[:-1])
        pooled = (
            max_logits + np.log(total) - _LENGTH_DISCOUNT * np.log(np.diff(self.first))
        )
        return gru.sigmoid(pooled), weights / total[self.text]


@dataclass(frozen=True)
class ToxicityModel:
    cues: CueCounts
    weights: gru.Weights

    def score(self, text: Column) -> Column:
        """Score toxicity from 0 to 1, assuming balanced classes. A text with no words scores 0."""
        return map_texts(self._scores, text, "double")

    def _word_vectors(
        self, windows: _WindowBatch, own_label: int | None = None
    ) -> np.ndarray:
        """Build an input vector for each distinct word, plus a final zero row for padding."""
        words = windows.words
        char_sums = np.add.reduceat(
            self.weights["characters"][words.data], words.offsets[:-1]
        )
        features = [
            self.weights["words"][windows.buckets],
            char_sums / words.lengths[:, None],
            self.cues.evidence(windows.cues, own_label),
        ]
        return np.pad(np.hstack(features, dtype=np.float32), ((0, 1), (0, 0)))

    def _run(self, vectors: np.ndarray, word_indices: np.ndarray):
        return gru.run(
            self.weights, vectors.take(word_indices, axis=0).mT, word_indices >= 0
        )

    def _scores(self, texts: Texts) -> pa.Array:
        windows = _WindowBatch(texts)
        vectors = self._word_vectors(windows)
        logits = [
            self._run(vectors, windows.places[:, start : start + _WINDOW_BATCH_SIZE])[0]
            for start in range(0, len(windows.text), _WINDOW_BATCH_SIZE)
        ]
        has_words = windows.places[0, windows.first[:-1]] >= 0
        return pa.array(
            windows.pool(np.concatenate(logits))[0] * has_words, pa.float64()
        )

    def _learn(self, texts: Texts, label: int) -> gru.Weights:
        """Update the embeddings with one SGD step on log loss and return the network gradients."""
        windows = _WindowBatch(texts)
        vectors = self._word_vectors(windows, label)
        logits, backward = self._run(vectors, windows.places)
        probabilities, window_weights = windows.pool(logits)
        grad_logits = (
            (probabilities - label)[windows.text] * window_weights / len(texts)
        )
        gradients, grad_inputs = backward(grad_logits.astype(np.float32))

        words = windows.words
        row_indices = windows.places.ravel() % len(vectors)
        for dim in range(_EMBEDDING):
            grad_words, grad_char_means = (
                np.bincount(row_indices, grad_inputs[:, column].ravel(), len(vectors))[
                    :-1
                ]
                for column in (dim, _EMBEDDING + dim)
            )
            grad_buckets = np.bincount(windows.buckets, grad_words, _WORD_BUCKETS)
            grad_chars = np.repeat(grad_char_means / words.lengths, words.lengths)
            grad_bytes = np.bincount(words.data, grad_chars, 256)
            self.weights["words"][:, dim] -= _EMBEDDING_RATE * grad_buckets
            self.weights["characters"][:, dim] -= _EMBEDDING_RATE * grad_bytes
        return gradients

    @classmethod
    def train(
        cls, cues: CueCounts, texts_by_label: list[pa.Array], steps: int, seed: int
    ) -> "ToxicityModel":
        """Train on class-balanced mini-batches. The texts must already be counted in ``cues``."""
        rng = np.random.default_rng(seed)
        weights = gru.init_weights(2 * _EMBEDDING + N_CUES, _HIDDEN, rng)
        optimiser = gru.Adam(weights)
        for name, size in (("words", _WORD_BUCKETS), ("characters", 256)):
            weights[name] = rng.normal(0, 0.01, (size, _EMBEDDING)).astype(np.float32)

        model = cls(cues, weights)
        for step in range(steps):
            batches = [
                texts.take(rng.choice(len(texts), _TEXTS_PER_STEP))
                for texts in texts_by_label
            ]
            clean_grads, toxic_grads = (
                model._learn(Texts.of(batch), label)
                for label, batch in enumerate(batches)
            )
            gradients = {
                name: clean_grads[name] + toxic_grads[name] for name in clean_grads
            }
            optimiser.step(gradients, _NETWORK_RATE * min(1, 2 * (1 - step / steps)))
        return model


def _sample_class(df: DataFrame, label: int, sort_key: Column, limit: int) -> DataFrame:
    return df.filter(F.col("label") == label).orderBy(sort_key).limit(limit)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_network_examples: int = 800,
    max_network_bytes: int = 32_000,
    max_cues: int = 50_000,
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel | None:
    """Fit a model on documents with a ``label`` (1: toxic). Return None if a class has no examples.

    Training uses a bounded, seeded sample. Spark counts cues over up to ``max_examples`` texts per
    class, deduplicated by text. Of these, up to ``max_network_examples`` per class, each no larger
    than ``max_network_bytes``, are collected to the driver to train the network.
    """
    unique_labels = deduplicate_labels(labels)
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    clean, toxic = (
        _sample_class(unique_labels, label, id_hash, max_examples) for label in (0, 1)
    )
    examples = materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )

    short_examples = examples.filter(F.octet_length("text") <= max_network_bytes)
    text_hash = F.xxhash64(F.lit(seed), "text")
    samples = [
        _sample_class(short_examples, label, text_hash, max_network_examples)
        for label in (0, 1)
    ]
    texts_by_label = [sample.toArrow()["text"].combine_chunks() for sample in samples]
    if not all(map(len, texts_by_label)):
        return None
    cues = CueCounts.gather(examples, examples.agg(F.avg("label")).first()[0], max_cues)
    return ToxicityModel.train(cues, texts_by_label, steps, seed)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents and return ``doc_id`` and ``score`` (0 to 1) for every row.

    Scores depend only on the text. Null and duplicate ids are passed through. If either class has
    no examples, no model is fitted and every score is 0.5.
    """
    model = fit_toxicity(docs, labels)
    score = model.score(text_or_empty()) if model else F.lit(0.5)
    return docs.select("doc_id", score.alias("score"))
