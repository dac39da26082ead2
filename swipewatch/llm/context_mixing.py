"""Language-model scoring with logistic context mixing (Mahoney, "Adaptive Weighing of Context Models
for Lossless Data Compression", 2005).

Each bit is predicted from exact counts conditioned on the preceding zero to four bytes. Three
mixers, each with its own gate to select weights, combine the predictions, and an adaptive
probability map (APM) refines their mean. All are trained online on the corpus. A final mixer
combines the four outputs and keeps adapting within a document. Its weights are reset for each
document, so scores are independent of document order and partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import (
    Texts,
    iter_text_batches,
    map_texts,
    splitmix64,
    text_or_empty,
)
from swipewatch.llm.context_counts import (
    MAX_ORDER,
    Counts,
    count_contexts,
    map_parts_with_counts,
)
from swipewatch.llm.groups import numbered
from swipewatch.llm.gru import sigmoid
from swipewatch.llm.unigram import count_words, score_words
from swipewatch.sources.scratch import materialize

# Maximum number of n-gram counts sent to every task (32 MB).
_MAX_FREQUENT = 2_000_000
# This byte never occurs in UTF-8. It marks the end of a text and left-pads the initial context.
_END = 0xFF
_PRIOR_COUNT = 0.3
_FIRST_WEIGHTS = (0.0, 0.05, 0.1, 0.25, 0.6)
_GATES, _GATE_VALUES, _MAP_STEPS = 3, 256, 25
_EVENTS_PER_SHARD = 250_000
_EVENTS_PER_STEP = 512
_EVENTS_AT_ONCE = 4096
_BLOCK_BYTES, _TEXTS_AT_ONCE = 256, 64
# Larger batches contain more duplicate events, which are predicted only once.
_SCORING_BYTES = 4 << 20
_CORPUS_RATE, _DOCUMENT_RATE = 0.03, 2e-4


def _encode_events(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and end marker with its context. Return the events and per-text offsets."""
    pad_positions = np.repeat(texts.offsets, 8)
    padded = np.insert(texts.lower().data, pad_positions, _END)
    windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    offsets = texts.offsets + np.arange(len(texts) + 1)
    events = windows[1:].astype(np.int64)
    events &= (1 << 8 * (MAX_ORDER + 1)) - 1
    pad_event_indices = (offsets[1:] + 7 * np.arange(len(texts)))[:, None] + np.arange(
        7
    )
    return np.delete(events, pad_event_indices.ravel()), offsets


def _extract_bits(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit and its in-byte prefix with a leading marker bit, shaped (event, bit)."""
    marked_bytes = events[:, None] & 0xFF | 0x100
    return marked_bytes >> np.arange(7, -1, -1) & 1, marked_bytes >> np.arange(8, 0, -1)


@dataclass(frozen=True)
class ContextModel:
    """Context-mixing model with its mixer weights and APM flattened into ``learned``.

    ``counts`` holds the in-memory contexts, and ``rare`` holds the remaining ones, if any.
    """

    counts: Counts
    learned: np.ndarray
    rare: DataFrame | None = None

    @classmethod
    def untrained(cls, counts: Counts) -> "ContextModel":
        mixers = np.tile(_FIRST_WEIGHTS, _GATES * _GATE_VALUES)
        return cls(
            counts, np.pad(mixers, (0, _GATE_VALUES * _MAP_STEPS)).astype(np.float32)
        )

    def _predict(self, events: np.ndarray, counted: bool = False):
        """Return four logits for each bit's observed value, and their linear terms in ``learned``.

        Each term holds a logit's offsets into ``learned`` and the matching coefficients. Set
        ``counted`` for events already included in the counts to get leave-one-out predictions.
        """
        bits, bit_prefixes = _extract_bits(events)
        hits, misses = self.counts.by_bit(events)
        hits -= np.float32(counted)
        inputs = np.log((hits + _PRIOR_COUNT) / (misses + _PRIOR_COUNT))

        count_bins = np.minimum(
            np.log2(1 + hits[..., -2:] + misses[..., -2:]), 15
        ).astype(np.int64)
        confidence = 16 * count_bins[..., 0] + count_bins[..., 1]
        prev_byte = np.broadcast_to(events[:, None] >> 8 & 0xFF, bits.shape)
        n_orders, logits, terms = inputs.shape[-1], [], []
        mixers = self.learned[: _GATES * _GATE_VALUES * n_orders].reshape(-1, n_orders)
        for gate_index, gate in enumerate((confidence, bit_prefixes, prev_byte)):
            row = gate_index * _GATE_VALUES + gate
            logits.append(np.einsum("ebo,ebo->eb", mixers.take(row, axis=0), inputs))
            terms.append((row * n_orders, inputs))

        mean = sum(logits) / _GATES
        sign = (2 * bits - 1).astype(np.float32)
        apm_bin = np.clip(
            np.rint(mean * sign) + _MAP_STEPS // 2, 0, _MAP_STEPS - 1
        ).astype(np.int64)
        apm_index = mixers.size + confidence * _MAP_STEPS + apm_bin
        logits.append(mean + sign * self.learned[apm_index])
        terms.append((apm_index, sign[..., None]))
        return np.clip(np.stack(logits, axis=-1), -20, 20), terms

    def learn_shard(self, shard: pa.Table) -> pa.Table:
        """Run one online AdaGrad pass. Return each used weight and the number of bits that used it."""
        model = ContextModel(self.counts, self.learned.copy())
        events = shard["event"].to_numpy()
        counts = shard["count"].to_numpy()
        grad_sq_sum = np.ones(len(self.learned))
        usage = np.zeros(len(self.learned))
        permutation = np.argsort(splitmix64(events))
        for batch in np.array_split(
            permutation, ceil(len(permutation) / _EVENTS_PER_STEP)
        ):
            logits, terms = model._predict(events[batch], counted=True)
            sample_weight = counts[batch, None, None]
            gradient = np.zeros(len(grad_sq_sum))
            for logit_index, (offsets, coeffs) in enumerate(terms):
                indices = (offsets[..., None] + np.arange(coeffs.shape[-1])).ravel()
                bit_grads = (
                    sample_weight * sigmoid(-logits[..., logit_index, None]) * coeffs
                )
                gradient += np.bincount(indices, bit_grads.ravel(), len(grad_sq_sum))
                usage += np.bincount(
                    indices,
                    np.broadcast_to(sample_weight, bit_grads.shape).ravel(),
                    len(usage),
                )
            grad_sq_sum += gradient * gradient
            model.learned[:] += _CORPUS_RATE * gradient / np.sqrt(grad_sq_sum)
        used = np.flatnonzero(usage)
        return pa.table(
            {"place": used, "value": model.learned[used], "uses": usage[used]}
        )

    def _scores(self, texts: Texts) -> pa.Array:
        events, offsets = _encode_events(texts)
        encoded = pa.array(events).dictionary_encode()
        unique_events = encoded.dictionary.to_numpy()
        event_ids = encoded.indices.to_numpy()
        # Compute corpus-level predictions once per distinct event.
        logits = np.zeros((_GATES + 1, len(unique_events) + 1, 8), np.float32)
        # Sort by suffix so that shared lower-order contexts are looked up only once.
        suffix_order = np.argsort(unique_events.byteswap())
        for start in range(0, len(unique_events), _EVENTS_AT_ONCE):
            batch = suffix_order[start : start + _EVENTS_AT_ONCE]
            logits[:, batch] = np.moveaxis(
                self._predict(unique_events[batch])[0], -1, 0
            )

        length_order = np.argsort(-texts.lengths)
        losses = np.empty(len(texts))
        for batch in np.array_split(length_order, ceil(len(texts) / _TEXTS_AT_ONCE)):
            losses[batch] = _compute_adaptive_code_lengths(
                logits, event_ids, offsets[batch], offsets[batch + 1]
            )
        return pa.array(-losses / log(10))


def _compute_adaptive_code_lengths(
    logits: np.ndarray, event_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each text's code length in nats, block by block. Texts must be sorted longest first.

    Each block is coded with weights learned from the preceding blocks. ``logits`` has shape
    (predictor, event, bit); its last event is all zeros and pads a text's final block.
    """
    weights = np.full((len(starts), len(logits), 1), 1 / len(logits), np.float32)
    losses = np.zeros(len(starts))
    for offset in range(0, ends[0] - starts[0], _BLOCK_BYTES):
        n_active = np.count_nonzero(starts + offset < ends)
        positions = starts[:n_active, None] + np.arange(offset, offset + _BLOCK_BYTES)
        in_bounds = positions < ends[:n_active, None]
        block = logits.take(
            np.where(in_bounds, event_ids.take(positions, mode="clip"), -1), axis=1
        )
        block = block.reshape(len(logits), n_active, -1).transpose(1, 2, 0)
        odds_against = np.exp(np.minimum(block @ -weights[:n_active], 60))
        inv_bit_probs = 1 + odds_against
        # Multiply across each byte's bits first, so only one logarithm is needed instead of eight.
        inv_byte_probs = np.ones((n_active, _BLOCK_BYTES))
        for bit in range(8):
            inv_byte_probs *= inv_bit_probs[:, bit::8, 0]
        losses[:n_active] += np.log(inv_byte_probs).sum(axis=1, where=in_bounds)
        gradient = block.mT @ (odds_against / inv_bit_probs)
        weights[:n_active] += np.clip(_DOCUMENT_RATE * gradient, -0.02, 0.02)
    return losses


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = [
            pc.value_counts(_encode_events(texts)[0])
            for texts in iter_text_batches(batch["text"])
        ]
        table = pa.Table.from_struct_array(pa.chunked_array(partial_counts))
        totals = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        yield from pa.table(
            {"event": totals["values"], "count": totals["counts_sum"]}
        ).to_batches()


def fit_context_model(
    docs: DataFrame, max_frequent: int = _MAX_FREQUENT
) -> ContextModel:
    """Fit a model on every byte of the corpus. Empty input yields a model scoring 8 bits per byte.

    Spark computes exact counts for each byte and context. At most ``max_frequent`` counts are
    collected and sent to tasks; the rest are joined, so the limit does not affect what is learned.
    The mixers are trained in parallel on bounded-size shards, and their weights are averaged.
    """
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_events, "event long, count long")
    events = materialize(
        partial_counts.groupBy("event").agg(F.sum("count").alias("count"))
    )
    frequent_counts, rare_contexts = count_contexts(events, max_frequent)
    weights = ContextModel.untrained(frequent_counts).learned

    def get_events(shard: pa.Table) -> np.ndarray:
        return shard["event"].to_numpy()

    def fit_shard(shard: pa.Table, counts: Counts) -> pa.Table:
        return ContextModel(counts, weights).learn_shard(shard)

    n_shards = 1 + events.count() // _EVENTS_PER_SHARD
    shards = events.withColumn("part", F.pmod(F.xxhash64("event"), F.lit(n_shards)))
    avg_weights = (
        map_parts_with_counts(
            shards,
            frequent_counts,
            rare_contexts,
            get_events,
            fit_shard,
            "place long, value float, uses double",
        )
        .groupBy("place")
        .agg((F.sum(F.col("value") * F.col("uses")) / F.sum("uses")).alias("value"))
        .toArrow()
    )
    weights[avg_weights["place"].to_numpy()] = avg_weights["value"].to_numpy()
    return ContextModel(frequent_counts, weights, rare_contexts)


def _score_with_rare_contexts(rows: DataFrame, model: ContextModel) -> DataFrame:
    """Return ``row`` and ``score`` for numbered texts, joining rare contexts per partition."""
    weights = model.learned

    def iter_batches(partition: pa.Table) -> Iterator[Texts]:
        return iter_text_batches(partition["text"].combine_chunks(), _SCORING_BYTES)

    def get_events(partition: pa.Table) -> np.ndarray:
        return np.concatenate(
            [pc.unique(_encode_events(texts)[0]) for texts in iter_batches(partition)]
        )

    def score_partition(partition: pa.Table, counts: Counts) -> pa.Table:
        scores = [
            ContextModel(counts, weights)._scores(texts)
            for texts in iter_batches(partition)
        ]
        return pa.table({"row": partition["row"], "score": pa.concat_arrays(scores)})

    (n_bytes,) = rows.agg(F.sum(F.octet_length("text") + 1)).first()
    n_partitions = 1 + (n_bytes or 0) // _SCORING_BYTES
    partitioned = rows.select(
        "row", "text", F.pmod(F.xxhash64("row"), F.lit(n_partitions)).alias("part")
    )
    return map_parts_with_counts(
        partitioned,
        model.counts,
        model.rare,
        get_events,
        score_partition,
        "row long, score double",
    )


def score_documents(
    docs: DataFrame, train_docs: DataFrame, max_frequent: int = _MAX_FREQUENT
) -> DataFrame:
    """Score every row of ``docs`` with models trained on ``train_docs``.

    Returns the columns of ``unigram.score_words``, followed by the mixing model's ``score`` (log10
    probability) and ``bits_per_byte``, which counts the end-of-text marker as a byte. Null texts are
    treated as empty; null and duplicate ids are passed through. Texts are shuffled only if the model
    has more than ``max_frequent`` counts, and scores are the same either way.
    """
    model = fit_context_model(train_docs, max_frequent)
    vocabulary = count_words(train_docs)
    n_bytes = (F.octet_length(text_or_empty()) + 1).alias("n_bytes")
    if model.rare is None:
        score = map_texts(model._scores, text_or_empty(), "double", _SCORING_BYTES)
        scored = score_words(docs, vocabulary, score.alias("score"), n_bytes)
    else:
        rows = numbered(docs.select("doc_id", text_or_empty().alias("text")))
        unigram_scores = score_words(rows, vocabulary, F.col("row"), n_bytes)
        scored = unigram_scores.join(
            _score_with_rare_contexts(rows, model), "row"
        ).drop("row")
    bits_per_byte = -log2(10) * F.col("score") / F.col("n_bytes")
    return scored.withColumn("bits_per_byte", bits_per_byte).drop("n_bytes")
