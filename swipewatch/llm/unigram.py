"""Baseline scoring with a smoothed word unigram model over the full corpus vocabulary.

The vocabulary stays distributed as a Spark table. To avoid join skew from hot keys, the most
frequent words are sent to every task and only occurrences of the remaining words are joined.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import (
    Texts,
    iter_text_batches,
    build_list_array,
    map_texts,
    lengths_to_offsets,
    get_parent_indices,
    text_or_empty,
)
from swipewatch.sources.scratch import materialize

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = b""
_COUNT_BATCH_BYTES = 8 << 20
_FREQUENT_WORD_BYTES = 64


def _tokenize(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each occurrence's index into them, and per-text token offsets."""
    words, word_offsets = texts.lower().words()
    unique_words, word_indices = words.distinct()
    tokens = pa.concat_arrays([unique_words.to_arrow(), pa.array([_END_TOKEN])])
    token_offsets = word_offsets + np.arange(len(word_offsets))
    return (
        tokens,
        np.insert(word_indices, word_offsets[1:], len(unique_words)),
        token_offsets,
    )


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_batches(batch["text"], _COUNT_BATCH_BYTES):
            tokens, token_indices, _ = _tokenize(texts)
            yield pa.record_batch(
                {"token": tokens, "count": np.bincount(token_indices)}
            )


def count_words(docs: DataFrame) -> DataFrame:
    """Return ``token`` and ``count`` for each ASCII-lowercased word and the end-of-text token."""
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        _count_batch_tokens, "token binary, count long"
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def _compute_vocabulary_stats(
    vocabulary: DataFrame, max_frequent: int
) -> tuple[int, int, Column]:
    """Return total and distinct token counts, and a filter for up to ``max_frequent`` top tokens."""
    bucket = F.floor(4 * F.log2("count"))
    aggregates = F.count("*").alias("distinct"), F.sum("count").alias("all")
    buckets = sorted(
        vocabulary.groupBy(bucket.alias("band")).agg(*aggregates).collect(),
        reverse=True,
    )
    cumulative_sizes = accumulate(row.distinct for row in buckets)
    cutoff = next(
        (
            row.band
            for row, size in zip(buckets, cumulative_sizes)
            if size > max_frequent
        ),
        -1,
    )
    is_frequent = (bucket > cutoff) & (F.length("token") <= _FREQUENT_WORD_BYTES)
    return (
        sum(row.all for row in buckets),
        sum(row.distinct for row in buckets),
        is_frequent,
    )


def _look_up_frequent_tokens(
    frequent: pa.Array, gains: np.ndarray, texts: Texts
) -> pa.Array:
    tokens, token_indices, offsets = _tokenize(texts)
    lookup_idx = pc.index_in(tokens, frequent).fill_null(-1).to_numpy()[token_indices]
    fields = {
        "n_tokens": np.diff(offsets),
        "gain": np.bincount(
            get_parent_indices(offsets), np.append(gains, 0)[lookup_idx]
        ),
        "rare": build_list_array(
            lengths_to_offsets(lookup_idx < 0)[offsets],
            tokens.take(token_indices[lookup_idx < 0]),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def score_words(
    docs: DataFrame,
    vocabulary: DataFrame,
    *extra_cols: Column,
    smoothing: float = 0.1,
    max_frequent: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` per row.

    The score sums log10((count + smoothing) / (total + smoothing * (distinct + 1))) over the text's
    words and end-of-text token; a null or empty text has only that token. With an empty vocabulary,
    all tokens are out of vocabulary (OOV) and the score is 0. Null and duplicate ids are passed
    through. ``extra_cols`` are computed in the same scan and appended to the result.
    """
    n_total, n_distinct, is_frequent = _compute_vocabulary_stats(
        vocabulary, max_frequent
    )
    oov_score = log10(smoothing / (n_total + smoothing * (n_distinct + 1)))
    # Gain is a token's log probability minus that of an OOV token.
    gains = vocabulary.withColumn("gain", F.log10(F.col("count") / smoothing + 1))

    frequent = gains.filter(is_frequent).select("token", "gain").toArrow()
    look_up = partial(
        _look_up_frequent_tokens,
        frequent["token"].combine_chunks(),
        frequent["gain"].to_numpy(),
    )
    return_type = "struct<n_tokens: long, gain: double, rare: array<binary>>"
    partial_scores = materialize(
        docs.select(
            F.struct("doc_id", *extra_cols).alias("carried"),
            map_texts(look_up, text_or_empty(), return_type, _COUNT_BATCH_BYTES).alias(
                "words"
            ),
        ).select("carried", "words.*", F.monotonically_increasing_id().alias("row"))
    )
    rare_scores = (
        partial_scores.select("row", F.explode("rare").alias("token"))
        .join(gains.filter(~is_frequent), "token")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum("gain").alias("rare_gain"))
    )
    total_gain = F.col("gain") + F.zeroifnull("rare_gain")
    frequent_scores = partial_scores.withColumn(
        "n_frequent", F.col("n_tokens") - F.size("rare")
    ).drop("rare")
    return frequent_scores.join(rare_scores, "row", "left").select(
        "carried.doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(n_total).cast("long").alias("train_tokens"),
        (F.col("n_tokens") * oov_score + total_gain).alias("base_score"),
        *[
            F.col("carried")[name].alias(name)
            for name in partial_scores.schema["carried"].dataType.names[1:]
        ],
    )
