"""Per-class document frequencies for cues: hashed word, prefix and suffix features.

Labels apply to whole documents, but only a few words in each are informative. Per-class cue counts
give the network that signal directly, so it can learn from a few dozen examples.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import (
    WHITESPACE,
    Texts,
    iter_text_batches,
    get_parent_indices,
    splitmix64,
)

# Affix lengths in UTF-8 bytes. The whole word is an additional cue.
_PREFIXES, _SUFFIXES = (3, 4, 5, 6, 7, 8), (4, 6)
N_CUES = 1 + len(_PREFIXES) + len(_SUFFIXES)


def split_words(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return distinct lowercased words, each occurrence's index into them, and per-text offsets."""
    words, word_offsets = texts.lower().words(WHITESPACE + string.punctuation.encode())
    return *words.distinct(), word_offsets


def hash_cues(words: Texts) -> np.ndarray:
    """Return ``N_CUES`` hashes per word. Words shorter than an affix length are used whole."""
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    lengths = words.lengths
    position = np.arange(len(words.data)) - np.repeat(starts, lengths)
    padded = np.append(words.data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))

    def extract_affix(offsets: np.ndarray, size: int) -> np.ndarray:
        return uint64_view[offsets] << (64 - 8 * np.minimum(lengths, size)).astype(
            np.uint64
        )

    cues = [
        np.add.reduceat(splitmix64(position * 256 + words.data), starts),
        *(extract_affix(starts, size) for size in _PREFIXES),
        *(extract_affix(np.maximum(starts, ends - size), size) for size in _SUFFIXES),
    ]
    return splitmix64(np.column_stack(cues)).view(np.int64) ^ np.arange(N_CUES)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_batches(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                words, word_indices, word_offsets = split_words(texts)
                keys, cue_indices = np.unique(hash_cues(words), return_inverse=True)
                pairs = np.sort(
                    get_parent_indices(word_offsets)[:, None] << 32
                    | cue_indices[word_indices],
                    axis=None,
                )
                counts = np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] & 0xFFFFFFFF)
                yield pa.record_batch(
                    {
                        "key": keys,
                        "negative": counts * (1 - label),
                        "positive": counts * label,
                    }
                )


@dataclass(frozen=True)
class CueCounts:
    """Negative and positive document frequencies for each selected cue."""

    keys: np.ndarray
    counts: np.ndarray
    base_rate: float

    @classmethod
    def gather(
        cls, examples: DataFrame, base_rate: float, max_cues: int
    ) -> "CueCounts":
        """Count cues in ``text`` by ``label`` and keep those most associated with label 1."""
        negative = F.col("negative")
        positive = F.col("positive")
        odds = (positive - 1) / F.greatest(negative, F.lit(1))
        table = (
            examples.mapInArrow(
                _count_documents, "key long, negative long, positive long"
            )
            .groupBy("key")
            .agg(F.sum(negative).alias("negative"), F.sum(positive).alias("positive"))
            .filter(odds * (1 - base_rate) > base_rate)
            .orderBy(odds.desc(), "key")
            .limit(max_cues)
            .toArrow()
        )
        keys, *counts = (column.to_numpy() for column in table.columns)
        return cls(keys, np.array(counts, np.float32), base_rate)

    def evidence(self, keys: np.ndarray, own_label: int | None = None) -> np.ndarray:
        """Return each cue's smoothed log-odds ratio against the base rate, floored at zero.

        For examples included in the counts, pass their label as ``own_label``. This uses
        leave-one-out counts, so their words are scored like those of an unseen document.
        """
        negative = np.maximum(self.counts[0] - (own_label == 0), 0)
        # Ignore a cue's first positive example, since any rare word can have one by chance.
        positive = np.maximum(self.counts[1] - (own_label == 1) - 1, 0)
        prior = 2 * (1 - self.base_rate) / self.base_rate
        log_odds_ratio = np.maximum(
            np.log1p(positive / 2) - np.log1p(negative / prior), 0
        )
        lookup_idx = pc.index_in(keys.ravel(), pa.array(self.keys)).fill_null(-1)
        return np.append(log_odds_ratio, np.float32(0))[lookup_idx.to_numpy()].reshape(
            keys.shape
        )
