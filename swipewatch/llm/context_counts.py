"""Exact next-byte counts for contexts of zero to four bytes.

An event packs a byte and the four preceding bytes into one integer. An n-gram (``gram``) is an
event truncated to a given order and prefixed with a marker bit that identifies the order. Dropping
its last byte gives its context.

The counts grow with the corpus, so they are stored in a Spark table. The most frequent contexts
would be hot join keys and are sent to every task; the rest are joined to the partitions that need
them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import lengths_to_offsets
from swipewatch.sources.scratch import materialize

MAX_ORDER = 4
_ORDER_MARKERS = 1 << 8 * np.arange(1, MAX_ORDER + 2)


def _flatten_ngram_counts(contexts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = pc.list_flatten(contexts["followers"])
    return (
        pc.struct_field(flat, "gram").to_numpy(),
        pc.struct_field(flat, "count").to_numpy(),
    )


@dataclass(frozen=True)
class Counts:
    """N-gram counts for a set of contexts: sorted ``grams`` and prefix sums from 0 (``totals``).

    Bytes that share a bit prefix are contiguous, so a bit's count is a difference of prefix sums.
    """

    grams: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray) -> "Counts":
        sort_indices = np.argsort(grams, kind="stable")
        return cls(grams[sort_indices], lengths_to_offsets(counts[sort_indices]))

    def extended(self, grams: np.ndarray, counts: np.ndarray) -> "Counts":
        return Counts.of(
            np.append(self.grams, grams), np.append(np.diff(self.totals), counts)
        )

    def lacking(self, events: np.ndarray) -> np.ndarray:
        """Return the distinct contexts of ``events`` that are missing from these counts."""
        full_contexts = np.unique(events >> 8)
        contexts = np.concatenate(
            [
                np.unique(full_contexts & marker - 1 | marker)
                for marker in _ORDER_MARKERS >> 8
            ]
        )
        starts, ends = self.grams.searchsorted([contexts << 8, contexts + 1 << 8])
        return contexts[starts == ends]

    def by_bit(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return counts of the observed and opposite bit values, each shaped (event, bit, order)."""
        grams, inverse = np.unique(
            events[:, None] & _ORDER_MARKERS - 1 | _ORDER_MARKERS, return_inverse=True
        )
        gram_col = grams[:, None]
        shifts = np.arange(7, -1, -1)
        bounds = np.hstack(
            [
                gram_col & ~0xFF,
                (gram_col | 0xFF) + 1,
                (gram_col >> shifts | 1) << shifts,
            ]
        )
        low, high, *midpoints = self.totals[self.grams.searchsorted(bounds)].T
        prefix_counts = [high - low]
        for shift, mid in zip(shifts, midpoints):
            is_one = grams >> shift & 1 == 1
            low = np.where(is_one, mid, low)
            high = np.where(is_one, high, mid)
            prefix_counts.append(high - low)
        prefix_counts = np.stack(prefix_counts, axis=1)

        def gather_by_event(counts: np.ndarray) -> np.ndarray:
            return (
                counts.astype(np.float32)
                .take(inverse.reshape(-1, len(_ORDER_MARKERS)), axis=0)
                .mT.copy()
            )

        return gather_by_event(prefix_counts[:, 1:]), gather_by_event(
            -np.diff(prefix_counts)
        )


def count_contexts(
    events: DataFrame, max_frequent: int
) -> tuple[Counts, DataFrame | None]:
    """Aggregate ``event`` and ``count`` rows into frequent and rare context counts.

    Frequent contexts are collected to the driver and total at most ``max_frequent`` n-grams, at 16
    bytes each. Rare contexts are returned as a DataFrame, or None if there are none.
    """
    grams = [
        F.col("event").bitwiseAND(marker - 1).bitwiseOR(marker)
        for marker in _ORDER_MARKERS.tolist()
    ]
    contexts = materialize(
        events.select(F.explode(F.array(*grams)).alias("gram"), "count")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .groupBy(F.shiftright("gram", 8).alias("context"))
        .agg(
            F.collect_list(F.struct("gram", "count")).alias("followers"),
            F.floor(4 * F.log2(F.sum("count"))).alias("band"),
        )
    )
    bands = sorted(
        contexts.groupBy("band").agg(F.sum(F.size("followers"))).collect(), reverse=True
    )
    cum_sizes = accumulate(size for _, size in bands)
    cutoff_band = next(
        (row.band for row, size in zip(bands, cum_sizes) if size > max_frequent), -1
    )
    is_frequent = F.col("band") > cutoff_band
    frequent_counts = Counts.of(
        *_flatten_ngram_counts(
            contexts.filter(is_frequent).select("followers").toArrow()
        )
    )
    return frequent_counts, (
        contexts.filter(~is_frequent).drop("band") if cutoff_band >= 0 else None
    )


def map_parts_with_counts(
    df: DataFrame,
    frequent_counts: Counts,
    rare_contexts: DataFrame | None,
    get_events: Callable[[pa.Table], np.ndarray],
    func: Callable[[pa.Table, Counts], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``part`` group, passing the counts for all of its events' contexts."""
    grouped = df.groupBy("part")
    if rare_contexts is None:
        return grouped.applyInArrow(
            lambda partition: func(partition, frequent_counts), schema
        )

    def find_missing_contexts(partition: pa.Table) -> pa.Table:
        contexts = frequent_counts.lacking(get_events(partition))
        return pa.table(
            {
                "asker": pa.repeat(partition["part"][0], len(contexts)),
                "context": contexts,
            }
        )

    def apply_with_counts(partition: pa.Table, joined: pa.Table) -> pa.Table:
        return func(partition, frequent_counts.extended(*_flatten_ngram_counts(joined)))

    matched = grouped.applyInArrow(
        find_missing_contexts, "asker long, context long"
    ).join(rare_contexts, "context")
    return grouped.cogroup(matched.drop("context").groupBy("asker")).applyInArrow(
        apply_with_counts, schema
    )
