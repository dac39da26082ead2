"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and each chunk gets an id that is verified to be
collision-free. Two texts are equal if and only if their recipes (ordered lists of chunk ids) match.
The comparison never shuffles full texts, and each task sends each distinct chunk only once.
"""

import hashlib
from bisect import bisect_left
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import Texts, build_list_array, map_texts, text_or_empty
from swipewatch.llm.groups import (
    join_salted_summary,
    filter_kept_documents,
    numbered,
    aggregate_with_salt_mask,
    text_key,
)
from swipewatch.sources.scratch import materialize

_HASH_WINDOW_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# With 64-bit digests, 100 TB of text is expected to produce a few hundred collisions.
_MAX_BROADCAST_DIGESTS = 100_000


def split_into_chunks(texts: Texts, chunk_bytes: int) -> pa.ListArray:
    """Split each text where the rolling hash of the last eight bytes falls below a threshold.

    Chunks are about ``chunk_bytes`` long: at most four times that and, except for a text's last
    chunk, at least a quarter of it. An empty text yields one empty chunk.
    """
    padded = np.append(np.zeros(_HASH_WINDOW_BYTES, np.uint8), texts.data)
    windows = np.ndarray(len(texts.data), "<u8", padded, strides=(1,))
    is_cut_point = windows * _HASH_MULTIPLIER < np.uint64((2**64 - 1) // chunk_bytes)
    cut_points = [*np.flatnonzero(is_cut_point).tolist(), float("inf")]
    min_size = max(chunk_bytes // 4, _HASH_WINDOW_BYTES)
    max_size = 4 * chunk_bytes

    boundaries, list_offsets = [0], [0]
    for pos, end in pairwise(texts.offsets.tolist()):
        while (
            pos := min(
                cut_points[bisect_left(cut_points, pos + min_size)], pos + max_size
            )
        ) < end:
            boundaries.append(pos)
        boundaries.append(end)
        list_offsets.append(len(boundaries) - 1)
    return build_list_array(
        np.array(list_offsets), Texts(texts.data, np.array(boundaries)).to_arrow()
    )


def _normalise_and_chunk(texts: Texts, chunk_bytes: int) -> pa.Array:
    lowercased = texts.lower()
    spans = pairwise(lowercased.offsets.tolist())
    digests = [
        hashlib.sha256(lowercased.data[start:end]).hexdigest() for start, end in spans
    ]
    fields = [pa.array(digests), split_into_chunks(lowercased, chunk_bytes)]
    return pa.StructArray.from_arrays(fields, ["text_sha256", "chunks"])


def _chunk_documents(docs: DataFrame, chunk_bytes: int, digest_bits: int) -> DataFrame:
    chunked = map_texts(
        partial(_normalise_and_chunk, chunk_bytes=chunk_bytes),
        text_or_empty(),
        "struct<text_sha256: string, chunks: array<binary>>",
    )
    return (
        docs.select(
            "doc_id",
            text_key(),
            F.spark_partition_id().alias("split"),
            chunked.alias("cut"),
        )
        .select(
            "doc_id",
            "text_key",
            "split",
            "cut.text_sha256",
            F.posexplode_outer("cut.chunks").alias("position", "chunk"),
        )
        .withColumn(
            "digest", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - digest_bits)
        )
    )


def build_chunk_recipes(
    docs: DataFrame, chunk_bytes: int = 1024, digest_bits: int = 64
) -> DataFrame:
    """Return each distinct row with its ``recipe`` (ordered chunk ids) and ``n_rows``.

    A chunk's digest serves as its id once a byte comparison confirms that it has no collisions in
    the corpus. The rare chunks that do collide are inlined in the recipe as hex. Duplicate rows are
    counted per input partition (``split``), so ``n_rows`` never exceeds one task's row count.
    """
    chunks = _chunk_documents(docs, chunk_bytes, digest_bits)
    chunks_per_digest = (
        chunks.select("digest", "chunk").distinct().groupBy("digest").count()
    )
    collisions = materialize(
        chunks_per_digest.filter(F.col("count") > 1).hint("rebalance")
    )
    if collisions.count() <= _MAX_BROADCAST_DIGESTS:
        collisions = F.broadcast(collisions)

    inline_chunk = F.when(F.col("count").isNotNull(), F.hex("chunk"))
    entry = F.struct(
        "position", F.concat_ws("=", F.hex("digest"), inline_chunk).alias("id")
    )
    return (
        chunks.join(collisions, "digest", "left")
        .groupBy("doc_id", "text_key", "split", "text_sha256")
        .agg(
            F.sort_array(F.collect_set(entry))["id"].alias("recipe"),
            F.count_if(F.col("position") == 0).alias("n_rows"),
        )
    )


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 1024, digest_bits: int = 64
) -> DataFrame:
    """Group exact duplicates and flag the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_key`` for
    each input row. Empty input yields an empty result.

    Texts are compared after ASCII lowercasing, with nulls treated as empty. Exactly one row per
    group is kept: the one with the largest ``doc_id`` (nulls sort lowest). A repeated row counts
    towards ``group_size`` on each occurrence and is kept at most once.
    """
    recipes = build_chunk_recipes(docs, chunk_bytes, digest_bits)
    recipes = numbered(recipes.withColumn("recipe", F.array_join("recipe", " ")))
    row_key = F.struct("doc_id", "text_key", "split")
    agg_exprs = F.max(row_key).alias("winner"), F.sum("n_rows").alias("group_size")
    groups = aggregate_with_salt_mask(recipes, "recipe", "row", *agg_exprs)
    return (
        join_salted_summary(recipes, groups, "recipe", "row")
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "n_rows")))
        .select(
            "doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            ((row_key == F.col("winner")) & (F.col("repeat") == 1)).alias("kept"),
            "text_sha256",
            "text_key",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))
