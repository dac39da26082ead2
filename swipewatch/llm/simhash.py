"""SimHash near-duplicate detection using a grid join on per-segment popcounts.

Each fingerprint is split into segments whose popcounts are its coordinates. Flipping a bit changes
one coordinate by one, so the Manhattan distance between two points is a lower bound on their
Hamming distance. Points within distance ``r`` differ along at most ``r`` axes. The axes are
therefore split into ``g`` groups, with one grid for each way to omit ``r`` groups, so such points
share a cell in at least one grid. Candidate pairs in a cell are filtered by Manhattan distance and
then verified by Hamming distance. There are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.batches import (
    Texts,
    map_texts,
    lengths_to_offsets,
    get_parent_indices,
    splitmix64,
    text_or_empty,
)
from swipewatch.llm.groups import (
    join_salted_summary,
    filter_kept_documents,
    numbered,
    aggregate_with_salt_mask,
    text_key,
)
from swipewatch.operators.graph import connected_components
from swipewatch.operators.skew import skew_join
from swipewatch.sources.scratch import materialize

_HASH_SEED = 42
# Approximate number of pairwise comparisons that cost as much as shuffling one row.
_PAIRS_PER_ROW = 100
_MAX_EDGES_IN_MEMORY = 1 << 20


def _compute_fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    words, first_word = texts.lower().words()
    joined_words = np.insert(words.data, words.offsets[1:], 0x20).tobytes()
    word_starts = words.offsets + np.arange(len(words) + 1)

    n_words = np.diff(first_word)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_shingle = lengths_to_offsets(n_shingles)
    text_idx = get_parent_indices(first_shingle)
    start_word = np.arange(len(text_idx)) + (first_word - first_shingle)[text_idx]
    end_word = np.minimum(start_word + shingle_words, first_word[text_idx + 1])
    spans = map(
        slice,
        memoryview(word_starts[start_word]),
        memoryview(word_starts[end_word] - 1),
    )
    digests = map(
        xxhash.xxh64_intdigest, map(joined_words.__getitem__, spans), repeat(_HASH_SEED)
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(text_idx)).view(np.uint8).reshape(-1, 8)
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased. A text with fewer than ``shingle_words`` words forms a single shingle. Null and
    blank texts have fingerprint 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


@dataclass(frozen=True)
class Grids:
    """Grids in which any two points within distance ``max_bits`` share at least one cell."""

    max_bits: int
    segment_bits: int
    groups: int

    @classmethod
    def for_points(cls, n_points: int, max_bits: int, segment_bits: int) -> "Grids":
        """Choose the number of axis groups that minimizes the estimated cost.

        More groups mean more grids but fewer points per cell. The choice never affects results.
        """
        n_axes = 64 // segment_bits
        if 64 % segment_bits or n_axes < max_bits + 2:
            raise ValueError(
                "segments must divide 64 bits into at least max_bits + 2 parts"
            )
        collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits

        def estimate_cost(n_groups: int) -> float:
            n_candidates = n_points * collision_prob ** (
                n_axes * (1 - max_bits / n_groups)
            )
            return comb(n_groups, max_bits) * (_PAIRS_PER_ROW + n_candidates / 2)

        return cls(
            max_bits,
            segment_bits,
            min(range(max_bits + 2, n_axes + 1), key=estimate_cost),
        )

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the fingerprints with each segment replaced by its popcount in unary.

        In this encoding, the Manhattan distance between two points is the popcount of their XOR.
        """
        bits = fingerprints.view(np.uint64)
        points = np.zeros(len(fingerprints), np.uint64)
        for shift in range(0, 64, self.segment_bits):
            popcount = np.bitwise_count(bits >> shift & (1 << self.segment_bits) - 1)
            points |= (np.uint64(1) << popcount) - 1 << shift
        return points

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint once per grid, with its cell id in that grid."""
        axis_masks = [
            (1 << self.segment_bits) - 1 << shift
            for shift in range(0, 64, self.segment_bits)
        ]
        group_masks = [
            sum(axis_masks[group :: self.groups]) for group in range(self.groups)
        ]
        for batch in batches:
            points = self.embed(batch["fingerprint"].to_numpy())
            for grid_idx, masks in enumerate(
                combinations(group_masks, self.groups - self.max_bits)
            ):
                cells = splitmix64(points & np.uint64(sum(masks))) + np.uint64(grid_idx)
                yield batch.append_column("cell", pa.array(cells.view(np.int64)))

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare points within each tile, yielding a row per matched fingerprint, not per pair."""
        for batch in _rebatch_by_tile(batches):
            tile, side, bits = (
                batch[name].to_numpy() for name in ("tile", "side", "fingerprint")
            )
            distinct, node_ids = np.unique(bits, return_inverse=True)
            points = self.embed(bits)
            bits = bits.view(np.uint64)
            union_find = _UnionFind(len(distinct))
            for left, right in _iter_tile_pairs(tile, side):
                in_range = (
                    np.bitwise_count(points[left] ^ points[right]) <= self.max_bits
                )
                left, right = left[in_range], right[in_range]
                verified = np.bitwise_count(bits[left] ^ bits[right]) <= self.max_bits
                union_find.add(node_ids[left[verified]], node_ids[right[verified]])
            roots = union_find.roots()
            has_match = np.bincount(roots)[roots] > 1
            yield pa.record_batch(
                {"member": distinct[has_match], "link": distinct[roots[has_match]]}
            )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans two batches. The input must be sorted by tile."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tile = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile, tile[-1]))
        pending = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from pending


def _iter_tile_pairs(
    tile: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs within each tile: side 0 with all later rows, side 1 with side 2."""
    sort_key = 3 * np.unique(tile, return_inverse=True)[1] + side
    left = np.flatnonzero(side < 2)
    right = np.where(
        side[left] == 0, left + 1, np.searchsorted(sort_key, sort_key[left], "right")
    )
    end = np.searchsorted(tile, tile[left], "right")
    while (active := right < end).any():
        left = left[active]
        right = right[active]
        end = end[active]
        yield left, right
        right = right + 1


class _UnionFind:
    """Union-find that merges edges in batches."""

    def __init__(self, size: int):
        self._root = np.arange(size)
        self._links = []
        self._waiting = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self._links.append(np.stack([left, right]))
        self._waiting += len(left)
        if self._waiting > _MAX_EDGES_IN_MEMORY:
            self.roots()

    def roots(self) -> np.ndarray:
        parent = self._root
        edges = np.hstack([np.empty((2, 0), int), *self._links])
        while (edges := parent[edges[:, parent[edges[0]] != parent[edges[1]]]]).size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
        self._root, self._links, self._waiting = parent, [], 0
        return parent


def _block(n_points: Column, block_size: int) -> Column:
    """Hash a point to one of ``ceil(n_points / block_size)`` blocks within its cell."""
    return F.pmod(F.xxhash64("cell", "fingerprint"), F.ceil(n_points / block_size))


def _build_cross_component_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles pairing points outside a cell's largest component with all points in the cell.

    Pairs within that component are skipped, which keeps large near-duplicate clusters cheap.
    """
    component_sizes = members.groupBy("cell", "root").count()
    largest = component_sizes.groupBy("cell").agg(
        F.max(F.struct("count", "root")).alias("largest")
    )
    n_total = F.col("size")
    n_outside = F.col("size") - F.col("largest.count")
    unresolved = skew_join(members, largest, ["cell"], "inner").filter(n_outside > 0)

    def build_side(
        df: DataFrame, side: int, n_opposite: Column, *blocks: Column
    ) -> DataFrame:
        opposite_blocks = F.sequence(F.lit(0), F.ceil(n_opposite / block_size) - 1)
        return df.withColumn("opposite", F.explode(opposite_blocks)).select(
            F.xxhash64("cell", *blocks).alias("tile"),
            F.lit(side).alias("side"),
            "fingerprint",
        )

    outside_largest = unresolved.filter(F.col("root") != F.col("largest.root"))
    opposite_block = F.col("opposite")
    return build_side(
        outside_largest, 1, n_total, _block(n_outside, block_size), opposite_block
    ).union(
        build_side(
            unresolved, 2, n_outside, opposite_block, _block(n_total, block_size)
        )
    )


def _compare_within_tiles(tiles: DataFrame, grids: Grids) -> DataFrame:
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "side")
    return sorted_tiles.mapInArrow(grids.link, "member long, link long")


def _find_component_roots(memberships: DataFrame) -> DataFrame:
    components = connected_components(
        materialize(memberships.toDF("user_id", "link").distinct())
    )
    return components.select("user_id", "component").toDF("fingerprint", "root")


def cluster_fingerprints(
    points: DataFrame, max_bits: int = 4, segment_bits: int = 2, block_size: int = 1024
) -> DataFrame:
    """Return each ``fingerprint`` that has a near duplicate, with its component's ``root``.

    Input fingerprints must be distinct. Points are compared in tiles of bounded size, and most
    cells fit in one tile. Oversized cells are split into blocks that are first searched
    independently. A second pass compares the points that are not yet connected across blocks.
    """
    grids = Grids.for_points(points.count(), max_bits, segment_bits)
    # Each point expands to many rows, so repartition to keep a few small files from limiting
    # parallelism.
    repartitioned = points.select("fingerprint").repartition("fingerprint")
    cells = repartitioned.mapInArrow(grids.place, "fingerprint long, cell long")
    size = F.col("size")
    cell_sizes = aggregate_with_salt_mask(
        cells, "cell", "fingerprint", F.count("*").alias("size")
    )
    candidate_cells = materialize(cell_sizes.filter(size > 1))

    tile = F.xxhash64("cell", _block(size, block_size)).alias("tile")
    blocks = join_salted_summary(cells, candidate_cells, "cell", "fingerprint")
    roots = _find_component_roots(
        _compare_within_tiles(
            blocks.select(tile, F.lit(0).alias("side"), "fingerprint"), grids
        )
    )
    oversized_cells = candidate_cells.filter(size > block_size)
    if oversized_cells.isEmpty():
        return roots

    members = join_salted_summary(cells, oversized_cells, "cell", "fingerprint").join(
        roots, "fingerprint", "left"
    )
    members = materialize(members.withColumn("root", F.coalesce("root", "fingerprint")))
    return _find_component_roots(
        _compare_within_tiles(
            _build_cross_component_tiles(members, block_size), grids
        ).union(roots)
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``kept`` and ``text_key`` per row.

    Documents are connected if their fingerprints are within Hamming distance ``max_bits``; null and
    blank texts share fingerprint 0. ``component_id`` is the smallest ``doc_id`` in the connected
    component, and is null only if all its ids are null. That document and any duplicates of its row
    are marked ``kept``. Fingerprints are deduplicated before the search. Empty input produces
    empty output.
    """
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    rows = numbered(docs.select("doc_id", text_key(), fingerprint))
    doc_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    points = materialize(
        aggregate_with_salt_mask(
            rows, "fingerprint", "row", F.min(doc_key).alias("least")
        )
    )

    clustered = materialize(
        points.join(cluster_fingerprints(points, max_bits), "fingerprint")
    )
    canonical_docs = aggregate_with_salt_mask(
        clustered, "root", "fingerprint", F.min("least").alias("leader")
    )
    assignments = join_salted_summary(
        clustered.select("fingerprint", "root"), canonical_docs, "root", "fingerprint"
    )
    canonical_key = F.coalesce("leader", "least")
    return join_salted_summary(
        rows, points.join(assignments, "fingerprint", "left"), "fingerprint", "row"
    ).select(
        "doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (doc_key == canonical_key).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep one row per component from ``find_near_duplicates``, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_bits)
    )
