import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from swipewatch.llm import queries
from swipewatch.llm.simhash import (
    Grids,
    drop_near_duplicates,
    find_near_duplicates,
    cluster_fingerprints,
)
from tests.llm.corpus import awkward, documents, sorted_tuples, split_words


def reference_simhash(text):
    words = split_words(text)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    digests = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    hashes = np.array(digests, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints):
    """Return the lowest index in each fingerprint's connected component, comparing all pairs."""
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= 4
    roots = np.arange(len(bits))
    while (roots != (roots := np.where(adjacency, roots, len(bits)).min(axis=1))).any():
        pass
    return roots.tolist()


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    ids = sorted(sample_texts)
    fingerprints = [reference_simhash(sample_texts[doc_id]) for doc_id in ids]
    expected = [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(
            ids, fingerprints, reference_components(fingerprints)
        )
    ]
    assert sorted_tuples(
        queries.near_duplicates(spark, sample_dir).collect()
    ) == sorted_tuples(expected)


def flip_random_bits(value, n_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize(("segment_bits", "block_size"), [(2, 1024), (8, 8)])
def test_clustering_matches_brute_force_for_chains_and_dense_cells(
    spark, segment_bits, block_size
):
    rng = random.Random(segment_bits)
    centre, values = rng.getrandbits(64), [0, 2**64 - 1]
    values += [flip_random_bits(centre, rng.randint(1, 6), rng) for _ in range(300)]
    for _ in range(300):
        values.append(flip_random_bits(values[-1], rng.choice([4, 4, 4, 4, 5]), rng))
    values = np.unique(np.array(values, np.uint64).view(np.int64)).tolist()

    points = spark.createDataFrame(pa.table({"fingerprint": values}))
    roots = dict(cluster_fingerprints(points, 4, segment_bits, block_size).collect())
    assert [roots.get(value, value) for value in values] == [
        values[root] for root in reference_components(values)
    ]


@pytest.mark.parametrize("n_points", [10, 10**8, 10**10])
def test_near_duplicates_share_a_grid_cell_at_any_corpus_size(n_points):
    rng = random.Random(n_points)
    values = [rng.getrandbits(64) for _ in range(500)]
    pairs = np.array(
        [values, [flip_random_bits(value, 4, rng) for value in values]], np.uint64
    )
    batch = pa.record_batch({"fingerprint": pairs.ravel().view(np.int64)})
    grids = Grids.for_points(n_points, 4, 2)
    cells = np.array(
        [part["cell"].to_numpy().reshape(2, -1) for part in grids.place([batch])]
    )
    assert (cells[:, 0] == cells[:, 1]).any(axis=0).all()


def test_embedding_preserves_manhattan_distance_between_bit_counts():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 200)
    counts = np.bitwise_count(values.view(np.uint8)).reshape(-1, 8).astype(int)
    points = Grids(4, 8, 6).embed(values)
    assert (
        np.bitwise_count(points[1:] ^ points[:-1])
        == abs(np.diff(counts, axis=0)).sum(1)
    ).all()


def test_deduplicates_edge_case_rows(spark):
    docs, rows = awkward(spark)
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_components(fingerprints)
    actual = [
        (*row[:1], row[1] % 2**64, row[2])
        for row in find_near_duplicates(docs).collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        (doc_id, value, rows[root][0])
        for (doc_id, _), value, root in zip(rows, fingerprints, roots)
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_rows = [rows[root] for root in set(roots)]
    assert sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == sorted_tuples(expected_rows)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
