"""Merkle tree fingerprints for documents, with root, section, paragraph and sentence levels.

A paragraph includes its trailing line break. A section ends at a blank line or at a boundary chosen
by paragraph hash (content-defined chunking), so boundaries are stable under edits elsewhere even in
texts without blank lines. Sentences are the leaves, so single-paragraph texts can partially match.
The leaves cover every character, so roots are equal if and only if the texts are. Everything uses
native, row-level Spark expressions and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.arrays import let, running
from swipewatch.llm.batches import text_or_empty

# A paragraph whose hash is below this value (one in eight) ends its section.
_SECTION_END = "2"
_PARAGRAPH_PATTERN = r"[^\n]++\n?|\n|\A\z"
_SENTENCE_PATTERN = r"[^.!?]++[.!?]*+\s*+|[.!?]++\s*+"


def _hash_node(level: str, content: Column) -> Column:
    """Hash content with a level prefix, so a paragraph cannot collide with a section or root."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _build_leaf(sentence: Column) -> Column:
    return F.concat_ws(":", F.length(sentence), _hash_node("sentence", sentence))


def _build_paragraph_nodes(parts: Column) -> Column:
    def build_paragraph(part: Column, end: Column) -> Column:
        def build_node(sentences: Column) -> Column:
            return F.struct(
                _hash_node("paragraph", F.array_join(sentences, "")).alias("hash"),
                (end - F.length(part)).alias("start"),
                end.alias("end"),
                part.rlike(r"\A\s*+\z").alias("blank"),
                sentences.alias("sentences"),
            )

        return let(
            F.transform(
                F.regexp_extract_all(part, F.lit(_SENTENCE_PATTERN), 0), _build_leaf
            ),
            build_node,
        )

    return F.zip_with(
        parts, running(F.transform(parts, lambda part: F.length(part))), build_paragraph
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def get_section_end(paragraph: Column, idx: Column) -> Column:
        is_last = idx == F.size(paragraphs) - 1
        return F.when(
            paragraph["blank"] | (paragraph["hash"] < _SECTION_END) | is_last, idx + 1
        )

    def build_section(children: Column) -> Column:
        digest = _hash_node("section", F.array_join(children["hash"], ""))
        return F.struct(digest.alias("hash"), children.alias("paragraphs"))

    def split_into_sections(ends: Column) -> Column:
        starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: let(
                F.slice(paragraphs, start + 1, end - start), build_section
            ),
        )

    return let(
        F.array_compact(F.transform(paragraphs, get_section_end)), split_into_sections
    )


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of ``root`` and ``sections``, each section with ``hash`` and ``paragraphs``.

    A paragraph has a ``hash``, ``start`` and ``end`` in code points, and ``sentences``, each as
    "length:hash". Null is treated as empty text, which yields one paragraph with no sentences.
    """

    def build_tree(sections: Column) -> Column:
        root = _hash_node("root", F.array_join(sections["hash"], ""))
        return F.struct(root.alias("root"), sections.alias("sections"))

    parts = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH_PATTERN), 0
    )
    return let(
        let(let(parts, _build_paragraph_nodes), _build_section_nodes), build_tree
    )


def _match_key_positions(keys: Column, other_keys: Column, unique: bool) -> Column:
    """Pair each key's nth occurrences in two arrays as indices (``at``, ``other``), sorted by ``at``.

    With ``unique``, match only keys that occur exactly once in each array. Sorting both arrays
    together is O(n log n), whereas searching one for each key is O(n^2).
    """

    def tag_with_side(source: Column, side: int) -> Column:
        def build_entry(key: Column, idx: Column) -> Column:
            return F.struct(
                key.alias("key"), F.lit(side).alias("side"), idx.alias("at")
            )

        return F.transform(source, build_entry)

    def match_entries(merged: Column) -> Column:
        def matches_at(entry: Column, idx: Column, field: str = "key") -> Column:
            return F.get(merged, idx)[field].eqNullSafe(entry[field])

        def build_pair(idx: Column, other_idx: Column) -> Column:
            return F.struct(
                merged[idx]["at"].alias("at"), merged[other_idx]["at"].alias("other")
            )

        def match_unique(entry: Column, idx: Column) -> Column:
            in_both = matches_at(entry, idx - 1) & ~matches_at(entry, idx - 1, "side")
            is_unique = ~matches_at(entry, idx - 2) & ~matches_at(entry, idx + 1)
            return F.when(in_both & is_unique, build_pair(idx, idx - 1))

        def mark_run_start(entry: Column, idx: Column) -> Column:
            return F.when(
                matches_at(entry, idx - 1) & matches_at(entry, idx - 1, "side"), 0
            ).otherwise(idx)

        def match_by_rank(run_starts: Column) -> Column:
            # A key's run from other_keys sorts immediately before its run from keys.
            def match_nth(entry: Column, idx: Column) -> Column:
                other_idx = (
                    F.get(run_starts, run_starts[idx] - 1) + idx - run_starts[idx]
                )
                return F.when(
                    (other_idx < run_starts[idx]) & matches_at(entry, other_idx),
                    build_pair(idx, other_idx),
                )

            return F.transform(merged, match_nth)

        if unique:
            return F.transform(merged, match_unique)
        return let(
            running(F.transform(merged, mark_run_start), F.greatest), match_by_rank
        )

    sorted_entries = F.sort_array(
        F.concat(tag_with_side(other_keys, 0), tag_with_side(keys, 1))
    )
    return F.sort_array(F.array_compact(let(sorted_entries, match_entries)))


def _drop_crossing_pairs(pairs: Column) -> Column:
    """Drop out-of-order pairs with a greedy forward scan, or a backward scan if it keeps more."""

    def keep_monotonic(ordered_pairs: Column, sign: int) -> Column:
        def scan(bound: Column) -> Column:
            offsets = F.transform(
                bound, lambda pair: sign * (pair["other"] - bound[0]["other"])
            )

            def keep_if_max(pair: Column, max_offset: Column) -> Column:
                return F.when(
                    pair["other"] == bound[0]["other"] + sign * max_offset, pair
                )

            return F.array_compact(
                F.zip_with(bound, running(offsets, F.greatest), keep_if_max)
            )

        return let(ordered_pairs, scan)

    def select_longer(results: Column) -> Column:
        return F.when(F.size(results[0]) >= F.size(results[1]), results[0]).otherwise(
            results[1]
        )

    scan_results = F.array(
        keep_monotonic(pairs, 1), F.reverse(keep_monotonic(F.reverse(pairs), -1))
    )
    is_sorted = pairs["other"] == F.sort_array(pairs["other"])
    return F.when(is_sorted, pairs).otherwise(let(scan_results, select_longer))


def _split_at_positions(nodes: Column, positions: Column) -> Column:
    """Return the slices of nodes before, between and after the given ascending positions."""
    lows = F.array_prepend(positions, -1)
    highs = F.array_append(positions, F.size(nodes))
    return F.zip_with(
        lows, highs, lambda low, high: F.slice(nodes, low + 2, high - low - 1)
    )


def _flatten_paragraphs(sections: Column) -> Column:
    return F.flatten(sections["paragraphs"])


def diff_trees(tree: Column, other: Column) -> Column:
    """Return ``start`` and ``end`` of paragraphs ``added`` in ``tree`` or ``removed`` from ``other``.

    The remaining text is identical, so different roots always yield a change. A moved paragraph is
    in both lists; with multiple moves or duplicates, the diff may not be minimal. Equal roots
    short-circuit the search, and sections that occur once in each tree and in order are skipped.
    """

    def expand_unmatched(sections: Column, matched_positions: Column) -> Column:
        def key_paragraphs(segment: Column, segment_idx: Column) -> Column:
            def build_entry(node: Column) -> Column:
                span = F.struct(node["start"].alias("start"), node["end"].alias("end"))
                key = F.concat_ws(":", segment_idx, node["hash"])
                return F.struct(key.alias("key"), span.alias("span"))

            return F.transform(_flatten_paragraphs(segment), build_entry)

        return F.flatten(
            F.transform(
                _split_at_positions(sections, matched_positions), key_paragraphs
            )
        )

    def expand_both_trees(matches: Column) -> Column:
        return F.array(
            expand_unmatched(tree["sections"], matches["at"]),
            expand_unmatched(other["sections"], matches["other"]),
        )

    def diff_paragraphs(sides: Column) -> Column:
        def get_unmatched_spans(matches: Column) -> Column:
            return F.struct(
                F.flatten(_split_at_positions(sides[0], matches["at"]))["span"].alias(
                    "added"
                ),
                F.flatten(_split_at_positions(sides[1], matches["other"]))[
                    "span"
                ].alias("removed"),
            )

        return let(
            let(
                _match_key_positions(sides[0]["key"], sides[1]["key"], unique=False),
                _drop_crossing_pairs,
            ),
            get_unmatched_spans,
        )

    section_matches = _match_key_positions(
        tree["sections"]["hash"], other["sections"]["hash"], unique=True
    )
    diff = let(
        let(let(section_matches, _drop_crossing_pairs), expand_both_trees),
        diff_paragraphs,
    )
    empty_diff = F.struct(F.array().alias("added"), F.array().alias("removed"))
    return F.when(tree["root"] == other["root"], empty_diff).otherwise(diff)


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Dice similarity of two trees' distinct leaves, from 0 to 1.

    Two empty texts score 1, as do texts that differ only in order or repetition.
    """

    def sum_lengths(leaves: Column) -> Column:
        def add_length(acc: Column, leaf: Column) -> Column:
            return acc + F.substring_index(leaf, ":", 1).cast("long")

        return F.aggregate(leaves, F.lit(0).cast("long"), add_length)

    tree_leaves, other_leaves = (
        F.flatten(_flatten_paragraphs(side["sections"])["sentences"])
        for side in (tree, other)
    )
    shared_length = sum_lengths(F.array_intersect(tree_leaves, other_leaves))
    total_length = sum_lengths(F.array_distinct(tree_leaves)) + sum_lengths(
        F.array_distinct(other_leaves)
    )
    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        2 * shared_length / total_length
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (root) and ``tree`` per row, keeping duplicate and null ids."""
    trees_df = docs.select("doc_id", build_merkle_tree(text_or_empty()).alias("tree"))
    return trees_df.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def compare_versions(docs: DataFrame, *version_cols: str) -> DataFrame:
    """Compare each row's ``text`` with the text in each of ``version_cols``.

    Adds or replaces ``fingerprint`` and, for each version, ``NAME_fingerprint``, ``near_NAME`` (the
    similarity), ``NAME_edits`` (spans of the version's new, duplicated or moved paragraphs) and
    ``NAME_removals`` (spans of the paragraphs in ``text`` that the version dropped or moved).
    """
    # Pad the temporary column name beyond the longest existing name to avoid a collision.
    trees_col = "trees".ljust(1 + max(map(len, docs.columns)), "_")
    base_tree = F.col(trees_col)["text"]
    diff_cols = {}
    output_cols = {"fingerprint": base_tree["root"]}
    for idx, name in enumerate(version_cols):
        version_tree = F.col(trees_col)[name]
        diff_col = f"{trees_col}{idx}"
        diff_cols[diff_col] = diff_trees(version_tree, base_tree)
        output_cols |= {
            f"{name}_fingerprint": version_tree["root"],
            f"near_{name}": tree_similarity(base_tree, version_tree),
            f"{name}_edits": F.col(diff_col)["added"],
            f"{name}_removals": F.col(diff_col)["removed"],
        }
    trees = F.struct(
        *[
            build_merkle_tree(text_or_empty(name)).alias(name)
            for name in ("text", *version_cols)
        ]
    )
    diffs_df = docs.withColumn(trees_col, trees).withColumns(diff_cols)
    return diffs_df.withColumns(output_cols).drop(trees_col, *diff_cols)
