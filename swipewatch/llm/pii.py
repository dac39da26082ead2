"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Generators produce candidate spans that may overlap. Those in a strict, validated format are always
accepted; boosted trees score the rest on format and context against a threshold calibrated per kind.
Detection is one Spark expression on the text, with no Python on the executors and no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.arrays import let, running
from swipewatch.llm.batches import text_or_empty
from swipewatch.llm.boosting import BoostedTrees
from swipewatch.llm.pii_candidates import KINDS, candidates
from swipewatch.sources.scratch import materialize

_NUM_SCORE_BINS = 100
_UNREACHABLE_THRESHOLD = 2.0


def _kind_name(span: Column) -> Column:
    return F.lit(list(KINDS))[span["kind"]]


def _with_running_max_end(spans: Column, func) -> Column:
    """Call ``func(sorted_spans, max_ends)``, sorting by start, then longest and certain first.

    ``max_ends[i]`` is the maximum end of the spans before index ``i``; a final entry covers all.
    """

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], -span["end"], ~span["certain"], span.alias("span")
        )

    def bind(sorted_spans: Column) -> Column:
        max_ends = running(F.array_prepend(sorted_spans["end"], 0), F.greatest)
        return let(max_ends, lambda bound: func(sorted_spans, bound))

    return let(F.sort_array(F.transform(spans, with_sort_key))["span"], bind)


@dataclass(frozen=True)
class SpanModel:
    """A boosted-tree span classifier with a score threshold for each of ``KINDS``."""

    trees: BoostedTrees
    thresholds: list[float]

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a text, sorted by kind (in ``KINDS`` order) and then by start.

        A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``certain`` and
        ``score``. An uncertain span is dropped if it is contained in another span.
        """

        def add_score(span: Column) -> Column:
            score = self.trees.probability(span["features"])
            return span.withField("score", score).dropFields("features")

        def is_accepted(span: Column) -> Column:
            return span["certain"] | (
                span["score"] >= F.lit(self.thresholds)[span["kind"]]
            )

        def drop_nested(sorted_spans: Column, max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, idx: span["certain"] | (span["end"] > max_ends[idx]),
            )

        candidate_spans = let(F.coalesce(text, F.lit("")), candidates)
        accepted_spans = _with_running_max_end(
            F.filter(F.transform(candidate_spans, add_score), is_accepted), drop_nested
        )
        sorted_by_kind = F.sort_array(accepted_spans)
        return F.transform(
            sorted_by_kind, lambda span: span.withField("kind", _kind_name(span))
        )


def _select_threshold(bins: list[tuple[int, int, int]], precision: float) -> float:
    """Return the lowest threshold >= 0.5 meeting ``precision``, given (bin, count, positives) rows."""
    for min_bin in range(_NUM_SCORE_BINS // 2, _NUM_SCORE_BINS):
        selected = [
            (count, positives)
            for score_bin, count, positives in bins
            if score_bin >= min_bin
        ]
        true_positives = sum(positives for _, positives in selected)
        if selected and true_positives >= precision * sum(
            count for count, _ in selected
        ):
            return min_bin / _NUM_SCORE_BINS
    return _UNREACHABLE_THRESHOLD


def fit_span_model(
    annotated_df: DataFrame, precision: float = 0.98, max_examples: int = 50_000
) -> SpanModel:
    """Fit a model on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    The trees are fitted on at most ``max_examples`` candidates from two thirds of the texts. Each
    kind gets the lowest threshold that reaches ``precision`` on all uncertain candidates of the
    held-out third. A kind that never reaches it, or has no examples, keeps only certain spans.
    """
    span = F.col("span")

    def matches_candidate(annotation: Column) -> Column:
        same_offsets = (annotation["start"] == span["start"]) & (
            annotation["end"] == span["end"]
        )
        return same_offsets & (annotation["kind"] == _kind_name(span))

    candidates_df = annotated_df.select(
        F.xxhash64("text").alias("draw"),
        "spans",
        F.explode(candidates(text_or_empty())).alias("span"),
    )
    label = F.coalesce(F.exists("spans", matches_candidate).cast("int"), F.lit(0))
    examples_df = materialize(
        candidates_df.select("draw", "span.*", label.alias("label"))
    )

    is_calibration = F.pmod("draw", F.lit(3)) == 0
    train_df = (
        examples_df.filter(~is_calibration)
        .orderBy("draw", "start", "kind")
        .limit(max_examples)
    )
    rows = train_df.select("features", "label").collect()
    trees = BoostedTrees.fit(*(np.array([row[idx] for row in rows]) for idx in (0, 1)))

    score_bin = F.floor(trees.probability(F.col("features")) * _NUM_SCORE_BINS)
    bins = (
        examples_df.filter(is_calibration & ~F.col("certain"))
        .withColumn("step", score_bin)
        .groupBy("kind", "step")
        .agg(F.count("*"), F.sum("label"))
        .collect()
    )
    bins_by_kind = [
        [row[1:] for row in bins if row.kind == kind] for kind in range(len(KINDS))
    ]
    return SpanModel(
        trees, [_select_threshold(kind_bins, precision) for kind_bins in bins_by_kind]
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share one tag."""

    def replace_spans(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_gap_and_tag(span: Column, idx: Column) -> Column:
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            start = span["start"]
            return F.when(
                start >= max_ends[idx], F.concat(slice_text(max_ends[idx], start), tag)
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_gap_and_tag), ""), suffix
        )

    def split_and_replace(sorted_spans: Column, max_ends: Column) -> Column:
        return let(
            F.split(text, ""),
            lambda characters: replace_spans(characters, sorted_spans, max_ends),
        )

    return F.when(
        F.size(spans) > 0, _with_running_max_end(spans, split_and_replace)
    ).otherwise(text)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id``, ``spans`` and ``redacted`` text per row, keeping duplicate and null ids.

    Null text is treated as empty and has no spans.
    """
    text = text_or_empty()
    spans_df = docs.select(
        "doc_id", text.alias("text"), model.spans(text).alias("spans")
    )
    return spans_df.select(
        "doc_id", "spans", redact(F.col("text"), F.col("spans")).alias("redacted")
    )
