"""Generate candidate PII spans and the features used to classify them.

The patterns use possessive quantifiers and match only at the start of a run of their characters,
so they run in linear time and do not overflow the stack on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.llm.arrays import let, running

KINDS = ("email", "ip", "card", "phone")

_CONTEXT_CHARS = 24
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?[\[({]at[\])}] ?| at | @ |@)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"

# Cue words that precede a span: one pattern per kind, then one for non-PII numbers.
_CUE_PATTERNS = (
    "mail|write|contact|reach|send",
    "ip|ipv6|host|server|client|address|login",
    "card|visa|amex|credit|debit|charge|paid|pay",
    "call|phone|tel|mobile|cell|fax|dial|text",
    "order|invoice|isbn|serial|sku|ref|tracking|version|build|id|total|timestamp|mac|part",
)
# Separator between two list items.
_LIST_SEPARATOR_PATTERN = r"(?i)\A[\s,;/|&*-]*+(?:(?:and|or)\s++)?\z"
# Patterns describing a span's overall format.
_FORMAT_PATTERNS = (
    r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    r"^((19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})\b",
    r"^[0-9]{1,3}([ .][0-9]{3}){2,6}$",
    r"(?i)[. \])}](com|org|net|edu|gov|io|de|fr|es|uk)$",
    r"(?i)[\[({](at|dot)[\])}]| dot |@",
    "::",
    r"^\+",
    r"^\(?0",
    "^[3-6]",
)
# Patterns whose match counts within a span are used as features.
_COUNT_FEATURE_PATTERNS = ("[0-9]", "[0-9]+", "[A-Za-z]", " ", "-", r"\.", ":", "[()]")
_MAX_FEATURE_VALUE = 63


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def luhn_sum(match: Column) -> Column:
    """Return the Luhn sum of a string's digits, which is a multiple of ten for a valid card."""

    def add_digit(acc: Column, value: Column) -> Column:
        return acc + F.when(value > 9, value - 9).otherwise(value)

    reversed_digits = F.reverse(F.regexp_extract_all(match, F.lit("[0-9]"), 0))
    weighted = F.transform(
        reversed_digits, lambda digit, idx: digit.cast("int") * (1 + idx % 2)
    )
    return F.aggregate(weighted, F.lit(0), add_digit)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of a pattern.

    Texts that fail the ``hint`` prefilter are skipped. A match that satisfies ``certain`` is treated
    as PII regardless of its model score.
    """

    kind: str
    hint: str
    pattern: str
    certain: Callable[[Column], Column] = lambda match: F.lit(False)


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        lambda match: F.length(_extract_digits(match)).between(16, 19)
        & (luhn_sum(match) % 10 == 0),
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(8, 15),
    ),
    # Obfuscated addresses, spelled out or spaced to evade scrapers.
    CandidateGenerator(
        "email",
        "disguise",
        rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
    ),
    # IPv6 addresses.
    CandidateGenerator(
        "ip",
        "digit",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!\w)",
    ),
    # Card numbers that are short, dot-separated, or next to other numbers.
    CandidateGenerator(
        "card",
        "digit",
        r"(?<![0-9])[0-9]{4}"
        r"(?:[0-9]{9,15}|(?:[ .-][0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{4,5})(?![0-9])",
    ),
    # Phone numbers without a country code, or next to other numbers.
    CandidateGenerator(
        "phone",
        "digit",
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)[ .-]?|[0-9]{2,5}[ ./-]?)"
        r"(?:[0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{2}(?:[ .-][0-9]{2}){2,3})(?!\w)",
    ),
)


def _evaluate_prefilters(text: Column) -> Column:
    """Evaluate cheap prefilters that let most texts skip most of the regex searches."""
    obfuscation_pattern = r"[\[({ ](?:(?i:at[\])}]|dot[\])} ]|at [\w-]++\.\w)|@ )"
    return F.struct(
        text.contains("@").alias("@"),
        text.rlike("[0-9]").alias("digit"),
        text.rlike(obfuscation_pattern).alias("disguise"),
    )


def _build_keyword_pattern(keywords: str) -> str:
    return rf"(?i)\b({keywords})\b"


def _extract_candidates(text: Column, generator: CandidateGenerator) -> Column:
    """Extract matches with their offsets, computed from the lengths of the matches and gaps.

    ``before`` and ``after`` are the context around a match, including other matches. They are built
    from adjacent gaps and matches, since Spark scans a string from its start to reach an offset.
    ``lead`` is the context searched for cue words: all items in a list share the first item's lead,
    and a cue after the previous match overrides earlier ones.
    """
    context_size = F.lit(_CONTEXT_CHARS)
    cue_pattern = _build_keyword_pattern(
        f"{_CUE_PATTERNS[KINDS.index(generator.kind)]}|{_CUE_PATTERNS[-1]}"
    )

    def build_spans(matches: Column, gaps: Column) -> Column:
        def get_left_context(idx: Column) -> Column:
            def extend(acc: Column, other_idx: Column) -> Column:
                extended = F.right(
                    F.concat(gaps[other_idx], matches[other_idx], acc), context_size
                )
                return F.when(
                    (other_idx < idx) & (F.length(acc) < context_size), extended
                ).otherwise(acc)

            preceding_indices = F.sequence(
                idx, F.greatest(idx - context_size, F.lit(0))
            )
            return F.aggregate(
                preceding_indices, F.right(gaps[idx], context_size), extend
            )

        def get_right_context(idx: Column) -> Column:
            def extend(acc: Column, other_idx: Column) -> Column:
                extended = F.left(
                    F.concat(acc, matches[other_idx], gaps[other_idx + 1]), context_size
                )
                return F.when(
                    (other_idx > idx) & (F.length(acc) < context_size), extended
                ).otherwise(acc)

            following_indices = F.sequence(
                idx, F.least(idx + context_size, F.size(matches) - 1)
            )
            return F.aggregate(
                following_indices, F.left(gaps[idx + 1], context_size), extend
            )

        def build_span(end: Column, idx: Column, lead: Column) -> Column:
            return F.struct(
                F.lit(KINDS.index(generator.kind)).alias("kind"),
                (end - F.length(matches[idx])).alias("start"),
                end.alias("end"),
                generator.certain(matches[idx]).alias("certain"),
                matches[idx].alias("match"),
                get_left_context(idx).alias("before"),
                get_right_context(idx).alias("after"),
                lead.alias("lead"),
            )

        def get_lead(_: Column, idx: Column) -> Column:
            gap_suffix = F.right(gaps[idx], context_size)
            lead = F.when(gap_suffix.rlike(cue_pattern), gap_suffix).otherwise(
                get_left_context(idx)
            )
            return F.when((idx == 0) | ~gaps[idx].rlike(_LIST_SEPARATOR_PATTERN), lead)

        def forward_fill(leads: Column) -> Column:
            list_starts = F.transform(
                leads, lambda lead, idx: F.when(lead.isNull(), 0).otherwise(idx)
            )
            return F.transform(
                running(list_starts, F.greatest), lambda list_start: leads[list_start]
            )

        offset_deltas = F.transform(
            matches, lambda match, idx: F.length(gaps[idx]) + F.length(match)
        )
        return let(
            let(F.transform(matches, get_lead), forward_fill),
            lambda leads: F.transform(
                running(offset_deltas),
                lambda end, idx: build_span(end, idx, leads[idx]),
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = F.split(text, generator.pattern)
        return F.when(
            F.size(matches) > 0, let(gaps, lambda bound: build_spans(matches, bound))
        )

    return let(
        F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_spans_if_matched
    )


def _with_features(span: Column) -> Column:
    match = span["match"]
    before = span["before"]
    after = span["after"]
    cue_flags = [
        span["lead"].rlike(_build_keyword_pattern(keywords))
        for keywords in _CUE_PATTERNS
    ]
    features = [
        span["kind"],
        F.length(match),
        luhn_sum(match) % 10 == 0,
        F.regexp_instr(match, F.lit("[^0-9]|$")),
        *[F.regexp_count(match, F.lit(pattern)) for pattern in _COUNT_FEATURE_PATTERNS],
        *[match.rlike(pattern) for pattern in _FORMAT_PATTERNS],
        F.array(*cue_flags)[span["kind"]],
        cue_flags[-1],
        before.rlike(r"[\w#$/=]\z|\w[.-]\z"),
        after.rlike(r"^([\w%/]|[.,:-][0-9])"),
    ]
    clipped_features = [
        F.least(feature.cast("int"), F.lit(_MAX_FEATURE_VALUE)) for feature in features
    ]
    span_fields = [
        span[name].alias(name) for name in ("kind", "start", "end", "certain")
    ]
    return F.struct(*span_fields, F.array(*clipped_features).alias("features"))


def candidates(text: Column) -> Column:
    """Return all candidates: ``kind`` (``KINDS`` index), ``start``, ``end``, ``certain``, ``features``.

    Candidates from different generators may overlap.
    """

    def run_generators(prefilters: Column) -> Column:
        span_arrays = [
            F.when(prefilters[generator.hint], _extract_candidates(text, generator))
            for generator in CANDIDATE_GENERATORS
        ]
        return F.flatten(F.array_compact(F.array(*span_arrays)))

    return F.transform(let(_evaluate_prefilters(text), run_generators), _with_features)
