"""Mix sources to target weights over a hierarchy of domains, languages and sources.

The plan for each leaf is a number of whole epochs plus a cutoff in the seeded order of the next.
Its size is bounded by the config, so sampling the mixture is a filter that shuffles no text.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.batches import WORD_PATTERN, text_or_empty
from swipewatch.sources.scratch import materialize

OTHER = "*"
# Number of leading sampling-key bits that define a bucket in each pass of the cutoff search.
_PREFIX_BITS = (8, 16, 64)

Path = tuple[str, ...]


@dataclass(frozen=True)
class MixtureConfig:
    """Relative weights of domains, of languages within a domain, and of each domain's sources.

    Null or unlisted languages and sources are grouped under ``OTHER``. Anything with a missing or
    zero weight is excluded from the mixture.
    """

    domains: Mapping[str, float]
    languages: Mapping[str, float]
    sources: Mapping[str, Mapping[str, float]]

    def __post_init__(self):
        if len(self.domain_of) != sum(map(len, self.sources.values())):
            raise ValueError("a source may belong to one domain only")
        levels = [self.domains, self.languages, *self.sources.values()]
        if any(weight < 0 for level in levels for weight in level.values()):
            raise ValueError("weights must not be negative")

    @property
    def domain_of(self) -> dict[str, str]:
        return {
            source: domain
            for domain, sources in self.sources.items()
            for source in sources
        }

    def weight(self, path: Path) -> Fraction:
        level = (self.domains, self.languages, self.sources.get(path[0], {}))[
            len(path) - 1
        ]
        return Fraction(level.get(path[-1], 0))

    def leaf_columns(self) -> list[Column]:
        def map_unlisted_to_other(column: str, names: Mapping) -> Column:
            value = F.col(column).cast("string")
            return F.when(value.isin(*names), value).otherwise(OTHER).alias(column)

        return [
            map_unlisted_to_other("lang", self.languages),
            map_unlisted_to_other("source", self.domain_of),
        ]


def _split_budget(
    budget: int, weights: Mapping[Path, Fraction], capacity: Mapping[Path, int]
) -> dict:
    """Split a budget into integer shares by weight, redistributing any excess over capacity."""
    shares = {}
    remaining_weight = sum(weights.values())
    for node in sorted(
        weights, key=lambda node: (capacity[node] / weights[node], node)
    ):
        shares[node] = min(
            capacity[node], round(budget * weights[node] / remaining_weight)
        )
        budget = budget - shares[node]
        remaining_weight = remaining_weight - weights[node]
    return shares


def allocate_budget(
    budget: int, capacity: Mapping[Path, int], config: MixtureConfig, depth: int = 1
) -> dict:
    """Allocate a token budget to each leaf, up to its ``capacity``.

    A node keeps its share as long as its subtree has capacity. A shortfall is covered by siblings
    first, and passes to an ancestor's siblings only when that ancestor's subtree is exhausted.
    """
    subtrees = defaultdict(dict)
    for leaf, tokens in capacity.items():
        subtrees[leaf[:depth]][leaf] = tokens
    weights = {node: config.weight(node) for node in subtrees}
    shares = _split_budget(
        budget, weights, {node: sum(subtrees[node].values()) for node in subtrees}
    )
    budgets = {}
    for node, share in shares.items():
        is_leaf = node in capacity
        budgets |= (
            {node: share}
            if is_leaf
            else allocate_budget(share, subtrees[node], config, depth + 1)
        )
    return budgets


def word_token_count() -> Column:
    """Count the words in ``text``, plus one end-of-text token."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long") + 1


def _sampling_key(seed: int) -> Column:
    """Return a document's sort key within its leaf's final, partial epoch."""
    return F.xxhash64(F.lit(seed), "whole_epochs", "doc_id")


def _compute_cutoffs(
    token_counts_df: DataFrame, leaves_df: DataFrame, seed: int
) -> DataFrame:
    """Find each leaf's ``cut_off``: the first sampling key whose running total exceeds ``rest``.

    Avoids sorting a leaf's documents: each pass sums tokens per key-prefix bucket, then narrows
    the search to the bucket in which the budget runs out.
    """
    leaf_keys = ["lang", "source"]
    tokens = F.col("tokens")
    remaining = F.col("rest")
    preceding_tokens = (
        F.sum(tokens).over(Window.partitionBy(leaf_keys).orderBy("stretch")) - tokens
    )
    cutoffs_df = leaves_df
    in_cutoff_bucket = F.lit(True)
    for bits in _PREFIX_BITS:
        bucket = F.shiftright(_sampling_key(seed), 64 - bits)
        cutoffs_df = (
            token_counts_df.join(F.broadcast(cutoffs_df), leaf_keys)
            .filter(in_cutoff_bucket)
            .groupBy(*leaves_df.columns, bucket.alias("stretch"))
            .agg(F.sum(tokens).alias("tokens"))
            .withColumn("rest", remaining - preceding_tokens)
            .filter((remaining >= 0) & (remaining < tokens))
            .drop("tokens")
        )
        in_cutoff_bucket = bucket == F.col("stretch")
    return cutoffs_df.withColumnRenamed("stretch", "cut_off").drop("rest")


def plan_mixture(
    docs: DataFrame,
    config: MixtureConfig,
    tokens: Column,
    budget: int | float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Return a row per leaf: ``available`` tokens, ``budget``, ``whole_epochs`` and ``cut_off``.

    The row count is bounded by the config's languages times its sources, regardless of the data.
    """
    token_count = F.greatest(tokens.cast("long"), F.lit(1)).alias("tokens")
    token_counts_df = materialize(
        docs.select("doc_id", *config.leaf_columns(), token_count)
    )
    domain_of = config.domain_of
    available = {
        (domain_of.get(source, OTHER), lang, source): total
        for lang, source, total in token_counts_df.groupBy("lang", "source")
        .sum("tokens")
        .collect()
    }
    capacity = {
        leaf: total * max_epochs
        for leaf, total in available.items()
        if all(config.weight(leaf[:depth]) for depth in (1, 2, 3))
    }
    total_budget = (
        budget if isinstance(budget, int) else int(budget * sum(available.values()))
    )
    rows = [
        (*leaf, available[leaf], share, *divmod(share, available[leaf]))
        for leaf, share in allocate_budget(total_budget, capacity, config).items()
    ]
    schema = pa.schema(
        [(name, pa.string()) for name in ("domain", "lang", "source")]
        + [
            (name, pa.int64())
            for name in ("available", "budget", "whole_epochs", "rest")
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return materialize(
        _compute_cutoffs(
            token_counts_df, docs.sparkSession.createDataFrame(table), seed
        )
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    budget: int | float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Return the mixture, one row per sample: ``document`` (a row struct), ``domain`` and ``epoch``.

    ``budget`` is a token count or, as a float, a multiple of the corpus's token count. ``tokens``
    defaults to ``word_token_count``; null or less than 1 counts as 1. Each leaf repeats its rows for
    up to ``max_epochs``, each epoch in its own seeded order, and takes the longest prefix that
    fits its budget. Rows in a leaf with the same ``doc_id`` (including null) are sampled together
    or not at all. A budget above the corpus's capacity yields all epochs; empty input yields no rows.
    """
    tokens = word_token_count() if tokens is None else tokens
    plan_df = plan_mixture(docs, config, tokens, budget, max_epochs, seed)
    num_copies = (
        F.col("whole_epochs") + (_sampling_key(seed) < F.col("cut_off")).cast("int")
    ).cast("int")
    return (
        docs.select(F.struct("*").alias("document"), "doc_id", *config.leaf_columns())
        .join(F.broadcast(plan_df), ["lang", "source"])
        .filter(num_copies > 0)
        .select(
            "document",
            "domain",
            F.explode(F.sequence(F.lit(0), num_copies - 1)).alias("epoch"),
        )
    )
