import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from swipewatch.llm import queries
from swipewatch.llm.mixing import OTHER, MixtureConfig, allocate_budget, mix_sources
from tests.llm.corpus import awkward, documents, sorted_tuples, split_words

RECIPE = MixtureConfig(
    domains={"web": 1, "books": 1},
    languages={"en": 3, OTHER: 1},
    sources={"web": {"blogs": 1, OTHER: 1, "spam": 0}, "books": {"novels": 1}},
)
LEAVES = [
    ("web", "en", "blogs"),
    ("web", "en", OTHER),
    ("web", OTHER, "blogs"),
    ("books", "en", "novels"),
]


@pytest.mark.parametrize(
    ("room", "budgets"),
    [
        pytest.param([999, 999, 999, 999], [150, 150, 100, 400], id="plenty"),
        pytest.param([50, 999, 999, 999], [50, 250, 100, 400], id="a sibling helps"),
        pytest.param(
            [50, 100, 999, 999], [50, 100, 250, 400], id="another language helps"
        ),
        pytest.param(
            [50, 100, 150, 999], [50, 100, 150, 500], id="another domain helps"
        ),
        pytest.param([50, 100, 150, 200], [50, 100, 150, 200], id="nothing is left"),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(room, budgets):
    assert allocate_budget(800, dict(zip(LEAVES, room)), RECIPE) == dict(
        zip(LEAVES, budgets)
    )


def test_each_leaf_samples_longest_epoch_prefix_within_budget(spark):
    rng = random.Random(0)
    strata = [
        ("en", "blogs"),
        ("en", None),
        ("fr", "blogs"),
        ("en", "novels"),
        ("en", "spam"),
    ]
    stratum_ids = rng.choices(range(5), [40, 2, 5, 20, 5], k=400)
    token_counts = [rng.randint(1, 60) for _ in stratum_ids]
    lang, source = zip(*(strata[stratum_id] for stratum_id in stratum_ids))
    docs = documents(
        spark, ["w " * (count - 1) for count in token_counts], lang=lang, source=source
    )

    ids_by_leaf = [
        [i for i, stratum_id in enumerate(stratum_ids) if stratum_id == leaf]
        for leaf in range(4)
    ]
    capacity = {
        leaf: 3 * sum(token_counts[i] for i in ids)
        for leaf, ids in zip(LEAVES, ids_by_leaf)
    }
    epoch_hashes = [
        F.xxhash64(F.lit(7), F.lit(epoch).cast("long"), "doc_id") for epoch in range(3)
    ]
    sort_keys = dict(docs.select("doc_id", F.array(*epoch_hashes)).collect())
    expected = []
    for leaf, ids in zip(LEAVES, ids_by_leaf):
        remaining_budget = allocate_budget(9000, capacity, RECIPE)[leaf]
        for epoch, _, i in sorted(
            (e, sort_keys[i][e], i) for e in range(3) for i in ids
        ):
            if (remaining_budget := remaining_budget - token_counts[i]) >= 0:
                expected.append((i, leaf[0], epoch))

    sampled_df = mix_sources(docs.repartition(5), RECIPE, 9000, max_epochs=3, seed=7)
    actual = sampled_df.select("document.doc_id", "domain", "epoch").collect()
    assert sorted_tuples(actual) == sorted_tuples(expected)
    assert {epoch for *_, epoch in expected} == {0, 1, 2}


def test_sample_meets_budget_and_domain_weights(spark, sample_dir, sample_texts):
    domain_tokens = Counter()
    for row in queries.source_mixture(spark, sample_dir).collect():
        assert row.n_tokens == len(split_words(sample_texts[row.doc_id])) + 1
        domain_tokens[row.domain] += row.n_tokens
    budget = queries.MIXTURE_BUDGET * sum(
        len(split_words(text)) + 1 for text in sample_texts.values()
    )
    assert 0.85 * budget <= domain_tokens.total() <= budget
    shares = {
        domain: count / domain_tokens.total() for domain, count in domain_tokens.items()
    }
    assert shares == pytest.approx(queries.MIXTURE.domains, abs=0.03)


def test_edge_case_rows_repeat_when_budget_exceeds_corpus(spark):
    docs, _ = awkward(spark)
    sampled_df = mix_sources(docs, RECIPE, 5.0, max_epochs=2).select("document.*")
    assert sorted_tuples(sampled_df.collect()) == sorted_tuples(docs.collect() * 2)


def test_zero_budget_or_empty_input(spark):
    assert mix_sources(awkward(spark)[0], RECIPE, 0).collect() == []
    assert mix_sources(documents(spark, []), RECIPE).collect() == []


def test_rejects_source_in_multiple_domains():
    with pytest.raises(ValueError, match="one domain"):
        MixtureConfig({"a": 1, "b": 1}, {OTHER: 1}, {"a": {"x": 1}, "b": {"x": 1}})
