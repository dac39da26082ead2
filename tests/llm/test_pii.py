"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from swipewatch.llm import queries
from swipewatch.llm.boosting import BoostedTrees
from swipewatch.llm.pii import find_personal_data, fit_span_model
from swipewatch.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import awkward, collect_by_doc_id, documents, sorted_tuples


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    weighted = [digit * (1 + i % 2) for i, digit in enumerate(digits(match)[::-1])]
    return (
        16 <= len(weighted) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def detect_pii_spans(spark, model, texts):
    rows_by_id = collect_by_doc_id(find_personal_data(documents(spark, texts), model))
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_sample_matches_reference_rules(spark, sample_dir, sample_texts):
    pii_df = queries.personal_data(spark, sample_dir)
    plan = pii_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    for doc_id, row in collect_by_doc_id(pii_df).items():
        spans = reference_spans(sample_texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert serialized_spans or not row.spans


def test_rule_based_spans_match_reference_on_fuzzed_text(spark, model):
    parts = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1",
        "1.2",
        "255",
        "256",
        "007",
        "(",
        ")",
        "x",
        "🙂",
    ]
    parts += ["4111111111111111", "4111 1111 ", "1.2.3.4", "555 0100", "_", "\n", "0"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
    for text, row in zip(texts, detect_pii_spans(spark, model, texts)):
        assert [span[:3] for span in row.spans if span.certain] == reference_spans(
            text
        ), text


def test_model_detects_pii_missed_by_strict_rules(spark, model):
    cases = {
        "🙂 ask jane.roe [at] example [dot] org today": "🙂 ask [EMAIL] today",
        "Call (212) 555-0142.": "Call [PHONE].",
        "from 2001:db8::8a2e:370 at noon": "from [IP] at noon",
        "Amex 3782 822463 10005 expired": "Amex [CARD] expired",
        "4111111111111111 5500005555555559": "[CARD] [CARD]",
        "+1 (555) 555-0100 or jo@example.com": "[PHONE] or [EMAIL]",
        "phone: 2125550142": "phone: [PHONE]",
    }
    assert [
        row.redacted for row in detect_pii_spans(spark, model, list(cases))
    ] == list(cases.values())


def test_context_keyword_applies_to_list_until_next_keyword(spark, model):
    numbers = [str(2125550142 + i) for i in range(12)]
    cases = {
        "phone: {}, {}": "phone: [PHONE], [PHONE]",
        "phone: "
        + "{}, " * 10
        + "{} or {}.": "phone: "
        + "[PHONE], " * 10
        + "[PHONE] or [PHONE].",
        "Tel. {} home {}": "Tel. [PHONE] home [PHONE]",
        "phone: {},{}": "phone: [PHONE],[PHONE]",
        "Order {}, {}, {}": "Order {}, {}, {}",
        "id {}, tel {}": "id {0}, tel [PHONE]",
        "tel {}, id {}": "tel [PHONE], id {1}",
    }
    actual = detect_pii_spans(spark, model, [text.format(*numbers) for text in cases])
    assert [row.redacted for row in actual] == [
        text.format(*numbers) for text in cases.values()
    ]


def test_non_pii_numbers_are_not_redacted(spark, model):
    texts = [
        "Order 2125550142 has shipped",
        "on 2024-03-15 at 12:30:45",
        "ISBN 9780306406157",
        "about 12 500 000 people",
        "pi is 3.14159265",
        "look at this.Then stop",
        "Apache License, Version 2.0.",
        "the years 1939-2001",
    ]
    assert [row.redacted for row in detect_pii_spans(spark, model, texts)] == texts


def test_very_long_runs_and_many_spans(spark, model):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + " @",
        "x@y" + ".z" * 50_000,
        "1.2.3.4, " * 3000,
    ]
    digits_row, letters_row, email_row, ips_row = detect_pii_spans(spark, model, texts)
    assert (
        not any(span.certain for span in digits_row.spans) and letters_row.spans == []
    )
    assert email_row.redacted == "[EMAIL]" and ips_row.redacted == "[IP], " * 3000


def test_edge_case_rows_and_empty_input(spark, model):
    docs, rows = awkward(spark)
    expected = [(doc_id, [], text or "") for doc_id, text in rows]
    assert sorted_tuples(find_personal_data(docs, model).collect()) == sorted_tuples(
        expected
    )
    assert find_personal_data(documents(spark, []), model).collect() == []


def test_untrained_model_redacts_only_rule_based_spans(spark):
    untrained = fit_span_model(generate_synthetic_examples(spark).limit(0))
    (row,) = detect_pii_spans(spark, untrained, ["jo@example.com, call (212) 555-0142"])
    assert row.redacted == "[EMAIL], call (212) 555-0142"


def test_boosted_trees_learn_feature_interaction(spark):
    features = np.random.default_rng(0).integers(0, 6, (400, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 2] > 3)
    prob = BoostedTrees.fit(features[:300], labels[:300], depth=2).probability(
        F.col("features")
    )
    rows = [[row] for row in features[300:].tolist()]
    test_df = spark.createDataFrame(rows, "features array<int>")
    assert [row[0] > 0.5 for row in test_df.select(prob).collect()] == labels[
        300:
    ].tolist()
