"""Tests for raw message parsing. The malformed payloads are synthetic."""

import json

import pytest

from swipewatch.jobs.messages import quarantine
from swipewatch.operators.alerts import build_candidate_alerts
from swipewatch.operators.messages import get_invalid_messages, parse_messages
from swipewatch.schemas import MESSAGE_SCHEMA
from swipewatch.sources.topic import from_kafka, kafka_options
from tests.builders import at, make_df, messages, txn, values


def test_mistyped_fields_parse_as_null_and_integer_ids_as_strings(spark):
    raw_messages = messages(
        txn(123456789012345678901, amount=7),
        txn("quoted", amount="21.5"),
        txn("quoted NaN", amount="NaN"),
        txn("nested", amount=1.5, terminal={"amount": 9, "txn_id": "other"}),
        '{"txn_id": "\\u9727", "AMOUNT": 3, "event_time": "2025-03-01"}',
    )
    assert dict(
        values(
            parse_messages(make_df(spark, raw_messages, MESSAGE_SCHEMA)),
            "txn_id",
            "amount",
        )
    ) == {
        "123456789012345678901": 7.0,
        "quoted": None,
        "quoted NaN": None,
        "nested": 1.5,
        "霧": None,
    }


@pytest.mark.parametrize(
    "extra",
    [
        '"x": ' + "[" * 1200 + "]" * 1200,
        '"x": ' + '{"a":' * 50_000 + "1" + "}" * 50_000,
        '"x": ' + "7" * 1200,
        '"' + 'n\\"' * 60_000 + '" : {"' + "m" * 60_000 + '": 1}',
    ],
    ids=["deep", "very deep", "long number", "long names"],
)
def test_transaction_with_oversized_extra_field_is_parsed(spark, extra):
    city = 'a": ' * 20_000
    txns = txn("rich", amount=9000, city=city), txn("quoted", amount="1")
    payloads = [f"{{{extra}, {json.dumps(record, default=str)[1:]}" for record in txns]
    messages_df = make_df(spark, messages(*payloads, payloads[0][:-1]), MESSAGE_SCHEMA)
    actual = values(parse_messages(messages_df), "txn_id", "amount", "city")
    assert actual == [("quoted", None, "Oslo"), ("rich", 9000.0, city)]
    assert values(build_candidate_alerts(parse_messages(messages_df)), "txn_id") == [
        "rich"
    ]


def test_truncated_payloads_are_rejected_as_not_json_object(spark):
    fields = {
        "event_time": "2025-03-01",
        "amount": "5",
        "user_id": {"a": [1]},
        "city": "a\n霧",
    }
    payload = json.dumps(fields, ensure_ascii=False).encode()
    messages_df = make_df(
        spark,
        messages(*[payload[:end] for end in range(1, len(payload))]),
        MESSAGE_SCHEMA,
    )
    assert parse_messages(messages_df).isEmpty()
    assert values(get_invalid_messages(messages_df), "reason") == [
        "NOT_JSON_OBJECT"
    ] * (len(payload) - 1)


def test_quarantine_stores_raw_payload_with_first_rejection_reason(spark, tmp_path):
    expected = {
        None: ("EMPTY", None),
        b"": ("EMPTY", None),
        b" ": ("NOT_JSON_OBJECT", None),
        b"null": ("NOT_JSON_OBJECT", None),
        b"[" * 5000: ("NOT_JSON_OBJECT", None),
        b'[{"event_time": "2025-03-01"}]': ("NOT_JSON_OBJECT", None),
        b'{"event_time": "2025-03-01", "city": "\xff"}': ("NOT_JSON_OBJECT", None),
        b'{"event_time": "2025-03-01", "city": "a\nb"}': ("NOT_JSON_OBJECT", None),
        '{"event_time": "2025-03-01"}'.encode("utf-16-le"): ("NOT_JSON_OBJECT", None),
        b"{}": ("NO_EVENT_TIME", None),
        b'{"EVENT_TIME": "2025-03-01", "amount": "5"}': ("NO_EVENT_TIME", None),
        b'{"event_time": 1740832462}': ("BAD_EVENT_TIME", None),
        b'{"event_time": "2025-03-01", "txn_id": "", "amount": "5", "country": "NO"}': (
            "INCOMPLETE",
            "user_id,merchant_category,amount,city",
        ),
    }
    messages_df = make_df(
        spark, messages(*expected, txn("complete", flawed_text="x")), MESSAGE_SCHEMA
    )
    for _ in range(2):
        quarantined_rows = (
            quarantine(messages_df, str(tmp_path / "quarantine")).read(spark).collect()
        )
    assert len(quarantined_rows) == len(expected)
    assert {
        row.payload: (row.reason, row.missing_fields) for row in quarantined_rows
    } == expected


def test_from_kafka_maps_records_to_message_schema(spark):
    record = {"value": b"{}", "partition": 2, "offset": 7, "timestamp": at("12:00")}
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    actual_df = from_kafka(make_df(spark, [record], schema))
    expected_df = make_df(
        spark, messages(b"{}", first_offset=7, partition=2), MESSAGE_SCHEMA
    )
    assert (actual_df.dtypes, actual_df.collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )


def test_kafka_options_parses_brokers_and_topic_from_url():
    assert kafka_options("kafka://a:9092,b:9092/payments", "latest") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "payments",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    with pytest.raises(ValueError, match="expected kafka://"):
        kafka_options("kafka://a:9092", "latest")
