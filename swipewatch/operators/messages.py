"""Parse raw topic messages into typed transactions. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.functions.columns import prevent_inlining, concat_matching_names
from swipewatch.functions.event_time import parse_event_time
from swipewatch.schemas import MESSAGE_POSITION, TXN_FIELDS, RAW_TRANSACTION_SCHEMA

_OTHER_FIELDS = [field for field in TXN_FIELDS if field != "event_time"]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed_text",
    # With the default parser limits, a sender could evade detection with an oversized extra field.
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

# The parser's key length limit is not configurable, so overlong keys (never schema fields) are
# replaced with empty strings.
_MAX_KEY_LENGTH = 1000
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_NO_LONG_KEY_PATTERN = rf'[^"]++|"{_JSON_CHAR_PATTERN}{{0,{_MAX_KEY_LENGTH}}}+"|"{_JSON_CHAR_PATTERN}*+"(?!\s*+:)'
_UP_TO_LONG_KEY_PATTERN = rf'\G((?:{_NO_LONG_KEY_PATTERN})*+)"{_JSON_CHAR_PATTERN}*+"'


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def _shorten_long_keys(text: Column) -> Column:
    shortened = F.regexp_replace(text, _UP_TO_LONG_KEY_PATTERN, '$1""')
    return F.when(F.octet_length("payload") > _MAX_KEY_LENGTH, shortened).otherwise(
        text
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add the transaction fields, ``event_time_text`` and ``is_json_object`` to every message.

    Malformed payloads never raise an error. A field that is missing or has the wrong type is null,
    and a message is parseable if and only if its ``event_time`` is not null.
    """
    text = _shorten_long_keys(payload_text())
    parsed = F.from_json(
        text, f"{RAW_TRANSACTION_SCHEMA}, flawed_text string", _STRICT_JSON_OPTIONS
    )
    record = F.col("record")
    corrupt_record = F.col("record.flawed_text")
    # The parser returns partial results for both type mismatches and truncated JSON. Only these
    # few corrupt records are parsed again to distinguish the two cases.
    reparsed = F.from_json(
        corrupt_record, "event_time string, flawed_text string", _STRICT_JSON_OPTIONS
    )
    is_well_formed = corrupt_record.rlike(r"\A\s*\{") & reparsed["flawed_text"].isNull()
    is_object = record.isNotNull() & (corrupt_record.isNull() | is_well_formed)
    return (
        messages.select("*", prevent_inlining(parsed).alias("record"))
        .select(
            *messages.columns,
            prevent_inlining(F.when(is_object, record)).alias("record"),
        )
        .select(
            *messages.columns,
            record.isNotNull().alias("is_json_object"),
            *[record[field].alias(field) for field in _OTHER_FIELDS],
            record["event_time"].alias("event_time_text"),
            prevent_inlining(parse_event_time(record["event_time"])).alias(
                "event_time"
            ),
        )
    )


def is_parseable() -> Column:
    return F.col("event_time").isNotNull()


def parse_messages(messages: DataFrame) -> DataFrame:
    """Return the parseable messages as transactions, with their topic position and arrival time."""
    parsed_df = decode(messages).filter(is_parseable())
    return parsed_df.select(*MESSAGE_POSITION, "received_at", *TXN_FIELDS)


def get_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return malformed or incomplete messages, with the raw payload and the first failure reason."""
    payload_bytes = F.coalesce(F.octet_length("payload"), F.lit(0)).cast("bigint")
    missing_fields = concat_matching_names(
        {field: F.col(field).isNull() for field in _OTHER_FIELDS}
    )
    reason = (
        F.when(payload_bytes == 0, "EMPTY")
        .when(~F.col("is_json_object"), "NOT_JSON_OBJECT")
        .when(F.col("event_time_text").isNull(), "NO_EVENT_TIME")
        .when(~is_parseable(), "BAD_EVENT_TIME")
        .when(missing_fields != "", "INCOMPLETE")
    )
    classified_df = decode(messages).select(
        *MESSAGE_POSITION,
        "received_at",
        "payload",
        reason.alias("reason"),
        F.when(is_parseable(), missing_fields).alias("missing_fields"),
        payload_bytes.alias("payload_bytes"),
    )
    return classified_df.filter(F.col("reason").isNotNull())
