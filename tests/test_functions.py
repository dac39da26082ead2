import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from swipewatch.functions import money, utc
from swipewatch.functions.event_time import parse_event_time, detect_time_format
from tests.builders import at, make_df


def evaluate(spark, expression, inputs, input_type):
    rows = [{"n": n, "x": x} for n, x in enumerate(inputs)]
    results = (
        make_df(spark, rows, f"n int, x {input_type}").select("n", expression).collect()
    )
    return [value for _, value in sorted(results)]


def test_cents_rounds_shortest_decimal_repr_half_away_from_zero(spark):
    amounts = [1.005, 2.675, -1.005, 5000.004, 1e16, math.inf, math.nan, None]
    expected = [
        *map(Decimal, ["1.01", "2.68", "-1.01", "5000.00"]),
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, money.cents("x"), amounts, "double") == expected


def test_total_sums_rounded_amounts_skips_invalid_and_defaults_to_zero(spark):
    amounts = make_df(
        spark, [{"x": x} for x in (0.005, 0.005, math.nan, 3e18, None)], "x double"
    )
    assert amounts.agg(money.total("x")).first()[0] == Decimal("0.02")
    assert amounts.limit(0).agg(money.total("x")).first()[0] == 0


def test_window_is_start_inclusive_and_end_exclusive(spark):
    times = ["05:59:59.999999", "06:00", "1969-12-31 23:59:59.999999"]
    starts = evaluate(
        spark, utc.window_start("x", 6 * utc.HOUR), map(at, times), "timestamp"
    )
    assert starts == [at("00:00"), at("06:00"), at("1969-12-31 18:00")]


def test_utc_functions_ignore_session_time_zone_and_dst(spark):
    parts = F.struct(
        utc.utc_date("x"), utc.utc_hour("x"), utc.shift_timestamp("x", utc.DAY)
    )
    (actual,) = evaluate(spark, parts, [at("2025-03-09 01:00")], "timestamp")
    assert tuple(actual) == (date(2025, 3, 9), 1, at("2025-03-10 01:00"))


@pytest.mark.parametrize(
    ("as_of", "end"),
    [
        ("2025-03-01 06:00", "06:00"),
        ("2025-03-01 05:59:59.999999", "00:00"),
        ("2025-03-01 13:00+02:00", "06:00"),
    ],
)
def test_last_completed_window(as_of, end):
    window = utc.last_completed_window(datetime.fromisoformat(as_of), 6 * utc.HOUR)
    assert window.end == at(end).replace(tzinfo=UTC)
    assert window.end - window.start == 6 * utc.HOUR


def test_event_time_parsing_and_format_detection(spark):
    valid_cases = {
        "2025-03-01T12:34:22.791Z": ("12:34:22.791", "millis_zone"),
        "2025-03-01T12:34:22-03:30": ("16:04:22", "seconds_zone"),
        "2025-03-01T12:34:22.791234Z": ("12:34:22.791234", "fallback"),
        "2025-03-01T12:34:22.7+05:30": ("07:04:22.7", "fallback"),
        "2025-03-01T12:34:22": ("12:34:22", "fallback"),
        "2025-03-01 12:34:22Z": ("12:34:22", "fallback"),
        "2025-03-01": ("00:00", "fallback"),
    }
    invalid_inputs = [
        "junk",
        "",
        "2025",
        "2025-3-1",
        " 2025-03-01",
        "2025-03-01\n",
        "01/03/2025 12:00",
    ]
    invalid_inputs += [
        "2025-02-29",
        "2025-03-01T24:00:00Z",
        "2025-03-01T12:60:00Z",
        "1740832462",
        "now",
    ]

    parsed = parse_event_time(F.col("x"))
    time_and_format = F.struct(parsed, detect_time_format(F.col("x"), parsed))
    actual = [
        tuple(row)
        for row in evaluate(
            spark, time_and_format, [*valid_cases, *invalid_inputs], "string"
        )
    ]
    expected = [(at(time), format_name) for time, format_name in valid_cases.values()]
    assert actual == expected + [(None, "unreadable")] * len(invalid_inputs)
