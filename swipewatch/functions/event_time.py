"""Parse the event-time formats used by producers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"

# All accepted formats: a date, or a date and time with optional fractional seconds and offset.
_EVENT_TIME_PATTERN = rf"\A{_DATE}(?:[T ]{_TIME}(?:\.\d{{1,6}})?{_ZONE}?)?\z"

# The two formats producers are expected to use. Any other accepted format counts as a fallback.
_MILLIS_ZONE_PATTERN = rf"\A{_DATE}T{_TIME}\.\d{{3}}{_ZONE}\z"
_SECONDS_ZONE_PATTERN = rf"\A{_DATE}T{_TIME}{_ZONE}\z"


def parse_event_time(raw_time: Column) -> Column:
    """Parse a string as a timestamp, returning null for unsupported formats or invalid times.

    The time zone defaults to UTC and date-only values to midnight. The format is validated first
    because Spark's cast would also accept a year alone or a padded value.
    """
    with_offset = (
        F.when(raw_time.endswith("Z"), raw_time)
        .when(
            F.length(raw_time) == len("yyyy-MM-dd"),
            F.concat(raw_time, F.lit("T00:00:00Z")),
        )
        .when(raw_time.rlike(rf"{_ZONE}\z"), raw_time)
        .otherwise(F.concat(raw_time, F.lit("Z")))
    )
    return F.when(
        raw_time.rlike(_EVENT_TIME_PATTERN), with_offset.try_cast("timestamp")
    )


def detect_time_format(raw_time: Column, parsed_time: Column) -> Column:
    """Classify the timestamp format as millis_zone, seconds_zone, fallback or unreadable."""
    return (
        F.when(parsed_time.isNull(), "unreadable")
        .when(raw_time.rlike(_MILLIS_ZONE_PATTERN), "millis_zone")
        .when(raw_time.rlike(_SECONDS_ZONE_PATTERN), "seconds_zone")
        .otherwise("fallback")
    )
