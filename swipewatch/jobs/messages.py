"""Quarantine raw messages that are not complete transactions."""

from pyspark.sql import DataFrame

from swipewatch.operators.messages import get_invalid_messages
from swipewatch.schemas import MESSAGE_SCHEMA
from swipewatch.sources.parquet import ParquetTable

_QUARANTINE_SCHEMA = (
    f"{MESSAGE_SCHEMA}, reason string, missing_fields string, payload_bytes bigint"
)


def quarantine(messages: DataFrame, path: str) -> ParquetTable:
    """Overwrite ``path`` with the invalid messages, including raw payload and rejection reason."""
    table = ParquetTable(path, _QUARANTINE_SCHEMA)
    table.overwrite(get_invalid_messages(messages))
    return table
