"""Helpers for building test rows and comparing results. All payment data is synthetic."""

import json
import math
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.sources.tables import TABLE_SCHEMAS


def at(text):
    """Parse a UTC timestamp. The date defaults to 2025-03-01."""
    if isinstance(text, datetime):
        return text
    return datetime.fromisoformat(text if "-" in text else f"2025-03-01 {text}")


def txn(txn_id, time="12:00", **overrides):
    defaults = {
        "user_id": "ann",
        "merchant_category": "food",
        "amount": 10.0,
        "country": "NO",
    }
    return {
        "txn_id": txn_id,
        "event_time": at(time),
        **defaults,
        "city": "Oslo",
        **overrides,
    }


def make_arrivals(*txns, first_id=1):
    """Build typed feed rows for transactions that arrive in the given order with no delay."""
    return [
        {"arrival_id": arrival_id, "received_at": row["event_time"], **row}
        for arrival_id, row in enumerate(txns, first_id)
    ]


def alert(alert_id, txn_id, time="12:00", **overrides):
    defaults = {
        "amount": Decimal("6000.00"),
        "fraud_type": "HIGH_SPEND",
        "detected_at": at(time),
    }
    return {**txn(txn_id, time), "alert_id": alert_id, **defaults, **overrides}


def messages(*payloads, first_offset=0, received="12:00", partition=0):
    """Build topic messages from payloads given as bytes, strings or transaction dicts."""

    def serialize(payload):
        if isinstance(payload, dict):
            payload = json.dumps(payload, default=lambda time: f"{time.isoformat()}Z")
        return payload.encode() if isinstance(payload, str) else payload

    metadata = {"msg_partition": partition, "received_at": at(received)}
    return [
        {**metadata, "msg_offset": offset, "payload": serialize(payload)}
        for offset, payload in enumerate(payloads, first_offset)
    ]


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows, schema):
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_parquet(path, rows, schema):
    """Write a Parquet file atomically so that a stream never reads a partial file."""
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(rows, schema), temp_path)
    temp_path.rename(path)
    return str(path)


def make_data_dir(data_dir, **tables):
    """Create a data directory with the given tables. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(Path(data_dir) / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def values(df, *columns):
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    results = [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]
    return sorted(results, key=str)


def list_data_files(directory):
    """Map the relative path of each non-hidden data file to its modification time."""
    paths = [
        path.relative_to(directory)
        for path in Path(directory).rglob("*")
        if path.is_file()
    ]
    visible = [
        path for path in paths if not any(part[0] in "._" for part in path.parts)
    ]
    return {str(path): (Path(directory) / path).stat().st_mtime_ns for path in visible}


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(result_df, sql, data_dir, approx_columns=()):
    """Assert that ``result_df`` has the same columns and rows as ``sql`` returns in DuckDB.

    Floats in ``approx_columns`` are compared to ten significant digits.
    """
    cursor = connect_duckdb(data_dir).execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]

    def normalize(column, value):
        if isinstance(value, float) and (math.isnan(value) or column in approx_columns):
            return f"{value:.10g}"
        return value

    actual, expected = (
        Counter(tuple(map(normalize, result_df.columns, row)) for row in rows)
        for rows in (result_df.collect(), cursor.fetchall())
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"
