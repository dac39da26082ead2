"""Row numbers for small reports, and surrogate ids for tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.columns import ColumnOrName

_NUM_ID_BUCKETS = 4096
_IDS_PER_MILLISECOND = 2**20


def line_no(*order: ColumnOrName, within: Sequence[str] = ()) -> Column:
    """Return a 1-based row number. Use only on data that is already aggregated to report size."""
    return (
        F.row_number()
        .over(Window.partitionBy(*within).orderBy(*order))
        .alias("line_no")
    )


def rank_top_rows(
    df: DataFrame, limit: int, order: Sequence[str], descending: bool = False
) -> DataFrame:
    """Return the top ``limit`` rows, numbered. The first column of ``order`` must have no nulls.

    That column is scanned on its own to find the cutoff value, so the other columns are read only
    from the few row groups that meet the cutoff.
    """
    sort_keys = [F.desc(column) if descending else F.asc(column) for column in order]
    leading_col = F.col(order[0])
    top_values_df = df.select(leading_col).orderBy(sort_keys[0]).limit(limit)
    cutoff = top_values_df.agg(
        F.min(leading_col) if descending else F.max(leading_col)
    ).scalar()
    candidates_df = df.filter(
        leading_col >= cutoff if descending else leading_col <= cutoff
    )
    return (
        candidates_df.orderBy(*sort_keys).limit(limit).select(line_no(*sort_keys), "*")
    )


def first_id_at(epoch_ms: int) -> int:
    """Derive a write's first id from its start time, which avoids a lookup of existing ids."""
    return epoch_ms * _IDS_PER_MILLISECOND


def serial_id(keys: Sequence[str], start: int) -> Column:
    """Generate ids from ``start`` upwards that are unique among rows with distinct ``keys``.

    Rows are hashed into buckets that are numbered independently, which leaves gaps but avoids a
    global sort. The ids are deterministic across task retries and job reruns on the same rows.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_ID_BUCKETS))
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    return (row_number - 1) * _NUM_ID_BUCKETS + bucket + start
