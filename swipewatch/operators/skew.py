"""Skew-resistant joins and window operations for data with hot keys.

A window partitioned by user, id or topic partition sends all of a key's rows to one task. These
operators produce the same results while splitting each key across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions.columns import floor_div
from swipewatch.sources.scratch import materialize

# Maximum rows in one block's window partition, provided positions are unique within a key.
ROWS_PER_BLOCK = 16_384


def skew_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a summary with one row per key onto rows, letting adaptive execution split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle, and a summary that
    was just grouped by the join keys does not. Adding a hash of the keys as an extra join key forces
    that shuffle and provides a cheap leading sort key.
    """
    key_hash = F.xxhash64(*keys)
    left_df = rows.withColumn("_digest", key_hash)
    right_df = summary.withColumn("_digest", key_hash)
    summary_cols = (
        [] if how in ("semi", "anti") else [c for c in summary.columns if c not in keys]
    )
    return left_df.join(right_df, ["_digest", *keys], how).select(
        *rows.columns, *summary_cols
    )


def with_position(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, a unique integer that increases with ``order``, for assigning blocks.

    Time-based blocks would send a burst to one task; position-based blocks are always bounded. The
    sort uses range partitioning, which splits hot keys, and the result is materialized so that all
    readers see the same positions.
    """
    return materialize(
        rows.orderBy(*order).withColumn("position", F.monotonically_increasing_id())
    )


def pair_consecutive_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column
) -> DataFrame:
    """Return each pair of consecutive rows per key as the structs ``previous`` and ``current``.

    ``block`` splits a key's rows into ranges and must be non-decreasing in ``order``. Rows are paired
    within each block; only a block's first and last rows go through the window over the whole key.
    """
    row_struct = F.struct(*[c for c in rows.columns if c not in keys])
    block_window = Window.partitionBy("_block", *keys).orderBy(*order)
    lagged_df = rows.withColumn("_block", block).select(
        *keys,
        F.lag(row_struct).over(block_window).alias("previous"),
        row_struct.alias("current"),
        F.lead("_block").over(block_window).isNull().alias("_ends_block"),
    )

    is_block_start = F.col("previous").isNull()
    key_window = Window.partitionBy(*keys).orderBy(
        *[F.col("current")[c] for c in order]
    )
    boundary_df = lagged_df.filter(is_block_start | F.col("_ends_block")).withColumn(
        "previous", F.when(is_block_start, F.lag("current").over(key_window))
    )
    pairs_df = lagged_df.unionByName(boundary_df)
    return pairs_df.filter(F.col("previous").isNotNull()).drop("_ends_block")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_size: int,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the key's rows at a strictly lower integer ``position``.

    Positions are split into blocks. Block aggregates are accumulated per key and carried into the
    next block as a seed row, so a window partition holds at most one block, or one row per block of
    the key. The result is null where there is no preceding row.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_exprs = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    blocked_df = rows.withColumns(
        {
            **sums,
            **maxima,
            "_position": position,
            "_block": floor_div(position, block_size),
        }
    )

    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)
    block_start = F.col("_block") * block_size
    seeds_df = (
        blocked_df.groupBy("_block", *keys)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .withColumns(
            {name: expr.over(preceding_blocks) for name, expr in agg_exprs.items()}
        )
        .withColumn("_position", block_start - 1)
    )

    block_window = Window.partitionBy("_block", *keys).orderBy("_position")
    preceding_rows = block_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        blocked_df.unionByName(seeds_df, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(preceding_rows) for name, expr in agg_exprs.items()}
        )
        .filter(F.col("_position") >= block_start)
        .drop("_position", "_block")
    )
