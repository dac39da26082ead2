"""Streaming deduplication of transactions by ``txn_id``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.functions import utc
from swipewatch.functions.columns import is_true, concat_matching_names
from swipewatch.operators.dedupe import first_per_new_key
from swipewatch.policy import ALLOWED_LATENESS
from swipewatch.session import persisted
from swipewatch.sources.parquet import ParquetTable
from swipewatch.streaming.carry import CarriedRows
from swipewatch.streaming.lateness import (
    is_future,
    on_time,
    rejection_reason,
    with_watermark_column,
)
from swipewatch.streaming.runtime import MicroBatch, Stage, StreamJob

# Sort order for rows that share a source position.
_WINNING_POSITION, _ADMITTED, _HELD_BACK = range(3)


@dataclass(frozen=True)
class DeduplicatedBatch(MicroBatch):
    """A micro-batch whose ``rows`` hold the first occurrence of each id not previously accepted."""

    # All accepted rows, including duplicates; ``is_first`` flags those that are in ``rows``.
    admitted: DataFrame
    # Rejected rows, each with its ``reason``.
    held_back: DataFrame


def _watermark_and_repartition(
    stream: DataFrame, order_by: Sequence[str], has_valid_time: Column
) -> DataFrame:
    """Watermark the stream and repartition it as ``on_time`` would.

    Only rows matching ``has_valid_time`` advance the watermark. Spark reuses a shuffle only if its
    consumers select the same columns, so those outside ``order_by`` are packed into one struct,
    ``fields``.
    """
    fields = F.struct(*[c for c in stream.columns if c not in order_by]).alias("fields")
    watermarked = with_watermark_column(
        stream, F.when(has_valid_time, F.col("event_time"))
    )
    return watermarked.select(*order_by, "clock", fields).repartition(
        *order_by, "clock"
    )


def _aggregate_first_positions(
    shuffled: DataFrame,
    order_by: Sequence[str],
    has_valid_time: Column,
    dedupe_window: timedelta | None,
) -> DataFrame:
    """Find the first position of each new ``txn_id`` among on-time rows. Requires update mode.

    Uses an aggregate rather than ``dropDuplicates``, which would keep whichever duplicate left the
    shuffle first and would send every duplicate of a hot key to one task.
    """
    time_window = (
        [F.window("clock", utc.format_interval(dedupe_window))] if dedupe_window else []
    )
    return (
        on_time(shuffled, *order_by)
        .select(*order_by, "clock", "fields.*")
        .filter(has_valid_time)
        .withColumn("delivered_at", F.current_timestamp())
        .groupBy("txn_id", *time_window)
        .agg(
            F.min(F.struct(*order_by)).alias("position"),
            (F.min("delivered_at") == F.max("delivered_at")).alias("is_new"),
        )
        .select("position.*", "is_new")
    )


def _with_is_first(
    combined: DataFrame, order_by: Sequence[str], is_accepted: Column
) -> DataFrame:
    """Return the data rows from a union of rows and first positions, flagged with ``is_first``.

    Each new id's first position is sorted directly before its data row. Unlike a join, this scans
    the batch once, and flags only one row if the source redelivers it at the same position.
    """
    is_data = F.col("is_new").isNull()
    is_first_position = F.col("is_new") & (
        concat_matching_names({c: F.col(c).isNull() for c in order_by}) == ""
    )
    kind = (
        F.when(~is_data, _WINNING_POSITION)
        .when(is_accepted, _ADMITTED)
        .otherwise(_HELD_BACK)
    )
    # Packed into one struct, the columns that position rows lack add almost no sort overhead.
    fields = F.struct(*[c for c in combined.columns if c not in (*order_by, "is_new")])
    previous_kind = F.lag("kind").over(Window.partitionBy(*order_by).orderBy("kind"))
    is_first = is_true(previous_kind == _WINNING_POSITION) & (
        F.col("kind") == _ADMITTED
    )
    return (
        combined.filter(is_data | is_first_position)
        .select(*order_by, kind.alias("kind"), F.when(is_data, fields).alias("fields"))
        .withColumn("is_first", is_first)
        .filter(F.col("kind") != _WINNING_POSITION)
        .select(*order_by, "fields.*", "is_first")
    )


def deduplication_stage(
    stream: DataFrame,
    order_by: Sequence[str],
    handler: Callable[[DeduplicatedBatch], None],
    checkpoint: str,
    dedupe_window: timedelta | None = None,
    clock_tolerance: timedelta | None = None,
) -> Stage:
    """Build a stage that keeps the first on-time row per ``txn_id``, ordered by ``order_by``.

    The state holds only ids, positions and timestamps. Full rows bypass the stateful operators and
    are matched to the first positions within the same micro-batch. Both branches share one shuffle,
    so the source is read and parsed once.

    State is unbounded unless ``dedupe_window`` is set. Ids are then tracked per event-time window
    of that length and evicted once the watermark passes it. Exact duplicates are still dropped, as
    they fall in the same window; a duplicate with an event time in another window is not.
    With a ``clock_tolerance``, future-dated rows neither advance the watermark nor mark their id as
    seen.
    """

    def flag_first_occurrences(batch: MicroBatch) -> DataFrame:
        reason = rejection_reason(batch, clock_tolerance)
        return _with_is_first(batch.rows, order_by, reason.isNull())

    def process_batch(batch: MicroBatch) -> None:
        df = batch.rows
        reason = rejection_reason(batch, clock_tolerance)
        deduped = df.filter("is_first").select(*stream.columns)
        rejected = df.filter(reason.isNotNull()).select(
            *stream.columns, reason.alias("reason")
        )
        batch_metadata = batch.id, batch.started_ms, batch.mark_ms
        handler(
            DeduplicatedBatch(
                deduped, *batch_metadata, df.filter(reason.isNull()), rejected
            )
        )

    has_valid_time = ~is_future(clock_tolerance)
    shuffled = _watermark_and_repartition(stream, order_by, has_valid_time)
    positions = _aggregate_first_positions(
        shuffled, order_by, has_valid_time, dedupe_window
    )
    combined = shuffled.select(*order_by, "fields.*").unionByName(
        positions, allowMissingColumns=True
    )
    return Stage(
        combined,
        process_batch,
        checkpoint,
        mode="update",
        prepare=flag_first_occurrences,
    )


def dedupe_job(feed: DataFrame, output: ParquetTable, checkpoint: str) -> StreamJob:
    """Append the first arrival of each id, using unbounded state to drop all later duplicates."""

    def process_batch(batch: MicroBatch) -> None:
        output.append_once(batch.rows, batch.id)

    return StreamJob(
        deduplication_stage(feed, ["arrival_id"], process_batch, checkpoint)
    )


def bounded_dedupe_job(
    feed: DataFrame, output: ParquetTable, checkpoint: str
) -> StreamJob:
    """Append the first arrival of each id, keeping state only while duplicates can be on time.

    An id is evicted once the watermark has passed its event time by the allowed lateness. An exact
    duplicate is late by then, but one with a newer event time is emitted again.
    """
    state = CarriedRows(f"{checkpoint}/seen", "txn_id string, expires_at timestamp")
    expires_at = utc.shift_timestamp("event_time", ALLOWED_LATENESS).alias("expires_at")

    def process_batch(batch: MicroBatch) -> None:
        seen_ids = state.received(batch)
        on_time_df = batch.rows.filter(~batch.is_late()).select(*feed.columns)
        with persisted(
            first_per_new_key(on_time_df, seen_ids, ["txn_id"], ["arrival_id"])
        ) as deduped:
            output.append_once(deduped, batch.id)
            all_ids = deduped.select("txn_id", expires_at).union(seen_ids)
            state.hand_on(
                all_ids.filter(~batch.will_be_late("expires_at", on_time_df)), batch
            )

    return StreamJob(
        Stage(with_watermark_column(feed), process_batch, f"{checkpoint}/progress")
    )
