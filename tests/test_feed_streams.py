"""Test streaming jobs on the typed feed. Micro-batches run twice, with a restart after each run."""

from itertools import count

import pytest

from swipewatch.schemas import ALERT_SCHEMA, ARRIVAL_SCHEMA
from swipewatch.sources.parquet import ParquetTable
from swipewatch.sources.tables import stream_parquet
from swipewatch.streaming import dedupe, lateness
from swipewatch.streaming.replay import ReplayStream
from tests.builders import alert, make_arrivals, at, make_df, txn, values, write_parquet
from tests.faults import remove_last_commit


@pytest.fixture
def table(tmp_path):
    table_ids = count()
    return lambda schema: ParquetTable(
        str(tmp_path / f"table{next(table_ids)}"), schema
    )


@pytest.fixture
def play(spark, tmp_path):
    def run_batches(job, tables, *batches, schema=ARRIVAL_SCHEMA):
        checkpoint = str(tmp_path / "checkpoint")
        for batch_id, rows in enumerate(batches):
            arrivals = make_arrivals(*rows, first_id=100 * batch_id)
            write_parquet(tmp_path / "feed" / f"{batch_id}.parquet", arrivals, schema)
            remove_last_commit(checkpoint)
            job(
                stream_parquet(spark, str(tmp_path / "feed"), schema),
                *tables,
                checkpoint,
            ).drain()

    return run_batches


def test_dedupe_retains_ids_regardless_of_watermark(spark, play, table):
    output = table(ARRIVAL_SCHEMA)
    play(
        dedupe.dedupe_job,
        [output],
        [txn("a", "01:00"), txn("a", "00:30"), txn(None, "01:00"), txn("b", "12:00")],
        [
            txn("a", "13:00"),
            txn(None, "13:00"),
            txn("late", "11:45"),
            txn("c", "11:46"),
        ],
    )
    assert sorted(values(output.read(spark), "arrival_id")) == [0, 2, 3, 103]


def test_bounded_dedupe_evicts_ids_behind_watermark(spark, play, table, tmp_path):
    output = table(ARRIVAL_SCHEMA)
    play(
        dedupe.bounded_dedupe_job,
        [output],
        [
            txn("forgotten", "11:30"),
            txn("remembered", "11:30:00.000001"),
            txn("gone", "01:00"),
            txn(None),
        ],
        [txn("forgotten", "11:45"), txn("forgotten"), txn("remembered"), txn(None)],
    )
    assert sorted(values(output.read(spark), "arrival_id")) == [0, 1, 2, 3, 101]
    state = spark.read.parquet(str(tmp_path / "checkpoint" / "seen" / "1"))
    assert values(state, "txn_id") == [None, "forgotten", "remembered"]


def test_running_job_retains_only_last_two_state_snapshots(spark, table, tmp_path):
    daily_txns = [txn(day, f"2025-03-{day} 12:00") for day in ("01", "02", "03", "10")]
    replay = ReplayStream(make_df(spark, make_arrivals(*daily_txns), ARRIVAL_SCHEMA))
    replay.play(
        dedupe.bounded_dedupe_job(replay.stream, table(ARRIVAL_SCHEMA), str(tmp_path))
    )
    assert sorted(state_dir.name for state_dir in (tmp_path / "seen").iterdir()) == [
        "2",
        "3",
    ]


def test_old_state_snapshots_are_cleaned_up_across_restarts(
    spark, play, table, tmp_path
):
    output = table(ARRIVAL_SCHEMA)
    daily_batches = [
        [txn(day, f"2025-03-{day} 12:00")] for day in ("01", "02", "03", "10")
    ]
    play(dedupe.bounded_dedupe_job, [output], *daily_batches)
    assert values(output.read(spark), "txn_id") == ["01", "02", "03", "10"]
    state = spark.read.parquet(str(tmp_path / "checkpoint" / "seen" / "[0-9]*"))
    assert values(state, "txn_id") == ["03", "10"]


def test_watermark_depends_only_on_previous_batches(spark, play, table):
    accepted = table(ARRIVAL_SCHEMA)
    summary = table(lateness.LATENESS_SUMMARY_SCHEMA)
    play(
        lateness.late_rows_job,
        [accepted, summary],
        [txn("a", "12:00:00.000999"), txn("b", "01:00")],
        [txn("late", "11:45"), txn("c", "11:45:00.000001"), txn("d", "23:00")],
    )
    assert values(accepted.read(spark), "txn_id") == ["a", "b", "c", "d"]
    actual = values(summary.read(spark), "late_count", "accepted_count", "mark")
    assert actual == [(0, 2, None), (1, 2, at("11:45"))]


def test_future_dated_row_does_not_advance_watermark(spark, play, table):
    accepted = table(ARRIVAL_SCHEMA)
    rejected = table(lateness.REJECTED_ARRIVAL_SCHEMA)
    noon = at("12:00")
    play(
        lateness.future_guard_job,
        [accepted, rejected],
        [txn("a", "12:02", received_at=noon), txn("future", "17:00", received_at=noon)],
        [txn("b", "11:48"), txn("late", "11:47")],
    )
    assert values(accepted.read(spark), "txn_id") == ["a", "b"]
    reasons = values(rejected.read(spark), "txn_id", "reason")
    assert reasons == [("future", "FUTURE"), ("late", "LATE")]
