import pytest

from swipewatch import cli
from swipewatch.schemas import ARRIVAL_SCHEMA, MESSAGE_SCHEMA, REVIEW_SCHEMA
from tests.builders import (
    make_arrivals,
    at,
    list_data_files,
    messages,
    txn,
    values,
    write_parquet,
)


@pytest.fixture
def run(spark, monkeypatch, tmp_path, capsys):
    """Run a CLI command, expanding ``@`` to the test's temp directory, and return its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_daily_workflow_end_to_end(spark, run, tmp_path):
    published = [txn("a", "11:00"), txn("b", "11:01", country="FR"), txn("c", "12:30")]
    write_parquet(
        tmp_path / "topic" / "0.parquet", messages(*published, "junk"), MESSAGE_SCHEMA
    )
    missing = [txn("d", "12:40"), txn("e", "12:50", amount=6000.0)]
    write_parquet(
        tmp_path / "feed" / "0.parquet",
        make_arrivals(*published, *missing),
        ARRIVAL_SCHEMA,
    )
    store_args = "--alerts @alerts --warehouse @warehouse"

    assert "junk" in run("peek --source @topic")
    monitor_args = "--refused-alerts @no --metrics @m --checkpoint @c"
    run(f"monitor --once --source @topic {store_args} {monitor_args} --id-memory 1d")
    assert "|IMPOSSIBLE_TRAVEL|2 " in run("status --alerts @alerts")
    time_args = "--as-of 2025-03-01T12:30Z --grace 20m"
    balance_path, _ = run(
        f"reports {store_args} --metrics @m --output @reports {time_args}"
    ).split()
    assert (tmp_path / balance_path).read_text().endswith(",20.00,20.00,0.00\n")

    run("backfill --feed @feed --warehouse @warehouse")
    run("merge-alerts --feed @feed --alerts @alerts --refused-alerts @no")
    run(f"purge {store_args}")
    run("compact --warehouse @warehouse")
    assert values(spark.read.parquet(f"{tmp_path}/alerts"), "txn_id") == ["a", "b", "e"]
    assert values(spark.read.parquet(f"{tmp_path}/warehouse"), "txn_id") == ["c", "d"]
    assert (
        len(list_data_files(tmp_path / "warehouse" / "date=2025-03-01" / "hour=12"))
        == 1
    )


def test_query_command_prints_or_writes_results(spark, run, sample_dir, tmp_path):
    assert "HIGH_SPEND" in run(f"query fraud_by_type --data {sample_dir}")
    run(f"query latest_alerts --data {sample_dir} --output @latest")
    assert spark.read.parquet(f"{tmp_path}/latest").count() == 5


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["compact"],
        ["compact", "--warehouse", ""],
        ["query", "unknown", "--data", "d"],
    ],
)
def test_rejects_missing_empty_and_unknown_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)


def test_queries_command_lists_names_and_descriptions(run):
    assert "fraud_by_type                     Stored alerts per rule" in run("queries")


def test_auxiliary_stream_and_maintenance_commands(spark, run, tmp_path):
    published = [txn("a", "11:09"), txn("b", "11:11", country="FR", amount=200.0)]
    write_parquet(
        tmp_path / "topic" / "0.parquet", messages(*published), MESSAGE_SCHEMA
    )
    write_parquet(
        tmp_path / "feed" / "0.parquet", make_arrivals(*published), ARRIVAL_SCHEMA
    )

    run("live-balance --once --source @topic --output @balance --checkpoint @c1")
    run("watch-travel --once --feed @feed --output @travel --checkpoint @c2")
    run("upsert-metrics --feed @feed --output @metrics")
    run(
        "rebuild-alerts --feed @feed --output @alerts --refused-alerts @no --threshold 100"
    )
    run("clean-alerts --alerts @alerts --output @alerts")
    run("compact-alerts --alerts @alerts")

    def read_column(table, column):
        return values(spark.read.parquet(str(tmp_path / table)), column)

    assert (
        read_column("balance", "validated_amount")
        == read_column("metrics", "total_amount")
        == [210]
    )
    assert read_column("travel", "txn_id") == ["a", "b"]
    assert read_column("alerts", "txn_id") == ["b"]


def test_score_command_loads_model_saved_by_train(spark, run, tmp_path):
    feed = make_arrivals(txn("old", "01:00"), txn("new", "13:00"))
    review = {
        "review_id": 1,
        "txn_id": "old",
        "is_fraud": True,
        "reviewed_at": at("02:00"),
    }
    write_parquet(tmp_path / "feed" / "0.parquet", feed, ARRIVAL_SCHEMA)
    write_parquet(tmp_path / "reviews" / "0.parquet", [review], REVIEW_SCHEMA)

    run(
        "train --feed @feed --reviews @reviews --model @model --cutoff 2025-03-01T12:00"
    )
    run("score --feed @feed --model @model --since 2025-03-01T12:00 --output @scores")
    assert values(
        spark.read.parquet(f"{tmp_path}/scores"), "txn_id", "fraud_score"
    ) == [("new", 1)]
