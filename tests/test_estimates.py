"""Test that sketch estimates stay within their stated error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from swipewatch.plans import estimates
from swipewatch.plans.rules import SUSPECT_WINDOWS_SQL
from swipewatch.plans.sql_parts import FEED_CTE, FEED_TXNS_CTE, WAREHOUSE_CTE
from tests.awkward import make_edge_case_tables
from tests.builders import make_arrivals, at, make_data_dir, connect_duckdb, txn


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write edge-case rows plus enough users and amounts to force every sketch to approximate."""
    rng = random.Random(6)
    random_txns = [
        txn(
            f"crowd{n}",
            at("00:00")
            + timedelta(days=rng.choice([0, 1, 7]), seconds=rng.randrange(86_400)),
            user_id=str(
                int(rng.paretovariate(0.5)) if n % 3 == 0 else rng.randrange(10**5)
            ),
            amount=rng.lognormvariate(3, 2),
            country=rng.choice(["NO"] * 9 + ["FR"]),
        )
        for n in range(60_000)
    ]
    edge_cases = make_edge_case_tables()
    return make_data_dir(
        tmp_path_factory.mktemp("crowded"),
        card_txns=edge_cases["card_txns"] + make_arrivals(*random_txns, first_id=1000),
        validated_txns=edge_cases["validated_txns"] + random_txns,
    )


@pytest.fixture(params=["sample_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    """Index rows by their first two columns, which must form a unique key."""
    rows_by_key = {tuple(row[:2]): row[2:] for row in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def test_suspect_windows(spark, data_dir):
    exact = index_by_key(
        connect_duckdb(data_dir).execute(SUSPECT_WINDOWS_SQL).fetchall()
    )
    approx = index_by_key(estimates.suspect_windows_approx(spark, data_dir).collect())
    assert approx == {
        key: (end, count, txns) for key, (end, count, _, txns) in exact.items()
    }


def test_active_users(spark, data_dir):
    sql = f"""
        WITH {WAREHOUSE_CTE},
        visits AS (SELECT event_time::DATE AS day, * FROM warehouse WHERE user_id IS NOT NULL)
        SELECT d.day, d.country, count(*) FILTER (v.day = d.day),
               count(DISTINCT user_id) FILTER (v.day = d.day), count(DISTINCT user_id)
        FROM (SELECT DISTINCT day, country FROM visits) d
        JOIN visits v ON v.country IS NOT DISTINCT FROM d.country
                     AND v.day BETWEEN d.day - 6 AND d.day
        GROUP BY ALL"""
    exact = index_by_key(connect_duckdb(data_dir).execute(sql).fetchall())
    approx = index_by_key(estimates.active_users_approx(spark, data_dir).collect())
    assert approx.keys() == exact.keys()
    for key, (row_count, *user_counts) in approx.items():
        assert row_count == exact[key][0]
        assert user_counts == pytest.approx(exact[key][1:], rel=0.05, abs=1)


def test_amount_quantiles(spark, data_dir):
    sql = f"""
        WITH {FEED_TXNS_CTE}
        SELECT merchant_category, list(amount ORDER BY amount)
        FROM txns WHERE isfinite(amount) GROUP BY 1"""
    amounts = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    approx = index_by_key(estimates.amount_quantiles_approx(spark, data_dir).collect())
    assert approx.keys() == {
        (category, per_mille)
        for category in amounts
        for per_mille in (500, 900, 990, 999)
    }
    for (category, per_mille), (count, amount) in approx.items():
        sorted_amounts = amounts[category]
        min_rank = bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect_right(sorted_amounts, amount)
        tolerance = count / 2000 + 1
        assert (
            count == len(sorted_amounts)
            and min_rank <= max_rank
            and math.isfinite(amount)
        )
        assert min_rank - tolerance <= count * per_mille / 1000 <= max_rank + tolerance


def test_heavy_users(spark, data_dir):
    sql = f"""
        WITH {FEED_CTE}
        SELECT received_at::DATE AS day, user_id, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM feed WHERE user_id IS NOT NULL GROUP BY day, user_id"""
    exact = index_by_key(connect_duckdb(data_dir).execute(sql).fetchall())
    approx = index_by_key(estimates.heavy_users_approx(spark, data_dir).collect())
    heavy_hitters = {
        key
        for key, (row_count, daily_total) in exact.items()
        if row_count > 0.01 * daily_total
    }
    assert approx.keys() >= heavy_hitters
    for key, (estimate, daily_total) in approx.items():
        row_count, exact_daily_total = exact[key]
        assert daily_total == exact_daily_total
        assert row_count >= 0.005 * daily_total >= abs(estimate - row_count)
