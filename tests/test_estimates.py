"""Tests that sketch-based estimates stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from brokerlake.plans.reports import jobs
from brokerlake.statements import build_standalone_sql
from tests.comparing import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def feed_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_dated_trades(feed_dir: str, columns: str, not_null_expr: str) -> list[tuple]:
    """Return the year, month and `columns` of trades that have a date and a non-null `not_null_expr`."""
    with connect_duckdb(feed_dir) as connection:
        return connection.execute(
            f"SELECT year(date), month(date), {columns} FROM ({build_standalone_sql('enrich_calls')}) "
            f"WHERE date IS NOT NULL AND call_status IS NOT NULL AND {not_null_expr} IS NOT NULL"
        ).fetchall()


def test_approx_active_investor_counts_are_within_five_percent(spark, feed_dir):
    investors_by_group = defaultdict(list)
    for year, month, team_id, investor_id in get_dated_trades(
        feed_dir, "team_id, inv_id", "team_id + inv_id"
    ):
        investors_by_group["team_month", team_id, year, month].append(investor_id)
        investors_by_group["team", team_id, None, None].append(investor_id)
        investors_by_group["month", None, year, month].append(investor_id)
        investors_by_group["total", None, None, None].append(investor_id)
    approx_rows = collect_sorted_rows(jobs.approx_active_investors(spark, feed_dir))
    assert len(approx_rows) == len(investors_by_group)
    for *key, trade_count, investor_count in approx_rows:
        assert trade_count == len(investors_by_group[tuple(key)])
        assert investor_count == pytest.approx(
            len(set(investors_by_group[tuple(key)])), rel=0.05
        )


def test_approx_quantiles_are_observed_costs_within_rank_tolerance(spark, feed_dir):
    costs_by_group = defaultdict(list)
    for year, month, stock_type, cost in get_dated_trades(
        feed_dir, "lower(rtrim(stock_type, ' ')), cost", "cost"
    ):
        costs_by_group[stock_type, year, month].append(float(cost))
    approx_rows = collect_sorted_rows(jobs.approx_trade_cost_quantiles(spark, feed_dir))
    assert len(approx_rows) == len(costs_by_group)
    for stock_type, year, month, trade_count, *estimates in approx_rows:
        costs = sorted(costs_by_group[stock_type, year, month])
        tolerance = 0.001 * trade_count + 1
        assert trade_count == len(costs)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(costs, estimate) + 1
            max_rank = bisect_right(costs, estimate)
            assert estimate in costs
            assert (
                min_rank - tolerance <= quantile * trade_count <= max_rank + tolerance
            )


def test_most_traded_stocks_include_all_heavy_hitters_and_no_infrequent_stocks(
    spark, feed_dir
):
    trades = get_dated_trades(feed_dir, "stock_id", "stock_id")
    stock_counts = Counter(trades)
    month_counts = Counter(trade[:2] for trade in trades)
    heavy_hitters = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(jobs.approx_most_traded_stocks(spark, feed_dir))
    }
    assert {
        key
        for key, count in stock_counts.items()
        if count >= 0.005 * month_counts[key[:2]]
    } <= heavy_hitters.keys()
    for key, (estimate, month_trades) in heavy_hitters.items():
        assert month_trades == month_counts[key[:2]]
        assert (
            stock_counts[key]
            >= 0.0025 * month_trades
            >= abs(estimate - stock_counts[key])
        )
