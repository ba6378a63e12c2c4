"""Tests for the data marts, their options and their SQL interface, using hand-computed small-firm results."""

from datetime import date
from decimal import Decimal

import pytest

from brokerlake import Store, Tariff, Warehouse
from brokerlake.plans.marts import finance, payroll, sales
from brokerlake.plans.marts.views import register_highest_paid, register_marts
from brokerlake.plans.reports.jobs import investor_realized_gains
from tests.building import make_df, write_feeds
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def warehouse(spark, published_dir) -> Warehouse:
    return Warehouse.over_store(Store(spark, published_dir))


def test_monthly_revenue_includes_sell_trades_and_aggregates_across_years(warehouse):
    expected = [
        (1001, 1, 2, 400.0, 2),
        (1002, 1, 120, 17_160.0, 1),
        (1003, 1, 99, 396.0, 3),
    ]
    assert (
        collect_sorted_rows(sales.build_broker_sales_per_month(warehouse)) == expected
    )


def test_monthly_marts_can_group_by_year_and_rank_within_period(warehouse):
    team_sales_df = sales.build_team_sales_per_month(
        warehouse, by_year=True, rank_within_period=True
    ).drop("num_of_shares")
    assert collect_sorted_rows(team_sales_df) == [
        (1001, 2024, 1, 17_160.0, 1),
        (1001, 2025, 1, 400.0, 1),
        (1003, 2024, 1, 396.0, 2),
    ]
    assert collect_sorted_rows(finance.monthly_profits(warehouse, by_year=True)) == [
        (2024, 1, Decimal("-622.72")),
        (2025, 1, -103),
    ]


def test_broker_ranking_fans_out_per_price_unless_joined_on_date(warehouse):
    assert collect_sorted_rows(sales.build_broker_ranking(warehouse))[1] == (
        1002,
        120 + 85.8,
        205,
        2 * 17_160.0,
        1,
    )
    assert collect_sorted_rows(sales.build_broker_ranking(warehouse, match_date=True))[
        1
    ] == (1002, 120, 17_160.0, 1)


def test_daily_salary_counts_base_pay_once_for_matching_calls(warehouse):
    day = date(2024, 1, 2)
    expected = [
        (1001, day, 100),
        (1001, date(2025, 1, 2), 104),
        (1002, day, Decimal("271.6")),
        (1003, day, 298),
    ]
    assert collect_sorted_rows(payroll.daily_salaries(warehouse)) == expected


def test_euro_purchase_fee_includes_one_dollar_surcharge(warehouse):
    fees = [
        fee
        for _, fee in collect_sorted_rows(
            finance.with_fees(warehouse, warehouse.calls).select("seq_no", "fee")
        )
    ]
    assert fees == [Decimal("22.45"), Decimal("22.45"), Decimal("1.98"), None, None, 1]


def test_total_profit_uses_configured_tariff(spark, published_dir, warehouse):
    assert collect_sorted_rows(finance.total_profit(warehouse)) == [
        (Decimal("47.88") - Decimal("773.6"),)
    ]
    low_pay_tariff = Tariff(base_pay=Decimal("0"), other_pay_rate=Decimal("0.05"))
    profit_df = finance.total_profit(
        Warehouse.over_store(Store(spark, published_dir), tariff=low_pay_tariff)
    )
    assert collect_sorted_rows(profit_df) == [(Decimal("47.88") - Decimal("195.4"),)]


def test_find_highest_paid_breaks_ties_by_lowest_non_null_broker_id(spark):
    rows = [
        (None, 1, 500),
        (9, 1, 500),
        (7, 1, 500),
        (3, 1, 400),
        (3, 2, 500),
        (None, 2, 600),
        (1, None, 900),
    ]
    top_earners = collect_sorted_rows(
        payroll.find_highest_paid(
            make_df(spark, "broker_id bigint, month int, salary int", rows)
        )
    )
    assert top_earners == [
        (1, 7, 500),
        (2, None, 600),
        *((month, None, None) for month in range(3, 13)),
    ]


def test_highest_paid_is_callable_from_sql(spark, warehouse):
    register_highest_paid(spark, warehouse)
    assert collect_sorted_rows(
        spark.sql("SELECT highest_paid(1), highest_paid(2), highest_paid(13)")
    ) == [(1003, None, None)]


def test_realized_gains_use_fifo_matching(spark, tmp_path):
    prices_and_shares = [("30", "-1"), ("10", "2"), ("20", "5"), ("50", "-2")]
    trades = [
        (date(2024, 1, day), *trade) for day, trade in enumerate(prices_and_shares, 1)
    ]
    feed_dir = write_feeds(
        tmp_path,
        raw_stock_spots=[(3001, day, price) for day, price, _ in trades],
        raw_calls=[
            (-index, "1", day, "3001", shares, 2001, 1)
            for index, (day, _, shares) in enumerate(trades)
        ],
    )
    assert collect_sorted_rows(investor_realized_gains(spark, feed_dir)) == [
        (2001, 3001, 3.0, (30 - 10) + (50 - 10) + (50 - 20))
    ]
