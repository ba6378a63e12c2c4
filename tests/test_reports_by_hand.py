"""Tests for reports and audits against hand-computed expected rows. The firm and its people are fictional.

call  broker  day         trade                           investor  cost   fee   pay
4001  1002    2024-01-02  buys 10 blue chips at 100       French    1000   3.5   120 for both calls
4002  1002    2024-01-02  same trade, entered in shares   French    1000   3.5   (one daily base pay)
4003  1002    2024-12-30  buys 4 blue chips at 100        American   400   1     104
4004  1003    2024-12-30  sells 100 micro caps at 4       American   400   2     300
4005  1003    2025-01-02  sells 1 blue chip at 200        American   200   0.5   102
4006  1002    2025-01-02  no trade                        Israeli                100
4007  1001    2025-01-02  no trade                        unknown                100
4008  unknown 2024-12-31  buys 3 blue chips at 0          Israeli      0         100
4009  1001    null        no trade                        Israeli                100
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from brokerlake.catalog import JOBS
from tests.building import write_feeds
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.small_firm import FEEDS as SMALL_FIRM

JAN_2024 = date(2024, 1, 2)
DEC_30 = date(2024, 12, 30)
DEC_31 = date(2024, 12, 31)
JAN_2025 = date(2025, 1, 2)
BLUE, MICRO = "blue chip stock", "micro cap stock"

FEEDS = {
    "raw_brokers": [
        (1001, "Ada", 1001, None),
        (1002, "Bo", 1001, None),
        (1003, "Cy", 1003, None),
        (1004, "Di", None, None),
    ],
    "raw_stocks": [
        (3001, "Alloy", "Blue Chip Stock"),
        (3002, "Tiny", "Micro Cap Stock"),
        (3003, "Vague", None),
    ],
    "raw_stock_spots": [
        *[
            (3001, JAN_2024, "100"),
            (3001, DEC_30, "100"),
            (3001, DEC_31, "0"),
            (3001, JAN_2025, "200"),
        ],
        *[(3002, DEC_30, "4"), (3002, DEC_31, "5")],
    ],
    "raw_exchange_rates": [
        (day, "0.27", "1.1") for day in (JAN_2024, DEC_30, JAN_2025)
    ],
    "raw_past_investors": SMALL_FIRM["raw_past_investors"],
    "raw_calls": [
        (10, "Bo", JAN_2024, "alloy", "1000$", 2001, 1),
        (20, "1002", JAN_2024, "3001", "10", 2001, 1),
        (30, "1002", DEC_30, "3001", "400$", 2002, 12),
        (40, "Cy", DEC_30, "3002", "-100", 2002, 12),
        (50, "1003", JAN_2025, "3001", "-1", 2002, 1),
        (60, "1002", JAN_2025, " Busy", None, 2003, 1),
        (70, "1001", JAN_2025, "away", None, None, 1),
        (80, "Nobody", DEC_31, "3001", "3", 2003, 12),
        (90, "1001", None, "0", "x", 2003, None),
    ],
}

EXPECTED = {
    "profit_statement": [
        (2024, 1, 2000, 7, 120, -113, -113, None),
        (2024, 12, 800, 3, 504, -501, -614, None),
        (2025, 1, 200, 0.5, 302, -301.5, -915.5, -113),
    ],
    "fee_revenue_rollup": [
        ("country_type", "france", BLUE, 2, 1, 2000, 7),
        ("country_type", "usa", BLUE, 2, 1, 600, 1.5),
        ("country_type", "usa", MICRO, 1, 1, 400, 2),
        ("country_type", "israel", BLUE, 1, 1, 0, 0),
        ("country_type", "israel", None, 2, 1, 0, 0),
        ("country_type", None, None, 1, 0, 0, 0),
        ("country", "france", None, 2, 1, 2000, 7),
        ("country", "usa", None, 3, 1, 1000, 3.5),
        ("country", "israel", None, 3, 1, 0, 0),
        ("country", None, None, 1, 0, 0, 0),
        ("type", None, BLUE, 5, 3, 2600, 8.5),
        ("type", None, MICRO, 1, 1, 400, 2),
        ("type", None, None, 3, 1, 0, 0),
        ("total", None, None, 9, 3, 3000, 10.5),
    ],
    "stock_daily_flow": [
        (3001, JAN_2024, 2, 2000, 0, 2000, 2000),
        (3001, DEC_30, 1, 400, 0, 400, 400),
        (3001, DEC_31, 1, 0, 0, 0, 400),
        (3001, JAN_2025, 1, 0, 200, -200, 200),
        (3002, DEC_30, 1, 0, 400, -400, -400),
    ],
    "broker_monthly_leaderboard": [
        (1002, 2024, 1, 2000, 1, None),
        (1002, 2024, 12, 400, 1, None),
        (1003, 2024, 12, 400, 1, None),
        (1003, 2025, 1, 200, 1, 1),
        (1002, 2025, 1, None, 2, 1),
        (1001, 2025, 1, None, 2, None),
    ],
    "team_daily_leaderboard": [
        (JAN_2024, 1001, 2000, 1, 1),
        (DEC_30, 1001, 400, 0.5, 1),
        (DEC_30, 1003, 400, 0.5, 1),
        (JAN_2025, 1003, 200, 1, 1),
    ],
    "broker_profitability": [
        (1001, 1001, 2, 0, 200, -200, -516),
        (1002, 1001, 4, 8, 324, -316, -516),
        (1003, 1003, 2, 2.5, 402, -399.5, -399.5),
        (1004, None, 0, 0, 0, 0, None),
    ],
    "broker_call_conversion": [
        (1001, 2025, 1, 1, 0, 0, 0, 0, 0),
        (1002, 2024, 1, 2, 2, 0, 1, 1, 1),
        (1002, 2024, 12, 1, 1, 0, 1, 1, 1),
        (1002, 2025, 1, 1, 0, 0, 0, 1, 0),
        (1003, 2024, 12, 1, 0, 1, 1, 1, 1),
        (1003, 2025, 1, 1, 0, 1, 1, 1, 1),
    ],
    "call_comment_ranking": [(1001, 1, "away", 1), (1001, 2, "busy", 1)],
    "investor_monthly_statement": [
        (2001, 2024, 1, 2, 2000, 0, 7, 2000),
        (2002, 2024, 12, 2, 400, 400, 3, 0),
        (2002, 2025, 1, 1, 0, 200, 0.5, -200),
        (2003, 2024, 12, 1, 0, 0, 0, 0),
    ],
    "investor_positions": [
        (2001, 3001, 2, 20, 200, 4000),
        (2002, 3001, 2, 3, 200, 600),
        (2002, 3002, 1, -100, 5, -500),
    ],
    "assets_under_management": [
        (JAN_2024, 2000, 2000, 2000),
        (DEC_30, 0, 0, 2000),
        (DEC_31, -100, 0, 1900),
        (JAN_2025, 2200, -200, 4100),
    ],
    "investor_cohort_retention": [
        (date(2024, 1, 1), 0, 1, 2, 1),
        (date(2024, 12, 1), 0, 2, 3, 1),
        (date(2024, 12, 1), 1, 1, 1, 0.5),
    ],
    "dormant_investors": [
        (2001, "Eve", "Roux", "33-5550001", 1002, JAN_2024, 2000, 366, 1001)
    ],
    "uncharged_trade_report": [(2024, 12, "fee", "no_exchange_rate", 1, 0)],
    "price_gap_report": [
        (3001, date(2024, 1, 3), date(2024, 12, 29), 362, 0),
        (3001, DEC_31, date(2025, 1, 1), 2, 1),
    ],
    "repeated_trade_audit": [
        (4001, JAN_2024, 1002, 2001, 3001, "purchased", 1000, 2, 1000)
    ],
    "call_log_profile": [
        (*year_month, column, category, call_count)
        for year_month, *column_counts in [
            (
                (2024, 1),
                {"id": 1, "name": 1},
                {"id": 1, "name": 1},
                {"dollars": 1, "shares": 1},
            ),
            (
                (2024, 12),
                {"id": 1, "name": 1, "unmatched": 1},
                {"id": 3},
                {"dollars": 1, "shares": 2},
            ),
            ((2025, 1), {"id": 3}, {"id": 1, "note": 2}, {"missing": 2, "shares": 1}),
            ((None, None), {"id": 1}, {"zero": 1}, {"malformed": 1}),
        ]
        for column, counts in zip(("broker", "stock", "value"), column_counts)
        for category, call_count in counts.items()
    ],
    "mart_reconciliation": [
        ("mart_broker_sales_per_month", 3000, 3000, True),
        ("mart_broker_ranking", 2600 * 4 + 400 * 2, 3000, False),
        ("mart_team_sales_per_day", 3000, 3000, True),
        ("mart_team_sales_per_month", 3000, 3000, True),
        ("mart_team_ranking", 3000, 3000, True),
        ("mart_broker_salaries", 1026, 1026, True),
        ("mart_monthly_revenues", 10.5, 10.5, True),
    ],
    "payroll_daily_base": [
        (1001, 2025, 1, 1, 0, 100),
        (1002, 2024, 1, 1, 20, 120),
        (1002, 2024, 12, 1, 4, 104),
        (1002, 2025, 1, 1, 0, 100),
        (1003, 2024, 12, 1, 200, 300),
        (1003, 2025, 1, 1, 2, 102),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all reports in a thread pool and yield futures of their rows, keyed by job name."""
    feed_dir = write_feeds(tmp_path_factory.mktemp("by_hand"), **FEEDS)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                lambda job: collect_sorted_rows(job(spark, feed_dir)), JOBS[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_uncharged_trades_are_classified_by_reason(spark, tmp_path):
    expected_by_trade = {
        (DEC_30, "3001", "1,200$", 2002): (2024, 12, "fee", "unreadable_value", 1, 0),
        (JAN_2025, "3001", "99999999999999", 2002): (
            2025,
            1,
            "fee",
            "excessive_value",
            1,
            0,
        ),
        (DEC_30, "a note", "5", 2002): (2024, 12, "fee", "no_stock", 1, 0),
        (DEC_30, "3999", "5", 2002): (2024, 12, "fee", "unknown_stock", 1, 0),
        (None, "3001", "5", 2002): (None, None, "fee", "no_date", 2, 60),
        (None, "3001", "60$", 2001): (None, None, "fee", "no_date", 2, 60),
        (JAN_2025, "3002", "5", 2002): (2025, 1, "fee", "no_price", 1, 0),
        (DEC_31, "3002", "5", 2001): (2024, 12, "fee", "no_exchange_rate", 1, 25),
        (DEC_30, None, "10$", 2001): (2024, 12, "commission", "no_stock", 1, 10),
        (DEC_30, "3999", "20$", 2001): (2024, 12, "commission", "unknown_stock", 1, 20),
        (DEC_30, "Vague", "30$", 2001): (
            2024,
            12,
            "commission",
            "no_stock_type",
            1,
            30,
        ),
        (DEC_31, "3001", "5", 2002): (2024, 12, "commission", "zero_price", 1, 0),
        (DEC_31, "3001", "40$", 2002): None,
        (None, "3001", "50$", 2002): None,
    }
    calls = [
        (seq_no, "1001", *trade, None) for seq_no, trade in enumerate(expected_by_trade)
    ]
    report_df = JOBS["uncharged_trade_report"](
        spark, write_feeds(tmp_path, **{**FEEDS, "raw_calls": calls})
    )
    assert_same_rows(
        collect_sorted_rows(report_df), list(set(expected_by_trade.values()) - {None})
    )


def test_future_dated_calls_do_not_affect_dormancy(spark, tmp_path):
    future_calls = [
        (91, "1001", date(2052, 1, 2), "0", None, 2003, 1),
        (92, "1001", date(2025, 1, 3), "3001", "5$", 2001, 1),
    ]
    feed_dir = write_feeds(
        tmp_path, **{**FEEDS, "raw_calls": FEEDS["raw_calls"] + future_calls}
    )
    assert (
        collect_sorted_rows(JOBS["dormant_investors"](spark, feed_dir))
        == EXPECTED["dormant_investors"]
    )
    as_of_df = JOBS["dormant_investors"](spark, feed_dir, as_of=DEC_31, idle_days=1)
    assert collect_sorted_rows(as_of_df.select("inv_id", "idle_days")) == [
        (2001, 364),
        (2002, 1),
    ]


def test_large_position_is_valued_without_precision_loss(spark, tmp_path):
    max_amount = 99_999_999_999_999
    trades = [(DEC_30, f"{max_amount}$")] * 11 + [(DEC_31, f"-{max_amount}$")] * 40
    feed_dir = write_feeds(
        tmp_path,
        raw_stock_spots=[(3001, DEC_30, "0.0001"), (3001, DEC_31, "0.0003")],
        raw_calls=[
            (seq_no, "1001", day, "3001", value, 2001, 12)
            for seq_no, (day, value) in enumerate(trades)
        ],
    )
    expected_gains = [(2001, 3001, 11 * max_amount * 1e4, 22.0 * max_amount)]
    expected_assets = [
        (DEC_30, 11.0 * max_amount, 11.0 * max_amount, 11.0 * max_amount),
        (DEC_31, -18.0 * max_amount, -40.0 * max_amount, -7.0 * max_amount),
    ]
    assert_same_rows(
        collect_sorted_rows(JOBS["investor_realized_gains"](spark, feed_dir)),
        expected_gains,
    )
    assert_same_rows(
        collect_sorted_rows(JOBS["assets_under_management"](spark, feed_dir)),
        expected_assets,
    )
