"""Tests for incremental warehouse updates: stored results, idempotency and atomicity.

The requests, corrections and call file lines are synthetic test data.
"""

from datetime import date
from decimal import Decimal

import pytest

from brokerlake import Store, Warehouse
from brokerlake.operators.constraints import find_orphan_keys
from brokerlake.plans.marts.payroll import monthly_salaries
from brokerlake.plans.quality.call_rules import CALL_FOREIGN_KEYS
from brokerlake.plans.upkeep import calls, investors, jobs, prices, salaries, staff
from brokerlake.plans.warehouse import tables
from brokerlake.sources.call_files import HEADER, read_call_files
from brokerlake.sources.feeds import FEED_SCHEMAS
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.small_firm import make_investor_request

DUPLICATE_TRADE_LINE = "Bo,02/01/2024,3001,60,2001,1"
MARCH_TRADE_LINE = "1003,05/03/2024,Tiny Mills,10$,2002,3"


def make_feed_df(store: Store, feed_name: str, *rows: tuple):
    return make_df(store.spark, FEED_SCHEMAS[feed_name], rows)


def make_call_file_df(store: Store, *lines: str):
    return make_feed_df(
        store,
        "call_file_lines",
        *((n, "desk.csv", n, line) for n, line in enumerate([HEADER, *lines], 1)),
    )


def merge_price_corrections(store: Store, *rows: tuple):
    return prices.merge_corrections(
        store, make_feed_df(store, "price_corrections", *rows)
    )


def test_invalid_investor_request_rolls_back_its_batch(loaded):
    requests = [
        make_investor_request(1, 1),
        make_investor_request(2, 1, email="x@unheard.example", phone="34-1"),
        make_investor_request(3, 2),
        make_investor_request(3, 2),
    ]
    investors.append_investors(
        loaded, make_feed_df(loaded, "investor_inserts", *requests)
    )
    rejected_df = loaded.read(investors.REJECTED_REQUESTS).select(
        "request_id", "outcome", "email_fault", "phone_fault"
    )
    assert collect_sorted_rows(rejected_df) == [
        (1, "rolled_back", None, None),
        (2, "invalid", "not_approved", "wrong_code"),
    ]
    inserted_rows = collect_sorted_rows(loaded.read(tables.DIM_INVESTOR))[4:]
    assert inserted_rows == [
        (2005, "New", "Comer", "new@post.example", 1, "33-1", 1, "new")
    ]

    investors.append_investors(
        loaded,
        make_feed_df(
            loaded,
            "investor_inserts",
            *requests,
            make_investor_request(4, 1),
            make_investor_request(5, 3),
        ),
    )
    outcomes = collect_sorted_rows(investors.get_request_outcomes(loaded))[2:]
    assert outcomes == [
        (3, 2, "inserted", 2005),
        (4, 1, "rolled_back", None),
        (5, 3, "inserted", 2006),
    ]
    assert loaded.read(tables.DIM_INVESTOR).count() == 6


def test_delete_cascades_to_memberships_and_rejects_brokers_with_calls(loaded):
    requests_df = make_feed_df(
        loaded,
        "delete_requests",
        (1, 1003, None),
        (2, None, 1001),
        (3, None, 1002),
        (4, 77, 77),
    )
    staff.delete_staff(
        loaded, requests_df, loaded.read(tables.FACT_CALL).filter("broker_id <> 1001")
    )
    assert collect_sorted_rows(loaded.read(tables.DIM_SALES_TEAM)) == [(1001,)]
    assert collect_sorted_rows(loaded.read(tables.DIM_BROKER).select("broker_id")) == [
        (1002,),
        (1003,),
    ]
    assert collect_sorted_rows(loaded.read(tables.FACT_BROKER_IN_TEAM)) == [
        (1001, 1002)
    ]
    assert collect_sorted_rows(loaded.read(staff.REJECTED_DELETIONS)) == [(3, 1002, 2)]


def test_guarded_load_loads_or_quarantines_each_call_and_leaves_no_orphan_keys(
    spark, odd_dir, tmp_path
):
    jobs.guarded_call_load(spark, odd_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    warehouse = Warehouse.over_feeds(spark, odd_dir)
    fact_ids, dim_ids, quarantined_ids = (
        collect_sorted_rows(store.read(table).select("call_id"))
        for table in (tables.FACT_CALL, tables.DIM_CALL, tables.QUARANTINED_CALLS)
    )
    assert fact_ids == dim_ids and fact_ids and quarantined_ids
    assert sorted(fact_ids + quarantined_ids) == collect_sorted_rows(
        warehouse[tables.FACT_CALL].select("call_id")
    )
    for key, dimension, _ in CALL_FOREIGN_KEYS:
        assert find_orphan_keys(
            store.read(tables.FACT_CALL), warehouse[dimension], key
        ).isEmpty()


def test_reingesting_file_appends_only_new_lines(loaded):
    calls.append_call_files(
        loaded, make_call_file_df(loaded, DUPLICATE_TRADE_LINE, "torn,line")
    )
    version = loaded.version
    calls.append_call_files(
        loaded, make_call_file_df(loaded, DUPLICATE_TRADE_LINE, "torn,line")
    )
    assert loaded.version == version
    calls.append_call_files(
        loaded,
        make_call_file_df(loaded, DUPLICATE_TRADE_LINE, "torn,line", MARCH_TRADE_LINE),
    )
    assert collect_sorted_rows(loaded.read(tables.FACT_CALL))[6:] == [
        (4007, 2001, 1002, 3001),
        (4008, 2002, 1003, 3002),
    ]
    assert collect_sorted_rows(loaded.read(tables.DIM_CALL).select("call_id", "cost"))[
        6:
    ] == [(4007, 8580), (4008, 10)]
    assert collect_sorted_rows(loaded.read(calls.QUARANTINED_LINES)) == [
        (3, "desk.csv", 3, "torn,line", "field_count")
    ]


def test_out_of_order_lines_and_reused_file_name_are_ingested_once_and_included_in_salaries(
    loaded,
):
    def ingest_and_refresh(*numbered_lines: tuple[int, str]) -> None:
        calls.append_call_files(
            loaded,
            make_feed_df(
                loaded,
                "call_file_lines",
                *((n, "desk.csv", n, line) for n, line in numbered_lines),
            ),
        )
        salaries.refresh_salaries(loaded)

    lines = {
        line_no: (line_no, f"Bo,05/03/2024,3002,{line_no}$,2001,3")
        for line_no in range(11)
    }
    ingest_and_refresh(lines[2], lines[9])
    ingest_and_refresh(lines[3], lines[4], lines[9], lines[10], (5, "torn"))
    ingest_and_refresh(
        (2, "Bo,05/03/2024,3002,77$,2001,3"),
        (3, lines[3][1] + "\r"),
        (4, "torn"),
        (5, "torn"),
    )
    appended_rows = collect_sorted_rows(
        loaded.read(tables.DIM_CALL).select("call_id", "cost")
    )[6:]
    assert appended_rows == list(enumerate([2, 9, 3, 4, 10, 77], 4007))
    assert collect_sorted_rows(
        loaded.read(calls.QUARANTINED_LINES).select("line_no")
    ) == [(4,), (5,)]
    assert collect_sorted_rows(
        loaded.read(salaries.BROKER_SALARIES)
    ) == collect_sorted_rows(monthly_salaries(Warehouse.over_store(loaded)))


def test_same_file_name_in_different_directories_is_not_deduplicated(
    spark, loaded, tmp_path
):
    for day in ("day1", "day2"):
        (tmp_path / "files" / day).mkdir(parents=True)
        (tmp_path / "files" / day / "desk.csv").write_text(
            f"{HEADER}\n{MARCH_TRADE_LINE}\n"
        )
    for input_dir in ("files/day1", "files/day2", "files"):
        calls.append_call_files(
            loaded, read_call_files(spark, str(tmp_path / input_dir))
        )
    assert loaded.read(tables.FACT_CALL).count() == 8


def test_retrying_append_after_failed_commit_writes_rows_exactly_once(
    spark, loaded, monkeypatch
):
    def fail_commit(**_):
        raise OSError("the append was stopped")

    monkeypatch.setattr(loaded, "commit", fail_commit)
    with pytest.raises(OSError):
        calls.append_call_files(loaded, make_call_file_df(loaded, MARCH_TRADE_LINE))
    reopened_store = Store(spark, loaded.root.path)
    call_tables = (tables.CALL_LEDGER, tables.DIM_CALL, tables.FACT_CALL)
    assert [reopened_store.read(table).count() for table in call_tables] == [6, 6, 6]
    calls.append_call_files(
        reopened_store, make_call_file_df(reopened_store, MARCH_TRADE_LINE)
    )
    assert [reopened_store.read(table).count() for table in call_tables] == [7, 7, 7]


def test_price_upsert_keeps_latest_received_correction_across_runs(loaded):
    batch = [
        (2, "2024-02-02", 3001, "2024-01-02", "150"),
        (1, "2024-02-02", 3001, "2024-01-02", "149"),
        (3, "2024-02-02", 3002, "2024-01-02", None),
        (4, "2024-02-02", 3002, "2024-01-01", "5"),
    ]
    price_date = date(2024, 1, 2)
    version = loaded.version
    expected = [
        (5000, 3001, price_date, 150, "updated"),
        (5001, 3002, price_date, None, "updated"),
        (5002, 3001, date(2025, 1, 2), 200, "unchanged"),
        (5003, 3002, date(2024, 1, 1), 5, "inserted"),
    ]
    assert collect_sorted_rows(merge_price_corrections(loaded, *batch)) == expected
    assert loaded.written_since(tables.STOCK_SPOTS, version).periods == {202401}

    version = loaded.version
    stale_correction = (9, "2024-02-01", 3001, "2024-01-02", "1")
    assert collect_sorted_rows(
        merge_price_corrections(loaded, *batch[1:], stale_correction)
    ) == [(*row[:4], "unchanged") for row in expected]
    assert not loaded.written_since(tables.STOCK_SPOTS, version).folders


def test_reprice_restates_share_trades_once_and_rewrites_only_affected_partitions(
    loaded,
):
    rows_before = collect_sorted_rows(loaded.read(tables.DIM_CALL))
    version = loaded.version
    merge_price_corrections(loaded, (1, "2024-02-01", 3001, "2024-01-02", "1"))
    merge_price_corrections(loaded, (2, "2024-02-02", 3001, "2024-01-02", "150"))
    assert collect_sorted_rows(prices.reprice(loaded)) == [
        (4002, date(2024, 1, 2), 3001, 8580, 9000)
    ]
    assert prices.reprice(loaded).isEmpty()
    assert collect_sorted_rows(loaded.read(tables.DIM_CALL)) == [
        rows_before[0],
        (*rows_before[1][:3], 9000, None),
        *rows_before[2:],
    ]
    assert loaded.written_since(tables.DIM_CALL, version).periods == {202401}
    assert loaded.read(prices.COST_CHANGES).count() == 1


def test_incremental_salary_refresh_matches_full_rebuild_after_late_calls_and_repricing(
    loaded,
):
    def refresh_and_verify() -> dict:
        salaries.refresh_salaries(loaded)
        stored_rows = collect_sorted_rows(loaded.read(salaries.BROKER_SALARIES))
        assert stored_rows == collect_sorted_rows(
            monthly_salaries(Warehouse.over_store(loaded))
        )
        return {(broker_id, month): salary for broker_id, month, salary in stored_rows}

    assert refresh_and_verify()[1002, 1] == Decimal("271.6")
    calls.append_call_files(
        loaded,
        make_call_file_df(loaded, DUPLICATE_TRADE_LINE, MARCH_TRADE_LINE, ",,,,,"),
    )
    assert (
        refresh_and_verify().items()
        >= {(1002, 1): Decimal("357.4"), (1003, 3): 105, (None, None): 100}.items()
    )
    merge_price_corrections(loaded, (1, "2024-02-02", 3001, "2024-01-02", "150"))
    prices.reprice(loaded)
    assert refresh_and_verify()[1002, 1] == Decimal("465.8")

    version = loaded.version
    salaries.refresh_salaries(loaded)
    assert loaded.version == version
