"""Tests for the full warehouse load, including reloads and resuming after a failure."""

from datetime import date

import pytest

from brokerlake import Store, Warehouse
from brokerlake.plans.quality.integrity import (
    COLUMN_RULE_VIOLATIONS,
    FOREIGN_KEY_VIOLATIONS,
    UNIQUE_KEY_VIOLATIONS,
)
from brokerlake.plans.warehouse import jobs, tables
from brokerlake.plans.warehouse.load import FullLoad
from brokerlake.sources.extracts import write_extract
from brokerlake.sources.feeds import (
    LOAD_FEEDS,
    fingerprint_load_feeds,
    open_parquet_feeds,
)
from brokerlake.statements import build_standalone_sql
from tests.building import write_feeds
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.small_firm import FEEDS

SQL_NAME_BY_TABLE = {
    **{table: table.name for table in tables.STAR_SCHEMA},
    tables.STOCK_SPOTS: "load_stock_spots",
    tables.EXCHANGE_RATES: "load_exchange_rates",
    UNIQUE_KEY_VIOLATIONS: "check_unique_keys",
    FOREIGN_KEY_VIOLATIONS: "check_foreign_keys",
    COLUMN_RULE_VIOLATIONS: "check_column_domains",
}


def test_small_firm_load_matches_hand_computed_rows(loaded):
    warehouse = Warehouse.over_store(loaded)
    day = date(2024, 1, 2)
    assert collect_sorted_rows(
        warehouse[tables.DIM_CALL].join(warehouse[tables.FACT_CALL], "call_id")
    ) == [
        (4001, day, "purchased", 8580, None, 2001, 1002, 3001),
        (4002, day, "purchased", 8580, None, 2001, 1002, 3001),
        (4003, day, "sold", 396, None, 2002, 1003, 3002),
        (4004, day, None, None, "line busy", 2003, 1001, None),
        (4005, day, None, None, None, 2004, 1001, None),
        (4006, date(2025, 1, 2), "purchased", 400, None, 2002, 1001, 3001),
    ]
    new_investor = (
        2004,
        "Noa",
        "Bar Lev",
        "noa@grazi.example",
        2,
        "972-555550004",
        60_000,
        "new",
    )
    assert collect_sorted_rows(warehouse[tables.DIM_INVESTOR])[-1] == new_investor
    assert collect_sorted_rows(warehouse[tables.APPROVED_EMAIL_PROVIDERS]) == [
        ("grazi",),
        ("mail",),
        ("post",),
    ]


def test_reload_overwrites_all_tables_and_reports_violations(spark, loaded, odd_dir):
    jobs.warehouse_publish(spark, odd_dir, loaded.root.path)
    store = Store(spark, loaded.root.path)
    for table, sql_name in SQL_NAME_BY_TABLE.items():
        assert_matches_sql(store.read(table), build_standalone_sql(sql_name), odd_dir)


def test_failed_load_is_not_published_and_resumes_from_completed_tables(
    spark, loaded, tmp_path, monkeypatch
):
    feed_dir = write_feeds(
        tmp_path / "feeds", **{**FEEDS, "raw_calls": FEEDS["raw_calls"][2:]}
    )
    call_tables = (tables.DIM_CALL, tables.FACT_CALL)
    original_write = Store.write
    write_results = {}

    def fail_after_writing_calls(store, table, rows, **options):
        write_results[table] = original_write(store, table, rows, **options)
        if table in call_tables:
            raise OSError("the load was stopped")
        return write_results[table]

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Store, "write", fail_after_writing_calls)
        jobs.warehouse_publish(spark, feed_dir, loaded.root.path)
    interrupted_store = Store(spark, loaded.root.path)
    assert all(
        interrupted_store.current(table) == loaded.current(table)
        for table in tables.STAR_SCHEMA
    )

    actions = dict(
        collect_sorted_rows(
            jobs.resume_load(spark, feed_dir, loaded.root.path).select(
                "table_name", "action"
            )
        )
    )
    resumed_store = Store(spark, loaded.root.path)
    expected_warehouse = Warehouse.over_feeds(spark, feed_dir)
    for table in tables.STAR_SCHEMA:
        assert actions[table.name] == ("built" if table in call_tables else "kept")
        assert (resumed_store.current(table) == write_results[table]) == (
            table not in call_tables
        )
        assert collect_sorted_rows(resumed_store.read(table)) == collect_sorted_rows(
            expected_warehouse[table]
        )


def test_resume_rebuilds_tables_if_feeds_changed(spark, tmp_path):
    feed_dir = write_feeds(tmp_path / "feeds", **FEEDS)
    store = Store(spark, str(tmp_path / "warehouse"))
    FullLoad(
        open_parquet_feeds(spark, feed_dir),
        store,
        fingerprint_load_feeds(spark, feed_dir),
    ).build([tables.DIM_STOCK])
    write_feeds(tmp_path / "feeds", **{**FEEDS, "raw_stocks": FEEDS["raw_stocks"][:1]})
    assert ("dim_stock", "built", 1) in collect_sorted_rows(
        jobs.resume_load(spark, feed_dir, store.root.path)
    )


def test_resuming_completed_load_is_noop(spark, loaded, small_dir):
    assert collect_sorted_rows(
        jobs.resume_load(spark, small_dir, loaded.root.path).select("action").distinct()
    ) == [("kept",)]
    assert Store(spark, loaded.root.path).version == loaded.version


def test_single_table_job_rejects_warehouse_as_output_dir(
    spark, published_dir, odd_dir
):
    with pytest.raises(ValueError, match="holds a warehouse"):
        jobs.dim_call(spark, odd_dir, published_dir)


def test_csv_load_with_custom_file_names_and_no_seq_no_matches_parquet_load(
    spark, loaded, small_dir, tmp_path
):
    feeds = open_parquet_feeds(spark, small_dir)
    file_names = {feed: f"export of {feed}.csv" for feed in LOAD_FEEDS}
    for feed, name in file_names.items():
        write_extract(feeds[feed].drop("seq_no"), str(tmp_path / name))
    summary = collect_sorted_rows(
        jobs.publish_from_csv(
            spark, str(tmp_path), str(tmp_path / "out"), file_names=file_names
        )
    )
    assert len(summary) == 21
    assert {
        ("dim_call", 6, 17_956.0),
        ("dim_stock", 2, None),
        ("total_gross_profit", 1, -725.72),
    } <= set(summary)
    csv_store = Store(spark, str(tmp_path / "out"))
    assert all(
        collect_sorted_rows(csv_store.read(table))
        == collect_sorted_rows(loaded.read(table))
        for table in tables.STAR_SCHEMA
    )
