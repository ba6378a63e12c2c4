"""End-to-end tests of successive updates to a stored warehouse, checked against a plain SQL reference."""

from pathlib import Path

import pyarrow.dataset as ds
import pytest

from brokerlake import Store
from brokerlake.catalog import JOBS
from brokerlake.cli import main
from brokerlake.plans.quality import integrity
from brokerlake.plans.upkeep.daily import apply_changes
from brokerlake.plans.warehouse import tables
from brokerlake.plans.warehouse.summaries import compute_object_totals
from brokerlake.sources.call_files import HEADER
from brokerlake.sources.feeds import open_parquet_feeds
from tests.building import write_feed, write_feeds
from tests.comparing import assert_same_table, collect_sorted_rows
from tests.restating import AMOUNT_SQL, ReferenceWarehouse
from tests.small_firm import FEEDS, make_investor_request

TOTALS_SQL = """
SELECT table_name AS object_name, row_count,
       if(table_name = 'dim_call', (SELECT sum(cost)::DOUBLE FROM {dim_call}), NULL) AS total,
       if(table_name LIKE '%_call', (SELECT coalesce(sum(call_id), 0)::BIGINT FROM {dim_call}), NULL) AS id_sum
FROM {warehouse_publish}
UNION ALL SELECT *, NULL FROM {mart_totals}
UNION ALL SELECT 'total_gross_profit', 1, total_profit, NULL FROM {total_gross_profit}
UNION ALL SELECT 'quarantined_calls', count(*), NULL, coalesce(sum(call_id), 0)::BIGINT FROM calls WHERE quarantined
"""
COLUMN_RULES_SQL = f"""
SELECT * REPLACE (if(rule = 'malformed', (SELECT count(entry) FROM calls WHERE {AMOUNT_SQL} IS NULL), n) AS n)
FROM {{check_column_domains}}
"""
VIOLATIONS_SQL = f"""
SELECT 'check_unique_keys' AS check_name, * FROM {{check_unique_keys}}
UNION ALL SELECT 'check_foreign_keys', table_name, column_name, key_value::VARCHAR, n FROM {{check_foreign_keys}}
UNION ALL SELECT 'check_column_domains', table_name, column_name, NULL, n FROM ({COLUMN_RULES_SQL})
"""
MONTHLY_STATS_SQL = """
SELECT table_name, year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*) AS row_count,
       sum(amount)::DOUBLE AS total
FROM (
    SELECT 'dim_call' AS table_name, date, cost AS amount FROM calls
    UNION ALL SELECT 'fact_call', date, NULL FROM calls
    UNION ALL SELECT 'stock_spots', date, value FROM {load_stock_spots}
)
GROUP BY ALL
UNION ALL
SELECT table_name, NULL, NULL, row_count, NULL FROM {warehouse_publish}
WHERE row_count > 0 AND table_name NOT IN ('dim_call', 'fact_call', 'stock_spots')
"""


@pytest.fixture
def restated(odd_dir, tmp_path) -> ReferenceWarehouse:
    return ReferenceWarehouse(odd_dir, tmp_path / "statements")


def test_appends_refresh_violation_reports_and_export_includes_all_changes(
    spark, odd_dir, restated, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    expected = {"old_n": restated.query(VIOLATIONS_SQL)}
    restated.append_investors()
    restated.append_call_files()
    expected["n"] = restated.query(VIOLATIONS_SQL)
    violations_df = JOBS["refresh_breach_reports"](spark, odd_dir, warehouse_dir)
    for count_col, expected_report in expected.items():
        actual_df = (
            violations_df.filter(f"{count_col} > 0 OR key_value IS NULL")
            .withColumn("n", violations_df[count_col])
            .drop("old_n")
        )
        assert_same_table(actual_df.toArrow(), expected_report)

    restated.correct_prices()
    export_stats_df = JOBS["warehouse_export"](
        spark, odd_dir, warehouse_dir, str(tmp_path / "export")
    )
    assert_same_table(export_stats_df.toArrow(), restated.query(MONTHLY_STATS_SQL))


def test_update_retried_after_failure_at_each_step_applies_changes_exactly_once(
    spark, loaded, tmp_path
):
    # Synthetic changes: investor 2005 is added and buys 2 shares, then the share price is corrected to 150.
    changes = {
        "investor_inserts": [make_investor_request(1, 1)],
        "call_file_lines": [
            (1, "desk.csv", 1, HEADER),
            (2, "desk.csv", 2, "Bo,02/01/2024,3001,2,2005,1"),
        ],
        "price_corrections": [(1, "2024-02-02", 3001, "2024-01-02", "150")],
        "delete_requests": [(1, 1003, 1002)],
    }
    feeds = open_parquet_feeds(spark, write_feeds(tmp_path / "changes", **changes))

    class FailingStore(Store):
        def commit(self, **kwargs) -> None:
            state_before = [self.current(table) for table in tables.STAR_SCHEMA]
            super().commit(**kwargs)
            if state_before != [self.current(table) for table in tables.STAR_SCHEMA]:
                raise OSError("the update was stopped")

    for _ in range(5):
        with pytest.raises(OSError, match="stopped"):
            apply_changes(FailingStore(spark, loaded.root.path), feeds)
    store = Store(spark, loaded.root.path)
    apply_changes(store, feeds)
    assert set(
        collect_sorted_rows(
            compute_object_totals(store).filter("object_name LIKE 'dim%'")
        )
    ) >= {
        ("dim_call", 7, 8580 + 9000 + 396 + 400 + 300, sum(range(4001, 4008))),
        ("dim_investor", 5, None, None),
        ("dim_broker", 3, None, None),
        ("dim_sales_team", 1, None, None),
    }


def test_export_is_complete_and_monthly_partitions_are_readable_without_spark(
    spark, loaded, tmp_path, capsys
):
    for _ in range(2):
        main(["export", loaded.root.path, str(tmp_path / "export")])
    first_export, second_export = map(Path, capsys.readouterr().out.split())
    assert first_export < second_export and (second_export / "_SUCCESS").exists()
    assert ds.dataset(second_export / "dim_call", partitioning="hive").count_rows() == 6
    january_rows = (
        ds.dataset(second_export / "fact_call" / "year=2025" / "month=1")
        .to_table()
        .to_pylist()
    )
    assert january_rows == [
        {"call_id": 4006, "inv_id": 2002, "broker_id": 1001, "stock_id": 3001}
    ]
    assert Store(spark, loaded.root.path).version == loaded.version


def test_streamed_calls_and_investors_are_ingested_exactly_once_and_update_marts(
    spark, loaded, tmp_path
):
    def ingest_batch(batch_id: int, calls: list[tuple], requests: list[tuple]) -> Store:
        write_feed(tmp_path / "calls" / f"{batch_id}.parquet", "raw_calls", calls)
        write_feed(
            tmp_path / "requests" / f"{batch_id}.parquet", "investor_inserts", requests
        )
        main(
            [
                "feed",
                str(tmp_path / "calls"),
                str(tmp_path / "requests"),
                loaded.root.path,
            ]
        )
        return Store(spark, loaded.root.path)

    # The calls and requests are synthetic test data.
    early_call = (90, "Bo", "2024-03-05", "3002", "10$", 2006, 3)
    late_call = (70, "Bo", "2024-03-06", "3002", "20$", 2001, 3)
    store = ingest_batch(
        1,
        [early_call, early_call, FEEDS["raw_calls"][0]],
        [make_investor_request(5, 1), make_investor_request(6, 1, email="nobody")],
    )
    march_salary_sql = "SELECT salary FROM mart_broker_salaries WHERE month = 3"
    assert collect_sorted_rows(spark.sql(march_salary_sql)) == [(105,)]
    assert collect_sorted_rows(store.read(integrity.FOREIGN_KEY_VIOLATIONS)) == [
        ("fact_call", "inv_id", 2006, 1)
    ]

    store = ingest_batch(
        2,
        [late_call, early_call],
        [make_investor_request(5, 1), make_investor_request(4, 1, phone="33-4")],
    )
    assert collect_sorted_rows(spark.sql(march_salary_sql)) == [(215,)]
    assert collect_sorted_rows(store.read(tables.FACT_CALL))[6:] == [
        (4007, 2006, 1002, 3002),
        (4008, 2001, 1002, 3002),
    ]
    assert collect_sorted_rows(
        store.read(tables.DIM_INVESTOR).select("inv_id", "phone")
    )[4:] == [(2005, "33-1"), (2006, "33-4")]
    assert store.read(integrity.FOREIGN_KEY_VIOLATIONS).isEmpty()


def test_empty_warehouse_can_be_updated_and_exported(spark, empty_dir, tmp_path):
    totals = collect_sorted_rows(
        JOBS["warehouse_daily_update"](spark, empty_dir, str(tmp_path))
    )
    assert len(totals) == 22 and {
        ("dim_call", 0, None, 0),
        ("total_gross_profit", 1, None, None),
    } <= set(totals)
    default_provider_stats = ("approved_email_providers", None, None, 1, None)
    assert collect_sorted_rows(
        JOBS["warehouse_export"](spark, empty_dir, str(tmp_path))
    ) == [default_provider_stats]


@pytest.mark.parametrize("job", ["reprice_calls", "warehouse_daily_update"])
def test_rejects_standalone_call_output_as_warehouse_directory(
    spark, small_dir, tmp_path, job
):
    JOBS["dim_call"](spark, small_dir, str(tmp_path))
    with pytest.raises(ValueError, match="choose another folder"):
        JOBS[job](spark, small_dir, str(tmp_path))
