"""Entry points that apply the change feeds in `feed_dir` to the warehouse in `warehouse_dir`.

Required tables that are missing from the warehouse are first loaded from the same feeds. If no target directory
is given, the job uses a temporary one under `spark.checkpoint.dir`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.functions.money import cast_to_doubles
from brokerlake.operators.joins import lookup, union_all
from brokerlake.operators.profiling import with_labels
from brokerlake.plans.quality import integrity
from brokerlake.plans.upkeep import calls, investors, prices, salaries, staff
from brokerlake.plans.upkeep.daily import apply_changes
from brokerlake.plans.warehouse import tables
from brokerlake.plans.warehouse.export import compute_export_totals, export_warehouse
from brokerlake.plans.warehouse.load import (
    is_loaded,
    publish,
    publish_guarded,
    open_standalone_store,
    load_missing_tables,
)
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.summaries import compute_object_totals
from brokerlake.sources.feeds import Feeds, open_parquet_feeds
from brokerlake.sources.scratch import resolve_output_dir
from brokerlake.sources.store import Store, Table

_CALL_AND_LOOKUP_TABLES = (
    tables.CALL_LEDGER,
    tables.DIM_BROKER,
    tables.DIM_STOCK,
    tables.STOCK_SPOTS,
)
_REPORTS_BY_CHECK = {
    "check_unique_keys": integrity.UNIQUE_KEY_VIOLATIONS,
    "check_foreign_keys": integrity.FOREIGN_KEY_VIOLATIONS,
    "check_column_domains": integrity.COLUMN_RULE_VIOLATIONS,
}


def guarded_investor_append(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate and insert investors in atomic batches, and return the outcome of each request."""
    required_tables = (
        tables.DIM_INVESTOR,
        tables.DIM_STATE,
        tables.APPROVED_EMAIL_PROVIDERS,
    )
    feeds, store = _open_with_tables(spark, feed_dir, warehouse_dir, *required_tables)
    investors.append_investors(store, feeds["investor_inserts"])
    return investors.get_request_outcomes(store)


def cascade_delete(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the requested teams and brokers, cascading to memberships. Brokers with calls cannot be deleted."""
    feeds, store = _open_with_tables(
        spark, feed_dir, warehouse_dir, *staff.STAFF_TABLES
    )
    return staff.delete_staff(
        store, feeds["delete_requests"], Warehouse.over_store(store, feeds).calls
    )


def guarded_call_load(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the warehouse, quarantining calls that violate a foreign key, and return each call's outcome and reason."""
    store = Store(spark, warehouse_dir)
    publish_guarded(open_parquet_feeds(spark, feed_dir), store)
    loaded_calls = store.read(tables.FACT_CALL).select(
        "call_id", F.lit("loaded").alias("outcome")
    )
    quarantined_calls = store.read(tables.QUARANTINED_CALLS).select(
        "call_id", F.lit("quarantined").alias("outcome"), "reason"
    )
    return union_all([loaded_calls, quarantined_calls])


def ingest_call_files(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming call files into typed rows, and quarantine malformed lines."""
    store = open_standalone_store(spark, output_dir)
    calls.store_parsed_lines(
        store, open_parquet_feeds(spark, feed_dir)["call_file_lines"]
    )
    quarantined_lines = store.read(calls.QUARANTINED_LINES).select(
        "line_id", "file_name", "error"
    )
    return union_all([store.read(calls.PARSED_LINES), quarantined_lines])


def incremental_call_load(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append incoming call files to the call tables, and return every stored call that came from a file."""
    feeds, store = _open_with_tables(
        spark,
        feed_dir,
        warehouse_dir,
        *_CALL_AND_LOOKUP_TABLES,
        tables.DIM_CALL,
        tables.FACT_CALL,
    )
    calls.append_call_files(store, feeds["call_file_lines"])
    file_calls = store.read(tables.CALL_LEDGER).filter(F.isnotnull("file_name"))
    return file_calls.select(
        F.col("seq_no").alias("line_id"),
        *(tables.DIM_CALL.types | tables.FACT_CALL.types),
    )


def merge_price_corrections(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving and restated prices, and return the price table with the action taken on each row."""
    feeds, store = _open_with_tables(spark, feed_dir, warehouse_dir, tables.STOCK_SPOTS)
    return prices.merge_corrections(store, feeds["price_corrections"])


def reprice_calls(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge price corrections, reprice the stored calls, and return those whose cost has changed."""
    feeds, store = _open_with_tables(
        spark,
        feed_dir,
        warehouse_dir,
        tables.STOCK_SPOTS,
        tables.CALL_LEDGER,
        tables.DIM_CALL,
    )
    prices.merge_corrections(store, feeds["price_corrections"])
    return prices.reprice(store)


def refresh_broker_salaries(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append incoming call files, refresh the stored payroll, and return the old and new salaries."""
    feeds, store = _open_with_tables(
        spark, feed_dir, warehouse_dir, *_CALL_AND_LOOKUP_TABLES
    )
    salaries.refresh_salaries(store)
    old_salaries = store.read(salaries.BROKER_SALARIES).withColumnRenamed(
        "salary", "old_salary"
    )
    calls.append_call_files(store, feeds["call_file_lines"])
    salaries.refresh_salaries(store)
    comparison = lookup(
        store.read(salaries.BROKER_SALARIES),
        old_salaries,
        salaries.BROKER_MONTH_KEY,
        nulls_match=True,
    )
    return comparison.select(
        *salaries.BROKER_MONTH_KEY, "old_salary", "salary"
    ).withColumns(cast_to_doubles("old_salary", "salary"))


def warehouse_daily_update(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply all change feeds in one run, and return totals for every table and mart.

    If the warehouse does not exist yet, it is first loaded with foreign key validation.
    """
    feeds, store = _open_full_warehouse(spark, feed_dir, warehouse_dir, publish_guarded)
    apply_changes(store, feeds)
    return compute_object_totals(store)


def refresh_breach_reports(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new investors and calls, and return the stored violation counts before and after."""
    feeds, store = _open_full_warehouse(spark, feed_dir, warehouse_dir, publish)
    old_violations = _read_stored_violations(store).withColumnRenamed("n", "old_n")
    investors.append_investors(store, feeds["investor_inserts"])
    calls.append_call_files(store, feeds["call_file_lines"])
    all_violations = union_all([old_violations, _read_stored_violations(store)])
    grouped_violations = all_violations.groupBy(
        "check_name", "table_name", "column_name", "key_value"
    )
    return grouped_violations.agg(
        *(
            F.zeroifnull(F.sum(count_col)).alias(count_col)
            for count_col in ("old_n", "n")
        )
    )


def warehouse_export(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Ingest call files and price corrections, export the warehouse as plain Parquet, and return monthly totals."""
    feeds, store = _open_full_warehouse(spark, feed_dir, warehouse_dir, publish)
    calls.append_call_files(store, feeds["call_file_lines"])
    prices.merge_corrections(store, feeds["price_corrections"])
    prices.reprice(store)
    return compute_export_totals(
        spark, export_warehouse(store, resolve_output_dir(spark, export_dir, "export"))
    )


def _read_stored_violations(store: Store) -> DataFrame:
    def read_with_string_key(report: Table) -> DataFrame:
        key = F.col("key_value") if "key_value" in report.types else F.lit(None)
        return store.read(report).withColumn("key_value", key.cast("string"))

    return union_all(
        [
            with_labels(read_with_string_key(report), check_name=name)
            for name, report in _REPORTS_BY_CHECK.items()
        ]
    )


def _open_full_warehouse(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str | None,
    load: Callable[[Feeds, Store], None],
) -> tuple[Feeds, Store]:
    """Open the feeds and a fully loaded warehouse, calling `load` if the store is empty.

    A partially loaded warehouse raises `ValueError`, since a full load would discard changes to its tables.
    """
    feeds = open_parquet_feeds(spark, feed_dir)
    store = Store(spark, warehouse_dir)
    if not store.tables():
        load(feeds, store)
    elif not is_loaded(store):
        raise ValueError(
            f"{store.root.path} holds only part of a warehouse. Load it whole, or choose another folder."
        )
    return feeds, store


def _open_with_tables(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None, *needed: Table
) -> tuple[Feeds, Store]:
    feeds = open_parquet_feeds(spark, feed_dir)
    store = Store(spark, warehouse_dir)
    load_missing_tables(feeds, store, *needed)
    return feeds, store
