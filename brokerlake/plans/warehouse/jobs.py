"""Entry points that load the warehouse, or one of its tables, from a directory of feeds.

Jobs that write output take an output directory. If it is omitted, they create a temporary one under
`spark.checkpoint.dir`, which lasts until the application ends.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.operators.joins import union_all
from brokerlake.operators.profiling import (
    profile_columns,
    with_labels,
    count_rows_per_frame,
)
from brokerlake.plans.warehouse import load, tables
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.summaries import list_mart_rows, compute_object_totals
from brokerlake.sources.extracts import ingest_extracts
from brokerlake.sources.feeds import fingerprint_load_feeds, open_parquet_feeds
from brokerlake.sources.store import Store, Table


def warehouse_publish(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and write the star schema and its violation reports, and return each stored table's row count."""
    store = Store(spark, warehouse_dir)
    load.publish(
        open_parquet_feeds(spark, feed_dir),
        store,
        fingerprint_load_feeds(spark, feed_dir),
    )
    return count_rows_per_frame(_read_star_schema(store), "table_name")


def resume_load(spark: SparkSession, feed_dir: str, warehouse_dir: str) -> DataFrame:
    """Resume an interrupted load, and report whether each table was `kept` or `built`.

    If the feeds have changed since the interrupted load, every table is rebuilt.
    """
    store = Store(spark, warehouse_dir)
    built = load.resume(
        open_parquet_feeds(spark, feed_dir),
        store,
        fingerprint_load_feeds(spark, feed_dir),
    )
    action = F.when(
        F.col("table_name").isin([table.name for table in built]), "built"
    ).otherwise("kept")
    return count_rows_per_frame(_read_star_schema(store), "table_name").select(
        "table_name", action.alias("action"), "row_count"
    )


def ingest_csv(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the seven CSV extracts as typed tables, and return a profile of each column."""
    feeds = ingest_extracts(csv_dir, Store(spark, output_dir))
    return union_all(
        [
            with_labels(profile_columns(df), table_name=name)
            for name, df in feeds.items()
        ]
    )


def publish_from_csv(
    spark: SparkSession,
    csv_dir: str,
    warehouse_dir: str | None = None,
    *,
    file_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Load the warehouse from CSV extracts, then compute its mart views and the total gross profit.

    Returns the row count of every table and view, and the sum of its monetary column if it has one. `file_names` is
    passed to `ingest_extracts`.
    """
    store = Store(spark, warehouse_dir)
    load.publish(
        ingest_extracts(
            csv_dir, Store(spark, store.root.child("raw").path), file_names
        ),
        store,
    )
    return compute_object_totals(store).drop("id_sum")


def guarded_warehouse_marts(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the full warehouse with only the valid calls, build the nine marts on it, and return all their rows."""
    store = Store(spark, warehouse_dir)
    load.publish_guarded(open_parquet_feeds(spark, feed_dir), store)
    return list_mart_rows(store)


def load_stock_spots(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one price per stock and day, with a surrogate key. Missing, null and zero prices are left unchanged."""
    return _export_table(spark, feed_dir, output_dir, tables.STOCK_SPOTS)


def load_exchange_rates(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily shekel-to-dollar and euro-to-dollar rates, with ids assigned in date order."""
    return _export_table(spark, feed_dir, output_dir, tables.EXCHANGE_RATES)


def approved_email_providers(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the provider allow-list used to validate the email addresses of new investors."""
    return _export_table(spark, feed_dir, output_dir, tables.APPROVED_EMAIL_PROVIDERS)


def dim_state(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the countries of past investors, each with its currency and dialling code."""
    return _export_table(spark, feed_dir, output_dir, tables.DIM_STATE)


def dim_investor(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write past and new investors as one dimension, with split names, countries and international phone numbers."""
    return _export_table(spark, feed_dir, output_dir, tables.DIM_INVESTOR)


def dim_broker(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the broker dimension, with separate first and last name columns."""
    return _export_table(spark, feed_dir, output_dir, tables.DIM_BROKER)


def dim_sales_team(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales team dimension, keyed by manager id."""
    return _export_table(spark, feed_dir, output_dir, tables.DIM_SALES_TEAM)


def fact_broker_in_team(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the team memberships, assigning each broker to their direct manager's team."""
    return _export_table(spark, feed_dir, output_dir, tables.FACT_BROKER_IN_TEAM)


def dim_stock(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stock dimension, with names and types."""
    return _export_table(spark, feed_dir, output_dir, tables.DIM_STOCK)


def dim_call(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every call with its status, dollar cost, broker comments and an id assigned in arrival order."""
    return _export_table(spark, feed_dir, output_dir, tables.DIM_CALL)


def fact_call(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the investor, broker and stock ids of every call, resolving any names in the log to ids."""
    return _export_table(spark, feed_dir, output_dir, tables.FACT_CALL)


def enrich_calls(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Denormalize the star schema into one wide row per call, for analysts. Unmatched keys give null columns."""
    warehouse = Warehouse.over_feeds(spark, feed_dir)
    brokers = warehouse.with_teams(warehouse[tables.DIM_BROKER]).withColumnsRenamed(
        {"first_name": "broker_first_name", "last_name": "broker_last_name"}
    )
    dimension_lookups = [
        (brokers, ["broker_id"]),
        (warehouse.investor_profiles, ["inv_id"]),
    ]
    calls = warehouse.ledger_of(warehouse.main_log, lookups=dimension_lookups)
    return (
        warehouse.with_stocks(calls)
        .join(warehouse.rates, "date", "left")
        .select(
            *(
                "call_id",
                "date",
                "call_status",
                "cost",
                "inv_id",
                "broker_id",
                "stock_id",
            ),
            *(
                "broker_first_name",
                "broker_last_name",
                "team_id",
                "stock_name",
                "stock_type",
                "price",
            ),
            *("s_to_d", "e_to_d", "curr_status", "annual_salary", "state_name", "cur"),
        )
    )


def _export_table(
    spark: SparkSession, feed_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    return load.open_standalone_store(spark, output_dir).save(
        table, Warehouse.over_feeds(spark, feed_dir)[table]
    )


def _read_star_schema(store: Store) -> dict[str, DataFrame]:
    return {table.name: store.read(table) for table in tables.STAR_SCHEMA}
