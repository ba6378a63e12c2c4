"""Export the star schema as plain Parquet for consumers that do not use the store."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.functions.calendar import month_keys
from brokerlake.operators.execution import run_concurrently
from brokerlake.operators.joins import union_all
from brokerlake.operators.profiling import with_labels
from brokerlake.plans.warehouse import tables
from brokerlake.plans.warehouse.load import is_loaded
from brokerlake.sources.folders import Folder
from brokerlake.sources.scratch import COMPACT_CODEC
from brokerlake.sources.store import Store, Table

# Maps each table exported in monthly partitions to the stored table that has both its rows and their dates.
_PARTITIONED_SOURCES = {
    tables.DIM_CALL: tables.DIM_CALL,
    tables.FACT_CALL: tables.CALL_LEDGER,
    tables.STOCK_SPOTS: tables.STOCK_SPOTS,
}
_TOTAL_COLUMNS = {tables.DIM_CALL: "cost", tables.STOCK_SPOTS: "value"}


def export_warehouse(store: Store, export_dir: str) -> str:
    """Export a snapshot of the eleven tables to `<export_dir>/<number>/<table>`, and return the numbered directory.

    Calls and prices are partitioned by `year` and `month`. Each export takes the next number and is complete once its
    `_SUCCESS` file exists, so it supersedes the previous export without mixing files or affecting its readers.
    """
    if not is_loaded(store):
        raise ValueError(f"{store.root.path} holds no loaded warehouse.")
    export_root = Folder(store.spark, export_dir)
    target = export_root.child(f"{export_root.highest_number() + 1:010d}")
    run_concurrently(
        store.spark,
        [
            partial(_export_table, store, table, target.path)
            for table in tables.STAR_SCHEMA
        ],
    )
    target.create("_SUCCESS", b"")
    return target.path


def compute_export_totals(spark: SparkSession, export: str) -> DataFrame:
    """Read an export directly by path, and return each table's row count and cost or price total per month."""
    totals = []
    for table in tables.STAR_SCHEMA:
        is_partitioned = table in _PARTITIONED_SOURCES
        keys = (
            (F.col(key) if is_partitioned else F.lit(None)).cast("int").alias(key)
            for key in ("year", "month")
        )
        total = F.sum(_TOTAL_COLUMNS[table]) if table in _TOTAL_COLUMNS else F.lit(None)
        by_month = spark.read.parquet(f"{export}/{table.name}").groupBy(*keys)
        monthly_totals = by_month.agg(
            F.count("*").alias("row_count"), total.cast("double").alias("total")
        )
        totals.append(with_labels(monthly_totals, table_name=table.name))
    return union_all(totals)


def _export_table(store: Store, table: Table, export: str) -> None:
    source = _PARTITIONED_SOURCES.get(table)
    path = f"{export}/{table.name}"
    if source is None:
        store.read(table).write.parquet(path, compression=COMPACT_CODEC)
        return
    # The source is already partitioned by month, so no shuffle is needed. An empty table is written unpartitioned,
    # because it would otherwise lose its schema.
    partition_columns = ["year", "month"] if store.current(source).folders else None
    df = store.read(source).select(*table.types, *month_keys())
    df.write.parquet(path, partitionBy=partition_columns, compression=COMPACT_CODEC)
