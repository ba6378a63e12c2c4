"""Summaries of the stored warehouse and its marts in a common schema, used to validate a load or an update."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.money import to_money
from brokerlake.operators.joins import union_all
from brokerlake.operators.profiling import with_labels
from brokerlake.plans.marts.views import register_marts
from brokerlake.plans.warehouse import tables
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.sources.store import Store

_MONEY_COLUMNS = ("cost", "revenue", "salary", "profit", "total_profit")


def compute_object_totals(store: Store) -> DataFrame:
    """Register the marts and return control totals for the star schema, any quarantine, the marts and the total profit.

    Each row has the `object_name`, its `row_count`, the `total` of its money column and the `id_sum` of its call ids,
    where those columns exist. `id_sum` is null if it overflows a bigint.
    """
    marts = register_marts(store.spark, Warehouse.over_store(store))
    profit_df = marts["mart_monthly_gross_profits"].agg(
        F.sum(to_money(F.col("profit"))).alias("total_profit")
    )
    stored_tables = [
        table
        for table in (*tables.STAR_SCHEMA, tables.QUARANTINED_CALLS)
        if table in store
    ]
    objects = {
        **{table.name: store.read(table) for table in stored_tables},
        **marts,
        "total_gross_profit": profit_df,
    }
    id_sum = F.zeroifnull(F.sum(F.col("call_id").cast("decimal(20,0)"))).try_cast(
        "bigint"
    )

    def compute_totals(df: DataFrame) -> DataFrame:
        return df.agg(
            F.count("*").alias("row_count"),
            F.sum(to_money(_first_existing_column(df, *_MONEY_COLUMNS)))
            .cast("double")
            .alias("total"),
            (id_sum if "call_id" in df.columns else F.lit(None)).alias("id_sum"),
        )

    return union_all(
        [
            with_labels(compute_totals(df), object_name=name)
            for name, df in objects.items()
        ]
    )


def list_mart_rows(store: Store) -> DataFrame:
    """Register the marts and return all their rows in a common schema: subject id, period, amount and rank."""

    def to_common_schema(mart_df: DataFrame) -> DataFrame:
        return mart_df.select(
            _first_existing_column(mart_df, "inv_id", "broker_id", "team_id").alias(
                "subject_id"
            ),
            _first_existing_column(mart_df, "month").alias("month"),
            _first_existing_column(mart_df, "date").alias("date"),
            _first_existing_column(mart_df, "annual_salary", *_MONEY_COLUMNS)
            .cast("double")
            .alias("amount"),
            _first_existing_column(mart_df, "d_rank_num").alias("d_rank_num"),
        )

    marts = register_marts(store.spark, Warehouse.over_store(store))
    return union_all(
        [
            with_labels(to_common_schema(mart_df), mart_name=name)
            for name, mart_df in marts.items()
        ]
    )


def _first_existing_column(df: DataFrame, *names: str) -> Column:
    return next((F.col(name) for name in names if name in df.columns), F.lit(None))
