"""SQL interface to the warehouse: its tables, nine mart views and the `highest_paid` function."""

from pyspark.sql import DataFrame, SparkSession

from brokerlake.functions.money import MONEY_TYPE, cast_to_doubles
from brokerlake.plans.marts import finance, payroll, sales
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.sources.scratch import materialize
from brokerlake.sources.store import Store

# A join would push a not-null filter on month down into both marts. A union leaves their subplans unchanged, so a
# query that also reads the marts directly can reuse them instead of computing them twice.
GROSS_PROFITS_VIEW = f"""
SELECT month, CAST(max(revenue) - max(salaries) AS DOUBLE) AS profit
FROM (
    SELECT month, CAST(revenue AS {MONEY_TYPE}) AS revenue, NULL AS salaries FROM mart_monthly_revenues
    UNION ALL
    SELECT month, NULL, CAST(sum(CAST(salary AS {MONEY_TYPE})) AS {MONEY_TYPE}) FROM mart_broker_salaries GROUP BY month
)
GROUP BY month
HAVING count(month) = 2
"""

HIGHEST_PAID_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION highest_paid(asked_month INT) RETURNS BIGINT
RETURN (SELECT max(broker_id) FROM highest_paid_brokers WHERE month = asked_month)
"""


def register_tables(store: Store) -> None:
    """Register a temporary view for every table in the store, including report and quarantine tables.

    Tables partitioned by month also expose `period` (e.g. 202403). Filtering on it enables partition pruning.
    """
    for table in store.tables():
        store.read_with_period(table).createOrReplaceTempView(table.name)


def register_marts(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the nine marts as lazily evaluated temporary views and return them keyed by name."""
    marts = {
        "mart_new_investors": sales.build_new_investors(warehouse),
        "mart_broker_sales_per_month": sales.build_broker_sales_per_month(warehouse),
        "mart_broker_ranking": sales.build_broker_ranking(warehouse),
        "mart_team_sales_per_day": sales.build_team_sales_per_day(warehouse),
        "mart_team_sales_per_month": sales.build_team_sales_per_month(warehouse),
        "mart_team_ranking": sales.build_team_ranking(warehouse),
        "mart_broker_salaries": payroll.monthly_salaries(warehouse).withColumns(
            cast_to_doubles("salary")
        ),
        "mart_monthly_revenues": finance.monthly_fee_income(warehouse).withColumns(
            cast_to_doubles("revenue")
        ),
    }
    for name, mart in marts.items():
        mart.createOrReplaceTempView(name)
    spark.sql(GROSS_PROFITS_VIEW).createOrReplaceTempView("mart_monthly_gross_profits")
    return {name: spark.table(name) for name in [*marts, "mart_monthly_gross_profits"]}


def register_highest_paid(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Register the SQL function `highest_paid(month)` and return the lookup table that backs it.

    The table is materialized once here, so each function call reads only twelve rows.
    """
    top_earners = materialize(
        payroll.find_highest_paid(payroll.monthly_salaries(warehouse)).withColumns(
            cast_to_doubles("salary")
        )
    )
    top_earners.createOrReplaceTempView("highest_paid_brokers")
    spark.sql(HIGHEST_PAID_FUNCTION)
    return top_earners
