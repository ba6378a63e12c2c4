"""Entry points that train models on `source_dir`, either a stored warehouse or a directory of feeds.

Results and reports are written to `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brokerlake.plans.models.conversion import predict_conversion
from brokerlake.plans.models.forecast import forecast_fee_income
from brokerlake.plans.models.recommendations import recommend
from brokerlake.plans.models.salaries import impute_salaries
from brokerlake.plans.models.segments import find_segments
from brokerlake.plans.models.unusual_trades import score_trades
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.sources.store import Store

# Default cutoff dates for the train/test split.
HOLDOUT_START_DATE = date(2025, 1, 1)
FORECAST_START_DATE = date(2025, 3, 4)


def predict_call_conversion(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict deal probability for calls on or after `cutoff`, training on earlier calls, to prioritize call lists."""
    return predict_conversion(
        Warehouse.open(spark, source_dir), Store(spark, output_dir), cutoff
    )


def impute_annual_salary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate every investor's salary for imputing missing values. Reported salaries are preserved."""
    return impute_salaries(Warehouse.open(spark, source_dir), Store(spark, output_dir))


def segment_investors(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return trading features and one of five segments for each investor with trades, for campaign targeting."""
    return find_segments(Warehouse.open(spark, source_dir), Store(spark, output_dir))


def recommend_stocks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend five stocks per investor that similar investors had traded before `cutoff` but they had not."""
    return recommend(
        Warehouse.open(spark, source_dir), Store(spark, output_dir), cutoff
    )


def forecast_daily_revenues(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast daily fee income for the eight weeks from `cutoff`, including actuals where available."""
    return forecast_fee_income(
        Warehouse.open(spark, source_dir), Store(spark, output_dir), cutoff
    )


def flag_unusual_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every trade on size, frequency and stock choice, flagging anomalies for review before payroll runs."""
    return score_trades(Warehouse.open(spark, source_dir))
