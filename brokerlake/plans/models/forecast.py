"""Forecast daily fee income with a linear trend and multiplicative weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.plans.marts.finance import daily_fee_income
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.sources.scratch import materialize
from brokerlake.sources.store import Store, Table

REVENUE_FORECAST = Table(
    "revenue_forecast", "date date, forecast double, actual double"
)
FORECAST_ERRORS = Table(
    "forecast_errors", "days bigint, mean_error double, mean_error_of_average double"
)

# With less history than this, the slope would mostly reflect weekly seasonality, so a flat trend is used.
MIN_DAYS_FOR_TREND = 56


def forecast_fee_income(
    warehouse: Warehouse, store: Store, start_date: date, horizon_days: int = 56
) -> DataFrame:
    """Save the forecast from `start_date`, and its mean absolute error against a historical-mean baseline."""
    daily_income = materialize(
        daily_fee_income(warehouse).select(
            "date", F.col("revenues").cast("double").alias("actual")
        )
    )
    history = daily_income.filter((F.col("date") < start_date) & F.isnotnull("actual"))
    forecast = store.save(
        REVENUE_FORECAST,
        forecast_series(history, start_date, horizon_days).join(
            daily_income, "date", "left"
        ),
    )
    errors = forecast.withColumn("average", history.agg(F.avg("actual")).scalar()).agg(
        F.count("actual").alias("days"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mean_error"),
        F.avg(F.abs(F.col("average") - F.col("actual"))).alias("mean_error_of_average"),
    )
    store.save(FORECAST_ERRORS, errors)
    return forecast


def forecast_series(
    history: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return a daily `forecast` for `horizon_days` days, given a history with one `actual` per `date`.

    Each weekday's seasonal factor is its median ratio to the trend, which is robust to outlier trades. Given enough
    history, a weekday that never had any income is treated as a non-trading day.
    """
    day_offset = F.datediff("date", F.lit(start_date))
    history_days, mean, intercept, slope = history.agg(
        F.count("*"),
        F.avg("actual"),
        F.regr_intercept("actual", day_offset),
        F.regr_slope("actual", day_offset),
    ).first()
    has_enough_history = history_days >= MIN_DAYS_FOR_TREND
    trend = F.greatest(
        intercept + slope * day_offset if has_enough_history else F.lit(mean),
        F.lit(0.0),
    )
    weekday = F.weekday("date").alias("weekday")
    seasonality = history.groupBy(weekday).agg(
        F.median(F.try_divide("actual", trend)).alias("factor")
    )
    factor = F.greatest(
        F.coalesce("factor", F.lit(0.0 if has_enough_history else 1.0)), F.lit(0.0)
    )
    forecast_dates = history.sparkSession.range(horizon_days, numPartitions=1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("date")
    )
    with_factors = forecast_dates.select("date", weekday).join(
        seasonality, "weekday", "left"
    )
    return with_factors.select("date", (trend * factor).alias("forecast"))
