"""Estimate investor salaries from country and trading behaviour."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.joins import lookup
from brokerlake.plans.warehouse.investors import STATUS_NEW
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.sources.scratch import materialize
from brokerlake.sources.store import Store, Table

SALARY_ESTIMATES = Table(
    "salary_estimates",
    "inv_id bigint, role string, annual_salary bigint, estimated_salary double",
)
SALARY_ERRORS = Table(
    "salary_errors",
    "test_rows bigint, mean_log_error double, mean_log_error_of_median double",
)

# One in this many known salaries is held out for evaluation.
HOLDOUT_MODULUS = 5
# Smoothing prior: a mean over this many rows gets a weight of 0.5.
PRIOR_ROWS = 2


def impute_salaries(warehouse: Warehouse, store: Store) -> DataFrame:
    """Estimate every investor's salary, and save the estimates and their error on the holdout set.

    Salaries vary multiplicatively, so the linear model is fitted to log salary.
    """
    investors = materialize(_build_features(warehouse))
    estimates = store.save(SALARY_ESTIMATES, _with_estimates(investors))
    store.save(SALARY_ERRORS, _compute_holdout_errors(estimates))
    return estimates


def _build_features(warehouse: Warehouse) -> DataFrame:
    log_cost = F.log("cost")
    call_features = warehouse.calls.groupBy("inv_id").agg(
        F.log1p(F.count("*")).alias("activity"),
        (F.count("call_status") / (F.count("*") + PRIOR_ROWS)).alias("deal_rate"),
        (F.count("*") / (F.count("*") + PRIOR_ROWS)).alias("deal_rate_weight"),
        (F.sum(log_cost) / (F.count(log_cost) + PRIOR_ROWS)).alias("trade_size"),
        (F.count(log_cost) / (F.count(log_cost) + PRIOR_ROWS)).alias(
            "trade_size_weight"
        ),
    )
    train_test_split = F.when(F.col("inv_id") % HOLDOUT_MODULUS == 0, "test").otherwise(
        "train"
    )
    role = F.when(F.col("annual_salary") > 0, train_test_split).otherwise("missing")
    return lookup(warehouse.investor_profiles, call_features, "inv_id").select(
        "inv_id",
        "annual_salary",
        "country",
        role.alias("role"),
        F.when(role == "train", F.log("annual_salary")).alias("label"),
        (F.col("curr_status") == STATUS_NEW).alias("is_new"),
        *(
            F.zeroifnull(name).alias(name)
            for name in call_features.drop("inv_id").columns
        ),
    )


def _with_estimates(investors: DataFrame) -> DataFrame:
    """Add `estimated_salary`, clipped to the range of the training salaries. Defaults to 1 with no training data."""
    mean_label, min_label, max_label = investors.agg(
        F.avg("label"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return investors.withColumn("estimated_salary", F.exp(F.lit(mean_label or 0.0)))
    country_level = F.sum(F.col("label") - mean_label) / (F.count("label") + PRIOR_ROWS)
    country_encodings = investors.groupBy("country").agg(
        country_level.alias("country_level")
    )
    encoded = lookup(investors, country_encodings, "country").fillna(
        0.0, "country_level"
    )
    feature_cols = encoded.drop(
        "inv_id", "annual_salary", "country", "role", "label"
    ).columns
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        encoded
    )
    model = LinearRegression(regParam=1e-5, solver="normal").fit(
        assembled.filter(F.isnotnull("label"))
    )
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(min_label)), F.lit(max_label)
    )
    return model.transform(assembled).withColumn(
        "estimated_salary", F.exp(clipped_prediction)
    )


def _compute_holdout_errors(estimates: DataFrame) -> DataFrame:
    """Compute the holdout error of the model and of a baseline that always predicts the median training salary."""
    median = (
        estimates.filter(F.col("role") == "train")
        .agg(F.percentile_approx("annual_salary", 0.5))
        .scalar()
    )
    holdout = estimates.filter(F.col("role") == "test").withColumn("median", median)
    return holdout.agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.log(F.col("estimated_salary") / F.col("annual_salary")))).alias(
            "mean_log_error"
        ),
        F.avg(F.abs(F.log(F.col("median") / F.col("annual_salary")))).alias(
            "mean_log_error_of_median"
        ),
    )
