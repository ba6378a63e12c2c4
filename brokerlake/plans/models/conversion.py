"""Predict the probability that a call converts to a deal, using only features known before the call."""

import uuid
from datetime import date

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.crowding import lookup_evenly
from brokerlake.operators.execution import estimate_task_count
from brokerlake.operators.joins import lookup, union_all
from brokerlake.plans.warehouse.investors import STATUS_NEW
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.sources.scratch import materialize
from brokerlake.sources.store import Store, Table

# Target encoding table per categorical key. `lift` is a value's log-odds of a deal minus the firm-wide log-odds.
LIFT_TABLES = {
    "broker_id": Table("broker_track_records", "broker_id bigint, lift array<double>"),
    "inv_id": Table("investor_track_records", "inv_id bigint, lift array<double>"),
    "country": Table("country_track_records", "country string, lift array<double>"),
}
SCORED_CALLS = Table("scored_calls", "seq_no bigint, deal boolean, probability double")
CONVERSION_METRICS = Table(
    "conversion_quality",
    "calls bigint, deal_share double, mean_probability double, brier_score double, roc_auc double",
)

NUM_FOLDS = 5
# Smoothing prior: each encoding starts with this many pseudo-observations at the firm-wide deal rate.
PRIOR_CALLS = 10

_MODEL_METADATA_KEY = "conversion_model"


def predict_conversion(warehouse: Warehouse, store: Store, cutoff: date) -> DataFrame:
    """Train on calls before `cutoff`, score calls on or after it, and save the model, scores and metrics."""
    calls = materialize(build_model_inputs(warehouse))
    fit(calls.filter(F.col("date") < cutoff), store)
    scored = store.save(
        SCORED_CALLS, score_calls(calls.filter(F.col("date") >= cutoff), store)
    )
    store.save(CONVERSION_METRICS, _compute_metrics(scored))
    return scored


def build_model_inputs(warehouse: Warehouse) -> DataFrame:
    """Return calls with a non-null date, along with the model's input columns and the `deal` target."""
    calls = lookup_evenly(
        warehouse.calls.filter(F.isnotnull("date")),
        warehouse.investor_profiles,
        "inv_id",
    )
    deal = F.isnotnull("call_status").alias("deal")
    return calls.select(
        "seq_no", "date", *LIFT_TABLES, "annual_salary", "curr_status", deal
    )


def fit(calls: DataFrame, store: Store) -> None:
    """Fit and save target encodings and a logistic regression on rows from `build_model_inputs`.

    Dates are hashed into folds, and each call is encoded out-of-fold to prevent target leakage. Otherwise an
    investor's only call would be encoded with its own label, and the model would overfit to low-count encodings.
    """
    calls = calls.withColumn("fold", F.pmod(F.hash("date"), F.lit(NUM_FOLDS)))
    deal_rate = calls.agg((F.count_if("deal") + 1) / (F.count("*") + 2)).first()[0]
    written = store.write_all(
        {
            table: _compute_out_of_fold_lift(calls, key, deal_rate)
            for key, table in LIFT_TABLES.items()
        }
    )
    features_df, feature_cols = _build_features(
        calls, dict(zip(LIFT_TABLES, map(store.read_back, written)))
    )
    # Rebalance to avoid skew: every training iteration rescans all partitions and waits for the largest.
    features_df = features_df.repartition(
        estimate_task_count(store.spark, calls.count()), "seq_no"
    )
    # Add one zero-feature row per class so the fit is well defined when the training data has only one class.
    dummy_rows = store.spark.range(2, numPartitions=1).select(
        "id", *(F.lit(0.0) for _ in feature_cols)
    )
    train_df = union_all(
        [
            features_df.select("label", *feature_cols),
            dummy_rows.toDF("label", *feature_cols),
        ]
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=1e-4, tol=1e-5),
    ]
    model_dir = f"models/{uuid.uuid4().hex}"
    try:
        Pipeline(stages=stages).fit(train_df.persist(StorageLevel.DISK_ONLY)).save(
            f"{store.root.path}/{model_dir}"
        )
    finally:
        train_df.unpersist()
    store.commit(replace=written, notes={_MODEL_METADATA_KEY: model_dir})


def score_calls(calls: DataFrame, store: Store) -> DataFrame:
    """Add the saved model's deal `probability` to rows from `build_model_inputs`. Unseen keys get zero lift."""
    model = PipelineModel.load(f"{store.root.path}/{store.notes[_MODEL_METADATA_KEY]}")
    encodings = {key: store.read(table) for key, table in LIFT_TABLES.items()}
    features_df, _ = _build_features(
        calls.withColumn("fold", F.lit(NUM_FOLDS)), encodings
    )
    return model.transform(features_df).select(
        *calls.columns, vector_to_array("probability")[1].alias("probability")
    )


def _compute_out_of_fold_lift(
    calls: DataFrame, key: str, deal_rate: float
) -> DataFrame:
    """Compute the `lift` array per key. `lift[k]` excludes fold k; the last element uses all folds and is for scoring."""
    fold_counts = calls.groupBy(key, "fold").agg(
        F.count("*").alias("calls"), F.count_if("deal").alias("deals")
    )

    def compute_lift(excluded_fold: int) -> Column:
        num_calls, num_deals = (
            F.sum(F.when(F.col("fold") == excluded_fold, 0).otherwise(F.col(name)))
            for name in ("calls", "deals")
        )
        return F.log1p(num_deals / (PRIOR_CALLS * deal_rate)) - F.log1p(
            (num_calls - num_deals) / (PRIOR_CALLS * (1 - deal_rate))
        )

    return fold_counts.groupBy(key).agg(
        F.array(*map(compute_lift, range(NUM_FOLDS + 1))).alias("lift")
    )


def _build_features(
    calls: DataFrame, encodings: dict[str, DataFrame]
) -> tuple[DataFrame, list[str]]:
    """Return the calls with `label` and feature columns added, and the list of feature column names."""
    log_salary = F.log("annual_salary")
    features = {
        "log_salary": log_salary,
        "has_salary": log_salary.isNotNull(),
        "is_new": F.col("curr_status") == STATUS_NEW,
        **{f"weekday_{day}": F.weekday("date") == day for day in range(1, 7)},
    }
    for key, lookup_fn in (
        ("inv_id", lookup_evenly),
        ("broker_id", lookup),
        ("country", lookup),
    ):
        calls = (
            lookup_fn(calls, encodings[key], key)
            .withColumn(f"{key}_lift", F.get("lift", "fold"))
            .drop("lift")
        )
    features |= {f"{key}_lift": F.col(f"{key}_lift") for key in encodings}
    numeric_features = {
        name: F.zeroifnull(feature.cast("double")) for name, feature in features.items()
    }
    return calls.withColumns(
        {**numeric_features, "label": F.col("deal").cast("double")}
    ), list(features)


def _compute_metrics(scored: DataFrame) -> DataFrame:
    labeled = scored.withColumn("label", F.col("deal").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    roc_auc = None if scored.isEmpty() else evaluator.evaluate(labeled)
    return labeled.agg(
        F.count("*").alias("calls"),
        F.avg("label").alias("deal_share"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
        F.lit(roc_auc).alias("roc_auc"),
    )
