"""Segment investors by trade frequency, size and type."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.trades import SOLD
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import DIM_INVESTOR
from brokerlake.sources.scratch import materialize
from brokerlake.sources.store import Store, Table

INVESTOR_SEGMENTS = Table(
    "investor_segments",
    "inv_id bigint, trades bigint, mean_cost double, sold_share double, blue_chip_share double, segment int",
)
SEGMENT_CENTROIDS = Table(
    "segment_centres",
    "segment int, investors bigint, log_trades double, log_cost double, sold_share double, blue_chip_share double",
)

FEATURE_COLUMNS = ("log_trades", "log_cost", "sold_share", "blue_chip_share")


def find_segments(
    warehouse: Warehouse, store: Store, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Run k-means on investors with trades, and save the assignments and each segment's size and centroid."""
    segmented = _with_segments(
        materialize(build_trading_features(warehouse)), num_segments, seed
    )
    centroids = segmented.groupBy("segment").agg(
        F.count("*").alias("investors"),
        *(F.avg(name).alias(name) for name in FEATURE_COLUMNS),
    )
    store.commit(
        replace=store.write_all(
            {INVESTOR_SEGMENTS: segmented, SEGMENT_CENTROIDS: centroids}
        )
    )
    return store.read(INVESTOR_SEGMENTS)


def build_trading_features(warehouse: Warehouse) -> DataFrame:
    """Return one row per known investor with trades. Counts and costs span orders of magnitude, so they are log-scaled."""
    trades = warehouse.with_stocks(
        warehouse.calls.filter(F.isnotnull("call_status") & (F.col("cost") > 0))
    )
    trade_count = F.count("*")
    trade_stats = trades.groupBy("inv_id").agg(
        trade_count.alias("trades"),
        (F.sum("cost").cast("double") / trade_count).alias("mean_cost"),
        (F.count_if(F.col("call_status") == SOLD) / trade_count).alias("sold_share"),
        (F.count_if("blue_chip") / trade_count).alias("blue_chip_share"),
    )
    known_investors = trade_stats.join(
        warehouse[DIM_INVESTOR].select("inv_id"), "inv_id"
    )
    return known_investors.withColumns(
        {"log_trades": F.log("trades"), "log_cost": F.log1p("mean_cost")}
    )


def _with_segments(features_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    feature_stats = features_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    scaled_cols = {
        f"scaled_{name}": (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
        if stddev
    }
    if not scaled_cols:
        return features_df.withColumn("segment", F.lit(0))
    assembled = VectorAssembler(
        inputCols=list(scaled_cols), outputCol="features"
    ).transform(features_df.withColumns(scaled_cols))
    return (
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        )
        .fit(assembled)
        .transform(assembled)
    )
