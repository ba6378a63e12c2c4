"""A Spark session with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution picks broadcast joins from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Before a stage runs, table size is estimated from file size, which is far smaller than the in-memory size.
    "spark.sql.sources.fileCompressionFactor": "8",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Use a shuffled hash join for lookups too large to broadcast, if their partitions fit, to avoid sorting the calls.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Jobs share most of their stages, so cache the generated code and keep class names stable for cache hits.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing each expression's Python call site and formatting the plan after every stage slow down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("brokerlake").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
