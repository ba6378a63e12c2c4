"""Scratch space in the cluster's shared directory, where intermediate results survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from brokerlake.sources.folders import Folder

# Compresses ids and amounts better than Spark's default codec.
COMPACT_CODEC = "zstd"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="brokerlake-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory under the shared directory. It is deleted when the application exits."""
    return Folder(spark, get_shared_dir(spark)).make_temporary(prefix)


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return `output_dir` if given, otherwise a new temporary directory."""
    return output_dir or create_temp_dir(spark, prefix)


def materialize(df: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write `df` to the shared directory and read it back to truncate its lineage.

    Unlike a checkpoint, the Parquet copy supports column pruning and gives the optimizer accurate size statistics.
    `compact` uses stronger compression, which saves disk space but is slightly slower.
    """
    spark = df.sparkSession
    path = create_temp_dir(spark, "scratch")
    df.write.mode("append").parquet(
        path, compression=COMPACT_CODEC if compact else None
    )
    return spark.read.schema(df.schema).parquet(path)
