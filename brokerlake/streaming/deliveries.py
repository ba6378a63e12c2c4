"""Read incoming files as a stream and commit each micro-batch to a store exactly once."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brokerlake.sources.feeds import FEED_SCHEMAS
from brokerlake.sources.store import Store, Table, WriteResult

# Maximum number of directories per table or monthly partition before a stream compacts them.
MAX_FOLDERS = 12
# Number of its own versions that a running stream retains for readers on older snapshots.
RETAINED_VERSIONS = 200


class BatchWrites(NamedTuple):
    """The writes produced by one micro-batch, grouped by `Store.commit` mode."""

    replace: Sequence[WriteResult] = ()
    append: Sequence[WriteResult] = ()


def read_feed_stream(
    spark: SparkSession,
    input_dir: str,
    feed: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `input_dir` and its subdirectories using the feed's declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


def start_exactly_once_query(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame], BatchWrites],
    trigger_interval: str | None,
    tables_to_compact: (
        Mapping[Table, Callable[[DataFrame], DataFrame] | None] | None
    ) = None,
) -> StreamingQuery:
    """Start a streaming query that commits the result of `process_batch` for each micro-batch.

    The batch id is committed atomically with its writes, so a batch that Spark replays after a failure is skipped.
    With a `trigger_interval` such as "1 minute", the query keeps polling; otherwise it processes the available
    files and stops.

    To keep the cost per batch from growing, the query compacts each table in `tables_to_compact`, applying its merge
    function if it has one, and expires its own old versions.
    """
    last_batch_key = f"{job_name}_through_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get(last_batch_key, -1):
            store.commit(
                **process_batch(batch_df)._asdict(), notes={last_batch_key: batch_id}
            )
        for table, merge_fn in (tables_to_compact or {}).items():
            store.merge_smallest(table, MAX_FOLDERS, merge_fn)
        store.expire_own_versions(RETAINED_VERSIONS)

    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root.path}/_streams/{job_name}"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
