"""Streaming ingestion of calls and investors into the persisted warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brokerlake.operators.joins import union_all
from brokerlake.plans.marts.views import register_marts
from brokerlake.plans.upkeep.calls import append_logged_calls
from brokerlake.plans.upkeep.investors import (
    INSERTED_REQUESTS,
    REJECTED_REQUESTS,
    append_investors,
)
from brokerlake.plans.warehouse import tables
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.sources.store import Store
from brokerlake.streaming.deliveries import BatchWrites, start_exactly_once_query

_APPEND_TABLES = (
    tables.CALL_LEDGER,
    tables.DIM_CALL,
    tables.FACT_CALL,
    tables.QUARANTINED_CALLS,
    tables.DIM_INVESTOR,
    INSERTED_REQUESTS,
    REJECTED_REQUESTS,
)


def start_warehouse_feed(
    calls: DataFrame,
    requests: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append incoming calls and valid investor requests to a loaded warehouse, assigning each the next available id.

    The two streams run as one query because a store supports only a single writer. Both appends update the violation
    reports and skip records that are already stored, so redeliveries and replays do not create duplicates. The
    session's mart views are refreshed after each micro-batch.
    """

    def append_batch(batch_df: DataFrame) -> BatchWrites:
        append_investors(
            store,
            batch_df.filter(~F.col("is_call")).select(requests.columns),
            whole_batches=False,
        )
        append_logged_calls(store, batch_df.filter("is_call").select(calls.columns))
        register_marts(store.spark, Warehouse.over_store(store))
        return BatchWrites()

    combined_df = union_all(
        [
            calls.withColumn("is_call", F.lit(True)),
            requests.withColumn("is_call", F.lit(False)),
        ]
    )
    return start_exactly_once_query(
        combined_df,
        store,
        "warehouse_feed",
        append_batch,
        trigger_interval,
        dict.fromkeys(_APPEND_TABLES),
    )
