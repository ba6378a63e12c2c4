"""Streaming validation of new-investor requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brokerlake.operators.joins import filter_new_records, union_all
from brokerlake.plans.quality.investor_rules import (
    is_valid_request,
    with_validation_errors,
)
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.sources.feeds import CHANGE_FEEDS
from brokerlake.sources.store import Store, Table
from brokerlake.streaming.deliveries import BatchWrites, start_exactly_once_query

ACCEPTED_REQUESTS = Table(
    "accepted_investor_requests", CHANGE_FEEDS["investor_inserts"], order="request_id"
)
QUARANTINED_REQUESTS = Table(
    "quarantined_investor_requests",
    f"{CHANGE_FEEDS['investor_inserts']}, email_fault string, phone_fault string",
    order="request_id",
)


def start_investor_intake(
    requests: DataFrame, warehouse: Warehouse, store: Store, every: str | None = None
) -> StreamingQuery:
    """Validate each request independently and accept or quarantine it exactly once, even if it is redelivered.

    Accepted requests keep the feed's schema, so `append_investors` can assign their ids later.
    """

    def process_batch(batch_df: DataFrame) -> BatchWrites:
        validated_df = with_validation_errors(
            filter_new_records(batch_df, get_intake_outcomes(store), "request_id"),
            warehouse,
        )
        accepted_df = validated_df.filter(is_valid_request())
        quarantined_df = validated_df.filter(~is_valid_request())
        return BatchWrites(
            append=store.write_all(
                {ACCEPTED_REQUESTS: accepted_df, QUARANTINED_REQUESTS: quarantined_df}
            )
        )

    append_tables = dict.fromkeys([ACCEPTED_REQUESTS, QUARANTINED_REQUESTS])
    return start_exactly_once_query(
        requests, store, "investor_intake", process_batch, every, append_tables
    )


def get_intake_outcomes(store: Store) -> DataFrame:
    """Return every processed request with a pass/fail flag for each validation rule and its `outcome`."""
    return union_all(
        [store.read(ACCEPTED_REQUESTS), store.read(QUARANTINED_REQUESTS)]
    ).select(
        "request_id",
        F.isnull("email_fault").alias("email_ok"),
        F.isnull("phone_fault").alias("phone_ok"),
        F.when(is_valid_request(), "accepted")
        .otherwise("quarantined")
        .alias("outcome"),
    )
