"""Validate and insert investors, either in atomic batches or as individual requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.joins import lookup, filter_new_records, union_all
from brokerlake.operators.numbering import next_id, add_row_number_by_key
from brokerlake.plans.quality.integrity import write_reports_for_new_investors
from brokerlake.plans.quality.investor_rules import (
    is_valid_request,
    with_validation_errors,
)
from brokerlake.plans.warehouse.investors import STATUS_NEW
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import DIM_INVESTOR
from brokerlake.rules import FIRST_INVESTOR_ID
from brokerlake.sources.feeds import CHANGE_FEEDS
from brokerlake.sources.scratch import materialize
from brokerlake.sources.store import Store, Table

INSERTED_REQUESTS = Table(
    "inserted_investor_requests",
    "request_id bigint, batch_id bigint, outcome string, inv_id bigint",
)
REJECTED_REQUESTS = Table(
    "rejected_investor_requests",
    f"{CHANGE_FEEDS['investor_inserts']}, outcome string, email_fault string, phone_fault string",
)


def append_investors(
    store: Store, requests: DataFrame, *, whole_batches: bool = True
) -> None:
    """Append batches in which every request is valid, and record rejected requests with their validation errors.

    Requests processed by an earlier run are skipped, and late-arriving requests from a failed batch are rejected.
    If `whole_batches` is false, each request is accepted or rejected independently.
    """
    warehouse = Warehouse.over_store(store)
    pending_requests = filter_new_records(
        requests, get_request_outcomes(store), "request_id"
    )
    validated = materialize(with_validation_errors(pending_requests, warehouse))
    if validated.isEmpty():
        return
    accepted = validated.filter(is_valid_request())
    rejected = validated.filter(~is_valid_request())
    if whole_batches:
        failed_batches = (
            union_all([rejected, store.read(REJECTED_REQUESTS)])
            .select("batch_id")
            .distinct()
        )
        accepted, rejected = (
            lookup(validated, failed_batches, "batch_id", how)
            for how in ("left_anti", "left_semi")
        )
    rejected = rejected.withColumn(
        "outcome", F.when(is_valid_request(), "rolled_back").otherwise("invalid")
    )
    accepted = accepted.withColumns(
        {"curr_status": F.lit(STATUS_NEW), "outcome": F.lit("inserted")}
    )
    first_id = next_id(warehouse[DIM_INVESTOR], "inv_id", FIRST_INVESTOR_ID)
    inserted = add_row_number_by_key(accepted, "inv_id", "request_id", first_id)
    writes = store.write_all(
        {
            DIM_INVESTOR: inserted,
            INSERTED_REQUESTS: inserted,
            REJECTED_REQUESTS: rejected,
        }
    )
    store.commit(
        append=writes,
        replace=write_reports_for_new_investors(store, store.read_back(writes[0])),
    )


def get_request_outcomes(store: Store) -> DataFrame:
    """Return each processed request's outcome: `inserted` (with `inv_id`), `invalid` or `rolled_back` (batch failed)."""
    rejected = store.read(REJECTED_REQUESTS).select("request_id", "batch_id", "outcome")
    return union_all([store.read(INSERTED_REQUESTS), rejected])
