"""Append calls to a stored warehouse with exactly-once semantics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.operators.joins import lookup, filter_new_records, union_all
from brokerlake.plans.quality.call_rules import split_valid_and_rejected_calls
from brokerlake.plans.quality.integrity import write_reports_for_new_calls
from brokerlake.plans.warehouse import tables
from brokerlake.plans.warehouse.load import write_calls
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.rules import FIRST_CALL_ID
from brokerlake.sources.call_files import strip_carriage_return, parse_call_lines
from brokerlake.sources.feeds import CHANGE_FEEDS
from brokerlake.sources.scratch import materialize
from brokerlake.sources.store import Store, Table, WriteResult

QUARANTINED_LINES = Table(
    "quarantined_call_lines", f"{CHANGE_FEEDS['call_file_lines']}, error string"
)
PARSED_LINES = Table(
    "parsed_call_lines",
    "line_id bigint, file_name string, broker string, date date, stock string, value string, iid bigint, month int",
)
LOADED_LINES = Table(
    "loaded_call_lines",
    "file_name string, line_no int, line_hash bigint",
    order="file_name",
)

_NEXT_ID_METADATA_KEY = "next_call_id"


def store_parsed_lines(store: Store, lines: DataFrame) -> None:
    """Parse call file lines, storing valid ones as typed rows and quarantining malformed ones with their error."""
    parsed_lines = materialize(parse_call_lines(lines))
    dfs_by_table = {
        PARSED_LINES: parsed_lines.filter(F.isnull("error")),
        QUARANTINED_LINES: parsed_lines.filter(F.isnotnull("error")),
    }
    store.commit(replace=store.write_all(dfs_by_table))


def append_call_files(store: Store, lines: DataFrame) -> None:
    """Append calls from incoming files with the next available IDs, and quarantine malformed lines.

    Lines are deduplicated against previous loads by file name, line number and content hash. Lines can therefore
    arrive out of order, a file can be redelivered unchanged or extended, and a name can be reused for new content.
    """
    incoming_lines = parse_call_lines(lines).withColumn(
        "line_hash", F.xxhash64(strip_carriage_return())
    )
    loaded_lines = lookup(
        store.read(LOADED_LINES),
        lines.select("file_name").distinct(),
        "file_name",
        "left_semi",
    )
    new_lines = materialize(
        incoming_lines.join(loaded_lines, list(LOADED_LINES.types), "left_anti"),
        compact=True,
    )
    if not new_lines.isEmpty():
        line_writes = store.write_all(
            {
                QUARANTINED_LINES: new_lines.filter(F.isnotnull("error")),
                LOADED_LINES: new_lines,
            }
        )
        _commit_new_calls(
            store,
            new_lines.filter(F.isnull("error")).withColumnRenamed("line_id", "seq_no"),
            line_writes,
        )


def append_logged_calls(store: Store, raw_calls: DataFrame) -> None:
    """Append main call log rows whose `seq_no` is not yet stored, assigning the next available IDs."""
    stored_log_calls = _read_calls_with_ids(store).filter(F.isnull("file_name"))
    new_calls = materialize(
        filter_new_records(raw_calls, stored_log_calls, "seq_no"), compact=True
    )
    if not new_calls.isEmpty():
        _commit_new_calls(
            store, new_calls.withColumn("file_name", F.lit(None).cast("string"))
        )


def _commit_new_calls(
    store: Store, calls: DataFrame, extra_writes: Sequence[WriteResult] = ()
) -> None:
    """Commit new calls in `seq_no` order, together with `extra_writes` and the updated violation reports.

    If the store has a call quarantine table, the new calls are validated and rejected ones are quarantined.
    """
    warehouse = Warehouse.over_store(store)
    first_id = _get_next_call_id(store)
    writes = list(extra_writes)
    periods = tables.CALL_LEDGER.periods_in(calls)
    if tables.QUARANTINED_CALLS in store:
        ledger, quarantined_calls = split_valid_and_rejected_calls(
            warehouse, calls, first_id, periods
        )
        writes.append(store.write(tables.QUARANTINED_CALLS, quarantined_calls))
    else:
        ledger = warehouse.ledger_of(calls, first_id, periods)
    call_writes = write_calls(store, ledger, tables.DIM_CALL, tables.FACT_CALL)
    report_writes = write_reports_for_new_calls(
        store, calls, store.read_back(call_writes[0])
    )
    store.commit(
        append=writes + call_writes,
        replace=report_writes,
        notes={_NEXT_ID_METADATA_KEY: first_id + calls.count()},
    )


def _read_calls_with_ids(store: Store) -> DataFrame:
    """Read every call that has been assigned an ID, whether loaded or quarantined."""
    call_tables = (tables.CALL_LEDGER, tables.QUARANTINED_CALLS)
    return union_all(
        [
            store.read(table).select("call_id", "file_name", "seq_no")
            for table in call_tables
        ]
    )


def _get_next_call_id(store: Store) -> int:
    """Return the next call ID. Appends save it in the store metadata, so only the first after a load needs a scan."""
    if _NEXT_ID_METADATA_KEY in store.notes:
        return store.notes[_NEXT_ID_METADATA_KEY]
    return (
        _read_calls_with_ids(store).agg(F.max("call_id") + 1).first()[0]
        or FIRST_CALL_ID
    )
