"""Load the warehouse into a store, with recovery from an interruption at any point."""

import threading
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brokerlake.operators.execution import run_concurrently
from brokerlake.plans.quality.call_rules import split_valid_and_rejected_calls
from brokerlake.plans.quality.integrity import build_violation_reports
from brokerlake.plans.warehouse import tables
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.sources.store import Store, Table, WriteResult

# Tables within a stage are written concurrently, and read from the tables stored by earlier stages.
LOAD_STAGES = (
    (
        tables.APPROVED_EMAIL_PROVIDERS,
        tables.STOCK_SPOTS,
        tables.EXCHANGE_RATES,
        tables.DIM_STATE,
        tables.DIM_BROKER,
        tables.DIM_SALES_TEAM,
        tables.FACT_BROKER_IN_TEAM,
        tables.DIM_STOCK,
    ),
    (tables.DIM_INVESTOR, tables.CALL_LEDGER),
    (tables.DIM_CALL, tables.FACT_CALL),
)

ALL_TABLES = tuple(table for stage in LOAD_STAGES for table in stage)

_PROGRESS_METADATA_KEY = "unfinished_load"
_FINGERPRINT_METADATA_KEY = "unfinished_load_feeds"


class FullLoad:
    """A full load that records progress after each table and publishes all tables atomically at the end.

    Until then, readers see the previous warehouse. With `resume`, the tables completed by an interrupted load
    are reused, provided that its feeds had the same `fingerprint`.
    """

    def __init__(
        self,
        feeds: Mapping[str, DataFrame],
        store: Store,
        fingerprint: int | None = None,
        *,
        resume: bool = False,
    ) -> None:
        self.feeds = feeds
        self.store = store
        can_resume = (
            resume and store.notes.get(_FINGERPRINT_METADATA_KEY) == fingerprint
        )
        self._finished: dict[str, list[str]] = (
            store.notes.get(_PROGRESS_METADATA_KEY, {}) if can_resume else {}
        )
        self._record_lock = threading.Lock()
        store.commit(
            notes={
                _PROGRESS_METADATA_KEY: self._finished,
                _FINGERPRINT_METADATA_KEY: fingerprint,
            }
        )

    def warehouse(self) -> Warehouse:
        """Return the in-progress warehouse, which reads finished tables from storage and derives the rest."""
        write_results = [
            self._written(table) for table in ALL_TABLES if table.name in self._finished
        ]
        return Warehouse(
            self.feeds,
            {
                result.table: partial(self.store.read_back, result)
                for result in write_results
            },
        )

    def build(self, target_tables: Collection[Table] = ALL_TABLES) -> list[Table]:
        """Write any unfinished `target_tables`, record their completion, and return them."""
        built = []
        for stage in LOAD_STAGES:
            missing = [
                table
                for table in stage
                if table in target_tables and table.name not in self._finished
            ]
            if missing:
                warehouse = self.warehouse()
                run_concurrently(
                    self.store.spark,
                    [partial(self._finish, warehouse, table) for table in missing],
                )
            built += missing
        return built

    def guard(self) -> None:
        """Build the ledger from valid calls only, and quarantine the rest. The ledger must not be built yet.

        Ids are assigned before validation, so a repaired call can later use the id reserved for it.
        """
        self.build([*LOAD_STAGES[0], tables.DIM_INVESTOR])
        warehouse = self.warehouse()
        valid_calls, quarantined_calls = split_valid_and_rejected_calls(
            warehouse, warehouse.main_log
        )
        dfs_by_table = {
            tables.CALL_LEDGER: valid_calls,
            tables.QUARANTINED_CALLS: quarantined_calls,
        }
        self._record(*self.store.write_all(dfs_by_table, clustered=True))

    def complete(self) -> list[Table]:
        """Build any missing tables, then replace the store's contents with all tables and their violation reports."""
        built = self.build()
        reports = self.store.write_all(build_violation_reports(self.warehouse()))
        finished = [
            table
            for table in (*ALL_TABLES, tables.QUARANTINED_CALLS)
            if table.name in self._finished
        ]
        self.store.commit(
            replace=[*map(self._written, finished), *reports], afresh=True
        )
        return built

    def _written(self, table: Table) -> WriteResult:
        return WriteResult(table, self._finished[table.name])

    def _finish(self, warehouse: Warehouse, table: Table) -> None:
        self._record(_write_table(self.store, warehouse, table))

    def _record(self, *write_results: WriteResult) -> None:
        with self._record_lock:
            self._finished = self._finished | {
                table.name: folders for table, folders in write_results
            }
            self.store.commit(notes={_PROGRESS_METADATA_KEY: self._finished})


def is_loaded(store: Store) -> bool:
    """Return whether the store contains every warehouse table."""
    return all(table in store for table in ALL_TABLES)


def open_standalone_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Open a store for individually built tables. Reject a warehouse, whose tables would become inconsistent."""
    store = Store(spark, output_dir)
    if tables.CALL_LEDGER in store:
        raise ValueError(
            f"{store.root.path} holds a warehouse. Load it whole, or choose another folder."
        )
    return store


def publish(
    feeds: Mapping[str, DataFrame], store: Store, fingerprint: int | None = None
) -> None:
    """Run a full load of the warehouse, replacing the store's contents."""
    FullLoad(feeds, store, fingerprint).complete()


def publish_guarded(feeds: Mapping[str, DataFrame], store: Store) -> None:
    """Like `publish`, but quarantine calls with an unknown id or unparseable amount, now and in later appends."""
    load = FullLoad(feeds, store)
    load.guard()
    load.complete()


def resume(
    feeds: Mapping[str, DataFrame], store: Store, fingerprint: int | None = None
) -> list[Table]:
    """Resume an interrupted load and return the tables that were built. Do nothing if the load is complete."""
    if _PROGRESS_METADATA_KEY not in store.notes and is_loaded(store):
        return []
    return FullLoad(feeds, store, fingerprint, resume=True).complete()


def load_missing_tables(
    feeds: Mapping[str, DataFrame], store: Store, *required_tables: Table
) -> None:
    """Write any `required_tables` missing from the store, so that a job can start from an empty directory.

    Calls stored without a ledger may not match the feeds, so requesting a ledger for them raises an error.
    """
    if tables.CALL_LEDGER in required_tables and tables.CALL_LEDGER not in store:
        if tables.DIM_CALL in store or tables.FACT_CALL in store:
            raise ValueError(
                f"{store.root.path} holds calls but no warehouse. Load one, or choose another folder."
            )
    for stage in LOAD_STAGES:
        missing = [
            table for table in stage if table in required_tables and table not in store
        ]
        if missing:
            warehouse = Warehouse.over_store(store, feeds)
            write_tasks = [
                partial(_write_table, store, warehouse, table) for table in missing
            ]
            store.commit(replace=run_concurrently(store.spark, write_tasks))


def write_calls(
    store: Store, ledger: DataFrame, *derived_tables: Table
) -> list[WriteResult]:
    """Write ledger rows already clustered by month, then project them into the `derived_tables` the store contains."""
    result = store.write(tables.CALL_LEDGER, ledger, clustered=True)
    calls = store.read_back(result)
    return [
        result,
        *store.write_all(
            {table: calls for table in derived_tables if table in store}, clustered=True
        ),
    ]


def _write_table(store: Store, warehouse: Warehouse, table: Table) -> WriteResult:
    if table == tables.CALL_LEDGER:
        return store.write(
            table, warehouse.ledger_of(warehouse.main_log), clustered=True
        )
    is_from_stored_ledger = table == tables.DIM_CALL and warehouse.is_stored(
        tables.CALL_LEDGER
    )
    # Price ids are assigned per day, which leaves the rows already clustered by date.
    return store.write(
        table,
        warehouse[table],
        clustered=is_from_stored_ledger or table == tables.STOCK_SPOTS,
    )
