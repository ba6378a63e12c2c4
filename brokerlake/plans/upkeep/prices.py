"""Upsert late-arriving and restated prices, and propagate them to the stored calls.

Both steps rewrite only the monthly partitions that contain a changed price.
"""

from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.calendar import YEAR_MONTH_EXPR
from brokerlake.operators.joins import lookup, lookup_in_history, union_all
from brokerlake.operators.numbering import next_id
from brokerlake.plans.warehouse.calls import with_costs_at_price
from brokerlake.plans.warehouse.load import write_calls
from brokerlake.plans.warehouse.master_data import with_stock_spot_ids
from brokerlake.plans.warehouse.tables import CALL_LEDGER, DIM_CALL, STOCK_SPOTS
from brokerlake.rules import FIRST_STOCK_SPOT_ID
from brokerlake.sources.store import Store, Table, WriteResult

PRICE_KEY = ["stock_id", "date"]

# Change log of every correction that was the latest for its price key when merged, with the action taken.
PRICE_CHANGES = Table(
    "price_changes",
    "stock_id bigint, date date, value decimal(12,4), received_at timestamp_ntz, correction_id bigint, action string",
)
COST_CHANGES = Table(
    "cost_changes",
    "call_id bigint, date date, stock_id bigint, old_cost decimal(20,4), new_cost decimal(20,4)",
)

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

_REPRICED_VERSION_KEY = "repriced_through_version"

_LATEST_CORRECTIONS = Table(
    "winning_corrections",
    PRICE_CHANGES.columns.removesuffix(", action string"),
    YEAR_MONTH_EXPR,
)
_NEW_PRICES = Table(
    "new_prices",
    "stock_id bigint, date date, new_price decimal(12,4), is_changed boolean",
    YEAR_MONTH_EXPR,
)
# Each month may need its own broadcast, so this limits the number of concurrent broadcasts.
_MONTHS_PER_WRITE = 4


def merge_corrections(store: Store, corrections: DataFrame) -> DataFrame:
    """Upsert corrections into `stock_spots`, and return the table with the `action` taken on each row.

    The most recently received correction takes precedence, including across runs. A null value clears the price.
    """
    incoming = corrections.withColumnsRenamed({"num": "stock_id", "time": "date"})
    already_merged = store.read(PRICE_CHANGES).drop("action")
    already_merged = lookup(
        already_merged, incoming.select(PRICE_KEY).distinct(), PRICE_KEY, "left_semi"
    )
    latest_corrections = _get_latest_corrections(
        incoming.unionByName(already_merged)
    ).join(already_merged, "correction_id", "left_anti")
    change_log_write = _write_price_changes(store, latest_corrections)

    changes = store.read_back(change_log_write).filter(F.col("action") != UNCHANGED)
    store.commit(
        append=[change_log_write],
        replace_periods=[_write_changed_months(store, changes)],
    )
    prices_with_actions = lookup(
        store.read(STOCK_SPOTS), changes.select(*PRICE_KEY, "action"), PRICE_KEY
    )
    return prices_with_actions.select(
        *STOCK_SPOTS.types, F.coalesce("action", F.lit(UNCHANGED)).alias("action")
    )


def reprice(store: Store) -> DataFrame:
    """Reprice the stored calls using the prices merged since the last run, and return the cost changes."""
    pending_writes = store.written_since(
        PRICE_CHANGES, store.notes.get(_REPRICED_VERSION_KEY, 0)
    )
    changes = store.read_back(pending_writes).filter(F.col("action") != UNCHANGED)
    writes = []
    for batch_df in _with_new_prices(
        store, CALL_LEDGER, "price", _get_latest_corrections(changes)
    ):
        calls = with_costs_at_price(batch_df.withColumnRenamed("cost", "old_cost"))
        changed_calls = calls.filter(
            F.col("is_changed") & ~F.col("cost").eqNullSafe(F.col("old_cost"))
        )
        writes.append(
            store.write(
                COST_CHANGES, changed_calls.withColumnRenamed("cost", "new_cost")
            )
        )
        writes += write_calls(store, calls, DIM_CALL)
    change_log_write = _combine_writes(COST_CHANGES, writes)
    partition_writes = [
        _combine_writes(table, writes)
        for table in (CALL_LEDGER, DIM_CALL)
        if table in store
    ]
    store.commit(
        append=[change_log_write],
        replace_periods=partition_writes,
        notes={_REPRICED_VERSION_KEY: store.version},
    )
    return store.read_back(change_log_write)


def _get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction per price key by `received_at`, breaking ties by the highest `correction_id`."""
    latest = F.max(F.struct("received_at", "correction_id", "value")).alias("last")
    return corrections.groupBy(PRICE_KEY).agg(latest).select(*PRICE_KEY, "last.*")


def _write_price_changes(store: Store, latest_corrections: DataFrame) -> WriteResult:
    """Write each correction to the change log with its `action`.

    Each monthly price partition is joined only to that month's keys, so stored prices are not shuffled as long as
    those keys can be broadcast. Months with no stored prices are processed together.
    """
    staging_store = Store(store.spark)
    staging_store.save(_LATEST_CORRECTIONS, latest_corrections)
    corrected_periods = staging_store.current(_LATEST_CORRECTIONS).periods
    stored_periods = store.current(STOCK_SPOTS).periods
    is_unchanged = F.col("value").eqNullSafe(F.col("stored_value"))
    action = (
        F.when(F.isnull("stockspot_id"), INSERTED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )

    def classify_corrections(periods: Collection[int]) -> DataFrame:
        stored_prices = store.read(STOCK_SPOTS, periods).withColumnRenamed(
            "value", "stored_value"
        )
        return lookup_in_history(
            staging_store.read(_LATEST_CORRECTIONS, periods), stored_prices, PRICE_KEY
        ).withColumn("action", action)

    monthly_dfs = [
        classify_corrections([period])
        for period in sorted(corrected_periods & stored_periods)
    ]
    if new_periods := corrected_periods - stored_periods:
        monthly_dfs.append(classify_corrections(new_periods))
    return _combine_writes(
        PRICE_CHANGES,
        [
            store.write(PRICE_CHANGES, batch_df)
            for batch_df in _union_in_batches(monthly_dfs)
        ],
    )


def _write_changed_months(store: Store, changes: DataFrame) -> WriteResult:
    """Rewrite the monthly partitions of `stock_spots` affected by `changes`."""
    updated_batches = _with_new_prices(store, STOCK_SPOTS, "value", changes)
    writes = [
        store.write(STOCK_SPOTS, batch_df, clustered=True)
        for batch_df in updated_batches
    ]
    first_id = next_id(store.read(STOCK_SPOTS), "stockspot_id", FIRST_STOCK_SPOT_ID)
    inserted_prices = with_stock_spot_ids(
        changes.filter(F.col("action") == INSERTED), first_id
    )
    return _combine_writes(
        STOCK_SPOTS, [*writes, store.write(STOCK_SPOTS, inserted_prices)]
    )


def _with_new_prices(
    store: Store, table: Table, price_col: str, changes: DataFrame
) -> Iterator[DataFrame]:
    """Yield batches of the monthly partitions affected by `changes`, with `price_col` updated where `is_changed`.

    Each month is joined only to its own changes, which can often be broadcast even when the full change set is too
    large. In that case the stored rows are rewritten without a shuffle.
    """
    staging_store = Store(store.spark)
    staging_store.save(
        _NEW_PRICES,
        changes.withColumns({"new_price": F.col("value"), "is_changed": F.lit(True)}),
    )
    periods = sorted(
        staging_store.current(_NEW_PRICES).periods & store.current(table).periods
    )
    monthly_dfs = [
        lookup(
            store.read(table, [period]),
            staging_store.read(_NEW_PRICES, [period]),
            PRICE_KEY,
        )
        for period in periods
    ]
    price = F.when(F.col("is_changed"), F.col("new_price")).otherwise(F.col(price_col))
    return (
        batch_df.withColumn(price_col, price)
        for batch_df in _union_in_batches(monthly_dfs)
    )


def _union_in_batches(monthly_dfs: Sequence[DataFrame]) -> Iterator[DataFrame]:
    for start in range(0, len(monthly_dfs), _MONTHS_PER_WRITE):
        yield union_all(monthly_dfs[start : start + _MONTHS_PER_WRITE])


def _combine_writes(table: Table, writes: Sequence[WriteResult]) -> WriteResult:
    """Combine the `writes` that target `table` into a single `WriteResult`."""
    return WriteResult(
        table,
        [
            folder
            for write in writes
            if write.table == table
            for folder in write.folders
        ],
    )
