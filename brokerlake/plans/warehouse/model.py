"""The star schema as lazy DataFrames, used by every mart, check and report."""

from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.functions.calendar import in_periods
from brokerlake.functions.nulls import all_not_null
from brokerlake.functions.text import normalize_text, matches_name
from brokerlake.operators.crowding import HotKeys, find_hot_keys, salted_lookup
from brokerlake.operators.execution import (
    rows_per_task,
    repartition_small_scan,
    estimate_task_count,
)
from brokerlake.operators.joins import lookup
from brokerlake.operators.numbering import Lookup, number_and_look_up
from brokerlake.plans.warehouse import investors, master_data, tables
from brokerlake.plans.warehouse.calls import (
    resolve_call_costs,
    resolve_call_keys,
    encode_for_shuffle,
    resolve_calls,
    decode_after_shuffle,
    stock_join_key,
    with_call_ids,
    with_costs_at_price,
)
from brokerlake.rules import BLUE_CHIP, FIRST_CALL_ID, STANDARD_TARIFF, Tariff
from brokerlake.sources.feeds import Feeds, open_parquet_feeds
from brokerlake.sources.scratch import materialize
from brokerlake.sources.store import Store, Table


class Warehouse:
    """Warehouse tables, each read by its function in `table_readers` if it has one, or else derived from `feeds`.

    This lets the same mart run on a published warehouse or directly on raw feeds. In the latter case, Spark
    prunes every cleaning step and lookup whose columns the mart does not use.
    """

    def __init__(
        self,
        feeds: Mapping[str, DataFrame] | None = None,
        table_readers: Mapping[Table, Callable[[], DataFrame]] | None = None,
        tariff: Tariff = STANDARD_TARIFF,
    ) -> None:
        self.feeds = Feeds(_raise_missing_feed) if feeds is None else feeds
        self.tariff = tariff
        self._stored = table_readers or {}
        self._tables: dict[Table, DataFrame] = {}

    @classmethod
    def over_feeds(
        cls, spark: SparkSession, feed_dir: str, tariff: Tariff = STANDARD_TARIFF
    ) -> "Warehouse":
        """Create a warehouse derived from a directory of Parquet feeds, without writing anything."""
        return cls(open_parquet_feeds(spark, feed_dir), tariff=tariff)

    @classmethod
    def over_store(
        cls,
        store: Store,
        feeds: Mapping[str, DataFrame] | None = None,
        tariff: Tariff = STANDARD_TARIFF,
    ) -> "Warehouse":
        """Create a warehouse from the store's current snapshot, deriving any missing tables from `feeds`."""
        readers = {
            table: partial(store.read_back, store.current(table))
            for table in _TABLE_BUILDERS
            if table in store
        }
        return cls(feeds, readers, tariff)

    @classmethod
    def open(
        cls, spark: SparkSession, source_dir: str, tariff: Tariff = STANDARD_TARIFF
    ) -> "Warehouse":
        """Open the warehouse stored in `source_dir`, or derive one from its feeds if the directory is not a store."""
        store = Store(spark, source_dir)
        return (
            cls.over_store(store, tariff=tariff)
            if store.version
            else cls.over_feeds(spark, source_dir, tariff)
        )

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._tables:
            reader = self._stored.get(table)
            self._tables[table] = (
                reader() if reader else table.conform(_TABLE_BUILDERS[table](self))
            )
        return self._tables[table]

    def is_stored(self, table: Table) -> bool:
        """Return whether the table is read from storage rather than derived."""
        return table in self._stored

    @cached_property
    def prices(self) -> DataFrame:
        """One `price` per `stock_id` and `date`, without the overhead of assigning ids."""
        is_stored = self.is_stored(tables.STOCK_SPOTS)
        quotes = (
            self[tables.STOCK_SPOTS]
            if is_stored
            else master_data.deduplicate_quotes(self.feeds["raw_stock_spots"])
        )
        return quotes.filter(all_not_null("stock_id", "date")).select(
            "stock_id", "date", F.col("value").alias("price")
        )

    @property
    def usable_prices(self) -> DataFrame:
        """The positive prices, which are the only ones usable for valuing shares."""
        return self.prices.filter(F.col("price") > 0)

    @property
    def rates(self) -> DataFrame:
        """The exchange rates by `date`. Always broadcast, since there is only one narrow row per calendar day."""
        is_stored = self.is_stored(tables.EXCHANGE_RATES)
        rates = (
            self[tables.EXCHANGE_RATES]
            if is_stored
            else self.feeds["raw_exchange_rates"]
        )
        return F.broadcast(rates.drop("exrate_id"))

    @property
    def main_log(self) -> DataFrame:
        """The raw call log, with a null `file_name` that distinguishes its calls from incrementally loaded ones."""
        return self.feeds["raw_calls"].withColumn(
            "file_name", F.lit(None).cast("string")
        )

    @cached_property
    def resolved_log(self) -> DataFrame:
        """The raw call log with the resolved columns added."""
        return self.resolve(repartition_small_scan(self.feeds["raw_calls"], "seq_no"))

    @cached_property
    def calls(self) -> DataFrame:
        """The resolved calls without `call_id`, which avoids the shuffle needed to assign it."""
        calls = (
            self[tables.CALL_LEDGER]
            if self.is_stored(tables.CALL_LEDGER)
            else self.resolved_log
        )
        return calls.selectExpr(
            *(
                name
                for name in tables.CALL_LEDGER.types
                if name not in ("call_id", "file_name")
            )
        )

    @cached_property
    def costed_calls(self) -> DataFrame:
        """The calls with the `with_stocks` columns, for queries that need `cost` but not `price`."""
        if self.is_stored(tables.CALL_LEDGER):
            return self.with_stocks(self.calls)
        return self.cost(
            repartition_small_scan(self.feeds["raw_calls"], "seq_no"),
            crowds=self._crowds(stock_join_key()),
        )

    @cached_property
    def _typed_stocks(self) -> DataFrame:
        flags = {
            "blue_chip": matches_name("stock_type", BLUE_CHIP),
            "listed": F.lit(True),
        }
        return self[tables.DIM_STOCK].withColumns(flags)

    @cached_property
    def call_tasks(self) -> int:
        """The number of tasks to use for operations that hold every call in memory."""
        return estimate_task_count(self._log.sparkSession, self._call_count)

    @property
    def _log(self) -> DataFrame:
        """Every call with its `inv_id`, read from a source that needs no joins."""
        if self.is_stored(tables.CALL_LEDGER):
            return self[tables.CALL_LEDGER]
        return self.feeds["raw_calls"].withColumnRenamed("iid", "inv_id")

    @cached_property
    def _call_count(self) -> int:
        return self._log.count()

    @cached_property
    def _crowded_investors(self) -> HotKeys:
        return self._crowds("inv_id")

    @cached_property
    def located_investors(self) -> DataFrame:
        """The investors with their country columns, plus their feed columns when not read from storage."""
        states = self[tables.DIM_STATE]
        if self.is_stored(tables.DIM_INVESTOR):
            return lookup(self[tables.DIM_INVESTOR], states, "state_id")
        return investors.conform_investors(
            self.feeds["raw_past_investors"], self.feeds["raw_new_investors"], states
        )

    @cached_property
    def investor_profiles(self) -> DataFrame:
        """Each investor's status, salary, `state_name` and `cur`, with the last two also normalized for comparison."""
        return self.located_investors.select(
            "inv_id",
            "curr_status",
            "annual_salary",
            "state_name",
            "cur",
            normalize_text("state_name").alias("country"),
            normalize_text("cur").alias("currency"),
        )

    def cost(
        self,
        raw_calls: DataFrame,
        periods: Collection[int] | None = None,
        *,
        crowds: HotKeys | None = None,
    ) -> DataFrame:
        """Resolve only the `costed_calls` columns for raw calls, which shuffles fewer rows than `resolve`."""
        return resolve_call_costs(
            raw_calls,
            self[tables.DIM_BROKER],
            self._typed_stocks,
            self._prices_in(periods),
            crowds,
        )

    def with_calls_materialized(self) -> "Warehouse":
        """Return this warehouse with `calls` resolved once and materialized, for jobs that read them repeatedly."""
        if self.is_stored(tables.CALL_LEDGER):
            return self
        warehouse = copy(self)
        warehouse.calls = materialize(self.calls)
        warehouse.costed_calls = self.with_stocks(warehouse.calls)
        return warehouse

    def resolve(
        self, raw_calls: DataFrame, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Clean, resolve and price raw calls against this warehouse's brokers, stocks and prices.

        For an incremental batch, pass the `periods` that its calls cover to prune the prices of other months.
        """
        return resolve_calls(
            raw_calls,
            self[tables.DIM_BROKER],
            self[tables.DIM_STOCK],
            self._prices_in(periods),
        )

    def ledger_of(
        self,
        raw_calls: DataFrame,
        start_id: int = FIRST_CALL_ID,
        periods: Collection[int] | None = None,
        *,
        order: Sequence[str] = ("seq_no",),
        lookups: Sequence[Lookup] = (),
    ) -> DataFrame:
        """Resolve raw calls, assign ids from `start_id` and join any extra `lookups`, shuffling the calls only once.

        The output is in arrival order, and so mostly clustered by month. Use this only when the full ledger is needed:
        it counts the calls eagerly, and Spark cannot prune its lookups.
        """
        calls = encode_for_shuffle(
            resolve_call_keys(
                raw_calls, self[tables.DIM_BROKER], self[tables.DIM_STOCK]
            )
        )
        lookups = [(self._prices_in(periods), ["stock_id", "date"]), *lookups]
        return with_costs_at_price(
            decode_after_shuffle(
                number_and_look_up(
                    calls, "call_id", order, lookups, start_id, raw_calls
                )
            )
        )

    def with_teams(self, df: DataFrame) -> DataFrame:
        """Add the `team_id` of each row's broker."""
        return lookup(df, self[tables.FACT_BROKER_IN_TEAM], "broker_id")

    def with_stocks(self, df: DataFrame) -> DataFrame:
        """Add `stock_name`, `stock_type`, `blue_chip` (null if the type is null) and `listed` (true or null).

        A DataFrame that already has these columns is returned unchanged.
        """
        return (
            df if "listed" in df.columns else lookup(df, self._typed_stocks, "stock_id")
        )

    def with_investors(self, df: DataFrame) -> DataFrame:
        """Add the `investor_profiles` columns to calls, salting skewed investor ids to spread them across tasks."""
        return salted_lookup(
            df,
            self.investor_profiles,
            "inv_id",
            self._crowded_investors,
            ["date", "cost"],
        )

    def _crowds(self, key: Column | str) -> HotKeys:
        """Return the calls' hot keys for `key`. Skew detection is skipped if the log fits in a single task."""
        return (
            find_hot_keys(self._log, key)
            if self._call_count > rows_per_task(self._log.sparkSession)
            else {}
        )

    def _prices_in(self, periods: Collection[int] | None) -> DataFrame:
        return (
            self.prices if periods is None else self.prices.filter(in_periods(periods))
        )


def _raise_missing_feed(name: str) -> DataFrame:
    raise LookupError(
        f"This needs the feed {name}, but the warehouse was opened with its stored tables alone."
    )


def _build_main_log_ledger(warehouse: Warehouse) -> DataFrame:
    return warehouse.resolve(with_call_ids(warehouse.feeds["raw_calls"])).withColumn(
        "file_name", F.lit(None)
    )


def _make_feed_builder(
    name: str, transform: Callable[[DataFrame], DataFrame]
) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: transform(warehouse.feeds[name])


_TABLE_BUILDERS: dict[Table, Callable[[Warehouse], DataFrame]] = {
    tables.APPROVED_EMAIL_PROVIDERS: _make_feed_builder(
        "raw_past_investors", investors.email_providers
    ),
    tables.STOCK_SPOTS: _make_feed_builder("raw_stock_spots", master_data.stock_spots),
    tables.EXCHANGE_RATES: _make_feed_builder(
        "raw_exchange_rates", master_data.exchange_rates
    ),
    tables.DIM_STATE: _make_feed_builder("raw_past_investors", investors.states),
    tables.DIM_INVESTOR: lambda warehouse: warehouse.located_investors,
    tables.DIM_BROKER: _make_feed_builder("raw_brokers", master_data.brokers),
    tables.DIM_SALES_TEAM: _make_feed_builder("raw_brokers", master_data.teams),
    tables.FACT_BROKER_IN_TEAM: _make_feed_builder(
        "raw_brokers", master_data.memberships
    ),
    tables.DIM_STOCK: _make_feed_builder("raw_stocks", master_data.stocks),
    tables.CALL_LEDGER: _build_main_log_ledger,
    tables.DIM_CALL: lambda warehouse: warehouse[tables.CALL_LEDGER],
    tables.FACT_CALL: lambda warehouse: warehouse[tables.CALL_LEDGER],
}
