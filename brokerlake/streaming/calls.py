"""Streaming jobs over the call log: cleaned calls, team sales and payroll. Each deduplicates on `seq_no`.

Running totals are stored as per-batch deltas and summed on read, so late-arriving calls never require a rewrite.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brokerlake.functions.calendar import YEAR_MONTH_EXPR, month_keys
from brokerlake.functions.money import MONEY_TYPE, cast_to_doubles
from brokerlake.operators.execution import mark_for_shuffle_reuse, estimate_task_count
from brokerlake.operators.joins import lookup_in_history, filter_new_records
from brokerlake.plans.marts.payroll import PAY_GROUP_KEYS, build_pay_groups
from brokerlake.plans.marts.sales import exact_sales_aggs, format_sales_columns
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import STOCK_SPOTS
from brokerlake.sources.store import Store, Table
from brokerlake.streaming.deliveries import BatchWrites, start_exactly_once_query

CLEAN_CALLS = Table(
    "clean_calls",
    "seq_no bigint, date date, call_status string, cost decimal(20,4), comments string, inv_id bigint, "
    "broker_id bigint, stock_id bigint",
    order="seq_no",
)
TEAM_SALES_DELTAS = Table(
    "team_sales_added",
    "team_id bigint, date date, calls bigint, shares decimal(38,6), revenue decimal(38,4)",
    YEAR_MONTH_EXPR,
)
# Per-batch deltas for each pay group. The entry flagged `opens_group` includes the base pay.
PAY_ENTRIES = Table(
    "pay_entries",
    "broker_id bigint, stock_id bigint, date date, call_status string, cost decimal(20,4), opens_group boolean, "
    f"pay {MONEY_TYPE}",
    YEAR_MONTH_EXPR,
    order="date",
)
PAYROLL_DELTAS = Table(
    "payroll_added",
    f"broker_id bigint, month int, pay_groups bigint, salary {MONEY_TYPE}",
)


def start_call_load(
    calls: DataFrame, warehouse: Warehouse, store: Store, every: str | None = None
) -> StreamingQuery:
    """Clean, resolve and price incoming calls, and append them to `clean_calls`, deduplicated on `seq_no`."""

    def process_batch(batch_df: DataFrame) -> BatchWrites:
        new_calls_df = filter_new_records(batch_df, store.read(CLEAN_CALLS), "seq_no")
        return BatchWrites(
            append=[
                store.write(
                    CLEAN_CALLS,
                    warehouse.resolve(new_calls_df, STOCK_SPOTS.periods_in(batch_df)),
                )
            ]
        )

    return start_exactly_once_query(
        calls, store, "call_load", process_batch, every, {CLEAN_CALLS: None}
    )


def start_team_sales(
    calls: DataFrame, warehouse: Warehouse, store: Store, every: str | None = None
) -> StreamingQuery:
    """Add incoming calls to each team's daily totals. Fractional shares are preserved until read time."""
    processed_table = _processed_calls_table("team_sales")

    def process_batch(batch_df: DataFrame) -> BatchWrites:
        new_calls_df = filter_new_records(
            batch_df, store.read(processed_table), "seq_no"
        )
        resolved_df = warehouse.with_teams(
            warehouse.resolve(new_calls_df, STOCK_SPOTS.periods_in(batch_df))
        )
        sales_df = resolved_df.groupBy("team_id", "date").agg(
            F.count("*").alias("calls"), *exact_sales_aggs()
        )
        return BatchWrites(
            append=store.write_all(
                {TEAM_SALES_DELTAS: sales_df, processed_table: new_calls_df}
            )
        )

    return start_exactly_once_query(
        calls,
        store,
        "team_sales",
        process_batch,
        every,
        {TEAM_SALES_DELTAS: _sum_per_team_day, processed_table: None},
    )


def get_current_team_sales(store: Store) -> DataFrame:
    """Return each team's daily call count, whole shares and traded value, as of the last committed batch."""
    return _sum_per_team_day(store.read(TEAM_SALES_DELTAS)).select(
        "team_id", "date", "calls", *format_sales_columns()
    )


def start_payroll(
    calls: DataFrame, warehouse: Warehouse, store: Store, every: str | None = None
) -> StreamingQuery:
    """Accrue pay as calls arrive: commission on every call, plus base pay when a pay group is first seen."""
    processed_table = _processed_calls_table("payroll")

    def process_batch(batch_df: DataFrame) -> BatchWrites:
        new_calls_df = filter_new_records(
            batch_df, store.read(processed_table), "seq_no"
        )
        periods = PAY_ENTRIES.periods_in(batch_df)
        groups_df = build_pay_groups(
            warehouse,
            warehouse.cost(new_calls_df, periods),
            estimate_task_count(store.spark, batch_df.count()),
        )
        existing_groups_df = filter_to_batch_dates(
            store.read(PAY_ENTRIES, periods), batch_df
        ).filter("opens_group")
        is_new = F.isnull("opens_group")
        entries_df = lookup_in_history(
            mark_for_shuffle_reuse(groups_df),
            existing_groups_df.drop("pay"),
            PAY_GROUP_KEYS,
            nulls_match=True,
        ).withColumns(
            {
                "opens_group": is_new,
                "pay": F.when(is_new, F.col("salary")).otherwise(F.col("commission")),
            }
        )
        write_results = store.write_all(
            {PAY_ENTRIES: entries_df, processed_table: new_calls_df}
        )
        accrued_df = (
            store.read_back(write_results[0])
            .groupBy("broker_id", *month_keys(by_year=False))
            .agg(
                F.count_if("opens_group").alias("pay_groups"),
                F.sum("pay").alias("salary"),
            )
        )
        return BatchWrites(
            append=[*write_results, store.write(PAYROLL_DELTAS, accrued_df)]
        )

    tables_to_compact = {
        PAY_ENTRIES: None,
        PAYROLL_DELTAS: _sum_per_broker_month,
        processed_table: None,
    }
    return start_exactly_once_query(
        calls, store, "payroll", process_batch, every, tables_to_compact
    )


def get_current_payroll(store: Store) -> DataFrame:
    """Return each broker's pay group count and salary per month number, as of the last committed batch."""
    return _sum_per_broker_month(store.read(PAYROLL_DELTAS)).withColumns(
        cast_to_doubles("salary")
    )


def register_totals(store: Store) -> None:
    """Register the temp views `team_daily_sales` and `accrued_payroll` over the stored streaming output."""
    get_current_team_sales(store).createOrReplaceTempView("team_daily_sales")
    get_current_payroll(store).createOrReplaceTempView("accrued_payroll")


def filter_to_batch_dates(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter `stored_df` to the dates in the batch, using contiguous date ranges for Parquet predicate pushdown."""
    dates = {row.date for row in batch_df.select("date").distinct().collect()}
    dates_by_ordinal = {day.toordinal(): day for day in dates - {None}}
    starts, ends = (
        sorted(
            day
            for ordinal, day in dates_by_ordinal.items()
            if ordinal + offset not in dates_by_ordinal
        )
        for offset in (-1, 1)
    )
    range_filters = [
        F.col("date").between(start, end) for start, end in zip(starts, ends)
    ]
    conditions = [*range_filters, F.isnull("date") & F.lit(None in dates)]
    # Combine pairwise into a balanced tree, so that many ranges do not make the expression too deep for the analyzer.
    while len(conditions) > 1:
        conditions = [*conditions[2:], conditions[0] | conditions[1]]
    return stored_df.filter(conditions[0])


def _processed_calls_table(job_name: str) -> Table:
    """Return the table that tracks which calls a job's running totals already include."""
    return Table(f"{job_name}_counted_calls", "seq_no bigint", order="seq_no")


def _sum_per_team_day(added: DataFrame) -> DataFrame:
    return _sum_by_keys(added, "team_id", "date")


def _sum_per_broker_month(added: DataFrame) -> DataFrame:
    return _sum_by_keys(added, "broker_id", "month")


def _sum_by_keys(added: DataFrame, *keys: str) -> DataFrame:
    return added.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in added.columns if name not in keys)
    )
