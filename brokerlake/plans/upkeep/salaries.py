"""Incrementally refresh the materialized payroll mart from the stored calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.calendar import MONTH_NUMBER_EXPR, month_number
from brokerlake.functions.money import MONEY_TYPE
from brokerlake.operators.joins import lookup
from brokerlake.plans.marts.payroll import monthly_salaries
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import CALL_LEDGER
from brokerlake.rules import STANDARD_TARIFF, Tariff
from brokerlake.sources.store import Store, Table, WriteResult

BROKER_MONTH_KEY = ["broker_id", "month"]

BROKER_SALARIES = Table(
    "broker_salaries",
    f"broker_id bigint, month int, salary {MONEY_TYPE}",
    MONTH_NUMBER_EXPR,
)

_REFRESHED_VERSION_KEY = "salaries_through_version"


def refresh_salaries(store: Store, tariff: Tariff = STANDARD_TARIFF) -> None:
    """Upsert broker-months with calls added or repriced since the last refresh. The first run is a full refresh."""
    ledger_changes = store.written_since(
        CALL_LEDGER, store.notes.get(_REFRESHED_VERSION_KEY, 0)
    )
    if not ledger_changes.folders:
        return
    warehouse = Warehouse.over_store(store, tariff=tariff)
    salaries = (
        _recompute_changed_months(store, warehouse, ledger_changes)
        if BROKER_SALARIES in store
        else monthly_salaries(warehouse)
    )
    store.commit(
        replace_periods=[store.write(BROKER_SALARIES, salaries)],
        notes={_REFRESHED_VERSION_KEY: store.version},
    )


def _recompute_changed_months(
    store: Store, warehouse: Warehouse, ledger_changes: WriteResult
) -> DataFrame:
    """Return the updated mart partitions affected by `ledger_changes`, reading only the calls for those months.

    Each affected broker-month is recomputed from all its calls, so a late-arriving call in an existing pay group
    does not earn base pay twice. The semi join on affected keys follows the aggregation: Spark pushes it down to the
    calls when the keys can be broadcast, and otherwise this order avoids shuffling the calls a second time.
    """
    months = set(map(month_number, ledger_changes.periods))
    periods = {
        period
        for period in store.current(CALL_LEDGER).periods
        if month_number(period) in months
    }
    affected_keys = (
        store.read_back(ledger_changes)
        .select("broker_id", F.month("date").alias("month"))
        .distinct()
    )
    salaries = monthly_salaries(warehouse, store.read(CALL_LEDGER, periods))
    updated_salaries = lookup(
        salaries, affected_keys, BROKER_MONTH_KEY, "left_semi", nulls_match=True
    )
    unchanged_salaries = lookup(
        store.read(BROKER_SALARIES, months),
        affected_keys,
        BROKER_MONTH_KEY,
        "left_anti",
        nulls_match=True,
    )
    return unchanged_salaries.unionByName(updated_salaries)
