"""Daily pipeline that applies all change feeds to a stored warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from brokerlake.plans.upkeep import calls, investors, prices, salaries, staff
from brokerlake.plans.warehouse.tables import FACT_CALL
from brokerlake.sources.store import Store


def apply_changes(store: Store, changes: Mapping[str, DataFrame]) -> None:
    """Apply the four change feeds in dependency order.

    Investors are loaded before the calls that may reference them, and calls before the corrections that may reprice
    them. Deletes run last so that newly loaded calls also block a broker's deletion. Each step is idempotent and
    commits together with its violation reports, so an interrupted run can be restarted from the beginning.
    """
    investors.append_investors(store, changes["investor_inserts"])
    calls.append_call_files(store, changes["call_file_lines"])
    prices.merge_corrections(store, changes["price_corrections"])
    prices.reprice(store)
    staff.delete_staff(store, changes["delete_requests"], store.read(FACT_CALL))
    if salaries.BROKER_SALARIES in store:
        salaries.refresh_salaries(store)
