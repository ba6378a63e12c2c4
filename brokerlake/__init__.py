"""A brokerage data warehouse on Spark: cleaning, star schema, data-quality rules, marts and reports."""

from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.rules import Tariff
from brokerlake.session import build_session
from brokerlake.sources.store import Store

__all__ = ["Store", "Tariff", "Warehouse", "build_session"]
