"""Approximate dashboard metrics from mergeable sketches, which shuffle a bounded summary per group instead of rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.calendar import month_keys
from brokerlake.functions.nulls import all_not_null
from brokerlake.functions.text import normalize_text
from brokerlake.operators.subtotals import compute_subtotals
from brokerlake.plans.warehouse.model import Warehouse

ACTIVITY_GROUPING_SETS = {
    "team_month": ["team_id", "year", "month"],
    "team": ["team_id"],
    "month": ["year", "month"],
    "total": [],
}
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_investors(warehouse: Warehouse, precision: int = 14) -> DataFrame:
    """Return trade counts and approximate distinct investor counts by team, by month, by both, and overall.

    One HyperLogLog sketch of 2^`precision` registers is built per team and month, then merged for the coarser
    grouping sets. The default precision has a standard error of 0.8%.
    """
    trades = warehouse.with_teams(warehouse.calls).filter(
        all_not_null("date", "inv_id", "call_status", "team_id")
    )
    sketches = trades.groupBy("team_id", *month_keys()).agg(
        F.count("*").alias("trades"),
        F.hll_sketch_agg("inv_id", precision).alias("sketch"),
    )
    investor_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return compute_subtotals(
        sketches,
        ACTIVITY_GROUPING_SETS,
        trades=F.sum("trades"),
        investors=investor_count,
    )


def estimate_cost_quantiles(warehouse: Warehouse, accuracy: int = 4000) -> DataFrame:
    """Estimate p50, p90 and p99 cost per stock type and month, with a relative rank error of at most 1/`accuracy`."""
    trades = warehouse.with_stocks(
        warehouse.calls.filter(all_not_null("date", "call_status", "cost"))
    )
    quantiles = F.percentile_approx(
        F.col("cost").cast("double"), list(QUANTILES.values()), accuracy
    )
    return trades.groupBy(
        normalize_text("stock_type").alias("stock_type"), *month_keys()
    ).agg(
        F.count("*").alias("trades"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def estimate_most_traded_stocks(
    warehouse: Warehouse, share: float = 0.005
) -> DataFrame:
    """Return heavy hitters: every stock with at least `share` of a month's trades, and none with under half of that.

    A frequent-items sketch with m counters has an error below 3.5 / m of the trade count. The sketch is sized to keep
    that under a quarter of `share`, and the cutoff for inclusion is three quarters of `share`.
    """
    num_counters = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    sketch = F.call_function(
        "approx_top_k", "stock_id", F.lit(top_k), F.lit(num_counters)
    )
    return (
        warehouse.calls.filter(all_not_null("date", "stock_id", "call_status"))
        .groupBy(*month_keys())
        .agg(sketch.alias("leaders"), F.count("*").alias("month_trades"))
        .select(
            "year",
            "month",
            F.inline("leaders").alias("stock_id", "trades"),
            "month_trades",
        )
        .filter(F.col("trades") >= 0.75 * share * F.col("month_trades"))
    )
