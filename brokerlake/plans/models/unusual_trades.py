"""Anomaly scoring of each trade against the trading history of its broker and its investor (the entities).

Every signal is expressed as a surprisal, -log10(p): 3 means that one normal trade in a thousand is as extreme, and 4
one in ten thousand.

- size: how far the cost deviates from the entity's other trades, which detects data entry errors;
- pace: how far the entity's daily trade count exceeds its usual share of the firm's, or how often the same trade
  was logged, which detects inflated trade counts;
- mix: how rarely the entity trades a stock only once, and how rare that stock is among all such one-off trades.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.nulls import all_not_null
from brokerlake.operators.crowding import lookup_with_counts
from brokerlake.operators.joins import lookup
from brokerlake.plans.marts.payroll import call_commission
from brokerlake.plans.quality.audits import TRADE_DEDUP_KEY
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import CALL_LEDGER
from brokerlake.sources.scratch import materialize

ENTITY_KEYS = {"broker": "broker_id", "investor": "inv_id"}
SIGNALS_BY_REASON = {
    "size": ("broker_size", "investor_size"),
    "pace": ("broker_pace", "investor_pace", "repeated"),
    "mix": ("broker_mix", "investor_mix"),
}

# Pseudo-counts that shrink an entity's mean and variance toward the prior, so short histories raise few false alarms.
PRIOR_TRADES, PRIOR_SPREAD_TRADES = 2, 20
# Lower bound on the variance of log cost, so that a 10% deviation is never treated as an outlier.
MIN_VARIANCE = 0.01


def score_trades(warehouse: Warehouse, threshold: float = 2.7) -> DataFrame:
    """Return every trade with a positive cost, with its commission, anomaly scores and `flagged` indicator.

    `score` is the maximum surprisal across signals, so any one signal can flag a trade, by default about one normal
    trade in 500. For a flagged trade, `reason` names that signal, such as `investor_size`.
    Trades are shuffled once per entity type to attach both the entity's profile and its daily and per-stock counts.
    """
    ledger = (
        warehouse[CALL_LEDGER]
        if warehouse.is_stored(CALL_LEDGER)
        else warehouse.ledger_of(warehouse.main_log)
    )
    trades = ledger.filter(F.isnotnull("call_status") & (F.col("cost") > 0)).select(
        "call_id", *TRADE_DEDUP_KEY
    )
    scored = trades = materialize(trades, compact=True)
    incomes = {
        "investor": warehouse.investor_profiles.select(
            "inv_id", F.log("annual_salary").alias("income")
        )
    }
    for entity, key in ENTITY_KEYS.items():
        count_groups = {"in_stock": ["stock_id"], "on_day": ["date"]}
        if "logged" not in scored.columns:
            count_groups = {
                "logged": [
                    "stock_id",
                    *(
                        name
                        for name in TRADE_DEDUP_KEY
                        if name not in (key, "stock_id")
                    ),
                ],
                **count_groups,
            }
        one_off_trades = _find_one_off_trades(trades, key)
        retained_columns = dict.fromkeys([*scored.columns, "logged"])
        with_counts = lookup_with_counts(
            scored,
            _build_entity_profiles(trades, one_off_trades, key, incomes.get(entity)),
            key,
            count_groups,
            trades,
        )
        scored = lookup(
            with_counts.join(_compute_daily_shares(trades, key), "date", "left"),
            _compute_stock_rarity(one_off_trades),
            "stock_id",
        ).select(
            *retained_columns,
            _size_surprisal().alias(f"{entity}_size"),
            _frequency_surprisal().alias(f"{entity}_pace"),
            _stock_mix_surprisal().alias(f"{entity}_mix"),
        )
    scored = warehouse.with_stocks(scored).withColumn(
        "repeated", _duplicate_surprisal(trades)
    )

    category_scores = {
        name: F.greatest(*map(F.zeroifnull, signals))
        for name, signals in SIGNALS_BY_REASON.items()
    }
    signal_structs = (
        F.struct(F.zeroifnull(name), F.lit(name).alias("name"))
        for signals in SIGNALS_BY_REASON.values()
        for name in signals
    )
    score = F.greatest(*category_scores.values())
    return scored.select(
        *trades.columns,
        call_commission(warehouse.tariff).cast("double").alias("commission"),
        *(
            category_score.alias(f"{name}_score")
            for name, category_score in category_scores.items()
        ),
        score.alias("score"),
        (score >= threshold).alias("flagged"),
        F.when(score >= threshold, F.greatest(*signal_structs)["name"]).alias("reason"),
    )


def _build_entity_profiles(
    trades: DataFrame, one_off_trades: DataFrame, key: str, incomes: DataFrame | None
) -> DataFrame:
    """Return one row per entity with its log-cost sums, prior mean and variance, and one-off trade rate.

    Where `incomes` are known, the prior mean comes from a firm-wide linear regression on income.
    """
    profiles = (
        trades.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(
            F.count("*").alias("n"),
            F.sum(F.log("cost")).alias("sum"),
            F.sum(F.log("cost") ** 2).alias("squares"),
            F.count_if(F.isnull("date")).alias("undated"),
            F.count_if(F.isnull("stock_id")).alias("without_stock"),
        )
    )
    profiles = lookup(
        profiles, one_off_trades.groupBy(key).agg(F.count("*").alias("strays")), key
    )
    profiles = (
        profiles.withColumn("income", F.lit(0.0))
        if incomes is None
        else lookup(profiles, incomes, key)
    )
    profiles = materialize(profiles)
    stock_trade_count = F.col("n") - F.col("without_stock")
    mean = F.col("sum") / F.col("n")
    firm_stats = profiles.agg(
        F.avg(mean),
        F.avg("income"),
        F.regr_slope(mean, "income"),
        F.try_divide(
            F.sum(F.col("squares") - mean * F.col("sum")), F.sum(F.col("n") - 1)
        ),
        F.try_divide(F.sum("strays"), F.sum(stock_trade_count)),
    )
    mean_size, mean_income, slope, pooled_variance, one_off_rate = (
        stat or 0.0 for stat in firm_stats.first()
    )
    return profiles.withColumns(
        {
            "prior_size": mean_size
            + slope * F.zeroifnull(F.col("income") - mean_income),
            "prior_variance": F.lit(pooled_variance),
            "stray_rate": (F.zeroifnull("strays") + PRIOR_TRADES * one_off_rate)
            / (stock_trade_count + PRIOR_TRADES),
        }
    )


def _size_surprisal() -> Column:
    """Score a trade's log cost against leave-one-out statistics, so that an outlier cannot skew its own baseline."""
    log_cost = F.log("cost")
    other_count = F.col("n") - 1
    other_sum = F.col("sum") - log_cost
    other_sum_squares = F.col("squares") - log_cost**2
    smoothed_mean = (other_sum + PRIOR_TRADES * F.col("prior_size")) / (
        other_count + PRIOR_TRADES
    )
    squared_deviations = other_sum_squares - F.zeroifnull(
        F.try_divide(other_sum**2, other_count)
    )
    variance = (squared_deviations + PRIOR_SPREAD_TRADES * F.col("prior_variance")) / (
        other_count - 1 + PRIOR_SPREAD_TRADES
    )
    # The mean is itself an estimate, so its uncertainty is added to the predictive variance.
    stddev = F.sqrt(
        F.greatest(
            variance * (1 + 1 / (other_count + PRIOR_TRADES)), F.lit(MIN_VARIANCE)
        )
    )
    return _normal_tail_surprisal(F.abs(log_cost - smoothed_mean) / stddev)


def _compute_daily_shares(trades: DataFrame, key: str) -> DataFrame:
    """Return each day's `share` of the dated trades with a non-null `key`. Always broadcast, as it has one row per day."""
    daily_counts = trades.filter(all_not_null(key, "date")).groupBy("date").count()
    return F.broadcast(
        daily_counts.select(
            "date",
            (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"),
        )
    )


def _frequency_surprisal() -> Column:
    """Score the entity's daily trade count against its expected share of the firm's; null unless it is higher."""
    # Condition on the trade being scored, so only the entity's other trades are counted.
    observed = F.col("on_day") - 1
    expected = (F.col("n") - F.col("undated") - 1) * F.col("share")
    # The square root of the Poisson deviance is approximately normal even for small counts.
    z_score = F.sqrt(
        F.abs(
            2
            * (
                observed * F.log(F.try_divide(observed, expected))
                - (observed - expected)
            )
        )
    )
    return F.when(
        (observed > expected) & (observed > 1), _normal_tail_surprisal(z_score)
    )


def _duplicate_surprisal(trades: DataFrame) -> Column:
    """Score duplicates, using the firm-wide duplicate rate as each extra copy's probability; null if logged once."""
    hashes = trades.filter(all_not_null(*TRADE_DEDUP_KEY)).select(
        F.xxhash64(*TRADE_DEDUP_KEY).alias("trade")
    )
    duplicate_rate = (
        hashes.agg(
            F.try_divide(F.count("*") - F.count_distinct("trade"), F.count("*"))
        ).first()[0]
        or 0.0
    )
    duplicate_count = F.col("logged") - 1
    return F.when(
        duplicate_count > 0, -duplicate_count * F.log10(F.lit(duplicate_rate))
    )


def _find_one_off_trades(trades: DataFrame, key: str) -> DataFrame:
    """Return the (entity, stock) pairs that have exactly one trade."""
    pair_counts = (
        trades.filter(all_not_null(key, "stock_id")).groupBy(key, "stock_id").count()
    )
    return materialize(
        pair_counts.filter(F.col("count") == 1).drop("count"), compact=True
    )


def _compute_stock_rarity(one_off_trades: DataFrame) -> DataFrame:
    """Return each stock's `rarity`: the fraction of all one-off trades that are in stocks at least as rare."""
    stock_counts = one_off_trades.groupBy("stock_id").agg(F.count("*").alias("tries"))
    # The global window has one row per distinct count, which is at most sqrt(2n) rows for n trades.
    histogram = stock_counts.groupBy("tries").agg(F.sum("tries").alias("all_tries"))
    rarity = F.sum("all_tries").over(Window.orderBy("tries")) / F.sum("all_tries").over(
        Window.partitionBy()
    )
    return materialize(
        lookup(
            stock_counts, histogram.select("tries", rarity.alias("rarity")), "tries"
        ).drop("tries")
    )


def _stock_mix_surprisal() -> Column:
    """Score a one-off trade, whose probability is the entity's one-off rate times the stock's rarity; otherwise null."""
    return F.when(
        F.col("in_stock") == 1, F.abs(F.log10(F.col("stray_rate") * F.col("rarity")))
    )


def _normal_tail_surprisal(z_score: Column) -> Column:
    """Convert an absolute z-score to a two-tailed surprisal, using Lin's approximation of the normal tail."""
    return (0.717 * z_score + 0.416 * z_score**2) / math.log(10)
