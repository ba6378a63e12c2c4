"""Recommend stocks to investors based on their peers' trades.

Investors with the same favourite stock form a peer group. A stock's score is the number of peers who have traded it,
plus a global popularity prior that dominates for small groups. Each holding is counted once, for its investor's
peer group, which avoids building stock pairs or a dense investor-by-stock matrix.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.functions.nulls import all_not_null
from brokerlake.operators.execution import repartition_across_cores, estimate_task_count
from brokerlake.operators.joins import lookup, union_all
from brokerlake.operators.numbering import descending_block, add_row_number
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.plans.warehouse.tables import DIM_INVESTOR, DIM_STOCK
from brokerlake.sources.scratch import materialize
from brokerlake.sources.store import Store, Table

STOCK_RECOMMENDATIONS = Table(
    "stock_offers", "inv_id bigint, place int, stock_id bigint, score double"
)
RECOMMENDATION_HITS = Table("offer_hits", "method string, investors_hit bigint")

HOLDING_KEY = ["inv_id", "stock_id"]

# Smoothing prior: each peer group starts with this many pseudo-members who follow global stock popularity.
PRIOR_PEERS = 10

_POSITIONS_PER_CHUNK = 1024


def recommend(
    warehouse: Warehouse, store: Store, cutoff: date, top_k: int = 5
) -> DataFrame:
    """Save each investor's top untraded stocks, and their hit count compared with a popularity baseline.

    Only trades before `cutoff` are used for training. A recommendation is a hit if the investor later trades the stock.
    """
    trade_counts = materialize(_count_trades_per_holding(warehouse, cutoff))
    holdings = trade_counts.filter(F.col("trades") > 0)
    holdout_holdings = trade_counts.filter(F.col("trades") == 0)
    investors = materialize(_find_favourite_stocks(holdings))
    rankings = materialize(_rank_stocks_by_group(holdings, investors))

    def recommend_from_groups(*group_keys: Column) -> DataFrame:
        return _select_top_untraded_stocks(
            investors.withColumn("group", F.explode(F.array(*group_keys))),
            rankings,
            holdings,
            top_k,
        )

    recommendations = store.save(
        STOCK_RECOMMENDATIONS,
        recommend_from_groups(_peer_group_key(), _global_group_key()),
    )
    hits = [
        df.join(holdout_holdings, HOLDING_KEY)
        .agg(F.lit(method), F.count_distinct("inv_id"))
        .toDF(*RECOMMENDATION_HITS.types)
        for method, df in {
            "peers": recommendations,
            "most_widely_traded": recommend_from_groups(_global_group_key()),
        }.items()
    ]
    store.save(RECOMMENDATION_HITS, union_all(hits))
    return recommendations


def _peer_group_key() -> Column:
    return F.struct("favourite")


def _global_group_key() -> Column:
    return F.struct(F.lit(None).cast("bigint").alias("favourite"))


def _count_trades_per_holding(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Count `trades` before `cutoff` for each pair of known investor and known stock with a trade on any date."""
    return (
        warehouse.calls.filter(all_not_null("date", "call_status"))
        .groupBy(HOLDING_KEY)
        .agg(F.count_if(F.col("date") < cutoff).alias("trades"))
        .join(warehouse[DIM_STOCK].select("stock_id"), "stock_id")
        .join(warehouse[DIM_INVESTOR].select("inv_id"), "inv_id")
    )


def _find_favourite_stocks(holdings: DataFrame) -> DataFrame:
    """Return each investor's most-traded stock and number of stocks `held`. Ties go to the rarest, most informative stock."""
    favourite = F.min_by("stock_id", F.struct(-F.col("trades"), "count", "stock_id"))
    with_holder_counts = lookup(
        holdings, holdings.groupBy("stock_id").count(), "stock_id"
    )
    return with_holder_counts.groupBy("inv_id").agg(
        favourite.alias("favourite"), F.count("*").alias("held")
    )


def _rank_stocks_by_group(holdings: DataFrame, investors: DataFrame) -> DataFrame:
    """Rank traded stocks within each peer `group` and globally, returning their `score` and `position`."""
    prior = F.count("*") * PRIOR_PEERS / investors.agg(F.count("*")).scalar()
    popularity = holdings.groupBy("stock_id").agg(prior.alias("score"))
    peer_counts = (
        lookup(holdings, investors, "inv_id").groupBy("favourite", "stock_id").count()
    )
    scores = lookup(peer_counts, popularity, "stock_id").select(
        "stock_id",
        (F.col("count") + F.col("score")).alias("score"),
        _peer_group_key().alias("group"),
    )
    scores = scores.union(popularity.withColumn("group", _global_group_key()))
    sort_order = [F.desc("score"), "stock_id"]
    return add_row_number(
        scores,
        "position",
        sort_order,
        [descending_block(F.col("score"))],
        within=["group"],
    )


def _select_top_untraded_stocks(
    investor_groups: DataFrame, rankings: DataFrame, holdings: DataFrame, top_k: int
) -> DataFrame:
    """Select each investor's top untraded stocks from the rankings of their groups in `investor_groups`.

    For an investor holding m stocks, the results lie within the first m + `top_k` positions of a ranking, so reading
    to that depth is exact and scales with their holdings. Positions are distributed in chunks so that a very large
    portfolio does not skew a single task. A shuffle hash join avoids sorting the many rows that match the top
    positions.
    """
    depth = F.col("held") + top_k
    chunk_size = F.lit(_POSITIONS_PER_CHUNK)
    chunks = investor_groups.withColumn(
        "start", F.explode(F.sequence(F.lit(1), depth, chunk_size))
    )
    positions = F.sequence("start", F.least(F.col("start") + chunk_size - 1, depth))
    candidate_positions = repartition_across_cores(
        chunks, "inv_id", "start"
    ).withColumn("position", F.explode(positions))
    candidates = lookup(
        candidate_positions, rankings.hint("shuffle_hash"), ["group", "position"]
    ).select(*HOLDING_KEY, "score")
    num_partitions = estimate_task_count(
        holdings.sparkSession,
        holdings.count() + (investor_groups.agg(F.sum(depth)).first()[0] or 0),
    )
    rank = F.row_number().over(
        Window.partitionBy("inv_id").orderBy(F.desc("score"), "stock_id")
    )
    return (
        union_all([candidates, holdings])
        .repartition(num_partitions, *HOLDING_KEY)
        .groupBy(HOLDING_KEY)
        .agg(F.max("score").alias("score"), F.max("trades").alias("trades"))
        .filter(F.isnotnull("score") & F.isnull("trades"))
        .select("inv_id", rank.alias("place"), "stock_id", "score")
        .filter(F.col("place") <= top_k)
    )
