"""Parse and resolve the call log, whose `broker`, `stock` and `value` columns each mix several formats.

Each step adds columns to the calls and never drops or duplicates a row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.text import parse_integer, normalize_text, build_full_name
from brokerlake.functions.trades import (
    DOLLARS,
    PURCHASED,
    SHARES,
    SOLD,
    is_no_deal,
    parse_trade_amount,
    trade_cost,
    parse_trade_side,
    parse_trade_unit,
)
from brokerlake.operators.crowding import HotKeys, salted_lookup
from brokerlake.operators.execution import split_after_join
from brokerlake.operators.joins import lookup
from brokerlake.operators.numbering import add_row_number_by_key
from brokerlake.rules import FIRST_CALL_ID

_FLAG_ENCODINGS = {"call_status": (PURCHASED, SOLD), "unit": (DOLLARS, SHARES)}
_HIGH_VARIATION_COLUMNS = (
    "seq_no",
    "inv_id",
    "broker_id",
    "stock_id",
    "amount",
    *_FLAG_ENCODINGS,
)


def with_call_ids(
    calls: DataFrame, start_id: Column | int = FIRST_CALL_ID
) -> DataFrame:
    """Add a sequential `call_id` in arrival order, starting at `start_id`."""
    return add_row_number_by_key(calls, "call_id", "seq_no", start_id)


def build_broker_name_lookup(dim_broker: DataFrame) -> DataFrame:
    """Return a lookup table from normalized broker `name` to `id`."""
    return _build_name_lookup(
        dim_broker, build_full_name("first_name", "last_name"), "broker_id"
    )


def with_broker_ids(calls: DataFrame, dim_broker: DataFrame) -> DataFrame:
    """Add `broker_id`: the numeric value of `broker`, even if unknown, else the id matched by name, else null."""
    joined = _with_id_from_name(calls, "broker", build_broker_name_lookup(dim_broker))
    return joined.withColumn("broker_id", F.coalesce("_number", "_named_id")).drop(
        "_number", "_named_id"
    )


def with_stock_ids(calls: DataFrame, dim_stock: DataFrame) -> DataFrame:
    """Add `stock_id`, resolved like `broker_id` except that 0 becomes null, and `comments` for unmatched text."""
    joined = _with_id_from_name(
        calls, "stock", _build_name_lookup(dim_stock, F.col("stock_name"), "stock_id")
    )
    parsed_id = F.col("_number")
    matched_id = F.col("_named_id")
    return joined.withColumns(
        {
            "stock_id": F.when(parsed_id.isNull(), matched_id).when(
                parsed_id != 0, parsed_id
            ),
            "comments": F.when(
                parsed_id.isNull() & matched_id.isNull(), F.col("stock")
            ),
        }
    ).drop("_number", "_named_id")


def with_call_status(calls: DataFrame) -> DataFrame:
    """Add `call_status`: `purchased`, `sold`, or null for a call without a deal."""
    return calls.withColumn(
        "call_status", F.when(~is_no_deal("stock"), parse_trade_side("value"))
    )


def with_amounts(calls: DataFrame) -> DataFrame:
    """Add the unsigned `amount` and its `unit`; both are null for a missing or unparseable value."""
    return calls.withColumn("amount", parse_trade_amount("value")).withColumn(
        "unit", parse_trade_unit("value", "amount")
    )


def with_costs(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the stock's `price` on the exact call date, and the call's `cost` in dollars."""
    return with_costs_at_price(lookup(calls, prices, ["stock_id", "date"]))


def with_costs_at_price(priced_calls: DataFrame) -> DataFrame:
    """Add the `cost` in dollars to calls that already have a `price` column."""
    return priced_calls.withColumn(
        "cost", trade_cost(F.col("unit"), F.col("amount"), F.col("price"))
    )


def resolve_calls(
    calls: DataFrame, dim_broker: DataFrame, dim_stock: DataFrame, prices: DataFrame
) -> DataFrame:
    """Apply every step to raw calls except `call_id` assignment."""
    calls = with_amounts(with_call_status(calls.withColumn("inv_id", F.col("iid"))))
    return with_costs(
        with_stock_ids(with_broker_ids(calls, dim_broker), dim_stock), prices
    )


def resolve_call_keys(
    calls: DataFrame, dim_broker: DataFrame, dim_stock: DataFrame
) -> DataFrame:
    """Apply every step to raw calls except `call_id` assignment and pricing.

    Rows with a numeric id are joined to an empty dimension, so they skip the shuffle when the real one is too large
    to broadcast.
    """
    for column, with_ids, dim in (
        ("broker", with_broker_ids, dim_broker),
        ("stock", with_stock_ids, dim_stock),
    ):
        is_numeric = parse_integer(column).isNotNull()
        calls = with_ids(calls.filter(is_numeric), dim.limit(0)).unionByName(
            with_ids(calls.filter(~is_numeric), dim)
        )
    return with_amounts(with_call_status(calls.withColumn("inv_id", F.col("iid"))))


def encode_for_shuffle(calls: DataFrame) -> DataFrame:
    """Encode calls with resolved keys to reduce shuffle size. Decode them with `decode_after_shuffle`.

    Status and unit become booleans, and columns whose values repeat across adjacent rows are grouped together so
    that they compress as one run.
    """
    encoded = calls.withColumns(
        {name: F.col(name) == if_true for name, (if_true, _) in _FLAG_ENCODINGS.items()}
    )
    return encoded.select(
        *_HIGH_VARIATION_COLUMNS, *encoded.drop(*_HIGH_VARIATION_COLUMNS).columns
    )


def decode_after_shuffle(calls: DataFrame) -> DataFrame:
    """Restore the status and unit strings of calls encoded by `encode_for_shuffle`."""
    decoded = {
        name: F.when(F.col(name), if_true).when(~F.col(name), if_false)
        for name, (if_true, if_false) in _FLAG_ENCODINGS.items()
    }
    return calls.withColumns(decoded)


def stock_join_key() -> Column:
    """Return a single join key for a raw call's `stock`, whether it holds an id or a name."""
    return F.coalesce(
        F.concat(F.lit("#"), parse_integer("stock")),
        F.concat(F.lit("="), normalize_text("stock")),
    )


def resolve_call_costs(
    calls: DataFrame,
    dim_broker: DataFrame,
    stocks: DataFrame,
    prices: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Resolve only what pay and fee calculations need: ids, status, `cost` and the columns of `stocks`, but no price.

    This needs fewer shuffles than `resolve_calls`. One join matches stocks by id or by name, and calls with a numeric
    broker id and a value not in shares skip the broker and price joins. `hot_keys` are the skewed values of
    `stock_join_key`.
    """
    by_name = stocks.groupBy(normalize_text("stock_name").alias("name")).agg(
        F.min(F.struct(*stocks.columns)).alias("lowest")
    )
    by_id = stocks.filter(F.col("stock_id") != 0).select(
        F.concat(F.lit("#"), "stock_id").alias("_entry"), "*"
    )
    stock_lookup = by_id.union(by_name.select(F.concat(F.lit("="), "name"), "lowest.*"))
    parsed_id = parse_integer("stock")
    keyed_calls = calls.withColumn("_entry", stock_join_key())
    joined = salted_lookup(
        keyed_calls, stock_lookup, "_entry", hot_keys or {}, ["broker", "date", "value"]
    )
    may_be_shares = F.isnotnull("value") & ~F.contains("value", F.lit("$"))
    fast_path_df, slow_path_df = (
        with_amounts(with_call_status(df)).withColumn(
            "stock_id", F.coalesce("stock_id", F.nullifzero(parsed_id))
        )
        for df in split_after_join(
            joined,
            parse_integer("broker").isNotNull() & ~may_be_shares,
            after="stock_id",
        )
    )
    fast_path_df = fast_path_df.withColumns(
        {"broker_id": parse_integer("broker"), "cost": F.col("amount")}
    )
    slow_path_df = with_costs(with_broker_ids(slow_path_df, dim_broker), prices).drop(
        "price"
    )
    return (
        slow_path_df.unionByName(fast_path_df)
        .withColumnRenamed("iid", "inv_id")
        .drop("_entry", "month")
    )


def _build_name_lookup(dimension: DataFrame, name: Column, id_column: str) -> DataFrame:
    """Return the lowest id per normalized name, so that duplicate names cannot fan out the join."""
    return dimension.groupBy(normalize_text(name).alias("name")).agg(
        F.min(id_column).alias("id")
    )


def _with_id_from_name(
    calls: DataFrame, column: str, name_lookup: DataFrame
) -> DataFrame:
    """Add `_number`, the value of `column` parsed as an integer, and `_named_id`, the id matched by name."""
    parsed = calls.withColumns(
        {"_number": parse_integer(column), "_name": normalize_text(column)}
    )
    return lookup(parsed, name_lookup.toDF("_name", "_named_id"), "_name").drop("_name")
