"""Validation rules for calls loaded into a warehouse that enforces them: known ids and a parseable amount."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.functions.text import parse_integer
from brokerlake.functions.trades import is_malformed
from brokerlake.operators.constraints import (
    count_foreign_key_references,
    find_unmatched_references,
)
from brokerlake.operators.joins import lookup
from brokerlake.operators.numbering import id_blocks, add_row_number
from brokerlake.plans.warehouse import tables
from brokerlake.plans.warehouse.model import Warehouse
from brokerlake.rules import FIRST_CALL_ID
from brokerlake.sources.scratch import materialize

# (foreign key, dimension table, rejection reason if the key is unmatched), in validation order.
CALL_FOREIGN_KEYS = (
    ("inv_id", tables.DIM_INVESTOR, "unknown_investor"),
    ("broker_id", tables.DIM_BROKER, "unknown_broker"),
    ("stock_id", tables.DIM_STOCK, "unknown_stock"),
)


def split_valid_and_rejected_calls(
    warehouse: Warehouse,
    raw_calls: DataFrame,
    first_id: int = FIRST_CALL_ID,
    periods: Collection[int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the ledger of valid calls, and the rejected calls in raw form with their first rejection `reason`.

    Both share one id sequence starting at `first_id`. When numbering rejected calls, only the `seq_no` of each valid
    call is shuffled.
    """
    validated = _with_rejection_reason(warehouse, raw_calls)
    sort_columns = ["seq_no", "reason"]
    valid_calls = warehouse.ledger_of(
        validated, first_id, periods, order=sort_columns
    ).filter(F.isnull("reason"))
    rejected_payload = F.when(
        F.isnotnull("reason"), F.struct(*raw_calls.drop("seq_no").columns)
    )
    numbered = add_row_number(
        validated.select(*sort_columns, rejected_payload.alias("logged")),
        "call_id",
        sort_columns,
        id_blocks("seq_no"),
        first_id,
    )
    return valid_calls, numbered.filter(F.isnotnull("reason")).select(
        "call_id", *sort_columns, "logged.*"
    )


def _with_rejection_reason(warehouse: Warehouse, raw_calls: DataFrame) -> DataFrame:
    """Add `reason`, which is null for a valid call. A null key does not violate a foreign key constraint.

    A name resolves to a known id or to null, so only numeric ids are checked. Calls are joined to the unmatched ids,
    which are usually few enough to broadcast regardless of the size of the dimensions.
    """
    key_exprs = {
        "inv_id": F.col("iid"),
        "broker_id": parse_integer("broker"),
        "stock_id": F.nullifzero(parse_integer("stock")),
    }
    validated = raw_calls.withColumns(key_exprs)
    error_columns = []
    parents = {key: warehouse[dimension] for key, dimension, _ in CALL_FOREIGN_KEYS}
    unmatched_references = materialize(
        find_unmatched_references(
            count_foreign_key_references(validated, list(parents)), parents
        ).drop("n")
    )
    for key, _, reason in CALL_FOREIGN_KEYS:
        # The explicit distinct() lets Spark eliminate the join when `reason` is not selected.
        unmatched_ids = (
            unmatched_references.filter(F.col("column_name") == key)
            .select(F.col("key_value").alias(key))
            .distinct()
        )
        validated = lookup(
            validated, unmatched_ids.withColumn(reason, F.lit(reason)), key
        )
        error_columns.append(reason)
    value_error = F.when(is_malformed("value"), "bad_value")
    return validated.select(
        *raw_calls.columns, F.coalesce(*error_columns, value_error).alias("reason")
    )
