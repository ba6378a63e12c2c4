"""Gap-free ids and dense ranks without sorting a table in one task.

The sort order is cut into nested blocks, much as a number is cut into digits. Rows are numbered within their
finest block, and each block learns how many rows precede it from running totals over block sizes. Blocks
depend on the values alone. So nothing is sampled, cached or collected, and a task that is run again after a lost
executor gives the same numbers. Only `number_and_look_up` runs anything before its result is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerlake.operators.execution import mark_for_shuffle_reuse, estimate_task_count
from brokerlake.operators.joins import lookup, union_all
from brokerlake.sources.scratch import materialize

# A table with at most one row per key, and the columns of that key.
Lookup = tuple[DataFrame, Sequence[str]]

# A block of ranked values spans 1/16384 of a natural-log step, or 0.006% of the value.
_BLOCKS_PER_LOG_STEP = 1 << 14


def id_blocks(key: str) -> list[Column]:
    """Blocks for a unique bigint key. However the keys are spread, a window has at most 2^18 rows or 2^23 sizes."""
    filled = F.zeroifnull(key)
    return [F.shiftright(filled, 41), F.shiftright(filled, 18)]


def day_block(date: str) -> Column:
    """The block for an order that starts with a date that is never null."""
    return F.zeroifnull(F.unix_date(date))


def descending_block(amount: Column) -> Column:
    """The block for an order by an amount, greatest first and null last.

    The scale is logarithmic, which suits amounts of any size and keeps even the widest decimal under 2^22 blocks.
    """
    magnitude = F.floor(
        F.signum(amount) * F.log1p(F.abs(amount.cast("double"))) * _BLOCKS_PER_LOG_STEP
    )
    return F.coalesce(-magnitude, F.lit(2**62))


def add_row_number(
    rows: DataFrame,
    name: str,
    order: Sequence[Column | str],
    blocks: Sequence[Column],
    first: Column | int = 1,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the bigint column `name`, which counts from `first` in the total order `order`.

    `blocks` go from coarse to fine, are never null, and as a tuple never fall along `order`. The count
    restarts for each value of the `within` columns, which are never null either.
    """
    keys = [f"_block_{level}" for level in range(len(blocks))]
    rows = rows.withColumns(dict(zip(keys, blocks)))
    sizes = rows.groupBy(*within, *keys).agg(F.count("*").alias("_size"))
    position = F.row_number().over(Window.partitionBy(*within, *keys).orderBy(*order))
    return (
        rows.withColumn(name, position)
        .join(
            _compute_block_offsets(sizes, within, keys).hint("merge"),
            [*within, *keys],
            "left",
        )
        .withColumn(name, F.col("_before") + F.col(name) + (first - 1))
        .drop("_before", *keys)
    )


def add_row_number_by_key(
    rows: DataFrame, name: str, key: str, first: Column | int = 1
) -> DataFrame:
    """Number rows from `first` in the order of a unique bigint `key`, closing its gaps."""
    return add_row_number(rows, name, [key], id_blocks(key), first)


def number_and_look_up(
    rows: DataFrame,
    name: str,
    order: Sequence[str],
    lookups: Sequence[Lookup],
    first: int,
    source: DataFrame,
) -> DataFrame:
    """Number rows like `number_by_key` and add the columns of `lookups`, all in one shuffle of the rows.

    `order` is the bigint key and whatever breaks its ties. `source` has the same keys, and is cheaper to read.
    Each task gets a stretch of consecutive rows. Only a stretch's distinct keys travel to a lookup table, and what they
    find is sent on to the stretch. So a large table costs no further shuffle of the rows, and a hot key crowds no task.
    """
    blocks = dict(zip(("_coarse", "_block"), id_blocks(order[0])))
    sizes = source.withColumns(blocks).groupBy(*blocks).agg(F.count("*").alias("_size"))
    offsets = materialize(
        _compute_block_offsets(sizes, (), list(blocks)).select("_block", "_before")
    )
    total = source.count()
    tasks = estimate_task_count(rows.sparkSession, total)
    placed = lookup(rows.withColumn("_block", blocks["_block"]), offsets, "_block")
    placed = placed.withColumn(
        "_stretch", (F.col("_before") * tasks / max(total, 1)).cast("int")
    )
    found = [
        lookup(placed.select("_stretch", *on).distinct(), table, on, "inner")
        for table, on in lookups
    ]
    both = union_all([placed, *found]).repartitionById(tasks, "_stretch")
    for table, on in lookups:
        same_key = Window.partitionBy(*on, "_stretch")
        both = both.withColumns(
            {
                added: F.first(added, True).over(same_key)
                for added in table.drop(*on).columns
            }
        )
    position = F.row_number().over(
        Window.partitionBy("_before", "_stretch").orderBy(*order)
    )
    numbered = both.filter(F.isnotnull("_before")).withColumn(
        name, F.col("_before") + position + (first - 1)
    )
    return numbered.drop("_block", "_before", "_stretch")


def next_id(rows: DataFrame, name: str, first: int) -> Column:
    """A scalar subquery for the id that continues column `name`, or `first` if there are no rows."""
    return rows.agg(F.coalesce(F.max(name) + 1, F.lit(first))).scalar()


def dense_rank_desc(
    rows: DataFrame, value: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the dense rank by a numeric `value`, greatest first and null last, per `within` group.

    The distinct values are numbered and joined back, so a value shared by many rows is ranked once. Keys are
    wrapped in structs, in which null equals null.
    """
    keyed = mark_for_shuffle_reuse(rows).withColumn("_ranked", F.struct(*within, value))
    groups = (
        {"_group": F.struct(*(f"_ranked.{key}" for key in within))} if within else {}
    )
    values = keyed.select("_ranked").distinct().withColumns(groups)
    amount = F.col(f"_ranked.{value}")
    ranks = add_row_number(
        values, name, [amount.desc()], [descending_block(amount)], within=list(groups)
    )
    return lookup(keyed, ranks.select("_ranked", name), "_ranked").drop("_ranked")


def _compute_block_offsets(
    sizes: DataFrame, within: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """For each block, the rows in earlier blocks: those of its earlier siblings and those before its parent.

    Whatever these offsets are joined to has just been partitioned and sorted by block, so a merge join is free.
    """
    *outer, own = keys
    parent = [*within, *outer]
    so_far = (
        Window.partitionBy(*parent)
        .orderBy(own)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = sizes.select(
        *parent, own, (F.sum("_size").over(so_far) - F.col("_size")).alias("_before")
    )
    if outer:
        parent_sizes = sizes.groupBy(*parent).agg(F.sum("_size").alias("_size"))
        parents = (
            _compute_block_offsets(parent_sizes, within, outer)
            .withColumnRenamed("_before", "_inherited")
            .hint("merge")
        )
        offsets = offsets.join(parents, parent, "left").withColumn(
            "_before", F.col("_inherited") + F.col("_before")
        )
    return offsets.drop("_inherited")
