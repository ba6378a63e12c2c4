"""Resample whole documents to match target source weights, using pivotal sampling (dependent rounding).

A source with a target of 1.3 times its size needs every document once, plus 30% of its words again. Independent
Bernoulli sampling would only meet that in expectation. Instead, documents are paired and their mass (their share of
the extra words) is transferred at random, preserving each expectation, until one has either its full size or zero.
Total mass is conserved, so the target is met to within a single document. See Deville and Tillé, "Unequal
probability sampling without replacement through a splitting method" (1998).

Rounding runs in small groups, each leaving at most one document undecided. Those are regrouped level by level in a
tree reduction, so a large source is never processed by a single task.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerlake.llm.batches import find_group_starts, rebatch_by_group
from brokerlake.llm.frames import with_row_index
from brokerlake.llm.workers import ship_package
from brokerlake.operators.execution import clear_partitioning
from brokerlake.operators.joins import lookup, union_all
from brokerlake.sources.scratch import materialize


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def assign_cyclic_weights(
    docs_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` from `weight_cycle`, round-robin in code point order with nulls last."""
    ranked_df = with_row_index(
        docs_df.select("source").distinct(), "rank", [F.asc_nulls_last("source")]
    )
    weights = F.array(*(F.lit(float(weight)) for weight in weight_cycle))
    return ranked_df.select(
        "source", weights[F.col("rank") % len(weight_cycle)].alias("weight")
    )


def compute_source_targets(
    sizes_df: DataFrame, weights_df: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Return `documents`, `source_size` and `target` for each `source`.

    The budget, `budget_share` of the total size, is allocated by weight. Each source is capped at `max_repeats` times
    its size, and the excess is redistributed to the others. A source without a positive weight has a target of 0.
    """
    totals_df = sizes_df.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    positive_df = (
        weights_df.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources_df = materialize(lookup(totals_df, positive_df, "source", nulls_match=True))
    weight = F.zeroifnull("weight")
    cap = F.col("source_size").cast("double") * max_repeats

    # Water-filling: each pass caps more sources and raises the size per unit of weight, until no new source is capped.
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight > cap
        num_capped, remaining_budget, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget_share)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped
    return sources_df.select(
        "source",
        "documents",
        "source_size",
        F.least(weight * size_per_weight, cap).alias("target"),
    )


def plan_mixture(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    *,
    budget_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Compute the number of `copies` for each (`doc_id`, `source`, `size`) row, given a `weight` per `source`.

    Rows also get `source_size` and `target` from `compute_source_targets`. The last undecided document of a source
    is rounded to the nearest count, so each source is within half a document of its target. Random draws are hashes
    of `seed` and the id, so reruns and task retries are deterministic. Each group holds about `fan_in` documents.

    A null source is treated like any other. A null size counts as 0, and documents of size 0 are never sampled. Rows
    with the same source and id, including nulls, count as one document and get the same number of copies.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    ship_package(sizes_df.sparkSession)
    sizes_df = materialize(
        sizes_df.select(
            "doc_id", "source", F.zeroifnull("size").cast("long").alias("size")
        )
    )
    targets_df = compute_source_targets(sizes_df, weights_df, budget_share, max_repeats)
    targets_df = materialize(
        targets_df.withColumn("source_no", F.monotonically_increasing_id())
    )
    docs_df = lookup(sizes_df, targets_df, "source", nulls_match=True)
    rate = F.zeroifnull(F.try_divide("target", "source_size"))

    candidates_df = (
        docs_df.filter((F.col("size") > 0) & (rate % 1 > 0))
        .groupBy("source_no", "doc_id", "documents", (rate % 1).alias("chance"))
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "node",
            F.pmod(
                F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("documents") / fan_in)
            ),
        )
        .select(
            "source_no",
            "doc_id",
            "node",
            "size",
            (F.col("chance") * F.col("size")).alias("mass"),
        )
    )
    max_docs = targets_df.agg(F.max("documents")).first()[0] or 0
    selected_df = _sample_extra_copies(
        candidates_df,
        next(depth for depth in count(1) if fan_in**depth >= max_docs),
        fan_in,
        seed,
    )
    plan_df = lookup(
        docs_df,
        selected_df.withColumn("extra", F.lit(1)),
        ["source_no", "doc_id"],
        nulls_match=True,
    )
    copies = F.when(F.col("size") > 0, F.floor(rate) + F.zeroifnull("extra")).otherwise(
        0
    )
    return plan_df.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mixture(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each row of `docs_df` by its planned number of `copies`, leaving the columns unchanged."""
    selected_df = (
        plan_df.filter(F.col("copies") > 0)
        .select("doc_id", "source", "copies")
        .distinct()
    )
    docs_df = docs_df.alias("doc")
    selected_df = clear_partitioning(selected_df).alias("plan")
    joined_df = docs_df.join(
        selected_df, F.expr("doc.doc_id <=> plan.doc_id AND doc.source <=> plan.source")
    )
    return joined_df.select(
        F.inline(F.array_repeat(F.struct("doc.*"), F.col("plan.copies").cast("int")))
    )


def _sample_extra_copies(
    candidates_df: DataFrame, depth: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the documents selected for an extra copy after `depth` levels of pivotal sampling."""
    selected_dfs = []
    for level in range(depth):
        draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.lit(level)), 11)
            / 2.0**53
        )
        # Process the largest documents first, so the one left undecided is likely to be small.
        sorted_df = (
            candidates_df.withColumn("draw", draw)
            .repartition("source_no", "node")
            .sortWithinPartitions("source_no", "node", F.desc("size"), "doc_id")
        )
        rounded_df = materialize(
            sorted_df.mapInArrow(_run_pivotal_level, candidates_df.schema)
        )
        selected_dfs.append(rounded_df.filter(F.col("mass") == F.col("size")))
        candidates_df = rounded_df.filter(F.col("mass") < F.col("size")).withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )
    return union_all(
        [*selected_dfs, candidates_df.filter(2 * F.col("mass") >= F.col("size"))]
    ).select("source_no", "doc_id")


def _run_pivotal_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round each tree node and yield the documents with nonzero mass: those selected and at most one undecided."""
    group_keys = ["source_no", "node"]
    for rows in rebatch_by_group(batches, group_keys):
        sizes, masses, draws = (
            rows[name].to_pylist() for name in ("size", "mass", "draw")
        )
        starts = find_group_starts(rows, group_keys).tolist()
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            masses[start:end] = pivotal_round(
                sizes[start:end], masses[start:end], draws[start:end]
            )
        new_masses = np.array(masses, np.float64)
        yield from rows.drop_columns(["mass", "draw"]).append_column(
            "mass", [new_masses]
        ).filter(new_masses > 0).to_batches()


def pivotal_round(
    sizes: Sequence[int], masses: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Transfer mass between items until all but at most one have either zero mass or their full size.

    Preserves the total mass and each item's expected mass over `draws`, which are uniform in [0, 1).
    """
    masses, pivot = list(masses), 0
    for i in range(1, len(masses)):
        total = masses[pivot] + masses[i]
        min_mass = max(total - sizes[i], 0)
        max_mass = min(total, sizes[pivot])
        pivot_gains = draws[i] * (max_mass - min_mass) < masses[pivot] - min_mass
        receiver, donor = (pivot, i) if pivot_gains else (i, pivot)
        masses[receiver] = min(total, sizes[receiver])
        masses[donor] = min(total - masses[receiver], sizes[donor])
        pivot = donor if masses[receiver] == sizes[receiver] else receiver
    return masses
