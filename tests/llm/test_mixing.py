"""Tests for source targets against hand-computed values, and for the properties of pivotal rounding."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from brokerlake.llm import jobs
from brokerlake.llm.mixing import (
    apply_mixture,
    assign_cyclic_weights,
    pivotal_round,
    plan_mixture,
    compute_source_targets,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def assert_near_targets(plan_df) -> None:
    """Assert that each source's planned size is within half its largest document of the target.

    Each non-empty document's copy count must also differ from its source's sampling rate by less than 1.
    """
    docs_by_source = defaultdict(list)
    for source, source_size, target, *document in collect_sorted_rows(
        plan_df.select("source", "source_size", "target", "size", "copies")
    ):
        docs_by_source[source, source_size, target].append(document)
    for (_, source_size, target), documents in docs_by_source.items():
        assert sum(size for size, _ in documents) == source_size
        assert (
            abs(sum(size * copies for size, copies in documents) - target)
            <= max(documents)[0] / 2 + 1e-6
        )
        assert all(
            abs(copies - target / source_size) < 1 for size, copies in documents if size
        )


def test_pivotal_round_preserves_sum_and_expected_values():
    rng = random.Random(1)
    sizes = [100, 40, 40, 7, 3, 1]
    masses = [30.0, 20.0, 39.0, 0.5, 1.5, 0.25]
    rounded = np.array(
        [
            pivotal_round(sizes, masses, [rng.random() for _ in sizes])
            for _ in range(40_000)
        ]
    )
    assert rounded.sum(axis=1) == pytest.approx(sum(masses))
    assert ((rounded > 0) & (rounded < sizes)).sum(axis=1).max() == 1
    assert rounded.mean(axis=0) / sizes == pytest.approx(
        np.divide(masses, sizes), abs=0.01
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources_df = make_df(
        spark, "source string", zip(["b", None, "a", "Z", "\uff5e", "👍", "a"])
    )
    weights = dict(collect_sorted_rows(assign_cyclic_weights(sources_df, (5, 2, 1))))
    assert weights == {"Z": 5, "a": 2, "b": 1, "\uff5e": 5, "👍": 2, None: 1}


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    sized_df = make_df(
        spark,
        SIZED_DOCS_SCHEMA,
        [
            (1, "a", 10),
            (2, "b", 300),
            (3, None, 690),
            (4, "empty", 0),
            (5, "unweighted", 0),
        ],
    )
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 5), ("b", 2), (None, 1), ("empty", 9), ("absent", 9)],
    )
    targets = dict(
        collect_sorted_rows(
            compute_source_targets(sized_df, weights_df, 1.5, 2).select(
                "source", "target"
            )
        )
    )
    assert targets == {"a": 20, "b": 600, None: 880, "empty": 0, "unweighted": 0}
    assert (
        sum(
            row.target
            for row in compute_source_targets(sized_df, weights_df, 9, 2).collect()
        )
        == 2000
    )


def test_multilevel_rounding_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, rng.choice(["hot", "hot", "b", None]), rng.randrange(50))
        for doc_id in range(900)
    ]
    sized_df = make_df(spark, SIZED_DOCS_SCHEMA, rows)
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("hot", 1), ("b", 2), (None, 1.5)])
    plan_df = plan_mixture(sized_df, weights_df, fan_in=8)
    assert_near_targets(plan_df)
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_mixture(sized_df.repartition(7), weights_df, fan_in=8)
    )
    assert collect_sorted_rows(plan_df) != collect_sorted_rows(
        plan_mixture(sized_df, weights_df, fan_in=8, seed=1)
    )


def test_apply_mixture_replicates_edge_case_rows_and_preserves_columns(spark):
    rows = [
        *[(1, "a", "x y")] * 2,
        (None, "a", "x\u00a0y\tz"),
        (2, "a", None),
        (3, "a", " "),
        (4, None, "z " * 6),
    ]
    docs_df = make_df(spark, "doc_id bigint, source string, text string", rows)
    docs_df = docs_df.selectExpr(
        "*", "9 AS size", "9 AS copies", "9 AS weight", "9 AS doc", "9 AS plan"
    )
    mixed_df = apply_mixture(docs_df, jobs.build_mixture_plan(docs_df))
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted_rows(mixed_df.select("doc_id", "copies")) == [
        (doc_id, 9) for doc_id in (None, None, 1, 1, 1, 1, 4)
    ]
    assert (
        collect_sorted_rows(
            apply_mixture(docs_df.limit(0), jobs.build_mixture_plan(docs_df.limit(0)))
        )
        == []
    )


def test_source_mixture_job_meets_budget_on_sample_data(
    spark, sample_dir, sample_documents
):
    plan_df = jobs.source_mixture(spark, sample_dir)
    sizes = [
        (doc["doc_id"], len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"])))
        for doc in sample_documents
    ]
    assert collect_sorted_rows(plan_df.select("doc_id", "size")) == sizes
    targets = collect_sorted_rows(
        plan_df.select("source", "source_size", "target").distinct()
    )
    assert sum(target for *_, target in targets) == pytest.approx(
        1.5 * sum(size for _, size in sizes)
    )
    target_per_weight = max(
        target / (5, 2, 1)[rank % 3] for rank, (*_, target) in enumerate(targets)
    )
    for rank, (_, size, target) in enumerate(targets):
        assert target == pytest.approx(
            min(target_per_weight * (5, 2, 1)[rank % 3], 2 * size)
        )
    assert_near_targets(plan_df)
