"""Tests for the generic operators, checked against brute-force implementations in plain Python."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brokerlake.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from brokerlake.operators.constraints import (
    filter_to_suspect_ids,
    find_orphan_keys,
    find_duplicate_keys,
)
from brokerlake.operators.execution import run_concurrently
from brokerlake.operators.hierarchy import compute_descendant_totals, trace_roots
from brokerlake.operators.joins import (
    lookup,
    lookup_as_of,
    lookup_in_history,
    filter_new_records,
)
from brokerlake.operators.numbering import (
    dense_rank_desc,
    descending_block,
    next_id,
    add_row_number_by_key,
)
from tests.building import make_df
from tests.comparing import sort_rows, collect_sorted_rows


@pytest.mark.parametrize("partitions", [1, 13])
def test_ids_are_consecutive_in_key_order_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    block_boundaries = [
        sign * 2**bits + offset
        for sign in (1, -1)
        for bits in (18, 41)
        for offset in (-1, 0, 1)
    ]
    keys = {
        -(2**63),
        2**63 - 1,
        *block_boundaries,
        *range(-20, 20),
        *(rng.getrandbits(63) for _ in range(200)),
    }
    numbered_df = add_row_number_by_key(
        make_df(spark, "key bigint", zip(keys)).repartition(partitions),
        "id",
        "key",
        4001,
    )
    assert collect_sorted_rows(numbered_df.select("id", "key")) == list(
        enumerate(sorted(keys), 4001)
    )


def test_ids_continue_existing_sequence_or_start_at_default(spark):
    new_df = make_df(spark, "key bigint", [(9,), (3,)])
    for existing_ids, expected in (
        ([(7,), (5,)], [(3, 8), (9, 9)]),
        ([], [(3, 100), (9, 101)]),
    ):
        start_id = next_id(make_df(spark, "id bigint", existing_ids), "id", 100)
        assert (
            collect_sorted_rows(add_row_number_by_key(new_df, "id", "key", start_id))
            == expected
        )


@pytest.mark.parametrize("within", [(), ("group",)])
def test_dense_rank_gives_ties_equal_rank_and_puts_nulls_last(spark, within):
    rng = random.Random(2)
    beyond_double_precision = [
        Decimal(10**20) + Decimal(step) / 10_000 for step in range(3)
    ]
    values = [
        None,
        *beyond_double_precision,
        *(Decimal(rng.randrange(-(10**k), 10**k)) / 10_000 for k in range(16)),
    ]
    rows = [
        (row_id, rng.choice([1, 2, None]), rng.choice(values)) for row_id in range(120)
    ]

    def expected_rank(group, value):
        distinct_values = {
            other
            for _, other_group, other in rows
            if other is not None and (other_group == group or not within)
        }
        return 1 + sum(value is None or other > value for other in distinct_values)

    ranked_df = dense_rank_desc(
        make_df(spark, "row int, group int, value decimal(30,4)", rows),
        "value",
        "rank",
        within,
    )
    assert collect_sorted_rows(ranked_df) == [
        (row_id, group, value, expected_rank(group, value))
        for row_id, group, value in rows
    ]


def test_descending_block_avoids_skew_for_close_values_and_is_bounded_for_extremes(
    spark,
):
    block_sizes_df = (
        spark.range(10_000_000, 10_020_000)
        .groupBy(descending_block(F.col("id")))
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 20_000 / 30
    extremes_df = make_df(
        spark,
        "amount decimal(38,0)",
        [(Decimal(sign * (10**38 - 1)),) for sign in (1, -1)],
    )
    (min_block,), (max_block,) = collect_sorted_rows(
        extremes_df.select(descending_block(F.col("amount")))
    )
    assert max_block - min_block < 2**22


def test_as_of_lookup_finds_latest_record_with_unbounded_lookback(spark):
    rng = random.Random(3)
    days = [
        date(1999, 1, 1),
        *(date(2024, 1, 1) + timedelta(offset) for offset in range(12)),
    ]
    series = [
        (key, day, rng.randrange(100))
        for key in (1, 2, 3)
        for day in rng.sample(days, 4)
    ]
    rows = [
        (rng.choice([1, 2, 3, 4, None]), rng.choice([*days, None])) for _ in range(150)
    ]

    def find_latest(key, day):
        return max(
            (
                entry[1:]
                for entry in series
                if day and entry[0] == key and entry[1] <= day
            ),
            default=(None, None),
        )

    left_df = make_df(spark, "key int, day date", rows)
    prices_df = make_df(spark, "key int, day date, price int", series)
    assert collect_sorted_rows(
        lookup_as_of(left_df, prices_df, "key", "day", "found")
    ) == sort_rows(row + find_latest(*row) for row in rows)


def test_null_safe_lookup_matches_null_keys(spark):
    left_df = make_df(spark, "key int", [(1,), (None,)])
    lookup_df = make_df(spark, "key int, found int", [(None, 5), (0, 6)])
    assert collect_sorted_rows(lookup(left_df, lookup_df, "key", nulls_match=True)) == [
        (None, 5),
        (1, None),
    ]


def test_incoming_rows_are_matched_to_history_by_key(spark):
    incoming_df = make_df(spark, "key bigint", [(2,), (3,), (3,), (9,)])
    history_df = make_df(
        spark, "key bigint, stored int", [(1, 10), (2, 20), (5, 50), (9, 90)]
    )
    assert collect_sorted_rows(lookup_in_history(incoming_df, history_df, ["key"])) == [
        (2, 20),
        (3, None),
        (3, None),
        (9, 90),
    ]
    assert collect_sorted_rows(filter_new_records(incoming_df, history_df, "key")) == [
        (3,)
    ]


def test_constraints_report_violations_and_allow_nulls(spark):
    child_df = make_df(
        spark,
        "key bigint, name string",
        [(1, "a"), (2, "A "), (2, " a"), (None, None), (None, None)],
    )
    assert collect_sorted_rows(find_duplicate_keys(child_df, "key")) == [("2", 2)]
    assert collect_sorted_rows(find_duplicate_keys(child_df, "name")) == [("a", 2)]
    assert collect_sorted_rows(
        find_orphan_keys(
            child_df, make_df(spark, "key bigint", [(1,), (1,), (None,)]), "key"
        )
    ) == [(2, 2)]


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Build a node-to-parent map with a long chain, cycles of several lengths, and random branches attached to them."""
    rng = random.Random(4)
    nodes = iter(rng.sample(range(-500, 500), 300))
    chain = [next(nodes) for _ in range(70)]
    parent_by_node = dict(zip(chain, [None, *chain]))
    for size in (2, 3, 37):
        cycle = [next(nodes) for _ in range(size)]
        parent_by_node.update(zip(cycle, cycle[1:] + cycle[:1]))
    for node in nodes:
        parent_by_node[node] = rng.choice([None, *parent_by_node])
    return parent_by_node


def get_path_to_root(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] not in (None, *path):
        path.append(parents[path[-1]])
    return path


def test_trace_roots_handles_any_depth_and_returns_null_for_cycles(spark, parents):
    paths = {node: get_path_to_root(parents, node) for node in parents}
    expected = {
        node: (path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)
        for node, path in paths.items()
    }
    roots_df = trace_roots(
        make_df(spark, "node bigint, parent bigint", parents.items())
    )
    assert collect_sorted_rows(roots_df.select("node", "root", "depth")) == sort_rows(
        (node, *root_and_depth) for node, root_and_depth in expected.items()
    )


def test_descendant_totals_count_each_node_once_even_in_cycles(spark, parents):
    paths = [get_path_to_root(parents, node) for node in parents]
    edges_df = make_df(spark, "node bigint, parent bigint", parents.items()).withColumn(
        "weight", F.col("node") + 1000
    )
    expected = [
        (node, node + 1000, sum(path[0] + 1000 for path in paths if node in path))
        for node in parents
    ]
    assert collect_sorted_rows(
        compute_descendant_totals(edges_df, ["weight"])
    ) == sort_rows(expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(200, 260))]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    components_df = connected_components(
        make_df(spark, "one bigint, other bigint", [*edges, edges[0], (7, 7)])
    )
    assert collect_sorted_rows(components_df) == sort_rows(
        (node, min(component)) for node, component in components.items()
    )


def test_shared_key_produces_one_edge_per_node(spark):
    node_keys_df = make_df(
        spark,
        "node bigint, key string",
        [*((node, "common") for node in range(5, 105)), (1, "own")],
    )
    assert collect_sorted_rows(build_edges_by_shared_key(node_keys_df)) == [
        (node, 5) for node in range(5, 105)
    ]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_suspect_ids_are_limited_to_blocks_with_duplicates_or_orphans(spark):
    parent_ids = [*range(-200, 300), *range(301, 1000), -1, None]
    dfs = (
        make_df(spark, "id bigint", zip(ids))
        for ids in ([*range(-200, 900), 5, None], parent_ids)
    )
    child_df, parent_df = filter_to_suspect_ids(*dfs, "id")
    assert collect_sorted_rows(child_df) == list(
        zip([*range(-64, 0), *range(256, 320)])
    )
    assert collect_sorted_rows(find_orphan_keys(child_df, parent_df, "id")) == [
        (300, 1)
    ]
    assert collect_sorted_rows(find_duplicate_keys(parent_df, "id")) == [("-1", 2)]
