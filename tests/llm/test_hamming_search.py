"""Tests for multi-index hashing against a brute-force Hamming search."""

import random

import numpy as np
import pytest

from brokerlake.llm import jobs
from brokerlake.llm.hamming_search import MultiIndex, hamming_top_k, sign_code
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.brute_force import assert_matches_statement

CODES_SCHEMA = "id bigint, code binary"


def nearest(
    query_code: bytes, corpus: list[tuple[int, bytes]], k: int
) -> list[tuple[int, int]]:
    candidates = (
        (code_id, int.from_bytes(code, "big"))
        for code_id, code in corpus
        if len(code) == len(query_code)
    )
    return sorted(
        ((int.from_bytes(query_code, "big") ^ bits).bit_count(), code_id)
        for code_id, bits in candidates
    )[:k]


@pytest.mark.parametrize(
    ("codes", "width", "k"),
    [(1, 1, 3), (5, 8, 10), (300, 1, 7), (3000, 8, 10), (700, 21, 1)],
)
def test_index_returns_exact_nearest_neighbours(codes, width, k):
    rng = np.random.default_rng(codes)
    corpus, queries = (
        rng.integers(0, 256, (count, width), np.uint8) for count in (codes, 40)
    )
    indices, distances = MultiIndex(corpus).nearest(queries, k)
    corpus_rows = list(enumerate(map(bytes, corpus)))
    for query, result in zip(queries, zip(distances.tolist(), indices.tolist())):
        assert list(zip(*result)) == nearest(bytes(query), corpus_rows, k)


def test_search_terminates_early_when_neighbours_are_close():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 256, (4000, 8), np.uint8)
    index = MultiIndex(
        np.repeat(centres, 5, axis=0)
        ^ np.packbits(rng.random((20_000, 64)) < 0.03, axis=1)
    )
    indices, _ = index.nearest(centres[:100], 5)
    assert (indices // 5 == np.arange(100)[:, None]).all()
    assert index.verified < 0.005 * 100 * 20_000


def test_top_k_matches_brute_force_with_sharding_duplicates_and_edge_cases(spark):
    rng = random.Random(2)
    corpus = [
        (code_id, b"same" if code_id % 3 == 0 else rng.randbytes(4))
        for code_id in range(-20, 400)
    ]
    corpus += [(1000, b"longer"), (1001, b"Longer")]
    queries = [
        *corpus[::20],
        (1000, b"longer"),
        (2000, b"new!"),
        (2001, b"of no known length"),
    ]
    edge_case_rows = [
        (None, b"same"),
        (3000, None),
        (3001, b""),
        corpus[0],
        (corpus[20][0], b"\xff\xff\xff\xff"),
    ]
    conflicting_columns = {"rank": "id", "distance": "id", "shard": "id", "place": "id"}
    input_dfs = [
        make_df(spark, CODES_SCHEMA, rows + edge_case_rows)
        for rows in (queries, corpus)
    ]
    input_dfs = [
        df.withColumns(
            {name: df[source] for name, source in conflicting_columns.items()}
        )
        for df in input_dfs
    ]
    assert collect_sorted_rows(
        hamming_top_k(*input_dfs, k=4, shard_rows=60, block_rows=9)
    ) == [
        (query_id, rank, neighbour_id, distance)
        for query_id, code in sorted(set(queries))
        for rank, (distance, neighbour_id) in enumerate(nearest(code, corpus, 4), 1)
    ]


def test_empty_queries_or_corpus_returns_no_rows(spark):
    empty_df = make_df(spark, CODES_SCHEMA, [])
    non_empty_df = make_df(spark, CODES_SCHEMA, [(1, b"a")])
    assert (
        collect_sorted_rows(hamming_top_k(empty_df, non_empty_df))
        == collect_sorted_rows(hamming_top_k(non_empty_df, empty_df))
        == []
    )


def test_sign_code_pads_last_byte_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [1.0, -1.0, 0.0, float("inf"), 0, 0, 0, 2.0, 3.0],
        None,
        [],
        [1.0, None],
        [float("nan")],
    ]
    codes_df = make_df(
        spark, "place int, vector array<float>", enumerate(vectors)
    ).select("place", sign_code("vector"))
    assert [code for _, code in collect_sorted_rows(codes_df)] == [
        b"\x91\x80",
        None,
        None,
        None,
        None,
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_statement(
        jobs.nearest_sign_codes(spark, sample_dir),
        "nearest_sign_codes",
        sample_dir,
        "embeddings",
    )
