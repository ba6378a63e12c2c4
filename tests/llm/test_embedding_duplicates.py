"""Tests for quantized candidate filtering against all-pairs cosine similarity, using synthetic vectors."""

import numpy as np
import pytest

from brokerlake.llm import jobs
from brokerlake.llm.embedding_duplicates import (
    find_near_duplicate_vectors,
    iter_candidate_pairs,
    quantize,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.brute_force import assert_matches_statement, brute_force_components


def make_vector_chains(
    dimensions: int, count: int = 40, chain_length: int = 6
) -> np.ndarray:
    """Generate chains in which consecutive vectors have a cosine similarity just above or just below 0.95."""
    rng = np.random.default_rng(dimensions)
    vectors = []
    for _ in range(count):
        unit_vector = rng.standard_t(2, dimensions)
        for _ in range(chain_length):
            unit_vector /= np.linalg.norm(unit_vector)
            vectors.append(unit_vector * 10 ** rng.uniform(-3, 3))
            orthogonal = rng.normal(size=dimensions)
            orthogonal -= unit_vector * (orthogonal @ unit_vector)
            cosine = 0.95 + rng.choice([-1, 1, 1]) * 10 ** rng.uniform(-9, -3)
            unit_vector = cosine * unit_vector + np.sqrt(
                1 - cosine**2
            ) * orthogonal / np.linalg.norm(orthogonal)
    return np.array(vectors)


def is_close(one: np.ndarray, other: np.ndarray) -> bool:
    return (
        len(one) == len(other)
        and one @ other / np.sqrt((one @ one) * (other @ other)) >= 0.95
    )


@pytest.mark.parametrize("dimensions", [3, 64, 1500])
def test_similarity_bound_prunes_most_pairs_without_false_negatives(dimensions):
    vectors = make_vector_chains(dimensions, count=200)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantized = quantize(np.arange(len(vectors)), vectors)
    cosines = unit_vectors @ unit_vectors.T
    for tiles, select_pairs in (
        ([quantized], np.triu),
        ([quantized[::2], quantized[1::2]], lambda pairs, _: pairs[::2, 1::2]),
    ):
        left, right = map(
            np.concatenate, zip(*iter_candidate_pairs(*tiles, threshold=0.95))
        )
        assert len(set(zip(left, right))) == len(left) < 0.05 * cosines.size
        assert (
            (cosines[left, right] >= 0.95).sum()
            == select_pairs(cosines >= 0.95, 1).sum()
            > 300
        )


def test_tiled_search_with_large_duplicate_group_matches_brute_force(spark):
    vectors = [*make_vector_chains(16), *make_vector_chains(5, count=4)]
    vectors += [vectors[0]] * 130 + [
        vectors[7] * (1 + np.sin(np.arange(16) * step) / 4) for step in range(60)
    ]
    vec_ids = (np.random.default_rng(0).permutation(len(vectors)) - 50).tolist()
    embeddings_df = make_df(
        spark,
        "vec_id bigint, embedding array<double>",
        zip(vec_ids, map(list, vectors)),
    )
    result_df = find_near_duplicate_vectors(embeddings_df, tile_bytes=1000)
    assert collect_sorted_rows(result_df) == brute_force_components(
        dict(zip(vec_ids, vectors)), is_close
    )


def test_invalid_rows_have_no_links_and_empty_tiles_do_not_double_count(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_vector_rows = [
        (20, [1e300, 1e300]),
        *[(21, [1e-300, 1e-300])] * 2,
        (22, [1.0, 1.1]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = make_df(
        spark,
        "vec_id bigint, embedding array<double>",
        [*enumerate(invalid_vectors), *valid_vector_rows],
    )
    conflicting_columns_df = embeddings_df.selectExpr(
        "*", "0 AS id", "0 AS node", "0 AS vector", "0 AS n_links"
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(conflicting_columns_df, tile_bytes=1)
    ) == [
        (None, 0, None),
        *((vec_id, 0, vec_id) for vec_id in range(len(invalid_vectors))),
        *((vec_id, 2, 20) for vec_id in (20, 21, 21, 22)),
    ]
    assert (
        collect_sorted_rows(find_near_duplicate_vectors(embeddings_df.limit(0))) == []
    )


def test_job_matches_reference_sql(spark, sample_dir, tmp_path):
    sample_df = jobs.read_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    synthetic_df = make_df(
        spark,
        "vec_id bigint, embedding array<double>",
        enumerate([None, *map(list, make_vector_chains(64))], 10**6),
    )
    sample_df.union(synthetic_df.to(sample_df.schema)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = jobs.embedding_components(spark, str(tmp_path))
    assert_matches_statement(
        result_df, "embedding_components", str(tmp_path), "embeddings"
    )
