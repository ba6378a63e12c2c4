"""Tests for the Jaccard join against an all-pairs comparison of shingle sets, using synthetic texts and edits."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from brokerlake.llm import jobs
from brokerlake.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    jaccard_join,
)
from brokerlake.llm.shingles import ShingleSets, hash_shingles
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.brute_force import assert_matches_statement, brute_force_components

DOCS_SCHEMA = "doc_id bigint, text string"


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def make_random_words(rng: random.Random, count: int) -> list[str]:
    return [f"w{rng.getrandbits(40)}" for _ in range(count)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("abÉé \n\u00a0\u3000", min_size=1).filter(str.strip),
        min_size=2,
        max_size=4,
    )
)
@example(["É", "é ", " é"])
def test_hashed_shingle_similarity_matches_exact_jaccard(texts):
    other_indices = np.arange(1, len(texts))
    similarities = ShingleSets(hash_shingles(pa.array(texts), 5)).jaccard(
        other_indices * 0, other_indices
    )
    first, *rest = map(shingle_set, texts)
    assert similarities.tolist() == [
        len(first & other) / len(first | other) for other in rest
    ]


@pytest.mark.parametrize(("shared", "surviving"), [(80, 1.0), (45, 0.0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, surviving):
    rng = random.Random(shared)
    num_unique = (100 - shared) // 2
    texts = []
    for _ in range(3000):
        words = make_random_words(rng, 104)
        texts += [" ".join(words[num_unique:]), " ".join(words[:-num_unique])]
    config = JaccardSettings()
    signatures = hash_shingles(pa.array(texts), 5).signatures(config.signature_values)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = 1 - num_unique / 50
    assert match_rates.mean() == pytest.approx(similarity, abs=0.005)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / config.signature_values, rel=0.15
    )
    left, _ = config.prune(
        signatures, np.arange(0, len(texts), 2), np.arange(1, len(texts), 2)
    )
    assert len(left) == surviving * 3000


def test_pair_is_pruned_exactly_when_posterior_is_below_tolerance():
    config = JaccardSettings()
    assert config.posterior(np.array([32]), 32) == pytest.approx(1 - 0.8**33, abs=1e-4)
    for num_compared, min_matches in config.least_matches.items():
        pruned_posterior, retained_posterior = config.posterior(
            np.array([min_matches - 1, min_matches]), num_compared
        )
        assert pruned_posterior < config.tolerance <= retained_posterior
    assert (1 - 0.8**config.band_values) ** config.bands <= config.tolerance


def test_join_matches_brute_force_on_large_groups_chains_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(3)
    original = make_random_words(rng, 90)
    passage = make_random_words(rng, 60)
    long_text = make_random_words(rng, 400)
    texts = [original] * 150
    texts += [
        [word if rng.random() > 0.012 else f"edit{variant}" for word in original]
        for variant in range(120)
    ]
    texts += [passage + make_random_words(rng, rng.randrange(30)) for _ in range(80)]
    texts += [long_text[start : start + 94] for start in range(0, 300, 10)]
    texts += [make_random_words(rng, rng.randrange(1, 50)) for _ in range(50)]
    docs = dict(zip(rng.sample(range(-100, 1000), len(texts)), map(" ".join, texts)))
    shingles_by_id = {doc_id: shingle_set(text) for doc_id, text in docs.items()}
    monkeypatch.setattr("brokerlake.llm.frames._BROADCAST_ROWS", 0)
    result_df = jaccard_join(
        make_df(spark, DOCS_SCHEMA, docs.items()), JaccardSettings(tile_texts=16)
    )
    assert collect_sorted_rows(result_df) == brute_force_components(
        shingles_by_id,
        lambda left, right: 5 * len(left & right) >= 4 * len(left | right),
    )


def test_large_near_duplicate_group_is_linked_without_pairwise_comparison(spark):
    rng, num_docs = random.Random(5), 30_000
    words = make_random_words(rng, 120)
    edits = ((doc_id, rng.randrange(len(words))) for doc_id in range(num_docs))
    docs = [
        (doc_id, " ".join([*words[:position], f"edit{doc_id}", *words[position + 1 :]]))
        for doc_id, position in edits
    ]
    result_df = jaccard_join(
        make_df(spark, DOCS_SCHEMA, [*docs, (-1, " ".join(words[:88]))])
    )
    assert collect_sorted_rows(result_df.groupBy("n_links", "class_id").count()) == [
        (0, -1, 1),
        (num_docs - 1, 0, num_docs),
    ]


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    long_text = make_random_words(random.Random(4), 200_000)
    rows = [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \n"),
            (None, "two words"),
            (5, "two words"),
            (5, "two words"),
        ],
        *[
            (6, "Two\tWORDS "),
            (7, "two words more"),
            (8, " ".join(long_text)),
            (9, " ".join(long_text[20_000:])),
        ],
        (10, " ".join(long_text[:150_000])),
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, rows).selectExpr(
        "*", "7 AS id", "7 AS node", "7 AS class_id", "7 AS doc", "7 AS copy"
    )
    assert collect_sorted_rows(jaccard_join(docs_df)) == [
        *[
            (None, 0, None),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 0, 4),
            (5, 1, 5),
            (5, 1, 5),
            (6, 1, 5),
            (7, 0, 7),
        ],
        *[(8, 1, 8), (9, 1, 8), (10, 0, 10)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "class_id")) == [
        (doc_id, 7) for doc_id in (None, 1, 2, 3, 4, 5, 7, 8, 10)
    ]


def test_keeps_one_row_per_id_and_text_unless_it_duplicates_another_document(
    spark, monkeypatch
):
    distinct_rows = [
        (None, "no id"),
        (None, "none either"),
        (0, "first text"),
        (1, None),
        (3, "one"),
        (3, "other"),
    ]
    monkeypatch.setattr("brokerlake.llm.frames._BROADCAST_ROWS", 0)
    deduplicated_df = drop_near_duplicates(
        make_df(
            spark,
            DOCS_SCHEMA,
            [*distinct_rows * 2, *[(2, "First text")] * 2, (4, "alone")],
        )
    )
    assert collect_sorted_rows(deduplicated_df) == [*distinct_rows, (4, "alone")]


@pytest.mark.parametrize("rows", [[], [(1, " ")]])
def test_empty_or_blank_input_has_no_links(spark, rows):
    assert collect_sorted_rows(jaccard_join(make_df(spark, DOCS_SCHEMA, rows))) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_statement(
        jobs.document_classes(spark, sample_dir),
        "document_classes",
        sample_dir,
        "documents",
    )
