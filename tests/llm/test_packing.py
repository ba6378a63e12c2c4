"""Tests that sequence packing places each token exactly once, minimizes padding and balances cost."""

import random
import statistics
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brokerlake.llm import jobs
from brokerlake.llm.packing import Packer, pack_documents, explode_pieces
from tests.building import make_df
from tests.comparing import collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, text string"


def test_piece_is_assigned_to_lowest_cost_sequence_that_fits_not_emptiest():
    sequences = Packer(capacity=20, linear_cost=1, quadratic_cost=1).pack(
        [3, 10, 6, 5, 2, 1]
    )
    assert [[piece.length for piece in sequence] for sequence in sequences] == [
        [10],
        [6, 5, 3, 2, 1],
    ]


def test_oversized_piece_is_split_to_fill_sequence_with_most_free_space():
    sequences = Packer(capacity=10).pack([7, 18, 5])
    assert sequences == [[(1, 0, 10)], [(1, 10, 8), (2, 3, 2)], [(0, 0, 7), (2, 0, 3)]]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 40), max_size=30),
    st.integers(1, 16),
    st.sampled_from([0, 0.3]),
)
def test_every_token_is_packed_once_into_minimal_sequence_count(
    lengths, capacity, slack
):
    sequences = Packer(capacity, slack=slack).pack(lengths)
    packed_tokens = [
        (row, start + i)
        for pieces in sequences
        for row, start, length in pieces
        for i in range(length)
    ]
    assert sorted(packed_tokens) == [
        (row, position)
        for row, length in enumerate(lengths)
        for position in range(length)
    ]
    assert all(
        0 < sum(piece.length for piece in sequence) <= capacity
        for sequence in sequences
    )
    assert all(piece.length for sequence in sequences for piece in sequence)
    assert len(sequences) < sum(lengths) / capacity * (1 + slack) + 1


def test_costs_are_more_balanced_than_first_fit_decreasing():
    rng = random.Random(1)
    packer = Packer()
    first_fit = []
    lengths = [min(int(rng.lognormvariate(5, 1)) + 1, 1000) for _ in range(2000)]
    for length in sorted(lengths, reverse=True):
        if not (
            candidates := [
                sequence
                for sequence in first_fit
                if sum(sequence) + length <= packer.capacity
            ]
        ):
            first_fit.append([])
        (candidates or first_fit[-1:])[0].append(length)
    balanced = [
        [piece.length for piece in sequence] for sequence in packer.pack(lengths)
    ]
    balanced_costs, first_fit_costs = (
        [sum(map(packer.cost, sequence)) for sequence in packing]
        for packing in (balanced, first_fit[:-1])
    )
    assert (
        max(balanced_costs) < max(first_fit_costs)
        and statistics.pstdev(balanced_costs) < statistics.pstdev(first_fit_costs) / 3
    )


def test_edge_case_rows_are_packed_losslessly_regardless_of_partitioning(
    spark, encoder, plain_ids
):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "a long one, " * 30_000),
    ]
    rows += [(doc_id, f"word {doc_id} " * (doc_id % 17)) for doc_id in range(10, 300)]
    docs_df = make_df(spark, DOCS_SCHEMA, rows).selectExpr(
        "*", "1 AS `group`", "1 AS ids", "1 AS length"
    )
    packer = Packer(capacity=64)
    sequences_df = pack_documents(docs_df, encoder, packer, group_bytes=100_000)
    packed_rows = sequences_df.collect()
    token_counts = Counter()
    for _, cost, pieces, ids in packed_rows:
        ids = np.frombuffer(ids, "<u4").tolist()
        ends = [piece.offset + piece.length for piece in pieces]
        assert [0, *ends] == [*(piece.offset for piece in pieces), len(ids)]
        assert len(ids) <= 64 and cost == pytest.approx(
            sum(packer.cost(piece.length) for piece in pieces)
        )
        for doc_id, start, length, doc_length, offset in pieces:
            token_counts.update(
                (doc_id, doc_length, start + i, ids[offset + i]) for i in range(length)
            )
    tokenized_docs = [(doc_id, plain_ids(text)) for doc_id, text in rows]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    assert len({row.sequence_id for row in packed_rows}) == len(packed_rows)
    repacked_df = pack_documents(
        docs_df.repartition(5), encoder, packer, group_bytes=100_000
    )
    assert collect_sorted_rows(explode_pieces(repacked_df)) == collect_sorted_rows(
        explode_pieces(sequences_df)
    )
    assert collect_sorted_rows(pack_documents(docs_df.limit(0), encoder)) == []


def test_heavily_duplicated_row_is_spread_across_groups_without_token_loss(
    spark, encoder, plain_ids
):
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(1, "the same again")] * 5003 + [(2, "once")]
    )
    pieces_df = explode_pieces(
        pack_documents(docs_df, encoder, Packer(capacity=64), group_bytes=20_000)
    )
    tokens_per_doc = dict(
        collect_sorted_rows(pieces_df.groupBy("doc_id").sum("length"))
    )
    assert tokens_per_doc == {
        1: 5003 * len(plain_ids("the same again")),
        2: len(plain_ids("once")),
    }
    assert (
        max(Counter(row.sequence_id >> 24 for row in pieces_df.collect()).values())
        < 700
    )


def test_packed_pieces_job_covers_all_sample_documents_with_little_padding(
    spark, sample_dir, sample_documents, plain_ids
):
    ids_by_doc = {
        doc["doc_id"]: np.array(plain_ids(doc["text"]), "<u4")
        for doc in sample_documents
    }
    tokens_per_doc = Counter()
    spans_by_sequence = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        crc,
        doc_length,
        sequence_id,
        offset,
    ) in collect_sorted_rows(jobs.packed_pieces(spark, sample_dir)):
        assert (start, crc, doc_length) == (
            tokens_per_doc[doc_id],
            zlib.crc32(ids_by_doc[doc_id][start : start + length]),
            len(ids_by_doc[doc_id]),
        )
        tokens_per_doc[doc_id] += length
        spans_by_sequence[sequence_id].append((offset, offset + length))
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    for starts, ends in (zip(*sorted(spans)) for spans in spans_by_sequence.values()):
        assert starts == (0, *ends[:-1]) and ends[-1] <= 2048
    assert tokens_per_doc.total() > 0.99 * 2048 * len(spans_by_sequence)
