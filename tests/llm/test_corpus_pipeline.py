"""Tests for the corpus pipeline, checking each stage against the previous stage's output."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.building import make_df
from tests.comparing import collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_transforms_previous_stage_output(
    spark, sample_dir, sample_documents, plain_ids, tmp_path
):
    sample_rows = [tuple(doc.values()) for doc in sample_documents[:300]]
    _, text, lang, *_ = original = max(
        sample_rows, key=lambda doc: len(set(doc[1].split()))
    )
    # Synthetic rows: two with no letters, an exact and a near duplicate of a text, and a fully duplicated row.
    edge_case_rows = [
        (9001, None, None, None, None),
        (9002, "1 2 3", "en", "x", 5),
        (9003, text, lang, None, 0),
        original,
    ]
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*sample_rows, *edge_case_rows, (9004, f"{text} more", None, "x", 0)],
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, sample_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs_df)

    assert all(
        df.dtypes == make_df(spark, DOCUMENTS_SCHEMA, []).dtypes
        for df in stage_outputs[:-1]
    )
    identified, deduplicated, mixed = (
        Counter(collect_sorted_rows(df)) for df in stage_outputs[:-1]
    )
    assert {doc[0] for doc in identified if doc[0] > 9000} == {9003, 9004} and len(
        identified
    ) >= 298
    assert (
        deduplicated <= Counter(sample_rows)
        and original in deduplicated
        and len(deduplicated) > 250
    )
    assert mixed.keys() <= deduplicated.keys() and set(mixed.values()) == {1, 2}
    word_counts = [
        sum(len(doc[1].split()) for doc in doc_counts.elements())
        for doc_counts in (deduplicated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)
    pieces = [
        (piece.doc_id, piece.start, np.frombuffer(piece.ids, "<u4"))
        for piece in docs_df.collect()
    ]
    packed_tokens = Counter(
        (doc_id, *token)
        for doc_id, start, token_ids in pieces
        for token in enumerate(token_ids, start)
    )
    assert packed_tokens == Counter(
        (doc[0], *token)
        for doc in mixed.elements()
        for token in enumerate(plain_ids(doc[1]))
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
