"""Fixtures for the training-data operator tests."""

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from brokerlake.llm import jobs


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    """Sample documents, sorted by `doc_id`."""
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def encoder(spark):
    return jobs.load_text_encoder(spark)


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str | None], list[int]]:
    """Reference encoder that tokenizes a text directly with the `tokenizers` library and appends the end token id."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        jobs.END_ID,
    ]
