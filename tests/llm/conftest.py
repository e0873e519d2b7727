"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tokenizers

from tallyhouse.llm.bpe import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="session")
def corpus_pages(corpus_dir):
    rows = pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    return {row["page_id"]: row["html"] or "" for row in rows}


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_file):
    return tokenizers.Tokenizer.from_file(str(tokenizer_file))
