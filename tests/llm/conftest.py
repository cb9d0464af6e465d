"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import pytest

from reelwise.llm.queries import BYTE_TOKENIZER
from reelwise.llm.tokenizing import BroadcastTokenizer, tokenizer_path
from tests.llm.samples import odd_documents, write_corpus


@pytest.fixture(scope="session")
def corpora(snapshots, tmp_path_factory):
    """Return the realistic, edge-case and empty corpus directories (documents and labels), keyed by name."""
    edge_case_dir = write_corpus(tmp_path_factory.mktemp("odd-corpus"), odd_documents())
    empty_dir = write_corpus(tmp_path_factory.mktemp("no-corpus"), [])
    return {"typical": snapshots["typical"], "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture
def odd_docs(spark, corpora):
    return spark.read.parquet(f"{corpora['odd']}/documents.parquet")


@pytest.fixture(scope="session")
def tokenizer(spark):
    return BroadcastTokenizer(spark, tokenizer_path(BYTE_TOKENIZER))
