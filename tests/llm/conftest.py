"""Shared corpus and vocabulary fixtures."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from gaugelake.llm.tokens.vocabulary import Vocabulary
from tests.llm.corpora import Corpus, make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def realistic(larger_tables) -> Corpus:
    """Return a corpus of 1,000 documents, large enough for model training."""
    return Corpus.read(larger_tables)


@pytest.fixture(scope="session")
def odd(spark, sample_tables, tmp_path_factory) -> Corpus:
    """Return sample documents followed by edge cases. Document IDs are non-null and unique."""
    sample = Corpus.read(sample_tables)
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    labels += [{"doc_id": None, "quality": 0, "toxic": 1}, {"doc_id": 1000}, labels[0]]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        sample.documents + make_edge_case_documents(),
        labels,
    )
