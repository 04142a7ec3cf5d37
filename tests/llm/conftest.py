import os

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_rows_by_doc_id,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge cases: nulls, empty and very long texts, duplicate rows and IDs, column name clashes."""
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return read_rows_by_doc_id(sample_dir, "documents")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR names no tokenizer folder"
    )
