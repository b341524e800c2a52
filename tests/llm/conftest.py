"""Shared corpus fixtures for the operator tests."""

import pytest
from pyspark.sql import functions as F

from cabinmart.llm.corpus import read_table
from cabinmart.runtime import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    edge_case_rows,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return edge-case documents with extra columns whose names collide with the operators' own columns."""
    return materialize(
        make_documents_df(spark, edge_case_rows()).withColumns(
            {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
        )
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(make_documents_df(spark, []))


@pytest.fixture(scope="session")
def small_docs(spark, small_dir):
    return read_table(spark, small_dir, "documents")


@pytest.fixture(scope="session")
def small_texts(small_docs):
    return {row.doc_id: row.text for row in small_docs.collect()}
