"""Fixtures for the sample corpus and small DataFrames of edge-case documents."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom import session
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample documents as ``(doc_id, text)`` tuples, sorted by id."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(params=[session.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"])
def any_join(request, monkeypatch):
    """Run a test twice: with broadcast joins, and with the shuffle joins a large corpus needs."""
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", request.param)


@pytest.fixture
def awkward(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def nothing(spark):
    return documents(spark, [])
