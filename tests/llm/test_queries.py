"""The corpus queries and the pipeline on the stored tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from stocklens.llm import queries
from stocklens.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm.corpus import SCHEMA, odd_documents


@pytest.fixture(scope="module")
def documents(spark):
    return {r.doc_id: r.text for r in read_table(spark, data_dir("sf0.001"), "documents").collect()}


@pytest.mark.parametrize(
    "query, key",
    [
        ("documents_without_boilerplate", "doc_id"),
        ("token_record_files", "doc_id"),
        ("near_duplicate_documents", "doc_id"),
        ("license_scan", "doc_id"),
        ("text_likelihood", "doc_id"),
        ("toxicity_scores", "doc_id"),
    ],
)
def test_one_row_for_each_document(spark, documents, query, key):
    rows = getattr(queries, query)(spark, data_dir("sf0.001")).collect()
    assert sorted(r[key] for r in rows) == sorted(documents)


def test_token_totals_agree(spark):
    files = queries.token_record_files(spark, data_dir("sf0.001")).selectExpr("sum(n_tokens) n", "count(*) d").first()
    pieces = queries.packed_sequences(spark, data_dir("sf0.001")).selectExpr("sum(length) n").first()
    limits = queries.context_limit_totals(spark, data_dir("sf0.001")).selectExpr("max(kept_tokens) n").first()
    assert files.n == pieces.n == limits.n + files.d


def test_contaminated_documents_hold_the_passage(spark, documents):
    rows = queries.benchmark_contamination(spark, data_dir("sf0.001")).collect()
    assert rows
    for row in rows:
        assert row.passage in " ".join(documents[row.doc_id].lower().split())


def test_pipeline_stages(spark, scratch_dir):
    """Every stage keeps the columns of its input, also on odd rows with columns of clashing names."""
    docs = spark.createDataFrame([(*r, "x", 1) for r in odd_documents()], SCHEMA + ", score string, row_number int")
    for i, (name, apply) in enumerate(corpus_pipeline.STAGES):
        result = apply(spark, docs, data_dir("sf0.001"))
        if i < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns, name
        result.write.parquet(os.path.join(scratch_dir, str(i)))
        docs = spark.read.parquet(os.path.join(scratch_dir, str(i)))
        assert docs.count() > 0, name
    assert "doc_id" in docs.columns
