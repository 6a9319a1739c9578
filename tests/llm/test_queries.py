"""Test that the built-in corpus queries match their reference SQL and handle empty tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from saldo.llm import queries, queries_sql
from tests.support import make_arrow_table, assert_results_equal, run_sql

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
QUERIES_WITH_SQL = [
    "deduplicated_lines",
    "near_duplicate_groups",
    "url_verdicts",
    "deduplicated_passages",
]
QUERIES_WITHOUT_SQL = [
    "credential_spans",
    "benchmark_contamination",
    "packed_pieces",
    "quality_scores",
    "page_texts",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_corpus_query_matches_reference_sql(spark, datasets, name):
    actual = getattr(queries, name)(spark, datasets["medium"]).toArrow()
    assert_results_equal(
        actual, run_sql(datasets["medium"], getattr(queries_sql, name.upper()))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_corpus_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    for table_name, schema in TABLES.items():
        pq.write_table(make_arrow_table(schema, []), tmp_path / f"{table_name}.parquet")
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []
