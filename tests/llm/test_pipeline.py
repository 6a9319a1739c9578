"""Test the corpus pipeline on a synthetic corpus with a case for each stage."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from saldo.llm.queries import read_table
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    replace_words,
    random_words,
    text,
    add_colliding_columns,
)
from tests.llm.test_queries import TABLES
from tests.support import make_arrow_table, collect_sorted_rows

BOILERPLATE_LINE = "this notice is on many pages"
BENCHMARK_ITEM = random_words("item", 30)
TEXTS = {
    **{n: text(random_words(n, 80)) for n in range(10)},
    **{n: f"{text(random_words(n, 80))}\n{BOILERPLATE_LINE}" for n in (10, 11, 12)},
    # Deliberately low-quality documents.
    **{
        n: text(f"{word.upper()}!!" for word in random_words(n, 50))
        for n in range(20, 28)
    },
    28: None,
    29: "",
    30: text(replace_words(random_words(3, 80), 40)),
    40: text(random_words(40, 50), replace_words(BENCHMARK_ITEM, 5, 15, 25)),
    50: text(random_words(50, 50_000)),
    None: text(random_words("no id", 80)),
}


@pytest.fixture
def folder(tmp_path):
    rows = [
        (n, content, None, f"s{n % 2}" if n else None, None)
        for n, content in TEXTS.items()
    ]
    tables = {
        "documents": [*rows, rows[1]],
        "labels": [(n, int(n < 20), 0) for n in (*range(6), *range(20, 26))],
        "benchmark": [(1, text(BENCHMARK_ITEM))],
    }
    for name, table_rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLES[name], table_rows), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, scratch, folder):
    docs_df = add_colliding_columns(read_table(spark, folder, "documents"))
    docs_df = docs_df.selectExpr(
        "*", "'mine' AS score", "'mine' AS n_lines", "'mine' AS contaminated"
    )
    remaining_ids = set(TEXTS)
    removed_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = scratch.store(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        output_ids = {
            doc_id for (doc_id,) in collect_sorted_rows(result_df.select("doc_id"))
        }
        removed_ids_by_stage.append(remaining_ids - output_ids)
        remaining_ids = output_ids
    assert removed_ids_by_stage == [set(range(20, 30)), set(), {30}, {40}]
    assert_colliding_columns_preserved(docs_df)
    output_rows = collect_sorted_rows(docs_df.select("doc_id", "text", "n_chars"))
    assert len(output_rows) == len(remaining_ids) and all(
        len(content) == n_chars for _, content, n_chars in output_rows
    )
    assert [
        doc_id for doc_id, content, _ in output_rows if BOILERPLATE_LINE in content
    ] == [12]


def test_full_pipeline_packs_remaining_documents(spark, folder):
    token_counts_df = (
        corpus_pipeline.run(spark, folder).groupBy("doc_id", "doc_tokens").sum("length")
    )
    actual = collect_sorted_rows(token_counts_df)
    assert [doc_id for doc_id, *_ in actual] == [*range(13), 50, None]
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in actual)


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = read_table(spark, folder, "documents").where("false")
    assert all(
        stage(spark, empty_df, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
