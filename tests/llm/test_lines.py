"""Tests that line deduplication and its tiered index match a brute-force count over the corpus."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict

from saldo.llm.lines import LineIndex, deduplicate_lines, drop_lines, hash_lines
from tests.llm.corpus import (
    ascii_lower,
    assert_colliding_columns_preserved,
    documents,
    add_colliding_columns,
)
from tests.support import assert_rows, get_executed_plan

BOILERPLATE_LINE = "all rights reserved."


def brute_force_deduplicate_lines(rows):
    def normalize(line):
        return ascii_lower(line.strip(string.whitespace))

    doc_ids_by_line = defaultdict(set)
    for doc_id, content in rows:
        for line in (content or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, content in rows:
        lines = (content or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[normalize(line)]) < 3
            or doc_id in (None, max(doc_ids_by_line[normalize(line)]))
        ]
        yield doc_id, content and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def test_handles_edge_case_rows_and_threshold_boundaries(spark, scratch):
    short_line = "é" * 19
    accented_line = "É" * 20
    two_doc_line = "only two documents hold this"
    rows = [
        (1, None),
        (2, ""),
        (None, f"{BOILERPLATE_LINE}\n{two_doc_line}"),
        *[
            (
                4,
                f" \t{BOILERPLATE_LINE.upper()}\r\n\n{BOILERPLATE_LINE}\n{two_doc_line}\n{short_line}\n{accented_line}\n",
            )
        ]
        * 2,
        (4, f"another text\n{two_doc_line}"),
        (-5, BOILERPLATE_LINE),
        (
            6,
            "\n".join(
                [BOILERPLATE_LINE, short_line, accented_line, two_doc_line] * 30_000
            ),
        ),
        (
            7,
            f"{BOILERPLATE_LINE}\n{short_line}\n{accented_line.lower()}\n {BOILERPLATE_LINE}\n{BOILERPLATE_LINE}",
        ),
    ]
    result_df = scratch.store(
        deduplicate_lines(add_colliding_columns(documents(spark, rows)), scratch)
    )
    expected = list(brute_force_deduplicate_lines(rows))
    assert [n_dropped for *_, n_dropped in expected] == [0, 0, 0, 2, 2, 0, 1, 30_000, 0]
    assert_rows(result_df.select("doc_id", "text", "n_lines", "n_dropped"), expected)
    assert_colliding_columns_preserved(result_df)


def test_index_compacts_and_resumes_with_unordered_batches(spark, scratch, tmp_path):
    rng = random.Random(2)
    index_dir = tmp_path / "the team's index"
    pool = [f"line number {n} of the common pool" for n in range(40)]
    rows = [
        (n, "\n".join([BOILERPLATE_LINE, *rng.choices(pool, k=4)])) for n in range(30)
    ]
    rng.shuffle(rows)
    index = LineIndex(spark, str(index_dir), fan_in=2)
    for batch_id in range(5):
        if batch_id == 3:
            # Simulate an incomplete run left by an interrupted write.
            (index_dir / "level0-batches3to3-buckets3-1").mkdir()
            index = LineIndex(spark, str(index_dir), fan_in=2)
        index.add(hash_lines(documents(spark, rows[batch_id::5])))
    assert [(run.level, run.first, run.last) for run in index.runs] == [
        (2, 0, 3),
        (0, 4, 4),
    ]
    assert LineIndex(spark, str(index_dir)).runs == index.runs
    docs_df = documents(spark, rows)
    assert_rows(
        drop_lines(docs_df, hash_lines(docs_df), index.repeated()),
        brute_force_deduplicate_lines(rows),
    )

    incoming_df = scratch.store(
        hash_lines(
            documents(spark, [(-1, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE} or some")])
        )
    )
    new_entries_df = index.news(incoming_df)
    plan = get_executed_plan(new_entries_df)
    assert new_entries_df.count() == 1
    assert (
        len(re.findall("SortMergeJoin .*LeftAnti", plan))
        == plan.count("Bucketed: true")
        == 2
    )
