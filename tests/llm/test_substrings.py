"""Test that anchor-based substring deduplication finds the same duplicates as hashing every window."""

from __future__ import annotations

import random

import pytest

from saldo.llm import repeats, substrings
from saldo.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    random_words,
    text,
    add_colliding_columns,
    split_words,
)
from tests.support import LARGE_DATA_SETTINGS, assert_rows, get_executed_plan, settings


def brute_force_deduplicate_substrings(rows, window_size):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, content in rows:
        for ngram in get_ngrams(split_words(content)) if doc_id is not None else []:
            min_doc_id_by_ngram[ngram] = min(
                doc_id, min_doc_id_by_ngram.get(ngram, doc_id)
            )
    for doc_id, content in rows:
        words = split_words(content)
        removed_positions = {
            position
            for start, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
            for position in range(start, start + window_size)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, text(remaining_words), len(words), len(removed_positions)


def test_difference_cover_is_complete_and_within_size_bound():
    assert len(difference_cover(7)) == 3
    for period in range(1, 80):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= (2 * period) ** 0.5 + 1.5


def test_detects_full_windows_at_all_offset_pairs_and_ignores_shorter_passages(
    spark, scratch
):
    rows = []
    for n in range(98):
        passage = random_words(("passage", n), 13 - n // 49)
        rows.append(
            (
                2 * n,
                text(
                    random_words(("a", n), n % 7),
                    passage,
                    random_words(("b", n), n % 2),
                ),
            )
        )
        rows.append((2 * n + 1, text(random_words(("c", n), n // 7 % 7), passage)))
    expected = list(brute_force_deduplicate_substrings(rows, 13))
    assert sum(n_removed for *_, n_removed in expected) == 49 * 13
    assert_rows(remove_repeated_passages(documents(spark, rows), scratch), expected)


@pytest.mark.parametrize("window", [1, 8, 13])
def test_matches_brute_force_with_many_duplicates_and_buckets(
    spark, scratch, monkeypatch, window
):
    monkeypatch.setattr(repeats, "KEYS_AT_ONCE", 300)
    rng = random.Random(window)
    rows = [(n, text(rng.choices(["a", "A"], k=rng.randrange(90)))) for n in range(120)]
    result_df = remove_repeated_passages(documents(spark, rows), scratch, window)
    assert_rows(result_df, brute_force_deduplicate_substrings(rows, window))


def test_handles_edge_case_rows(spark, scratch):
    long_passage = random_words("long", 150_000)
    passage = random_words("passage", 20)
    rows = [
        (1, None),
        (2, ""),
        (None, text(passage)),
        (4, text(passage, passage)),
        (4, text(passage)),
        *[(5, "\t\n".join(["start", *passage, "no break"]))] * 2,
        (5, text(random_words("own", 30))),
        (-6, text(long_passage[70_000:70_100])),
        (7, text(long_passage)),
    ]
    result_df = scratch.store(
        remove_repeated_passages(add_colliding_columns(documents(spark, rows)), scratch)
    )
    assert_rows(
        result_df.select("doc_id", "text", "n_words", "n_removed"),
        brute_force_deduplicate_substrings(rows, 13),
    )
    assert_colliding_columns_preserved(result_df)


def test_texts_are_shuffled_once(spark, scratch):
    docs_df = scratch.store(
        documents(spark, [(n, text(random_words("same", 20))) for n in range(3)])
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "ReusedExchange" in get_executed_plan(
            remove_repeated_passages(docs_df, scratch)
        )


def test_skips_redundant_window_comparisons_inside_duplicate_passage(
    spark, scratch, monkeypatch
):
    compared_key_count = spark.sparkContext.accumulator(0)

    def find_repeats_spy(df, extract_keys, *args):
        def extract_and_count_keys(batches):
            for keys, owners in extract_keys(batches):
                compared_key_count.add(len(keys))
                yield keys, owners

        return repeats.find_repeats(df, extract_and_count_keys, *args)

    monkeypatch.setattr(substrings, "find_repeats", find_repeats_spy)
    passage = random_words("passage", 1_000)
    rows = [(n, text(random_words(("own", n), n), passage)) for n in range(30)]
    assert_rows(
        remove_repeated_passages(documents(spark, rows), scratch),
        brute_force_deduplicate_substrings(rows, 13),
    )
    assert 0 < compared_key_count.value < 2 * len(passage)


@pytest.mark.parametrize("ids", [(1, 2), (1, 1)])
def test_anchors_from_different_rows_do_not_form_duplicate_window(spark, scratch, ids):
    head = random_words("head", 7)
    tail = random_words("tail", 7)
    rows = [
        (ids[0], text(head, random_words("a", 7))),
        (ids[1], text(random_words("b", 7), tail)),
        (3, text(head, tail)),
    ]
    expected = list(brute_force_deduplicate_substrings(rows, 13))
    assert [n_removed for *_, n_removed in expected] == [0, 0, 0]
    assert_rows(remove_repeated_passages(documents(spark, rows), scratch), expected)
