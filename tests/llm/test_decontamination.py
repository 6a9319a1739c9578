"""Tests that spaced seeds find the same overlaps as a brute-force search over all alignments."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from saldo.llm import decontamination
from saldo.llm.decontamination import OverlapRule, find_overlaps, flag_contamination
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    random_words,
    text,
    add_colliding_columns,
)
from tests.support import assert_rows, make_dataframe, collect_sorted_rows


def benchmark(spark, rows):
    return make_dataframe(spark, "item_id long, text string", rows)


def overlap(document, item):
    document, item = (
        re.findall(r"[^\W_]+", content.lower()) for content in (document, item)
    )
    for shift in range(-len(item), len(document)):
        matches = [
            0 <= n < len(document) and document[n] == w
            for n, w in enumerate(item, shift)
        ]
        if max(sum(matches[i : i + 13]) for i in range(len(item))) >= min(
            11, len(item)
        ):
            return len(item) >= 8
    return False


def test_tolerates_any_two_substitutions_but_not_three(spark, scratch):
    item = random_words("item", 40)
    edits = [*combinations(range(13), 2), (0, 6, 12), (3, 4, 5)]
    rows = [
        (
            n,
            text(
                random_words(n, n % 5),
                replace_words(item[20:33], *positions),
                random_words(-n, 3),
            ),
        )
        for n, positions in enumerate(edits)
    ]
    benchmark_df = benchmark(spark, [(1, text(item))])
    flagged_df = flag_contamination(documents(spark, rows), benchmark_df, scratch)
    assert_rows(
        flagged_df.select("doc_id", "contaminated"),
        [(n, len(e) == 2) for n, e in enumerate(edits)],
    )


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_random_overlaps_match_brute_force(
    spark, scratch, monkeypatch, large_benchmark
):
    if large_benchmark:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_LONGS", 4)
    rng = random.Random(3)

    def generate_text(max_words):
        return text(rng.choices(["a", "B,", "c"], k=rng.randint(1, max_words)))

    rows = [(n, generate_text(60)) for n in range(60)]
    items = [(n, generate_text(24)) for n in range(14)]
    expected = [
        (n, m) for n, document in rows for m, item in items if overlap(document, item)
    ]
    assert 10 < len(expected) < 400
    overlaps_df = find_overlaps(
        documents(spark, rows), benchmark(spark, items), scratch
    )
    assert_rows(overlaps_df.select("doc_id", "item_id").distinct(), expected)


def test_locates_overlap_ignoring_case_and_punctuation(spark, scratch):
    item = random_words("item", 30)
    rows = [
        (
            7,
            text(
                random_words("before", 4),
                [f"{word.upper()}!!" for word in item[5:25]],
                ["end"],
            ),
        )
    ]
    overlaps_df = find_overlaps(
        documents(spark, rows), benchmark(spark, [(2, text(item))]), scratch
    )
    assert collect_sorted_rows(overlaps_df) == [(7, 2, 4, 24, 5)]


def test_handles_edge_case_rows(spark, scratch):
    item = random_words("item", 20)
    null_id_item = random_words("nameless", 8)
    items = [
        *[(1, text(item))] * 2,
        (None, text(null_id_item)),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, text(item)),
        (None, "too short"),
        *[(4, text(item, null_id_item))] * 2,
        (4, "clean"),
        (5, text(random_words("long", 200_000), item)),
    ]
    flagged_df = flag_contamination(
        add_colliding_columns(documents(spark, rows)), benchmark(spark, items), scratch
    )
    assert_rows(
        flagged_df.select("doc_id", "contaminated", "n_items", "overlap_words"),
        [
            *[(n, False, 0, 0) for n in (1, 2, None, 4)],
            *[(n, True, 1, 20) for n in (None, 5)],
            *[(4, True, 2, 20)] * 2,
        ],
    )
    assert_colliding_columns_preserved(flagged_df)


def test_empty_benchmark_flags_no_documents(spark, scratch):
    docs_df = documents(spark, [(1, text(random_words(1, 30)))])
    flagged_df = flag_contamination(docs_df, benchmark(spark, []), scratch)
    assert_rows(flagged_df.select("contaminated"), [(False,)])


def test_rejects_masks_that_can_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("111111",))
