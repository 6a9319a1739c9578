"""Tests that near-duplicate groups match those from brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldo.llm import components, near_duplicates, tiles
from saldo.llm.multi_index import MultiIndex
from saldo.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    ascii_lower,
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    random_words,
    text,
    add_colliding_columns,
    split_words,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    make_dataframe,
    collect_sorted_rows,
    settings,
)


def shingles(content):
    words = split_words(ascii_lower(content or ""))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(rows):
    shingle_sets = {doc_id: shingles(content) for doc_id, content in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= 75 * len(
            shingles_a | shingles_b
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingle_sets[n]), min(groups[n]), n == min(groups[n]))
        for n in shingle_sets
    ]


def generate_near_duplicates():
    """Generate copies, variants around the threshold, a transitive chain and shared boilerplate."""
    rng = random.Random(7)
    original = random_words("a", 100)
    chain_words = random_words("b", 400)
    boilerplate = random_words("c", 70)
    texts = [text(original)] * 30
    for n in range(90):
        texts.append(
            text(replace_words(original, *rng.sample(range(100), n % 6), mark=n % 7))
        )
    texts += [text(chain_words[start : start + 100]) for start in range(0, 300, 11)]
    texts += [text(boilerplate, random_words(n, 5 + n)) for n in range(25)]
    # Sharing 21 of 28 shingles exactly meets the 0.75 threshold; sharing 20 does not.
    texts += [
        text(random_words("at", 32)),
        text(random_words("at", 25)),
        text(random_words("no", 32)),
    ]
    texts += [
        text(random_words("no", 24)),
        "One  Two",
        "one\ttwo\n",
        "É",
        "é",
        "one two three",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force_when_buckets_span_many_tiles(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(tiles, "TILE_SIDE", 8)
    rows = generate_near_duplicates()
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows(
            group_near_duplicates(documents(spark, rows), scratch),
            brute_force_duplicate_groups(rows),
        )


def test_large_group_needs_few_comparisons_per_document(spark, scratch, monkeypatch):
    comparison_counts = []

    def link_probes_spy(groups_df, *args):
        counts_df = groups_df.groupBy("group").agg(
            F.count_if("is_probe") * (F.count("*") - 1)
        )
        comparison_counts.extend(count for _, count in collect_sorted_rows(counts_df))
        return tiles.link_probes(groups_df, *args)

    monkeypatch.setattr(near_duplicates, "link_probes", link_probes_spy)
    original = random_words("family", 200)
    boilerplate = random_words("form", 60)
    rows = [(n, text(replace_words(original, n % 200, mark=n))) for n in range(400)]
    rows += [(n, text(boilerplate, random_words(n, 30))) for n in range(400, 800)]
    groups = collect_sorted_rows(group_near_duplicates(documents(spark, rows), scratch))
    assert [component for _, _, component, _ in groups] == [0] * 400 + list(
        range(400, 800)
    )
    assert sum(comparison_counts) < 5 * 400


def edge_case_rows():
    long_doc_words = random_words("long", 200_000)
    duplicate_text = text(random_words("other", 40))
    return [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, duplicate_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text),
        (6, "a text of its own"),
        (8, text(replace_words(long_doc_words, 9))),
        (-9, text(long_doc_words)),
    ]


def test_groups_edge_case_rows_as_documented(spark, scratch):
    assert_rows(
        group_near_duplicates(
            add_colliding_columns(documents(spark, edge_case_rows())), scratch
        ),
        [
            *[(n, 0, n, True) for n in (1, 2, 3)],
            (None, 36, None, True),
            *[(5, 36, 5, True)] * 2,
            (6, 36, 5, False),
            (6, 1, 6, True),
            (8, 199_996, -9, False),
            (-9, 199_996, -9, True),
        ],
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark, scratch):
    deduplicated_df = drop_near_duplicates(
        add_colliding_columns(documents(spark, edge_case_rows()[:-2])), scratch
    )
    assert_rows(deduplicated_df.select("doc_id"), [(n,) for n in (1, 2, 3, None, 5, 6)])
    assert_colliding_columns_preserved(deduplicated_df)


def test_signatures_within_hamming_radius_always_share_a_key():
    index = MultiIndex.for_similarity(0.75)
    rng = np.random.default_rng(1)
    assert (index.chunks, index.radius) == (32, 63)
    signatures = np.tile(rng.integers(1 << 16, size=160, dtype=np.uint16), (300, 1))
    # Worst case within the radius: two mismatches in every chunk but one.
    mismatch_positions = [i for i in range(160) if i % 5 < 2]
    signatures[1, mismatch_positions] += 1
    signatures[2, mismatch_positions[1:]] += 1
    for signature in signatures[3:]:
        signature[rng.choice(160, index.radius, replace=False)] += 1
    keys = index.keys(signatures)
    assert (keys == keys[0]).any(axis=1).tolist() == [True, False] + [True] * 298


@pytest.mark.parametrize("links_per_task", [1000, 3])
def test_connected_components_are_independent_of_task_count(
    spark, scratch, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    edges_df = make_dataframe(
        spark, "src long, dst long", [(9, 1), (1, 7), (7, 3), (3, 8), (4, 5), (5, 4)]
    )
    groups = {}
    for vertex, label in collect_sorted_rows(
        components.label_components(edges_df, scratch)
    ):
        groups.setdefault(label, set()).add(vertex)
    assert sorted(groups.values(), key=min) == [{1, 3, 7, 8, 9}, {4, 5}]
    assert all(label in group for label, group in groups.items())
