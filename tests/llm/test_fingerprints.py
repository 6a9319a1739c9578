"""Tests that fingerprints estimate the Jaccard similarity of the texts' Lempel-Ziv dictionaries."""

from __future__ import annotations

import numpy as np
import pytest

from saldo.llm.arrays import span_hashes
from saldo.llm.fingerprints import phrase_lengths, with_fingerprints
from saldo.llm.signatures import to_hex, hamming_distance, likeness
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    random_words,
    text,
    add_colliding_columns,
)
from tests.support import make_dataframe, collect_sorted_rows


def dictionary(content):
    phrases, phrase = set(), b""
    for byte in content.encode():
        phrase += bytes([byte])
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = b""
    return phrases


def test_phrase_lengths_match_lz78_parsing():
    assert phrase_lengths(b"aababcabcab") == [1, 2, 3, 4, 1]
    assert phrase_lengths(b"aaaa") == [1, 2, 1]
    assert phrase_lengths(b"") == []


def test_estimated_similarity_approximates_exact_jaccard(spark):
    words = random_words("first", 300)
    variants = [
        text(words[:n_shared], random_words("other", 300 - n_shared))
        for n_shared in range(0, 301, 50)
    ]
    pairs = [(text(words), variant) for variant in [*variants, "0123456789" * 50]]
    pairs_df = make_dataframe(spark, "a string, b string", pairs)
    fingerprints_df = with_fingerprints(
        with_fingerprints(pairs_df, "a", "x", 1024), "b", "y", 1024
    )
    for a, b, estimate in collect_sorted_rows(
        fingerprints_df.select("a", "b", likeness("x", "y"))
    ):
        exact = len(dictionary(a) & dictionary(b)) / len(dictionary(a) | dictionary(b))
        assert estimate == pytest.approx(exact, abs=0.05)


def test_hamming_distance_counts_symbols_not_bits(spark):
    symbols = np.array([0, 1, 0x7FFF, 0x8000, 0xFFFF], np.uint16)
    a, b = np.random.default_rng(0).choice(symbols, (2, 500, 8))
    rows = zip(range(500), a.view(np.int64).tolist(), b.view(np.int64).tolist())
    pairs_df = make_dataframe(spark, "n long, a array<long>, b array<long>", rows)
    assert collect_sorted_rows(pairs_df.select("n", hamming_distance("a", "b"))) == [
        *enumerate((a != b).sum(1))
    ]


def test_span_hashes_match_only_for_identical_bytes():
    rng = np.random.default_rng(4)
    data = rng.choice(np.array([0, 0, 0, 0, 0, 255], np.uint8), 3000)
    starts = rng.integers(2960, size=20_000)
    ends = starts + rng.integers(41, size=20_000)
    spans = [data[start:end].tobytes() for start, end in zip(starts, ends)]
    hashes = span_hashes(data, starts, ends).tolist()
    assert len(set(spans)) == len(set(hashes)) == len(set(zip(spans, hashes)))


def test_handles_edge_case_rows(spark):
    long_text = text(random_words("long", 100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (4, long_text),
        (5, long_text + long_text.upper()),
    ]
    result_df = with_fingerprints(
        add_colliding_columns(documents(spark, [*rows, (None, "same")]))
    )
    fingerprints = [
        value
        for _, value in collect_sorted_rows(
            result_df.select("doc_id", to_hex("fingerprint"))
        )
    ]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        2,
        2,
        4,
        5,
        2,
    ]
    assert fingerprints[0] == "0" * 512
    assert_colliding_columns_preserved(result_df)
