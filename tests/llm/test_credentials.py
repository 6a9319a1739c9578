"""Tests for credential detection and span linking. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re

from saldo.llm.credentials import (
    PATTERNS,
    MAX_LINK_DISTANCE,
    SCOPE_BREAK,
    SECRET,
    find_credentials,
)
from saldo.llm.queries import credential_spans
from tests.llm.corpus import documents, add_colliding_columns
from tests.support import assert_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "madeUp0madeUp1/madeUp2+x"
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
STRONG_PATTERNS = {
    "assign": (
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "user",
        "pwd",
        "host",
        "=",
        "=",
        ": ",
        '"',
    ),
    *(" ", " ", "\n", "\n\n", "\n[prod]", "🙂é", "x " * 60, "abc", "0123456789ab"),
    "db.example.com",
    *(FAKE_ACCESS_KEY, FAKE_ACCESS_KEY[:-1], FAKE_SECRET, "https://", "192.0.2.1"),
]


def generate_fuzz_documents():
    rng = random.Random(11)
    return [(n, "".join(rng.choices(FRAGMENTS, k=n % 90))) for n in range(400)]


def collect_spans(df):
    rows = df.toArrow().sort_by("doc_id").to_pylist()
    return [
        [(s["kind"], s["start"], s["end"], s["linked"]) for s in row["spans"]]
        for row in rows
    ]


def brute_force_spans(content):
    scope_breaks = [
        match.start() for match in re.finditer(SCOPE_BREAK.regex, content, re.ASCII)
    ]
    candidates = sorted(
        (
            match.start(1),
            rank,
            match.end(1),
            sum(pos <= match.start(1) for pos in scope_breaks),
        )
        for rank, pattern in enumerate(PATTERNS)
        for match in re.finditer(pattern.regex, content, re.ASCII)
        if len(match[1]) >= pattern.min_length
    )
    for start, rank, end, scope in candidates:
        linked = any(
            scope == other_scope
            and (PATTERNS[rank].role == SECRET) != (PATTERNS[other_rank].role == SECRET)
            and 0 <= max(start, other_start) - min(end, other_end) <= MAX_LINK_DISTANCE
            for other_start, other_rank, other_end, other_scope in candidates
        )
        if linked or PATTERNS[rank].strong:
            yield PATTERNS[rank].kind, start, end, linked


def test_strong_spans_match_regex_search(spark, tmp_path):
    def build_expected_row(doc_id, content):
        spans = [
            (kind, *match.span())
            for kind, (regex, group, min_length) in STRONG_PATTERNS.items()
            for match in re.finditer(regex, content)
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda s: s[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in STRONG_PATTERNS]
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    documents(spark, generate_fuzz_documents()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [build_expected_row(*row) for row in generate_fuzz_documents()]
    assert all(sum(row[column] for row in expected) > 10 for column in (1, 2, 3))
    assert_rows(credential_spans(spark, str(tmp_path)).drop("spans"), expected)


def test_assignment_span_includes_name_and_requires_min_value_length(spark, tmp_path):
    rows = [
        (1, f"é token = '{'ab12' * 6}'"),
        (2, "password=short"),
        (3, "user=bob secret=made-up"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        credential_spans(spark, str(tmp_path)).select("doc_id", "n_assign", "spans"),
        [(1, 1, "assign:2:35,hex:11:35"), (2, 0, ""), (3, 1, "login:5:8,assign:9:23")],
    )


def test_linked_spans_match_brute_force(spark, scratch):
    actual = collect_spans(
        find_credentials(documents(spark, generate_fuzz_documents()), scratch)
    )
    assert actual == [
        list(brute_force_spans(content)) for _, content in generate_fuzz_documents()
    ]
    assert {span[0] for spans in actual for span in spans} == {p.kind for p in PATTERNS}


def test_weak_match_requires_counterpart_within_scope_and_link_distance(spark, scratch):
    gaps = [
        " " * MAX_LINK_DISTANCE,
        " " * (MAX_LINK_DISTANCE + 1),
        "\n\n",
        "\n[other]\n",
    ]
    texts = [
        *[f"user=bob{gap}{FAKE_SECRET}" for gap in gaps],
        "user=bob at 192.0.2.1",
        FAKE_SECRET,
    ]
    assert collect_spans(
        find_credentials(documents(spark, enumerate(texts)), scratch)
    ) == [
        [("login", 5, 8, True), ("random", 208, 232, True)],
        *[[]] * 5,
    ]


def test_handles_edge_case_rows(spark, scratch):
    dense_text = f"{FAKE_ACCESS_KEY} pwd=made-up " * 5_000
    rows = [
        (1, None),
        (2, ""),
        *[(3, FAKE_ACCESS_KEY)] * 2,
        (4, "f" * 500_000),
        (5, dense_text),
        (None, FAKE_ACCESS_KEY),
    ]
    actual = collect_spans(
        find_credentials(add_colliding_columns(documents(spark, rows)), scratch)
    )
    unlinked = [("access", 0, 20, False)]
    assert actual[:5] + actual[6:] == [
        [],
        [],
        unlinked,
        unlinked,
        [("hex", 0, 500_000, False)],
        unlinked,
    ]
    assert len(actual[5]) == 10_000 and actual[5][-1][2:] == (len(dense_text) - 1, True)
