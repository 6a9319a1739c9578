"""Test that URL classification with the token index matches a brute-force scan of all rules."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

from saldo.llm.urls import ALLOW, BLOCK, index_rules, classify_urls, build_rule_table
from saldo.operators import skew
from tests.llm.corpus import assert_colliding_columns_preserved, add_colliding_columns
from tests.support import LARGE_DATA_SETTINGS, assert_rows, make_dataframe, settings

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "rule string, verdict string, priority int"


def brute_force_match_rule(host, path, rules):
    def matches_url(rule):
        host_pattern, slash, path_prefix = rule.partition("/")
        return fnmatchcase(f".{host}", f"*.{host_pattern}") and fnmatchcase(
            path, f"{slash}{path_prefix}*"
        )

    matches = [
        (priority, len(rule), action, rule)
        for rule, action, priority in rules
        if matches_url(rule)
    ]
    *_, verdict, rule = max(matches, default=(ALLOW, None))
    return rule, verdict


def test_matches_brute_force_with_many_wildcard_rules(spark, scratch, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(8)

    def generate_address(*extra_segments):
        segments = ["a", "b", "ab", "a-b", "1", "12", "é", "a+", *extra_segments]
        host, path = (
            rng.choices(segments, k=rng.randint(min_segments, 3))
            for min_segments in (1, 0)
        )
        return ".".join(host), "".join(f"/{segment}" for segment in path)

    rules = [
        ("".join(generate_address("*", "a*")), rng.choice([ALLOW, BLOCK]), n % 2)
        for n in range(200)
    ]
    rules = [rule for rule in rules if rule[0] not in ("*", "*.*")]
    addresses = [generate_address() for _ in range(600)]
    pages_df = make_dataframe(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://{h}{p}?a/b") for n, (h, p) in enumerate(addresses)],
    )
    expected = [
        (n, *address, *brute_force_match_rule(*address, rules))
        for n, address in enumerate(addresses)
    ]
    assert len({row[3] for row in expected}) > 25
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows(
            classify_urls(
                pages_df, make_dataframe(spark, RULES_SCHEMA, rules), scratch
            ).drop("url"),
            expected,
        )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    patterns = ["example.org/en/1", "org/", "ex*.org/es", "*/a*"]
    rules_df = build_rule_table(spark, dict.fromkeys(patterns, BLOCK))
    tokens_df = make_dataframe(
        spark, "token string", [("example",)] * 3 + [("org",)] * 2 + [("en",)]
    )
    assert_rows(
        index_rules(rules_df, tokens_df).select("rule", "token"),
        [
            ("example.org/en/1", "en"),
            ("org/", "org"),
            ("ex*.org/es", "org"),
            ("*/a*", ""),
        ],
    )


def test_handles_edge_case_rows(spark, scratch):
    rules = [
        ("org/", ALLOW, None),
        *[("Example.org/en/1", action, 0) for action in (BLOCK, ALLOW)],
    ]
    rules += [(None, BLOCK, 9), ("*/", None, 9)]
    cases = [
        (1, None, "", "", None, "unknown"),
        (2, "example.org/en/1", "", "", None, "unknown"),
        (3, "http://example.org", "example.org", "", None, "unknown"),
        (
            3,
            "x://É.EXAMPLE.org/en/12#://",
            "É.example.org",
            "/en/12",
            "Example.org/en/1",
            BLOCK,
        ),
        *[(None, "://notexample.org/en/1", "notexample.org", "/en/1", "org/", ALLOW)]
        * 2,
        (5, "://example.org/EN/1\n", "example.org", "/EN/1\n", "org/", ALLOW),
        (6, f"://{'a.' * 50_000}org/", f"{'a.' * 50_000}org", "/", "org/", ALLOW),
    ]
    pages_df = add_colliding_columns(
        make_dataframe(spark, PAGES_SCHEMA, [case[:2] for case in cases])
    )
    classified_df = classify_urls(
        pages_df, make_dataframe(spark, RULES_SCHEMA, rules), scratch, default="unknown"
    )
    assert_rows(
        classified_df.select("page_id", "url", "host", "path", "rule", "verdict"), cases
    )
    assert_colliding_columns_preserved(classified_df)
