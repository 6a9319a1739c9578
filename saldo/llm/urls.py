"""Allow or block URLs using any number of pattern rules, in pure Spark SQL.

A rule has the form ``host/path``. It matches the host and all its subdomains when the rule's path
is a prefix of the URL's, and ``*`` matches any characters within the host or within the path.
Testing every rule against every URL would not scale, so each rule is indexed by its literal token
that occurs in the fewest URLs. URL tokens are joined to this inverted index, and only the resulting
candidate rules have their regular expressions evaluated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.rows import ascii_lower, restore_columns, row_key, stash_columns
from saldo.operators.skew import broadcast_if_small, skewed_join
from saldo.sources.scratch import Scratch

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[A-Za-z0-9]+"
# Skip tokens next to a wildcard or at the end of the rule: they may be part of a longer URL token.
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Fallback index key for rules with no whole token. It is added to every URL's tokens.
_WILDCARD_TOKEN = ""


def build_rule_table(
    spark: SparkSession, verdicts: Mapping[str, str], priority: int = 0
) -> DataFrame:
    """Build the rules DataFrame for :func:`classify_urls` from a small rule-to-verdict mapping."""
    verdict_map = F.map_from_arrays(
        F.lit(list(verdicts)), F.lit(list(verdicts.values()))
    )
    rules = F.explode(verdict_map.cast("map<string, string>")).alias("rule", "verdict")
    return spark.range(1, numPartitions=1).select(
        rules, F.lit(priority).alias("priority")
    )


def _host_and_path() -> tuple[Column, Column]:
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return ascii_lower(host), path


def _compile_rules(rules_df: DataFrame) -> DataFrame:
    """Add each rule's host-and-path ``regex`` and the ``tokens`` a matching URL must contain."""

    def glob_to_regex(pattern: Column, wildcard_regex: str) -> Column:
        escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
        return F.regexp_replace(escaped, r"\*+", wildcard_regex)

    host = ascii_lower(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", "(?s)/.*", 0)
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        glob_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        glob_to_regex(path, ".*"),
    )
    tokens = F.regexp_extract_all(
        F.concat(host, F.lit("/"), path), F.lit(_WHOLE_TOKEN), 0
    )
    return rules_df.dropna(subset=["rule", "verdict"]).select(
        "rule",
        "verdict",
        F.coalesce("priority", F.lit(0)).alias("priority"),
        regex.alias("regex"),
        F.when(F.size(tokens) > 0, tokens)
        .otherwise(F.array(F.lit(_WILDCARD_TOKEN)))
        .alias("tokens"),
    )


def index_rules(rules_df: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its least frequent ``token`` in ``url_tokens_df``."""
    rule_tokens_df = _compile_rules(rules_df).withColumn("token", F.explode("tokens"))
    token_counts_df = (
        url_tokens_df.groupBy("token")
        .agg(F.count("*").alias("urls"))
        .join(
            broadcast_if_small(rule_tokens_df.select("token").distinct()),
            "token",
            "left_semi",
        )
    )
    frequency_key = F.struct(F.coalesce("urls", F.lit(0)), "token")
    return (
        rule_tokens_df.join(token_counts_df, "token", "left")
        .groupBy("rule", "verdict", "priority", "regex")
        .agg(F.min(frequency_key)["token"].alias("token"))
    )


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, scratch: Scratch, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``page_id`` and a ``url``.

    ``rules_df`` has the columns ``rule``, ``verdict`` and ``priority``. The matching rule with the
    highest priority applies. Ties go to the longest rule, then a blocking rule, then the last in
    lexicographic order. If no rule matches, ``rule`` is null and the verdict is ``default``. Rules
    with a null pattern or verdict are ignored, and a null priority is treated as 0.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z
    lowercased; the path runs from there to ``?`` or ``#``. Both are empty for a null URL or one
    without ``://``. Duplicate rows and rows with null ids are classified like any other row.
    """
    host, path = _host_and_path()
    join_key = row_key("page_id", "url")
    tokens = F.array_distinct(F.regexp_extract_all("target", F.lit(_TOKEN), 0))
    url_tokens_df = pages_df.select(
        join_key, F.concat(host, path).alias("target")
    ).withColumn("token", F.explode(F.array_append(tokens, _WILDCARD_TOKEN)))
    rule_index_df = scratch.store(index_rules(rules_df, url_tokens_df))
    precedence = F.struct(
        "priority", F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches_df = (
        skewed_join(url_tokens_df, rule_index_df, "token", "row_key")
        # Unlike rlike, regexp_instr caches the compiled pattern between consecutive rows.
        .where(F.regexp_instr("target", F.col("regex")) > 0)
        .groupBy("row_key")
        .agg(F.max(precedence).alias("winner"))
    )
    return restore_columns(
        stash_columns(pages_df, join_key, "url").join(
            best_matches_df, "row_key", "left"
        ),
        pages_df,
        {
            "host": host,
            "path": path,
            "rule": F.col("winner.rule"),
            "verdict": F.coalesce("winner.verdict", F.lit(default)),
        },
    )
