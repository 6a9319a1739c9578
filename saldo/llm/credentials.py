"""Detect secrets and their associated identifiers and endpoints using only Spark SQL.

A credential has up to three parts: an identifier, a secret and an endpoint. Matches of *strong*
patterns are reported on their own. *Weak* patterns, such as a user name or a random-looking
string, are common in harmless text, so their matches are reported only when a complementary part
is nearby.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.sources.scratch import Scratch

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A pattern that detects one kind of credential part.

    The reported span is group 1 of ``regex``, which must end where the full match ends. Matches
    are leftmost and non-overlapping; spans shorter than ``min_length`` are dropped. ``clues`` is an
    optional substring prefilter: texts that contain none of the substrings are skipped.
    """

    kind: str
    role: str | None
    regex: str
    min_length: int = 1
    strong: bool = False
    clues: tuple[str, ...] = ()


def _assignment_pattern(
    kind: str, role: str, key_regex: str, value_regex: str, **options: int
) -> CredentialPattern:
    """Build a case-insensitive pattern capturing the value in ``key=value`` or ``key: value``."""
    regex = rf"""(?i)(?:{key_regex})["']?\x20*[:=]\x20*["']?({value_regex})"""
    return CredentialPattern(kind, role, regex, clues=(":", "="), **options)


PATTERNS = (
    _assignment_pattern(
        "assign",
        SECRET,
        "password|passwd|secret|token|api_?key",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        strong=True,
    ),
    CredentialPattern(
        "access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", strong=True, clues=("AKIA",)
    ),
    CredentialPattern("hex", SECRET, r"([0-9a-f]{24,})", strong=True),
    _assignment_pattern(
        "login", IDENTIFIER, "user(?:name)?|login|client_?id", r"[\w.@-]{3,}"
    ),
    _assignment_pattern(
        "passphrase", SECRET, "pwd|pass(?:phrase)?|auth", r"""[^\s"';,]{4,}"""
    ),
    # A long base64-like token containing digits, lowercase and uppercase letters.
    CredentialPattern(
        "random",
        SECRET,
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])([\w+/-]+=*)",
        clues=tuple("0123456789"),
    ),
    CredentialPattern("url", ENDPOINT, r"://([\w.:@%-]*\w)", clues=("://",)),
    _assignment_pattern(
        "host", ENDPOINT, "host(?:name)?|server|endpoint", r"[\w-]+\.[\w.:-]*\w"
    ),
    CredentialPattern(
        "address",
        ENDPOINT,
        r"(\d(?<![\d.]\d)\d{0,2}(?:\.\d{1,3}){3}(?::\d{1,5})?)(?!\.?\d)",
    ),
)

# A blank line or an INI section header starts a new scope.
SCOPE_BREAK = CredentialPattern(
    "scope", None, r"(\n[\x20\t\r]*(?:\n|\[[\w .-]{1,80}\]))"
)
# Maximum distance, in code points, between two parts of the same credential.
MAX_LINK_DISTANCE = 200


def _has_match(text: Column, pattern: CredentialPattern) -> Column:
    passes_prefilter = reduce(
        or_, map(text.contains, pattern.clues), F.lit(not pattern.clues)
    )
    return passes_prefilter & text.rlike(pattern.regex)


def _match_lengths(text: Column, pattern: CredentialPattern) -> Column:
    """Return the lengths of the preceding ``gap``, ``whole`` match and ``span`` for each match.

    Spark does not expose match offsets, so they are derived from a running sum of these lengths.
    """
    substrings = {
        "gap": F.split(text, pattern.regex),
        "whole": F.regexp_extract_all(text, F.lit(pattern.regex), 0),
        "span": F.regexp_extract_all(text, F.lit(pattern.regex), 1),
    }
    lengths = [
        F.transform(col, lambda x: F.length(x)).alias(name)
        for name, col in substrings.items()
    ]
    return F.when(_has_match(text, pattern), F.arrays_zip(*lengths))


def _scan_documents(
    documents: DataFrame, patterns: Sequence[CredentialPattern]
) -> DataFrame:
    """Give each row a unique ``serial`` and collect pattern and scope break matches in ``found``.

    Texts with no strong match and no secret have nothing to report, so they skip the full scan.
    """
    text = F.col("text")
    prechecks = [_has_match(text, p) for p in patterns if p.strong or p.role == SECRET]
    matches = F.array(
        *[_match_lengths(text, pattern) for pattern in (*patterns, SCOPE_BREAK)]
    )
    return documents.select(
        "doc_id",
        F.monotonically_increasing_id().alias("serial"),
        F.when(reduce(or_, prechecks, F.lit(False)), matches).alias("found"),
    )


def _parts(scanned: DataFrame, patterns: Sequence[CredentialPattern]) -> DataFrame:
    """Return one row per match with its offsets and scope. Windows never span multiple documents."""

    def get_pattern_field(field: str) -> Column:
        values = [
            F.lit(getattr(pattern, field)) for pattern in (*patterns, SCOPE_BREAK)
        ]
        return F.array(*values)[F.col("rank")]

    pattern_window = Window.partitionBy("serial", "rank").orderBy("number")
    document_window = Window.partitionBy("serial").orderBy("start")
    return (
        scanned.select("serial", F.posexplode("found").alias("rank", "matches"))
        .select("serial", "rank", F.posexplode("matches").alias("number", "match"))
        .where(F.col("match.whole").isNotNull())
        .repartition("serial")
        .withColumn(
            "end", F.sum(F.col("match.gap") + F.col("match.whole")).over(pattern_window)
        )
        .withColumn("start", F.col("end") - F.col("match.span"))
        .withColumn("match_start", F.col("end") - F.col("match.whole"))
        .withColumns(
            {field: get_pattern_field(field) for field in ("kind", "role", "strong")}
        )
        .withColumn("scope", F.count_if(F.col("role").isNull()).over(document_window))
        .where(
            F.col("role").isNotNull()
            & (F.col("match.span") >= get_pattern_field("min_length"))
        )
        .select(
            "serial",
            "scope",
            "start",
            "end",
            "match_start",
            "rank",
            "kind",
            "role",
            "strong",
        )
    )


def _flag_linked_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``linked`` flag indicating whether a complementary part is within ``max_distance``.

    The range join is implemented as an equi-join on binned offsets, so each part is compared only
    with its neighbours, even in a document with many credentials.
    """

    def explode_bins(margin: int) -> Column:
        lo = F.col("start") - margin
        hi = F.col("end") + margin
        return F.explode(
            F.sequence(
                F.floor(lo / (max_distance + 1)), F.floor(hi / (max_distance + 1))
            )
        )

    candidates = parts.select(
        "serial",
        "scope",
        explode_bins(0).alias("cell"),
        F.struct("start", "end", "role").alias("other"),
    )
    gap = F.greatest("start", "other.start") - F.least("end", "other.end")
    is_complementary = (F.col("role") == SECRET) != (F.col("other.role") == SECRET)
    return (
        parts.withColumn("cell", explode_bins(max_distance))
        # Every part matches itself, so the inner join drops none.
        .join(candidates, ["serial", "scope", "cell"])
        .groupBy(parts.columns)
        .agg(F.bool_or(is_complementary & gap.between(0, max_distance)).alias("linked"))
    )


def find_credentials(
    documents: DataFrame,
    scratch: Scratch,
    patterns: Sequence[CredentialPattern] = PATTERNS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id`` and the credential ``spans`` found in its full text.

    A span has ``start`` and ``end`` offsets (code points, end exclusive), a ``rank`` (its index in
    ``patterns``), a ``kind``, a ``role`` and a ``linked`` flag. A secret and an identifier or
    endpoint are linked if they share a scope, do not overlap and are at most ``max_distance``
    apart. Weak matches are reported only if linked. Spans are sorted by start, then rank. For an
    assignment, the span covers the value and ``match_start`` is the offset of the key.

    Rows are processed independently, so duplicate rows and rows with null ids are preserved. Null
    or empty text has no spans.
    """
    scanned = scratch.store(_scan_documents(documents, patterns))
    span = F.struct("start", "rank", "end", "kind", "role", "linked", "match_start")
    findings = (
        _flag_linked_parts(_parts(scanned, patterns), max_distance)
        .where(F.col("strong") | F.col("linked"))
        .groupBy("serial")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    return scanned.join(findings, "serial", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )
