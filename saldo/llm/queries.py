"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The tables are ``documents``, ``pages``, ``labels`` and ``benchmark``. Where an operator returns
full texts, its query reports a digest of each, which is enough to compare two runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.credentials import PATTERNS, find_credentials
from saldo.llm.decontamination import flag_contamination
from saldo.llm.lines import deduplicate_lines
from saldo.llm.main_text import extract_main_text
from saldo.llm.near_duplicates import group_near_duplicates
from saldo.llm.packing import pack_mixture
from saldo.llm.quality import NeighbourModel, fit_neighbours, score_quality
from saldo.llm.substrings import remove_repeated_passages
from saldo.llm.tokens import Vocabulary
from saldo.llm.urls import ALLOW, BLOCK, classify_urls, build_rule_table
from saldo.sources.scratch import Scratch

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Minimum quality score for a document to be accepted.
PASS_MARK = 0.5

# Site-specific crawl rules.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# URL patterns for non-content pages on any site. Site-specific rules take precedence.
GENERAL_RULES = dict.fromkeys(
    [
        "ads.*/",
        "*/login/",
        "*/wp-admin/",
        "*/cart/",
        "*/checkout/",
        "*/search/",
        "*/*/tag/",
    ],
    BLOCK,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def sha256(text: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of a text's UTF-8 bytes, treating null as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout set used to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_model(documents: DataFrame, data_dir: str) -> NeighbourModel:
    """Fit a model on the quality labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(documents.sparkSession, data_dir, "labels").where(
        ~is_held_out()
    )
    return fit_neighbours(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )


def standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the packing vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return Vocabulary.from_file(path, END_OF_DOCUMENT)


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, plus counts and a digest of the strong matches.

    A strong span covers the full pattern match, so for an assignment it includes the name.
    """
    strong_kinds = [pattern.kind for pattern in PATTERNS if pattern.strong]

    def to_output_span(span: Column) -> Column:
        start = F.when(span.kind.isin(*strong_kinds), span.match_start).otherwise(
            span.start
        )
        return F.struct(
            start.alias("start"), *[span[n].alias(n) for n in ("rank", "end", "kind")]
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    scanned = find_credentials(_read_texts(spark, data_dir), Scratch(spark))
    return scanned.withColumn(
        "spans", F.sort_array(F.transform("spans", to_output_span))
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        sha256(format_spans(filter_spans(*strong_kinds))).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the matched item count and overlap length."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(
        _read_texts(spark, data_dir), benchmark, Scratch(spark)
    ).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after deduplicating long lines found in three or more documents."""
    return deduplicate_lines(_read_texts(spark, data_dir), Scratch(spark)).select(
        "doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents using the corpus's source mixture and return the position of each piece."""
    documents = read_table(spark, data_dir, "documents")
    return pack_mixture(documents, standard_vocabulary(), Scratch(spark)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = _read_texts(spark, data_dir)
    return score_quality(documents, quality_model(documents, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= PASS_MARK).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return group_near_duplicates(_read_texts(spark, data_dir), Scratch(spark))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the deciding site ``rule`` or ``general_rule``."""
    rules = build_rule_table(spark, SITE_RULES, priority=1).union(
        build_rule_table(spark, GENERAL_RULES)
    )
    rule = F.col("rule")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules, Scratch(spark)).select(
        "page_id",
        "host",
        "path",
        F.when(rule.isin(*SITE_RULES), rule).alias("rule"),
        "verdict",
        F.when(rule.isin(*GENERAL_RULES), rule).alias("general_rule"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing passages that appear in an earlier document."""
    return remove_repeated_passages(
        _read_texts(spark, data_dir), Scratch(spark)
    ).select("doc_id", "n_words", "n_removed", sha256("text").alias("kept_sha256"))
