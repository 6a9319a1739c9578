"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
See each stage's operator for how nulls, empty texts and duplicate rows are handled. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.decontamination import flag_contamination
from saldo.llm.lines import deduplicate_lines
from saldo.llm.near_duplicates import drop_near_duplicates
from saldo.llm.packing import pack_mixture
from saldo.llm.quality import score_quality
from saldo.llm.queries import PASS_MARK, quality_model, read_table, standard_vocabulary
from saldo.llm.rows import restore_columns, stash_columns
from saldo.sources.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with no words.

    If no document has a training label, all documents are kept.
    """
    scored_df = score_quality(stash_columns(docs, "text"), quality_model(docs, sf_dir))
    return restore_columns(
        scored_df.where(F.col("score") >= PASS_MARK), docs, {"text": F.col("text")}
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Rows left with empty text are kept."""
    deduped_df = deduplicate_lines(
        stash_columns(docs, "doc_id", "text"), Scratch(spark)
    )
    length_update = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return restore_columns(deduped_df, docs, {"text": F.col("text"), **length_update})


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs, Scratch(spark))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = flag_contamination(
        stash_columns(docs, "doc_id", "text"), benchmark_df, Scratch(spark)
    )
    return restore_columns(flagged_df.where(~F.col("contaminated")), docs, {})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack sequences that match the source mixture and return their segments with token ids."""
    segments_df = pack_mixture(docs, standard_vocabulary(), Scratch(spark))
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is checkpointed as Parquet on shared storage and read back by the next
    stage, so losing an executor never requires recomputing more than one stage.
    """
    scratch = Scratch(spark)
    raw_df = docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = scratch.store(stage(spark, docs, sf_dir))
        if docs is not raw_df:
            scratch.discard(docs)
        docs = result_df
    return docs
