"""Test that the k-NN quality classifier matches brute force and generalises to unseen documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saldo.llm.quality import (
    NEIGHBOURS,
    SIMILARITY_SHARPNESS,
    fit_neighbours,
    score_quality,
)
from saldo.llm.queries import is_held_out, quality_scores, read_table
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    random_words,
    text,
    add_colliding_columns,
)
from tests.support import make_dataframe, collect_sorted_rows


def generate_document(seed):
    """Return prose for even seeds and one of three kinds of low-quality text for odd seeds."""
    words = random_words(seed, 20 + seed % 40)
    low_quality_variants = [
        [f"{w.upper()}!!" for w in words],
        [f"{w} |" for w in words],
        sorted(words[:4] * 9),
    ]
    return text(low_quality_variants[seed % 3] if seed % 2 else words)


def labels(spark, rows):
    return make_dataframe(spark, "doc_id long, label int", rows)


@pytest.fixture(scope="module")
def model(spark):
    train_df = documents(spark, [(n, generate_document(n)) for n in range(100)])
    return fit_neighbours(
        train_df, labels(spark, [(n, 1 - n % 2) for n in range(900)]), 60
    )


def test_model_caps_sample_size_and_classifies_unseen_texts(model):
    assert len(model.labels) == 60
    scores = model.scores(pa.array([generate_document(n) for n in range(100, 400)]))
    assert (scores >= 0.5).tolist() == [n % 2 == 0 for n in range(100, 400)]


def test_blockwise_scores_match_brute_force_knn(model):
    mixed_texts = pa.array(
        [f"{generate_document(n)} {generate_document(n + 1)}" for n in range(100, 400)]
    )
    for vector, score in zip(
        model.embed(mixed_texts), model.scores(mixed_texts), strict=True
    ):
        similarities, neighbour_labels = np.array(
            sorted(zip(model.vectors @ vector, model.labels))[-NEIGHBOURS:]
        ).T
        assert score == pytest.approx(
            np.average(neighbour_labels, weights=similarities**SIMILARITY_SHARPNESS),
            abs=1e-3,
        )


def test_handles_edge_case_rows(spark):
    good = generate_document(0)
    bad = generate_document(1)
    ambiguous = "1 2 3 4"
    rows = [
        (1, None),
        (2, " "),
        *[(3, good)] * 2,
        (4, bad),
        (None, bad),
        (5, ambiguous),
        (6, ambiguous),
    ]
    rows.append((7, text(random_words("long", 200_000))))
    label_rows = [
        (1, 1),
        (2, 1),
        (3, 1),
        (3, 1),
        (4, 0),
        (4, None),
        (None, 1),
        (5, 0),
        (6, 1),
    ]
    input_df = add_colliding_columns(documents(spark, rows))
    scored_df = score_quality(
        input_df, fit_neighbours(input_df, labels(spark, label_rows))
    )
    actual = collect_sorted_rows(scored_df.select("doc_id", F.round("score", 2)))
    assert actual == [
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 0),
        (5, 0.5),
        (6, 0.5),
        (7, 1),
        (None, 0),
    ]
    assert_colliding_columns_preserved(scored_df)


def test_scores_default_to_one_half_without_labels(spark):
    input_df = documents(spark, [(1, "some text"), (2, None)])
    scored_df = score_quality(input_df, fit_neighbours(input_df, labels(spark, [])))
    assert collect_sorted_rows(scored_df.select("doc_id", "score")) == [
        (1, 0.5),
        (2, 0.5),
    ]


def test_predicts_held_out_labels_without_leakage(spark, datasets, tmp_path):
    labels_df = read_table(spark, datasets["medium"], "labels")
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{datasets['medium']}/documents.parquet"
    )
    predictions_df = (
        quality_scores(spark, str(tmp_path)).where("held_out").join(labels_df, "doc_id")
    )
    accuracy_col = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    assert (
        min(
            accuracy
            for _, accuracy in collect_sorted_rows(
                predictions_df.groupBy("quality").agg(accuracy_col)
            )
        )
        >= 0.95
    )
