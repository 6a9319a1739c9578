"""Deduplicate substrings across documents using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences produce every
residue. For any two equal windows, some shift smaller than the period therefore moves both starts
to cover positions (Burkhardt and Kärkkäinen, 2003). This makes it sufficient to hash
*anchors*: shorter windows taken only at cover positions (three in seven for 13-word windows).

Anchors shared by two documents are extended to the full windows around them. A window inside a
contiguous run of anchors shared with a single earlier document is a known duplicate, so only the
remaining windows are compared. These always include a window's occurrence in the earliest document,
so no duplicate is missed. Additional copies of a passage only add the windows at its boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.arrays import (
    Words,
    counts_to_offsets,
    isin_per_row,
    slice_batches,
    slices,
    window_hashes,
)
from saldo.llm.repeats import Columns, KeyOwnerPairs, find_repeats, held_by_smaller
from saldo.llm.rows import restore_columns, stash_columns
from saldo.llm.stretches import find_repeated_spans, explode_spans
from saldo.operators.skew import broadcast_if_small
from saldo.sources.scratch import Scratch

WINDOW = 13

# Estimate for prose, including the trailing space. Only used to size the shuffles.
_BYTES_PER_WORD = 6


def difference_cover(period: int) -> set[int]:
    """Return a difference cover modulo ``period``, with about ``sqrt(2 * period)`` residues."""
    step = math.isqrt(period // 2) + 1
    cover = {
        position % period
        for position in (*range(step), *range(0, period // 2 + step, step))
    }
    for residue in sorted(cover, reverse=True):
        remaining = cover - {residue}
        if len({(a - b) % period for a in remaining for b in remaining}) == period:
            cover = remaining
    return cover


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside any ``[start, end)`` interval."""
    start_counts = np.bincount(starts, minlength=size + 1)
    end_counts = np.bincount(np.maximum(starts, ends), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


@dataclass(frozen=True)
class Anchoring:
    """Per-partition steps of substring deduplication, for windows of ``window`` words."""

    window: int

    @property
    def period(self) -> int:
        """The cover's period. Longer ones give fewer but shorter anchors, so more chance matches."""
        return (self.window + 1) // 2

    @property
    def length(self) -> int:
        """The anchor length in words."""
        return self.window - self.period + 1

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the hash, owner, position and ``sole`` (unique owner id) flag of every anchor."""
        in_cover = np.isin(np.arange(self.period), list(difference_cover(self.period)))
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            is_anchor = in_cover[words.place % self.period] & words.begins_window(
                self.length
            )
            starts = np.flatnonzero(is_anchor)
            keys = window_hashes(words.hashes(), starts, range(self.length))
            row_idx = words.text[starts]
            has_unique_id = batch["sole"].to_numpy(zero_copy_only=False)
            yield keys, batch["owner"].to_numpy()[row_idx], words.place[starts].astype(
                np.int32
            ), has_unique_id[row_idx]

    def _windows(
        self, words: Words, stretches: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of known duplicate windows and of candidate windows.

        Known duplicates lie inside a copied span. Candidates are the other windows around any span.
        """
        row_idx, spans = explode_spans(stretches)
        offsets = counts_to_offsets(words.counts)[row_idx]
        counts = words.counts[row_idx]

        def mask_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            bounds = (
                offsets + np.clip(positions, 0, counts) for positions in (starts, ends)
            )
            return _coverage_mask(len(words.text), *bounds)

        start = spans["first"]
        end = spans["last"] + 1
        max_shift = self.period - 1
        is_copied = mask_intervals(
            start, np.where(spans["copied"], end - max_shift, start)
        )
        overlaps_span = mask_intervals(start - max_shift, end) & words.begins_window(
            self.window
        )
        return np.flatnonzero(is_copied), np.flatnonzero(overlaps_span & ~is_copied)

    def extensions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[KeyOwnerPairs]:
        """Yield the hash and owner of each candidate window that still needs to be compared."""
        for batch in slice_batches(raw_batch.drop_null() for raw_batch in batches):
            words = Words.of(batch["text"])
            _, candidate_starts = self._windows(words, batch["stretches"])
            owners = batch["owner"].to_numpy()[words.text[candidate_starts]]
            yield window_hashes(
                words.hashes(), candidate_starts, range(self.window)
            ), owners

    def without(
        self, texts: pa.Array, stretches: pa.Array, repeated_keys: pa.Array
    ) -> pa.Array:
        """Remove the windows that lie inside a copied span or whose hash is in ``repeated_keys``."""
        words = Words.of(texts)
        copied_starts, candidate_starts = self._windows(words, stretches)
        keys = window_hashes(words.hashes(), candidate_starts, range(self.window))
        starts = np.concatenate(
            [
                copied_starts,
                candidate_starts[
                    isin_per_row(keys, words.text[candidate_starts], repeated_keys)
                ],
            ]
        )
        is_removed = _coverage_mask(len(words.text), starts, starts + self.window)
        removed_counts = np.bincount(words.text[is_removed], minlength=len(texts))
        return pa.StructArray.from_arrays(
            [words.joined(~is_removed), words.counts, removed_counts],
            ["text", "n_words", "n_removed"],
        )


def remove_repeated_passages(
    documents: DataFrame, scratch: Scratch, window_size: int = WINDOW
) -> DataFrame:
    """Remove each run of ``window_size`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched by
    64-bit hash against the original input. The output has the remaining words joined by single
    spaces as ``text``, the original word count as ``n_words``, and ``n_removed``.

    A null text has no words and becomes empty. Duplicates within a document are kept. Rows that
    share an id are all returned and are not deduplicated against each other. Rows with a null id
    are excluded from matching and keep all their words.
    """
    anchoring = Anchoring(window_size)
    stashed_df = stash_columns(
        documents, F.col("doc_id").cast("long").alias("owner"), "text"
    )
    texts_df = stashed_df.select("owner", "text")
    text_bytes = F.sum(F.octet_length("text")).alias("size")
    sizes_df = scratch.store(
        texts_df.dropna().groupBy("owner").agg(F.count("*").alias("rows"), text_bytes)
    )
    expected_words = (sizes_df.agg(F.sum("size")).first()[0] or 0) / _BYTES_PER_WORD
    expected_anchors = (
        expected_words * len(difference_cover(anchoring.period)) / anchoring.period
    )
    duplicate_ids_df = broadcast_if_small(sizes_df.where(F.col("rows") > 1))
    flagged_df = (
        texts_df.dropna()
        .join(duplicate_ids_df, "owner", "left")
        .select("owner", "text", F.isnull("rows").alias("sole"))
    )
    spans_df = scratch.store(
        find_repeated_spans(
            flagged_df, anchoring.anchors, anchoring.length, expected_anchors
        )
    )
    # Leave the texts unfiltered so this join and the final one can reuse the same shuffle.
    anchored_df = texts_df.join(spans_df, "owner", "left").sortWithinPartitions("owner")
    repeats_df = find_repeats(
        anchored_df, anchoring.extensions, held_by_smaller, expected_anchors
    )

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove_windows(texts: pa.Array, spans: pa.Array, keys: pa.Array) -> pa.Array:
        results = [
            anchoring.without(texts[chunk], spans[chunk], keys[chunk])
            for chunk in slices(texts)
        ]
        return pa.concat_arrays(results)

    joined_df = stashed_df.join(spans_df, "owner", "left").join(
        repeats_df, "owner", "left"
    )
    result_columns = {
        name: F.col("cut")[name] for name in ("text", "n_words", "n_removed")
    }
    return restore_columns(
        joined_df.withColumn("cut", remove_windows("text", "stretches", "keys")),
        documents,
        {
            "doc_id": F.col("owner").cast(documents.schema["doc_id"].dataType),
            **result_columns,
        },
    )
