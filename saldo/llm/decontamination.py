"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced *seed* is a hash of the words that a fixed mask selects from a window of text; the other
words may differ (Ma, Tromp and Li, 2002). Document seeds are joined with benchmark seeds, and each
hit is verified by comparing the surrounding words. The masks guarantee that no overlap is missed.
A size-capped Bloom filter drops nearly all corpus seeds before the join, so the texts are read
once and never shuffled, regardless of benchmark size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saldo.llm.arrays import (
    UNPUNCTUATED,
    Words,
    matrix_to_list_array,
    slice_batches,
    window_hashes,
)
from saldo.llm.rows import restore_columns, row_key, stash_columns
from saldo.operators.skew import HotKeys, broadcast_if_small
from saldo.sources.scratch import Scratch

# Roughly 20 MB of seeds, including their context.
MAX_BROADCAST_SEEDS = 100_000
# Caps the Bloom filter at 32 MB. Overfilling it only lets more false positives into the join.
MAX_FILTER_LONGS = 1 << 22

# For each of these shifts, a seed sets one bit in its 64-bit Bloom filter block.
_PROBES = (34, 40, 46, 52, 58)
_SEEDS_PER_BATCH = 50_000


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Positions outside either text count as mismatches. An item too short to meet the rule must match
    in full, and items with fewer than ``min_words`` are ignored. Word comparison ignores case and
    ASCII punctuation. In ``masks``, a 1 marks a word included in the seed.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(covered.isdisjoint(mismatches) for covered in placements):
                raise ValueError(
                    f"the masks miss an overlap that differs at {mismatches}"
                )
        if self.window - self.lead > self.min_words or self.window + self.lead > 63:
            raise ValueError(
                "the shortest mask must fit min_words, and the context 63 words"
            )

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets selected by each mask."""
        masks = [mask.strip("0") for mask in self.masks]
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"] for mask in masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - 1 - min(offsets[-1] for offsets in self.offsets)

    def holds(self, left: Column, right: Column, item_word_count: Column) -> Column:
        """Check whether the contexts of two matching seeds satisfy the overlap rule."""
        bits = [
            F.when((left[i] == right[i]) & (left[i] != 0), 1 << i).otherwise(0)
            for i in range(self.lead + self.window)
        ]
        min_matches = F.least(F.lit(self.window - self.substitutions), item_word_count)

        def has_enough_matches(match_bits: Column) -> Column:
            windows = [
                F.shiftright(match_bits, start) for start in range(self.lead + 1)
            ]
            counts = [
                F.bit_count(w.bitwiseAND((1 << self.window) - 1)) for w in windows
            ]
            return F.array_max(F.array(*counts)) >= min_matches

        # Bind the bitmask once as a lambda argument. Inlining it per window would fail to compile.
        return F.exists(F.array(sum(bits, F.lit(0).cast("long"))), has_enough_matches)


def _extract_seeds(
    texts: DataFrame, rule: OverlapRule, seed_filter: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Extract seeds from each ``text``, keeping those at the indices ``seed_filter`` returns.

    Each row has the text's ``owner`` and word count (``words``), the seed's ``start`` and ``end``
    word offsets, and its ``context``: the hashes of all words that a window containing the seed
    can cover, zero-padded outside the text.
    """
    context_offsets = np.arange(-rule.lead, rule.window)

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words.of(pc.utf8_lower(batch["text"]), UNPUNCTUATED)
        hashes = words.hashes()
        for mask_index, offsets in enumerate(rule.offsets):
            window_starts = np.flatnonzero(words.begins_window(offsets[-1] + 1))
            seeds = window_hashes(hashes, window_starts, offsets) + np.uint64(
                mask_index
            )
            indices = seed_filter(seeds)
            for chunk in np.split(
                indices, range(_SEEDS_PER_BATCH, len(indices), _SEEDS_PER_BATCH)
            ):
                positions = window_starts[chunk]
                start = words.place[positions]
                count = words.counts[words.text[positions]]
                context = hashes.take(positions[:, None] + context_offsets, mode="clip")
                context[
                    (context_offsets < -start[:, None])
                    | (context_offsets >= (count - start)[:, None])
                ] = 0
                columns = {
                    "owner": batch["owner"].take(words.text[positions]),
                    "seed": seeds[chunk].view(np.int64),
                    "start": start,
                    "end": start + offsets[-1] + 1,
                    "words": count,
                    "context": matrix_to_list_array(context.view(np.int64)),
                }
                yield pa.record_batch(columns)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            seeds for batch in slice_batches(batches) for seeds in process_batch(batch)
        )

    schema = StructType.fromDDL(
        "seed long, start long, end long, words long, context array<long>"
    )
    return texts.mapInArrow(
        process_partition, StructType([texts.schema["owner"], *schema])
    )


def _build_bloom_filter(
    seeds: DataFrame, count: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of ``seeds`` and return a function that probes it.

    The function takes an array of seeds and returns the indices of those that may be present, with
    no false negatives and few false positives.
    """
    size = min(1 << (2 * count).bit_length(), MAX_FILTER_LONGS)
    bits = [
        F.expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")
        for shift in _PROBES
    ]
    populated_blocks = (
        seeds.groupBy(F.col("seed").bitwiseAND(size - 1).alias("slot"))
        .agg(F.bit_or(reduce(Column.bitwiseOR, bits)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(size, np.int64)
    bitset[populated_blocks["slot"].to_numpy()] = populated_blocks["bits"].to_numpy()
    broadcast_bitset = seeds.sparkSession.sparkContext.broadcast(bitset)

    def probe_filter(candidates: np.ndarray) -> np.ndarray:
        candidates = candidates.view(np.int64)
        blocks = broadcast_bitset.value.take(candidates & (size - 1))
        indices = np.flatnonzero(blocks)
        for shift in _PROBES:
            indices = indices[
                blocks[indices] >> (candidates[indices] >> shift & 63) & 1 == 1
            ]
        return indices

    return probe_filter


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, scratch: Scratch, rule: OverlapRule
) -> DataFrame:
    items = benchmark.select(F.col("item_id").alias("owner"), "text")
    item_seeds = scratch.store(
        _extract_seeds(items, rule, lambda seeds: np.arange(len(seeds)))
        .where(F.col("words") >= rule.min_words)
        .select("seed", F.struct("owner", "start", "words", "context").alias("item"))
    )
    seed_count = item_seeds.count()
    texts = documents.select(row_key().alias("owner"), "text")
    doc_seeds = _extract_seeds(texts, rule, _build_bloom_filter(item_seeds, seed_count))
    if seed_count <= MAX_BROADCAST_SEEDS:
        hits = doc_seeds.join(F.broadcast(item_seeds), "seed")
    else:
        doc_seeds = scratch.store(doc_seeds)
        hits = HotKeys.of(doc_seeds, "seed").join(
            doc_seeds, item_seeds, "seed", "owner", "start"
        )
    return (
        hits.where(
            rule.holds(F.col("context"), F.col("item.context"), F.col("item.words"))
        )
        .groupBy(
            F.col("owner").alias("row_key"),
            F.col("item.owner").alias("item_id"),
            (F.col("start") - F.col("item.start")).alias("shift"),
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    rule: OverlapRule = OverlapRule(),
) -> DataFrame:
    """Find overlaps between documents and a ``benchmark`` with ``item_id`` and ``text`` columns.

    Returns one row per ``doc_id``, ``item_id`` and alignment. The word range from ``start`` to
    ``end`` (exclusive) spans the document's verified seeds and aligns with the item at
    ``item_start``. Null and empty texts never match. Null ids are preserved, and duplicate rows in
    either input are reported once.
    """
    return _compute_overlaps(documents, benchmark, scratch, rule).select(
        F.col("row_key.id").alias("doc_id"),
        "item_id",
        "start",
        "end",
        (F.col("start") - F.col("shift")).alias("item_start"),
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    rule: OverlapRule = OverlapRule(),
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (items matched) and ``overlap_words`` (longest overlap).

    Each row is checked on its own text as in :func:`find_overlaps`, regardless of its id, and all
    rows are returned. Items with a null id count as a single item.
    """
    overlap_stats = scratch.store(
        _compute_overlaps(documents, benchmark, scratch, rule)
        .groupBy("row_key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max(F.col("end") - F.col("start")).alias("overlap_words"),
        )
    )
    counts = {name: F.coalesce(name, F.lit(0)) for name in ("n_items", "overlap_words")}
    return restore_columns(
        stash_columns(documents, row_key()).join(
            broadcast_if_small(overlap_stats), "row_key", "left"
        ),
        documents,
        {"contaminated": F.col("n_items").isNotNull(), **counts},
    )
