"""Word shingle sets for measuring document similarity."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.llm.arrays import (
    CASE_FOLDED,
    Words,
    to_binary_array,
    counts_to_offsets,
    enumerate_lists,
    mix64,
    run_starts,
    slice_batches,
    slices,
    window_hashes,
)
from saldo.llm.repeats import KeyOwnerPairs
from saldo.llm.signatures import min_hash


@dataclass(frozen=True)
class Shingling:
    """Converts each text to a set of shingles: 64-bit hashes of its n-grams of length ``words``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    length produces a single shingle, and a text with no words produces the empty set.
    """

    words: int = 5

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted shingle set, concatenated into one array, and the set sizes."""
        words = Words.of(texts, CASE_FOLDED)
        padded_counts = np.maximum(words.counts, self.words)
        offsets = counts_to_offsets(padded_counts)
        hashes = np.zeros(padded_counts.sum(), np.uint64)
        hashes[offsets[words.text] + words.place] = words.hashes()
        shingle_counts = np.where(words.counts > 0, padded_counts - self.words + 1, 0)
        text_idx, positions = enumerate_lists(shingle_counts)
        shingles = window_hashes(
            hashes, offsets[text_idx] + positions, range(self.words)
        )
        for start, end in pairwise(counts_to_offsets(shingle_counts).tolist()):
            shingles[start:end].sort()
        distinct_idx = run_starts(text_idx, shingles)
        return shingles[distinct_idx], np.bincount(
            text_idx[distinct_idx], minlength=len(texts)
        )

    def holdings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[KeyOwnerPairs]:
        """Yield the shingles of each ``text``, paired with the row's ``owner``."""
        for batch in slice_batches(batches):
            shingles, sizes = self.sets(batch["text"])
            yield shingles, batch["owner"].to_numpy().repeat(sizes)

    def _sketches(self, texts: pa.Array, num_symbols: int) -> pa.Array:
        shingles, sizes = self.sets(texts)
        sums = np.zeros((len(texts), 2), np.uint64)
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        for half, values in enumerate([shingles, mix64(shingles)]):
            sums[sizes > 0, half] = np.add.reduceat(values, starts)
        digests = to_binary_array(sums.ravel(), 2 * np.arange(len(texts) + 1))
        return pa.StructArray.from_arrays(
            [sizes, digests, min_hash(shingles, sizes, num_symbols)],
            ["size", "digest", "signature"],
        )

    def sketch(self, text: Column | str, num_symbols: int) -> Column:
        """Return a struct of the shingle set's ``size``, 128-bit ``digest`` and ``signature``."""

        @F.arrow_udf("size long, digest binary, signature array<long>")
        def sketch(texts: pa.Array) -> pa.Array:
            sketches = [
                self._sketches(texts[chunk], num_symbols) for chunk in slices(texts)
            ]
            return pa.concat_arrays(sketches)

        return sketch(text)
