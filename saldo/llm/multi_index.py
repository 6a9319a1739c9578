"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) of MinHash signatures.

Signatures are split into m chunks. By the pigeonhole principle, if two signatures differ in fewer
than m * (e + 1) symbols, some chunk contains at most e mismatches. One key is generated for each
chunk and each choice of e symbols to omit from it, so any two signatures within that distance
share a key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa

from saldo.llm.arrays import mix64
from saldo.llm.repeats import KeyOwnerPairs
from saldo.llm.signatures import to_symbol_matrix

_SIGNATURE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Index of length-``symbols`` signatures, allowing ``errors`` mismatches per chunk."""

    symbols: int
    chunks: int
    errors: int = 1

    def __post_init__(self) -> None:
        if self.symbols // self.chunks <= self.errors:
            raise ValueError("a chunk must have more symbols than it may have errors")

    @classmethod
    def for_similarity(
        cls,
        similarity: float,
        symbols: int = 160,
        errors: int = 1,
        miss_rate: float = 3e-5,
    ) -> MultiIndex:
        """Build an index for the given similarity threshold.

        A pair exactly at the threshold falls outside the radius with probability at most
        ``miss_rate``. That probability drops steeply for more similar pairs.
        """
        probabilities = (
            math.comb(symbols, d) * (1 - similarity) ** d * similarity ** (symbols - d)
            for d in range(symbols + 1)
        )
        radius = sum(cdf < 1 - miss_rate for cdf in accumulate(probabilities))
        return cls(symbols, radius // (errors + 1) + 1, errors)

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of index keys per signature."""
        width = self.symbols // self.chunks
        chunks = [
            range(chunk * width, (chunk + 1) * width) for chunk in range(self.chunks)
        ]
        subsets = np.array(
            [c for chunk in chunks for c in combinations(chunk, width - self.errors)]
        )
        keys = mix64(np.arange(1, len(subsets) + 1, dtype=np.uint64))
        for positions in subsets.T:
            keys = mix64(keys + signatures[:, positions])
        return keys

    def holdings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[KeyOwnerPairs]:
        """Yield the index keys of each ``signature``, paired with the row's ``owner``."""
        for batch in batches:
            for start in range(0, len(batch), _SIGNATURE_BATCH_SIZE):
                rows = batch.slice(start, _SIGNATURE_BATCH_SIZE)
                keys = self.keys(to_symbol_matrix(rows["signature"]))
                yield keys.ravel(), rows["owner"].to_numpy().repeat(keys.shape[1])
