"""b-bit MinHash signatures (Li and König, 2010), with b = 16.

For each of several permutations, a signature stores a 16-bit hash (a *symbol*) of the set's
minimum element. The fraction of matching symbols estimates the Jaccard similarity of two sets.
In a DataFrame, a signature is an array of longs with four symbols packed into each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.llm.arrays import counts_to_offsets, mix64, matrix_to_list_array

SYMBOLS_PER_LONG = 4

_LOW_BITS = 0x7FFF_7FFF_7FFF_7FFF
_UNSIGNED_HIGH_BITS = 0x0000_8000_8000_8000


def min_hash(hashes: np.ndarray, set_sizes: np.ndarray, num_symbols: int) -> pa.Array:
    """Compute a signature for each set concatenated in ``hashes``. Empty sets get all zeros."""
    if num_symbols <= 0 or num_symbols % SYMBOLS_PER_LONG:
        raise ValueError(f"a signature needs a multiple of {SYMBOLS_PER_LONG} symbols")
    non_empty = set_sizes > 0
    starts = counts_to_offsets(set_sizes)[:-1][non_empty]
    elements = (hashes >> 32).astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, num_symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    permuted = np.empty_like(elements)
    minima = np.empty((num_symbols, len(starts)), np.uint32)
    for symbol_idx, multiplier in enumerate(multipliers):
        np.multiply(elements, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=minima[symbol_idx])
    signatures = np.zeros((len(set_sizes), num_symbols), np.uint16)
    signatures[non_empty] = mix64(minima.T.astype(np.uint64)) >> 48
    return matrix_to_list_array(signatures.view(np.int64))


def to_symbol_matrix(signatures: pa.Array) -> np.ndarray:
    """Convert a non-empty signature column to a matrix with one row of symbols per signature."""
    return signatures.flatten().to_numpy().view(np.uint16).reshape(len(signatures), -1)


def _count_differing_symbols(first: Column, second: Column) -> Column:
    """Count differing symbols in two longs by flagging each in its top bit, without overflow."""
    difference = first.bitwiseXOR(second)
    borrowed = F.lit(_UNSIGNED_HIGH_BITS) - difference.bitwiseAND(_LOW_BITS)
    top_bits = (
        borrowed.bitwiseXOR(_UNSIGNED_HIGH_BITS)
        .bitwiseOR(difference)
        .bitwiseAND(~_LOW_BITS)
    )
    return F.bit_count(top_bits)


def hamming_distance(first: Column | str, second: Column | str) -> Column:
    """Return the number of symbols that differ between two signatures of equal length."""
    return F.aggregate(
        F.zip_with(first, second, _count_differing_symbols),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def likeness(first: Column | str, second: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching symbols, from 0 to 1."""
    return 1 - hamming_distance(first, second) / (F.size(first) * SYMBOLS_PER_LONG)


def to_hex(signature: Column | str) -> Column:
    """Format a signature as a lowercase hex string with four digits per symbol."""
    return F.lower(
        F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )
