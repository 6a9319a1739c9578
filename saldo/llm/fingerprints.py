"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, 2017).

Texts that compress well together share many dictionary phrases. A MinHash signature of the phrase
set therefore approximates compression-based similarity, in any language and without tokenization.
Compare fingerprints with :func:`saldo.llm.signatures.likeness`.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.arrays import counts_to_offsets, slices, span_hashes
from saldo.llm.signatures import min_hash

SYMBOLS = 128


def phrase_lengths(data: bytes) -> list[int]:
    """Return LZ78 phrase lengths. Each phrase is the shortest prefix not yet in the dictionary.

    The lengths sum to ``len(data)``, so the last phrase may duplicate an earlier one.
    """
    lengths: list[int] = []
    node = root = {}
    length = 0
    for byte in data:
        length += 1
        if byte in node:
            node = node[byte]
        else:
            node[byte] = {}
            lengths.append(length)
            node, length = root, 0
    if length:
        lengths.append(length)
    return lengths


def _compute_fingerprints(texts: pa.Array, num_symbols: int) -> pa.Array:
    encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
    parses = [phrase_lengths(data) for data in encoded]
    offsets = counts_to_offsets(np.fromiter(chain.from_iterable(parses), np.int64))
    hashes = span_hashes(
        np.frombuffer(b"".join(encoded), np.uint8), offsets[:-1], offsets[1:]
    )
    return min_hash(hashes, np.array([len(parse) for parse in parses]), num_symbols)


def with_fingerprints(
    documents: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    num_symbols: int = SYMBOLS,
) -> DataFrame:
    """Add a MinHash signature of the LZ78 phrases in each text's UTF-8 bytes, without a shuffle.

    The fingerprint depends only on the full text, so identical texts match regardless of id. Null
    is treated as empty text, whose fingerprint is all zeros.
    """

    @F.arrow_udf("array<long>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_fingerprints(texts[chunk], num_symbols)
                for chunk in slices(texts)
            ]
        )

    return documents.withColumn(output_col, fingerprint(text_col))
