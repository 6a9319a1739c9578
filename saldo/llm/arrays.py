"""Splitting and hashing many texts at once, inside a task, without a Python loop over words."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, which bounds a task's temporary arrays.
SLICE_BYTES = 1 << 20
# A row counts as this much more than its text, so that a slice of empty texts is bounded too.
_ROW_BYTES = 512

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _spelling(separators: str, fold_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


# Ways to read words: byte translations that turn every separator into a space.
VERBATIM = _spelling(string.whitespace, fold_case=False)
CASE_FOLDED = _spelling(string.whitespace, fold_case=True)
UNPUNCTUATED = _spelling(string.whitespace + string.punctuation, fold_case=True)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several lists starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_lists(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of lists of these lengths, the number of its list and its place there."""
    lists = np.repeat(np.arange(len(counts)), counts)
    return lists, np.arange(len(lists)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places at which any of the columns differs from the place before, the first included."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of the lists between consecutive bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def list_sizes(lists: pa.Array) -> np.ndarray:
    """The length of each list of a column, and 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """An Arrow column with one list for each row of a matrix."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow column of the raw bytes of the values between consecutive bounds."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """All the values that :func:`as_binaries` put into a column."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def slices(*columns: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut columns of texts into stretches of about ``size`` bytes. No text is ever split."""
    weights = sum(pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns)
    cuts = [
        *run_starts(counts_to_offsets(weights + _ROW_BYTES)[:-1] // size).tolist(),
        len(weights),
    ]
    return map(slice, cuts, cuts[1:])


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of ``text``."""
    return (
        batch[part] for batch in batches for part in slices(batch["text"], size=size)
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, of any length, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(eights[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)])

    lengths = ends - starts
    hashes = read(starts, lengths) + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    span, step = enumerate_lists(further)
    span, skip = long[span], 8 * (step + 1)
    rest = mix64(
        read(starts[span] + skip, lengths[span] - skip) + skip.astype(np.uint64)
    )
    hashes[long] += np.add.reduceat(rest, counts_to_offsets(further)[:-1])
    return hashes


def window_hashes(
    hashes: np.ndarray, at: np.ndarray, offsets: Iterable[int]
) -> np.ndarray:
    """For each place, one hash of the sequence of hashes at the given offsets from it."""
    combined = np.zeros(len(at), np.uint64)
    for offset in offsets:
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset:].take(at)
    return mix64(combined)


def isin_per_row(hashes: np.ndarray, rows: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each hash is in the list of its row. A null list holds nothing."""

    def marked(values: np.ndarray, numbers: np.ndarray) -> pa.Array:
        return pa.array(
            values.view(np.uint64) + numbers.astype(np.uint64) * _HASH_MULTIPLIER
        )

    list_numbers = np.repeat(np.arange(len(lists)), list_sizes(lists))
    listed = marked(lists.flatten().to_numpy(), list_numbers)
    return pc.is_in(marked(hashes, rows), listed).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """The words of several texts, laid end to end.

    Word i is ``data[starts[i]:ends[i]]``, followed by a space, and is the word at ``place[i]`` of
    text number ``text[i]``. ``counts`` has the number of words of each text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    text: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, spelling: bytes = VERBATIM) -> Words:
        """Split texts, of which a null has no words."""
        closed = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        text_bounds = counts_to_offsets(pc.binary_length(closed).to_numpy())
        raw = closed.buffers()[2][: int(text_bounds[-1])].to_pybytes()
        data = np.frombuffer(raw.translate(spelling), np.uint8)
        edges = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        counts = np.diff(np.searchsorted(starts, text_bounds))
        return cls(data, starts, ends, counts, *enumerate_lists(counts))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def begins_window(self, length: int) -> np.ndarray:
        """Whether each word is the first of ``length`` consecutive words of its text."""
        return self.place + length <= np.repeat(self.counts, self.counts)

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text as its kept words, joined by one space."""
        marks = np.zeros(len(self.data) + 1, np.int8)
        starts = self.starts[kept]
        ends = self.ends[kept] + 1
        marks[starts] = 1
        marks[ends] -= 1
        chosen = self.data[np.cumsum(marks[:-1], dtype=np.int8).view(bool)]
        first_words = np.searchsorted(self.text[kept], np.arange(len(self.counts) + 1))
        spaced = to_binary_array(chosen, counts_to_offsets(ends - starts)[first_words])
        return pc.ascii_rtrim(spaced.view(pa.string()), " ")
