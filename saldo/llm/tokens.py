"""Encode documents as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from saldo.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    list_sizes,
    slice_batches,
    slices,
)

# A task clears its cache of word parts once it exceeds this many entries (about 30 MB).
REMEMBERED_PARTS = 1_000_000

_SLICE_BYTES = 4 << 20

# A plain word is a run of Latin-1 letters (the stem), optionally followed by punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = "!#$%&*,.:;?"
_PLAIN_WORD = f"^(?P<stem>[{_LETTERS}]+)(?P<marks>[{_MARKS}]*)$"
_SAMPLE = [
    "It's",
    "a",
    "-",
    "12",
    "Été.",
    _LETTERS,
    *[f"end{mark}{mark}." for mark in _MARKS],
]


class _Encoder:
    """Per-task tokenizer with a cache of encoded word parts.

    Many tokenizers ignore whitespace and case, and encode each word and its trailing punctuation
    independently. If a sample confirms that this one does, only uncached parts are encoded, which
    produces the same ids many times faster.
    """

    def __init__(self, tokenizer_json: str, dtype: str) -> None:
        # Each task has one core, so the library's threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._dtype = dtype
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = str.maketrans(
            {letter: self._spelling(letter) for letter in _LETTERS}
        )
        self._forget()
        sample = pa.array(
            [f" {space.join(_SAMPLE)}{space}" for space in string.whitespace]
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._in_parts = self._by_parts(sample) == self._whole(sample) and not any(
            re.search(rf"\s|^[{_LETTERS}{_MARKS}]+$", token) for token in added_tokens
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        texts = texts.cast(pa.string()).fill_null("")
        return self._by_parts(texts) if self._in_parts else self._whole(texts)

    def _spelling(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            text
            if pre_tokenizer is None
            else "".join(p for p, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _forget(self) -> None:
        self._parts = pa.array([""])
        self._part_ids = self._whole(self._parts)

    def _as_column(self, id_lists: Iterable[list[int]]) -> pa.Array:
        ids, offsets = array("I"), [0]
        for id_list in id_lists:
            ids.extend(id_list)
            offsets.append(len(ids))
        return to_list_array(np.array(ids, self._dtype), np.array(offsets))

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = (encode(texts[chunk].to_pylist()) for chunk in slices(texts))
        return self._as_column(encoding.ids for batch in batches for encoding in batch)

    def _learn(self, parts: pa.Array) -> None:
        """Encode and cache word parts. Stems skip pre-tokenization and go directly to the model."""
        is_stem = pc.match_substring_regex(parts, f"^[{_LETTERS}]+$")
        stems = parts.filter(is_stem)
        non_stems = parts.filter(pc.invert(is_stem))
        normalized = (
            stem.translate(self._spellings)
            for stem in stems.to_numpy(zero_copy_only=False)
        )
        encoded = map(self._tokenizer.model.tokenize, normalized)
        stem_ids = self._as_column([token.id for token in tokens] for tokens in encoded)
        self._parts = pa.concat_arrays([self._parts, stems, non_stems])
        self._part_ids = pa.concat_arrays(
            [self._part_ids, stem_ids, self._whole(non_stems)]
        )

    def _recalled(self, parts: pa.Array) -> pa.Array:
        parts = parts.dictionary_encode()
        cache_idx = np.full(len(parts.dictionary), -1)

        def scan_cache(start: int) -> None:
            """Hash the batch's few parts and scan the cache, which is cheaper than the reverse."""
            part_idx = (
                pc.index_in(self._parts[start:], parts.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            cache_idx[part_idx[part_idx >= 0]] = start + np.flatnonzero(part_idx >= 0)

        if len(self._parts) > REMEMBERED_PARTS:
            self._forget()
        num_cached = len(self._parts)
        scan_cache(0)
        self._learn(parts.dictionary.filter(cache_idx < 0))
        scan_cache(num_cached)
        return self._part_ids.take(cache_idx[parts.indices.to_numpy()])

    def _by_parts(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        num_distinct = len(words.dictionary)
        stems, punctuation = pc.extract_regex(words.dictionary, _PLAIN_WORD).flatten()
        parts = [
            pc.coalesce(pc.ascii_lower(stems), words.dictionary),
            punctuation.fill_null(""),
        ]
        interleaved = pa.concat_arrays(parts).take(
            np.arange(2 * num_distinct).reshape(2, num_distinct).T.ravel()
        )
        ids_by_word = _concat_lists(
            self._recalled(interleaved), 2 * np.arange(num_distinct + 1)
        )
        return _concat_lists(
            ids_by_word.take(words.indices), counts_to_offsets(list_sizes(word_lists))
        )


def _concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(
        lists.flatten().to_numpy(), counts_to_offsets(list_sizes(lists))[offsets]
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition``, the end-of-document id, and a dtype that fits all ids."""

    definition: str
    end_id: int
    dtype: str

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Vocabulary:
        """Load a tokenizer file on the driver; executors do not need access to it."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, "<u2" if max_id < 1 << 16 else "<u4")


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and add the token count as ``doc_tokens``.

    The end-of-document id is appended and included in the count. Ids are stored as the raw bytes
    of an array of the vocabulary's dtype. A null text is treated as empty.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(vocabulary.definition, vocabulary.dtype)
        for batch in slice_batches(batches, _SLICE_BYTES):
            id_lists = encoder.encode(batch["text"])
            offsets = counts_to_offsets(list_sizes(id_lists))
            ids = np.insert(
                id_lists.flatten().to_numpy(), offsets[1:], vocabulary.end_id
            )
            offsets += np.arange(len(offsets))
            batch = batch.drop_columns("text").append_column(
                "ids", to_binary_array(ids, offsets)
            )
            yield batch.append_column("doc_tokens", pa.array(np.diff(offsets)))

    token_fields = StructType.fromDDL("ids binary, doc_tokens long")
    return documents.mapInArrow(
        encode_partition, StructType([*documents.drop("text").schema, *token_fields])
    )
