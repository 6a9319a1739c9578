"""Pack documents into training sequences that each have the same mixture of sources.

Each source's tokens are queued and scheduled by deficit round-robin (Shreedhar and Varghese,
1996). In each round a queue's deficit grows by its quantum, which is its share of a sequence. The
queue emits as many whole tokens as the deficit allows and carries over the remainder. The output
stream is split into sequences, so only the last one needs padding.

Documents can be split at any token, so after r rounds a queue has emitted ``floor(r * quantum)``
tokens. Each task can therefore compute its starting deficits independently, and the result matches
a single sequential pass regardless of how the corpus is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    enumerate_lists,
    from_binary_array,
    run_starts,
    slices,
)
from saldo.llm.rows import row_key
from saldo.llm.tokens import Vocabulary, tokenize
from saldo.operators.ordered import with_running_total
from saldo.sources.scratch import Scratch

SEQUENCE_TOKENS = 2048
# Without targets, this many of the largest sources get a dedicated queue; the rest share one.
OWN_QUEUES = 64

_PIECES = (
    "doc_id long, source string, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class RoundRobinSchedule:
    """Deficit round-robin schedule given each queue's token ``totals`` and per-round ``quanta``."""

    totals: np.ndarray
    quanta: np.ndarray

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after the given number of rounds."""
        return np.minimum(rounds * self.quanta[queue], self.totals[queue]).astype(
            np.int64
        )

    def round_of(self, queue: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return the round in which a queue emits a token, correcting off-by-one rounding."""
        estimate = np.ceil((token + 1) / self.quanta[queue]).astype(np.int64) - 1
        return (
            estimate
            + (self.sent(queue, estimate + 1) <= token)
            - (self.sent(queue, estimate) > token)
        )

    def turns(
        self, queue: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split documents, given as ``[start, end)`` token ranges of their queues, into turns.

        A turn is the part of a document emitted in one round. Returns each turn's document index,
        output position and length.
        """
        first_round = self.round_of(queue, start)
        turn_counts = np.minimum(
            self.round_of(queue, end - 1) - first_round + 1, end - start
        )
        doc_idx, turn_idx = enumerate_lists(turn_counts)
        queue, start, end = queue[doc_idx], start[doc_idx], end[doc_idx]
        # A queue with a quantum below 1 emits one token at a time and skips rounds.
        is_slow = self.quanta[queue] < 1
        rounds = np.where(
            is_slow,
            self.round_of(queue, start + turn_idx),
            first_round[doc_idx] + turn_idx,
        )
        sent_before = self.sent(queue, rounds)
        turn_start = np.maximum(sent_before, start)
        output_offset = sum(
            self.sent(q, rounds + (q < queue)) for q in range(len(self.totals))
        )
        length = np.minimum(self.sent(queue, rounds + 1), end) - turn_start
        return doc_idx, output_offset + turn_start - sent_before, length


def _split_into_pieces(
    batch: pa.RecordBatch, schedule: RoundRobinSchedule, size: int, dtype: str
) -> pa.RecordBatch:
    """Split turns at sequence boundaries and merge a document's adjacent turns in a sequence."""
    doc_tokens = batch["doc_tokens"].to_numpy()
    end = batch["running_total"].to_numpy()
    doc_idx, position, length = schedule.turns(
        batch["queue"].to_numpy(), end - doc_tokens, end
    )
    sequence_counts = np.where(
        length > 0, (position + length - 1) // size - position // size + 1, 0
    )
    turn_idx, piece_idx = enumerate_lists(sequence_counts)
    doc_idx = doc_idx[turn_idx]
    sequence = position[turn_idx] // size + piece_idx
    starts = np.maximum(position[turn_idx], sequence * size)
    bounds = counts_to_offsets(
        np.minimum((position + length)[turn_idx], (sequence + 1) * size) - starts
    )
    run_start_idx = run_starts(doc_idx, sequence, starts - bounds[:-1])
    doc_idx = doc_idx[run_start_idx]
    bounds = np.append(bounds[run_start_idx], bounds[-1])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "source": batch["source"].take(doc_idx),
            "start": bounds[:-1] - counts_to_offsets(doc_tokens)[doc_idx],
            "length": np.diff(bounds),
            "ids": to_binary_array(
                from_binary_array(batch["ids"], dtype).astype("<u4"), bounds
            ),
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": sequence[run_start_idx],
            "offset": starts[run_start_idx] % size,
        }
    )


def _largest_sources(tokenized: DataFrame) -> list[str | None]:
    sizes = tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    return [
        row.source for row in sizes.orderBy(F.desc("tokens"), "source").take(OWN_QUEUES)
    ]


def _queue_index(sources: list[str | None]) -> Column:
    cases = [
        F.when(F.col("source").eqNullSafe(name), queue)
        for queue, name in enumerate(sources)
    ]
    return F.coalesce(*cases, F.lit(len(sources)))


def pack_mixture(
    documents: DataFrame,
    vocabulary: Vocabulary,
    scratch: Scratch,
    targets: Mapping[str | None, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Split documents into pieces that fill sequences according to per-``source`` ``targets``.

    A target is a source's share of a sequence. Sources without a target share one queue, weighted
    by their share of the corpus, and all targets are then normalised to sum to 1. By default every
    sequence has the same source mixture as the corpus. No token is dropped or duplicated: when a
    queue is exhausted, the others take up its share proportionally. Each queue emits its documents
    in id order.

    Each piece has its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` within
    the document, its ``length``, its ``ids`` as little-endian unsigned 32-bit integers, and its
    ``sequence_id`` and ``offset``. Null or empty text yields only the end-of-document token. A null
    source is treated like any other source. Duplicate rows are all packed, and rows with a null id
    come first in their queue.
    """
    if targets and min(targets.values()) <= 0:
        raise ValueError(
            "every target must be positive; filter out a source that is not wanted"
        )
    keyed = documents.select(row_key(), F.col("source").cast("string"), "text")
    tokenized = scratch.store(
        tokenize(keyed, vocabulary).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    sources = list(targets) if targets else _largest_sources(tokenized)
    queued = tokenized.select(
        _queue_index(sources).alias("queue"), "row_key.*", "serial", "doc_tokens"
    )
    queue_sizes = dict(queued.groupBy("queue").sum("doc_tokens").collect())
    totals = np.array([queue_sizes.get(queue, 0) for queue in range(len(sources) + 1)])
    shares = totals / max(totals.sum(), 1)
    if targets:
        shares[:-1] = np.where(totals[:-1] > 0, list(targets.values()), 0)
    schedule = RoundRobinSchedule(
        totals, sequence_tokens * shares / (shares.sum() or 1)
    )
    dtype = vocabulary.dtype

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["ids"]):
                yield _split_into_pieces(batch[part], schedule, sequence_tokens, dtype)

    sort_columns = ["id", "content", "serial"]
    positions = with_running_total(
        queued, ["queue"], sort_columns, "doc_tokens", scratch
    )
    return (
        tokenized.select(F.col("row_key.id").alias("doc_id"), "source", "ids", "serial")
        .join(
            positions.select("serial", "queue", "doc_tokens", "running_total"), "serial"
        )
        .mapInArrow(split_batches, _PIECES)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and its pieces' ``lengths``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded = F.rpad(token_ids, 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little")))
    lengths = sorted_pieces["length"].alias("lengths")
    return pieces.groupBy("sequence_id").agg(padded.alias("ids"), lengths)
