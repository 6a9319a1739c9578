"""Distributed detection of 64-bit keys that belong to more than one owner.

A corpus has roughly one key per word, too many to shuffle as individual rows. Keys are instead
shuffled in *packets*: one row of packed keys and owners per hash bucket, with enough buckets that
each fits in a task. Each task deduplicates its keys map-side before the shuffle, so a hot key, such
as one found in a third of all documents, does not skew its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from saldo.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    mix64,
    run_starts,
)
from saldo.session import get_shuffle_partitions

# Approximate number of keys sorted at a time, both before and after the shuffle.
KEYS_AT_ONCE = 1_000_000

_PACKETS = "bucket int, found boolean, keys binary, owners binary"

Columns = tuple[np.ndarray, ...]
# Parallel arrays of keys (unsigned) and their owners (signed).
KeyOwnerPairs = tuple[np.ndarray, np.ndarray]
# Selects the key-owner pairs to report, given each pair's owner and its key's min and max owners.
Rule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def held_by_another(
    _: np.ndarray, least: np.ndarray, greatest: np.ndarray
) -> np.ndarray:
    """Match every owner of a key that has more than one distinct owner."""
    return least != greatest


def held_by_smaller(owners: np.ndarray, least: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Match every owner of a key except the smallest."""
    return owners > least


def _find_repeated_keys(
    keys: np.ndarray, owners: np.ndarray, rule: Rule
) -> tuple[KeyOwnerPairs, KeyOwnerPairs]:
    """Return the pairs that match ``rule``, and each distinct key with its smallest owner."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    sorted_owners = owners[order]
    run_lengths = np.diff(starts, append=len(keys))
    least = np.minimum.reduceat(sorted_owners, starts).repeat(run_lengths)
    greatest = np.maximum.reduceat(sorted_owners, starts).repeat(run_lengths)
    match_idx = order[rule(sorted_owners, least, greatest)]
    # Restore input order so that each owner's keys are contiguous and owners compress in the shuffle.
    distinct_idx = np.sort(
        np.maximum.reduceat(np.where(sorted_owners == least, order, -1), starts)
    )
    return (keys[match_idx], owners[match_idx]), (
        keys[distinct_idx],
        owners[distinct_idx],
    )


def _distinct_pairs(keys: np.ndarray, owners: np.ndarray) -> KeyOwnerPairs:
    order = np.lexsort((keys, owners))
    order = order[run_starts(keys[order], owners[order])]
    return keys[order], owners[order]


def partition_by_hash(
    hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that group hashes by bucket, and each group's offset and bucket id."""
    bucket = (hashes >> 32) * num_buckets >> 32
    packed = np.sort(bucket << 32 | np.arange(len(hashes), dtype=np.uint64))
    order = packed.astype(np.uint32)
    bucket = (packed >> 32).astype(np.int32)
    starts = run_starts(bucket)
    return order, starts, bucket[starts]


def _pack_packets(
    keys: np.ndarray, owners: np.ndarray, num_buckets: int, found: bool
) -> pa.RecordBatch:
    """Pack pairs into one row per bucket, partitioned by owner if ``found``, otherwise by key."""
    if found:
        keys, owners = _distinct_pairs(keys, owners)
    order, starts, bucket = partition_by_hash(
        mix64(owners.view(np.uint64)) if found else keys, num_buckets
    )
    bounds = np.append(starts, len(keys))
    return pa.record_batch(
        {
            "bucket": bucket,
            "found": np.full(len(starts), found),
            "keys": to_binary_array(keys[order], bounds),
            "owners": to_binary_array(owners[order], bounds),
        }
    )


def _unpack_packets(packets: pa.Table) -> KeyOwnerPairs:
    return from_binary_array(packets["keys"], np.uint64), from_binary_array(
        packets["owners"], np.int64
    )


def _concat_parts(parts: Iterable[Columns]) -> Columns:
    return tuple(map(np.concatenate, zip(*parts)))


def rebatch(batches: Iterable[Columns], size: int) -> Iterator[Columns]:
    """Combine batches so that all but the last have at least ``size`` rows."""
    buffer, num_rows = [], 0
    for columns in batches:
        buffer.append(columns)
        num_rows += len(columns[0])
        if num_rows >= size:
            yield _concat_parts(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield _concat_parts(buffer)


def bucket_count(df: DataFrame, expected_keys: float) -> int:
    """Return a bucket count large enough that each bucket fits in one task."""
    return max(
        get_shuffle_partitions(df.sparkSession), math.ceil(expected_keys / KEYS_AT_ONCE)
    )


def group_by_bucket(packets: DataFrame, num_buckets: int) -> GroupedData:
    """Group packets by bucket, with one partition per bucket."""
    return packets.repartitionById(num_buckets, "bucket").groupBy("bucket")


def find_repeats(
    df: DataFrame,
    extract_pairs: Callable[[Iterator[pa.RecordBatch]], Iterator[KeyOwnerPairs]],
    rule: Rule,
    expected_keys: float,
) -> DataFrame:
    """Return each ``owner`` matched by ``rule``, with its distinct matching ``keys``.

    ``extract_pairs`` converts a partition's rows to keys and owners. ``expected_keys`` is a rough
    key count that sets the number of buckets and does not affect the result. A retried task must
    receive its rows in the same order, as it does when reading from files or after a sort.
    """
    batch_size = KEYS_AT_ONCE
    num_buckets = bucket_count(df, expected_keys)

    def match_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, owners in rebatch(extract_pairs(batches), batch_size):
            matches, deduplicated = _find_repeated_keys(keys, owners, rule)
            yield _pack_packets(*matches, num_buckets, found=True)
            yield _pack_packets(*deduplicated, num_buckets, found=False)

    def match_across_partitions(packets: pa.Table) -> pa.Table:
        matches, _ = _find_repeated_keys(
            *_unpack_packets(packets.filter(~pc.field("found"))), rule
        )
        matches = _concat_parts(
            [matches, _unpack_packets(packets.filter(pc.field("found")))]
        )
        return pa.table(_pack_packets(*matches, num_buckets, found=True))

    def group_by_owner(packets: pa.Table) -> pa.Table:
        keys, owners = _distinct_pairs(*_unpack_packets(packets))
        starts = run_starts(owners)
        key_lists = to_list_array(keys.view(np.int64), np.append(starts, len(keys)))
        return pa.table({"owner": owners[starts], "keys": key_lists})

    map_output = df.mapInArrow(match_within_partition, _PACKETS)
    matched = group_by_bucket(map_output, num_buckets).applyInArrow(
        match_across_partitions, _PACKETS
    )
    return group_by_bucket(matched, num_buckets).applyInArrow(
        group_by_owner, "owner long, keys array<long>"
    )
