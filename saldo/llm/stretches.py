"""Find the spans of each text whose anchors also occur elsewhere.

Anchors are shuffled in binary packets, like the keys in :mod:`saldo.llm.repeats`, but include their
positions. Each repeated anchor is assigned a *source*: a smaller owner id that also contains it,
and its position there. Adjacent anchors at the same relative offset in the same source are merged
into a span that the source contains in full. A copied passage is therefore returned as a single
span, regardless of its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from saldo.llm import repeats
from saldo.llm.arrays import to_binary_array, from_binary_array, mix64, run_starts
from saldo.llm.repeats import bucket_count, group_by_bucket, partition_by_hash, rebatch

# ``sole`` is true if the owner has exactly one row, so ``place`` identifies a word unambiguously.
ANCHOR_DTYPE = np.dtype(
    [("key", "<u8"), ("owner", "<i8"), ("place", "<i4"), ("sole", "?")]
)
# Positions of a span's first and last anchors, and whether a smaller owner contains the whole span.
SPAN_DTYPE = np.dtype([("first", "<i4"), ("last", "<i4"), ("copied", "?")])

# An anchor with no source references itself.
_MATCH_DTYPE = np.dtype(
    [("owner", "<i8"), ("source", "<i8"), ("place", "<i4"), ("source_place", "<i4")]
)
_PACKET_SCHEMA = "bucket int, found boolean, records binary"
_RESULT_SCHEMA = "owner long, stretches binary"


def _to_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Combine the columns into a NumPy structured array."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def explode_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the span column from :func:`find_repeated_spans` into row indices and spans."""
    spans = spans.fill_null(b"")
    counts = pc.binary_length(spans).to_numpy() // SPAN_DTYPE.itemsize
    return np.repeat(np.arange(len(counts)), counts), from_binary_array(
        spans, SPAN_DTYPE
    )


def _match_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the matches for repeated anchors and the index of each key's canonical anchor.

    The canonical anchor is the first occurrence of the key with the smallest owner.
    """
    keys = np.ascontiguousarray(anchors["key"])
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    sizes = np.diff(starts, append=len(keys))
    canonical_idx = order[starts]
    is_repeated = sizes > 1

    order = order[is_repeated.repeat(sizes)]
    sizes = sizes[is_repeated]
    repeated = anchors.take(order)
    starts = np.cumsum(sizes) - sizes
    is_min_owner = repeated["owner"] == np.minimum.reduceat(
        repeated["owner"], starts
    ).repeat(sizes)
    canonical_idx[is_repeated] = np.minimum.reduceat(
        np.where(is_min_owner, order, len(keys)), starts
    )
    source_idx = canonical_idx[is_repeated].repeat(sizes)
    has_source = ~is_min_owner & repeated["sole"] & anchors["sole"][source_idx]
    source = anchors.take(np.where(has_source, source_idx, order))
    return (
        _to_records(
            _MATCH_DTYPE,
            repeated["owner"],
            source["owner"],
            repeated["place"],
            source["place"],
        ),
        canonical_idx,
    )


def _pack_packets(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Serialize records into packets, bucketing matches by owner and anchors by key.

    Packets are byte-transposed: the first byte of every record, then the second, and so on. This
    lets the shuffle compress the high bytes of owners and positions regardless of the bucket count.
    """
    is_match = records.dtype == _MATCH_DTYPE
    hashes = mix64(records["owner"].astype(np.uint64)) if is_match else records["key"]
    order, starts, bucket_ids = partition_by_hash(hashes, num_buckets)
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    payloads = [chunk.T.tobytes() for chunk in np.split(record_bytes, starts)[1:]]
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "found": np.full(len(starts), is_match),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_packets(packets: pa.Table, dtype: np.dtype) -> np.ndarray:
    payloads = (
        packets["records"]
        .filter(pc.equal(packets["found"], dtype == _MATCH_DTYPE))
        .to_pylist()
    )
    chunks = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in payloads
    ]
    return np.frombuffer(b"".join(chunk.T.tobytes() for chunk in chunks), dtype)


def _merge_adjacent_matches(matches: np.ndarray, anchor_length: int) -> pa.Table:
    """Merge each owner's overlapping or adjacent matches with the same source and shift."""
    shifts = matches["place"] - matches["source_place"]
    group_hashes = np.zeros(len(matches), np.uint64)
    for column in (matches["owner"], matches["source"], shifts):
        group_hashes = mix64(group_hashes + column.astype(np.uint64))
    # The hash is only a sort key. A collision can shorten spans but never makes them incorrect.
    order = np.argsort(group_hashes << 32 | matches["place"].astype(np.uint64))
    matches = matches.take(order)
    positions = matches["place"]
    gaps = np.diff(positions, prepend=positions[:1])
    segment_ids = np.cumsum((gaps < 0) | (gaps > anchor_length))
    starts = run_starts(matches["owner"], matches["source"], shifts[order], segment_ids)
    owners = matches["owner"][starts]
    sources = matches["source"][starts]
    last_positions = np.maximum.reduceat(positions, starts)
    spans = _to_records(SPAN_DTYPE, positions[starts], last_positions, sources < owners)

    order = np.argsort(owners)
    starts = run_starts(owners[order])
    spans_by_owner = to_binary_array(spans.take(order), np.append(starts, len(order)))
    return pa.table({"owner": owners[order[starts]], "stretches": spans_by_owner})


def find_repeated_spans(
    df: DataFrame,
    extract_anchors: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, ...]]
    ],
    anchor_length: int,
    expected_anchors: float,
) -> DataFrame:
    """Return each ``owner`` with repeated anchors and the spans covering them, as ``stretches``.

    ``extract_anchors`` maps a task's batches to the columns of :data:`ANCHOR_DTYPE`, for anchors of
    ``anchor_length`` words. See :func:`saldo.llm.repeats.find_repeats` for the other arguments.
    """
    batch_size = repeats.KEYS_AT_ONCE
    num_buckets = bucket_count(df, expected_anchors)

    def match_within_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in rebatch(extract_anchors(batches), batch_size):
            anchors = _to_records(ANCHOR_DTYPE, *columns)
            matches, canonical_idx = _match_anchors(anchors)
            yield _pack_packets(matches, num_buckets)
            yield _pack_packets(anchors.take(np.sort(canonical_idx)), num_buckets)

    def match_across_partitions(packets: pa.Table) -> pa.Table:
        matches, _ = _match_anchors(_unpack_packets(packets, ANCHOR_DTYPE))
        local_matches = packets.filter(packets["found"])
        global_matches = pa.table(_pack_packets(matches, num_buckets)).cast(
            local_matches.schema
        )
        return pa.concat_tables([local_matches, global_matches])

    def merge_by_owner(packets: pa.Table) -> pa.Table:
        return _merge_adjacent_matches(
            _unpack_packets(packets, _MATCH_DTYPE), anchor_length
        )

    packets_df = df.mapInArrow(match_within_partition, _PACKET_SCHEMA)
    matches_df = group_by_bucket(packets_df, num_buckets).applyInArrow(
        match_across_partitions, _PACKET_SCHEMA
    )
    return group_by_bucket(matches_df, num_buckets).applyInArrow(
        merge_by_owner, _RESULT_SCHEMA
    )
