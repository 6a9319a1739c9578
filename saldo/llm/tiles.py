"""Compare a group's *probe* documents with all its others, without materializing every pair.

Each group is split into *tiles* of bounded size, which tasks process one at a time. The first pass
reads only signatures and keeps documents within the Hamming radius of another. Only these
candidates are joined to their texts for the second pass, which verifies edges on the full shingle
sets. Pairs already connected within a tile are skipped, so it emits fewer edges than documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, repeat
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.arrays import counts_to_offsets, slice_batches
from saldo.llm.shingles import Shingling
from saldo.llm.signatures import to_symbol_matrix
from saldo.operators.skew import skewed_join
from saldo.sources.scratch import Scratch

# Approximate number of probes per tile, and of partners to compare them with.
TILE_SIDE = 256

_ROWS_PER_BATCH = 10_000
_LAST_RANK = 2**63 - 1


class _TileEntry(NamedTuple):
    """A vertex in a tile. Probes pair only with higher-``rank`` partners to avoid duplicate pairs."""

    tile: int
    probe: int
    rank: int
    vertex: int
    label: int
    size: int
    shared: int
    signature: np.ndarray
    shingles: np.ndarray | None


_PLACE = _TileEntry._fields[:5]


def _intersection_size(first: np.ndarray, second: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    return np.count_nonzero(
        second.take(second.searchsorted(first), mode="clip") == first
    )


def _to_record_batches(
    rows: Iterator[tuple], names: Iterable[str]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)], list(names)
        )


@dataclass(frozen=True)
class SimilarityMatcher:
    """Finds near-duplicate shingle sets within tiles.

    Two sets match if their signatures are within Hamming distance ``radius`` and their Jaccard
    similarity is at least ``percent`` percent.
    """

    shingling: Shingling
    percent: int
    radius: int

    def _seats(self, batch: pa.RecordBatch) -> Iterator[_TileEntry]:
        shingle_sets = repeat(None)
        if "text" in batch.column_names:
            shingles, sizes = self.shingling.sets(batch["text"])
            shingle_sets = np.split(shingles, counts_to_offsets(sizes)[1:-1])
        scalar_columns = [batch[name].to_pylist() for name in _TileEntry._fields[:-2]]
        return map(
            _TileEntry,
            *scalar_columns,
            to_symbol_matrix(batch["signature"]),
            shingle_sets,
        )

    def _tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[list[_TileEntry]]:
        entries = (entry for batch in batches for entry in self._seats(batch))
        return (list(tile) for _, tile in groupby(entries, attrgetter("tile")))

    def _similar(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * overlap >= self.percent * (total_size - overlap)

    def _candidates(
        self, tile: list[_TileEntry]
    ) -> Iterator[tuple[_TileEntry, list[_TileEntry]]]:
        """Yield each probe with the partners that pass the Hamming radius and Jaccard upper bound.

        Probes with no such partners are skipped.
        """
        partners = [entry for entry in tile if not entry.probe]
        ranks, sizes, shared_counts, signatures = (
            np.array([getattr(entry, name) for entry in partners])
            for name in ("rank", "size", "shared", "signature")
        )
        for probe in (entry for entry in tile if entry.probe and partners):
            within_radius = (
                np.count_nonzero(signatures != probe.signature, axis=1) <= self.radius
            )
            passes_bound = self._similar(
                np.minimum(shared_counts, probe.shared), sizes + probe.size
            )
            if candidate_idx := np.flatnonzero(
                within_radius & passes_bound & (probe.rank < ranks)
            ).tolist():
                yield probe, [partners[i] for i in candidate_idx]

    def _with_candidates(self, tile: list[_TileEntry]) -> set[tuple]:
        candidates = self._candidates(tile)
        return {
            entry[: len(_PLACE)]
            for probe, partners in candidates
            for entry in (probe, *partners)
        }

    def _links(self, tile: list[_TileEntry]) -> Iterator[tuple[int, int]]:
        components = {entry.label: {entry.label} for entry in tile}
        for probe, partners in self._candidates(tile):
            for partner in partners:
                if partner.label in components[probe.label]:
                    continue
                if self._similar(
                    _intersection_size(probe.shingles, partner.shingles),
                    probe.size + partner.size,
                ):
                    merged = components[probe.label] | components[partner.label]
                    components.update(dict.fromkeys(merged, merged))
                    yield probe.vertex, partner.vertex

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Return the tile assignments of entries that belong to a candidate pair."""
        assignments = (
            assignment
            for tile in self._tiles(batches)
            for assignment in self._with_candidates(tile)
        )
        return _to_record_batches(assignments, _PLACE)

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs and return a spanning forest of each tile's matches."""
        edges = (
            edge
            for tile in self._tiles(slice_batches(batches))
            for edge in self._links(tile)
        )
        return _to_record_batches(edges, ("src", "dst"))


def _assign_tiles(df: DataFrame) -> DataFrame:
    """Hash every row into a partner block, and every probe into a probe block as well.

    Each combination of a probe block and a partner block forms a tile.
    """
    is_probe_side = F.col("probe") == 1
    probe_blocks, partner_blocks = (
        F.ceil(F.col(name) / TILE_SIDE) for name in ("probes", "everyone")
    )
    block_id = F.pmod(
        F.xxhash64("vertex"),
        F.when(is_probe_side, probe_blocks).otherwise(partner_blocks),
    )
    other_block_ids = F.sequence(
        F.lit(0), F.when(is_probe_side, partner_blocks).otherwise(probe_blocks) - 1
    )
    block_pair = F.when(is_probe_side, F.array(block_id, "other")).otherwise(
        F.array("other", block_id)
    )
    return (
        df.withColumn(
            "probe", F.explode(F.sequence(F.lit(0), F.col("is_probe").cast("long")))
        )
        .withColumn("other", F.explode(other_block_ids))
        .withColumn("tile", F.xxhash64("group", block_pair))
        .withColumn(
            "rank", F.when(F.col("is_probe"), F.col("label")).otherwise(_LAST_RANK)
        )
    )


def _partition_by_tile(entries_df: DataFrame) -> DataFrame:
    """Repartition by tile and sort in a total order, so task retries produce the same edges."""
    return entries_df.repartition("tile").sortWithinPartitions(
        "tile", "probe", "vertex"
    )


def link_probes(
    groups_df: DataFrame,
    members_df: DataFrame,
    matcher: SimilarityMatcher,
    scratch: Scratch,
) -> DataFrame:
    """Materialize enough ``src``/``dst`` edges to connect all labels linked by a probe match.

    ``groups_df`` has the columns ``group``, ``vertex``, ``label`` and ``is_probe``, and every group
    must contain a probe. ``members_df`` provides each vertex's ``size``, ``shared`` shingle count,
    ``signature`` and ``text``.
    """
    sizes_df = groups_df.groupBy("group").agg(
        F.count_if("is_probe").alias("probes"), F.count("*").alias("everyone")
    )
    large_groups_df = scratch.store(sizes_df.where(F.col("everyone") > TILE_SIDE))
    sketches_df = members_df.select("vertex", "size", "shared", "signature")
    sized_df = skewed_join(
        groups_df, large_groups_df, "group", "vertex", how="left"
    ).fillna(1, sizes_df.columns[1:])
    entries_df = _assign_tiles(sized_df.join(sketches_df, "vertex")).select(
        *_PLACE, *sketches_df.columns[1:]
    )
    candidates_df = _partition_by_tile(entries_df).mapInArrow(
        matcher.screen, ", ".join(f"{n} long" for n in _PLACE)
    )
    with_texts_df = candidates_df.join(
        members_df.select(*sketches_df.columns, "text"), "vertex"
    )
    return scratch.store(
        _partition_by_tile(with_texts_df).mapInArrow(
            matcher.confirm, "src long, dst long"
        )
    )
