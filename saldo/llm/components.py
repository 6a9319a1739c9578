"""Connected components of the document graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from saldo.operators.graph import connected_components
from saldo.sources.scratch import Scratch

# 16 MB of edges.
LINKS_PER_TASK = 1_000_000


def _min_component_labels(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each vertex with its component's minimum, using union-find with path compression."""
    vertices, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a = endpoints[: len(src)]
    b = endpoints[len(src) :]
    parent = np.arange(len(vertices))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a][unmerged], parent[b][unmerged]
    return vertices, vertices[parent]


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.concat_batches(edge_batches).columns
        )
        yield pa.record_batch(
            list(_min_component_labels(*endpoints)), ["vertex", "label"]
        )


def label_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``vertex`` with the ``label`` of its connected component.

    ``edges`` is a materialized DataFrame with ``src`` and ``dst`` columns. The label is one of the
    component's vertices. Graphs with at most ``LINKS_PER_TASK`` edges are labelled in a single
    task; larger ones use iterative distributed contraction.
    """
    if edges.count() > LINKS_PER_TASK:
        return scratch.store(connected_components(edges, scratch))
    coalesced = edges.select("src", "dst").coalesce(1)
    return scratch.store(
        coalesced.mapInArrow(_label_partition, "vertex long, label long")
    )
