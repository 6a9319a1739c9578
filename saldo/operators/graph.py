"""Graph algorithms on a DataFrame of directed edges from ``src`` to ``dst``.

One vertex may be incident to a third of all edges, so no step collects a vertex's edges in one
task. The iterative algorithms checkpoint each iteration to shared storage, which truncates the
lineage and limits recomputation after an executor failure to the current iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.operators.keyed import union_all
from saldo.operators.skew import (
    MAX_BROADCAST_ROWS,
    SLICE,
    HotKeys,
    join_strategy,
    skewed_join,
)
from saldo.sources.scratch import Scratch

EDGES_PER_PARTITION = 4_000_000
HOPS_PER_WRITE = 12


class OutEdges:
    """Edges partitioned by source and cached, so that a traversal shuffles only the vertices.

    Edges of high-degree vertices are salted across partitions. Use as a context manager to
    unpersist the cache on exit. Lost cache partitions are recomputed from the input edges.
    """

    def __init__(self, edges: DataFrame) -> None:
        spark = edges.sparkSession
        self._hubs = HotKeys.of(edges, "src")
        num_partitions = max(
            spark.sparkContext.defaultParallelism, edges.count() // EDGES_PER_PARTITION
        )
        self._edges = (
            self._hubs.deal(edges, "src", "dst")
            .repartition(num_partitions, "src", SLICE)
            .sortWithinPartitions("src", SLICE)
            .persist()
        )

    def __enter__(self) -> OutEdges:
        return self

    def __exit__(self, *_: object) -> None:
        self._edges.unpersist()

    def leaving(self, vertices: DataFrame) -> DataFrame:
        """Join ``vertices`` to their outgoing edges on ``src``, keeping the other columns."""
        return self._edges.join(self._hubs.copy(vertices, "src"), ["src", SLICE])


def _bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge once per endpoint, with ``vertex``, ``neighbour`` and an ``outgoing`` flag."""
    is_outgoing = F.col("outgoing")
    return edges.withColumn("outgoing", F.explode(F.lit([True, False]))).withColumns(
        {
            "vertex": F.when(is_outgoing, F.col("src")).otherwise(F.col("dst")),
            "neighbour": F.when(is_outgoing, F.col("dst")).otherwise(F.col("src")),
        }
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .distinct()
    )


def _join_vertex_attribute(
    edges: DataFrame, vertices: DataFrame, size: int, column: str, *group_cols: str
) -> DataFrame:
    """Add a vertex attribute to each edge as ``src_<column>`` and ``dst_<column>``.

    ``size`` is the row count of ``vertices`` and determines the join strategy.
    """
    strategy = join_strategy(size, edges, "src", "dst")
    for endpoint in ("src", "dst"):
        lookup = vertices.withColumnsRenamed(
            {"vertex": endpoint, column: f"{endpoint}_{column}"}
        )
        edges = strategy.join(edges, lookup, [endpoint, *group_cols], "src", "dst")
    return edges


def _merge_targets(
    edges: DataFrame, seed: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Return each vertex's contraction target as its ``label``, along with the vertex count.

    Vertices get pseudo-random priorities, and each points to the neighbour with the lowest value.
    The label is that neighbour or the vertex it points to, whichever has the lower value. This
    gives a whole star, or two vertices that point to each other, the same label.
    """

    def priority(vertex_col: str) -> Column:
        return F.xxhash64(F.lit(seed), vertex_col)

    pointers = scratch.store(
        _bidirectional_edges(edges)
        .groupBy("vertex")
        .agg(F.min_by("neighbour", priority("neighbour")).alias("first"))
    )
    num_vertices = pointers.count()
    next_pointers = pointers.select(
        F.col("vertex").alias("first"), F.col("first").alias("second")
    )
    first_if_preferred = F.when(priority("first") < priority("second"), F.col("first"))
    labels = scratch.store(
        join_strategy(num_vertices, pointers, "first")
        .join(pointers, next_pointers, "first", "vertex")
        .select("vertex", first_if_preferred.otherwise(F.col("second")).alias("label"))
    )
    scratch.discard(pointers)
    return labels, num_vertices


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the connected component ``label`` of each ``vertex`` that has a neighbour.

    Edge direction is ignored. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    each iteration removes a constant fraction of the vertices on average, so a chain of
    n vertices takes O(log n) iterations, each on a smaller graph.
    """
    remaining_edges = scratch.store(_to_undirected(edges))
    contractions = []
    for seed in count():
        contractions.append(_merge_targets(remaining_edges, seed, scratch))
        relabelled = _join_vertex_attribute(
            remaining_edges, *contractions[-1], "label"
        ).select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst"))
        contracted = scratch.store(_to_undirected(relabelled))
        scratch.discard(remaining_edges)
        remaining_edges = contracted
        if remaining_edges.isEmpty():
            break

    # Propagate the final labels back from the most contracted graph to the original one.
    labels, num_vertices = contractions.pop()
    for prev_labels, prev_num_vertices in reversed(contractions):
        final_labels = labels.select(
            F.col("vertex").alias("label"), F.col("label").alias("final")
        )
        labels = (
            join_strategy(num_vertices, prev_labels, "label")
            .join(prev_labels, final_labels, "label", "vertex", how="left")
            .select("vertex", F.coalesce("final", "label").alias("label"))
        )
        num_vertices = prev_num_vertices
    return labels


def page_rank(
    edges: DataFrame, iterations: int, damping: float, scratch: Scratch
) -> DataFrame:
    """Compute the weighted PageRank ``score`` and total ``weight_in`` of each ``vertex``.

    Edges must have a ``weight`` column. The scores of dangling vertices (those without outgoing
    edges) are redistributed across all vertices, so scores sum to 1.
    """
    edges = scratch.store(edges)
    is_outgoing = F.col("outgoing")
    weight = F.col("weight")
    vertices = scratch.store(
        _bidirectional_edges(edges)
        .groupBy("vertex")
        .agg(
            F.sum(F.when(is_outgoing, weight).otherwise(0)).alias("weight_out"),
            F.sum(F.when(~is_outgoing, weight).otherwise(0)).alias("weight_in"),
        )
    )
    num_vertices = max(vertices.count(), 1)
    is_dangling = F.col("weight_out") == 0
    score = F.col("score")
    scores = vertices.withColumn("score", F.lit(1 / num_vertices))
    with OutEdges(edges) as out_edges:
        for _ in range(iterations):
            score_per_weight = scores.where(~is_dangling).select(
                F.col("vertex").alias("src"),
                (score / F.col("weight_out")).alias("offer"),
            )
            contributions = out_edges.leaving(score_per_weight).select(
                F.col("dst").alias("vertex"),
                (damping * weight * F.col("offer")).alias("score"),
            )
            dangling_mass = (
                scores.where(is_dangling)
                .agg(F.coalesce(F.sum(score), F.lit(0.0)))
                .scalar()
            )
            base_scores = scores.withColumn(
                "score", (1 - damping + damping * dangling_mass) / num_vertices
            )
            scores = scratch.store(
                union_all([base_scores, contributions])
                .groupBy("vertex")
                .agg(
                    *[
                        F.sum(name).alias(name)
                        for name in ("weight_out", "weight_in", "score")
                    ]
                )
            )
            scratch.discard(vertices)
            vertices = scores
    scratch.discard(edges)
    return scores.select("vertex", "score", "weight_in")


def _best_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the minimum ``time`` and ``hops`` per vertex.

    A vertex is marked ``fresh`` if only fresh rows have its minimum time.
    """
    min_time = F.min("time")
    settled_time = F.min(F.when(~F.col("fresh"), F.col("time")))
    is_improved = settled_time.isNull() | (min_time < settled_time)
    return arrivals.groupBy("vertex").agg(
        min_time.alias("time"), F.min("hops").alias("hops"), is_improved.alias("fresh")
    )


def _advanced(frontier: DataFrame, edges: DataFrame, hops: range) -> DataFrame:
    """Expand the frontier over ``hops`` in one query plan and return the :func:`_best_arrivals`.

    ``edges`` should already be materialised.
    """
    out_edges = edges.withColumnRenamed("time", "leaves")
    join_condition = (
        (F.col("vertex") == F.col("src"))
        & F.col("fresh")
        & (F.col("leaves") >= F.col("time"))
    )
    hot_keys = None if edges.count() <= MAX_BROADCAST_ROWS else HotKeys.of(edges, "src")
    if hot_keys:
        out_edges = hot_keys.deal(out_edges, "src", "dst", "leaves").withColumnRenamed(
            SLICE, "slice"
        )
        join_condition &= F.col(SLICE) == F.col("slice")
    else:
        out_edges = F.broadcast(out_edges)
    for hop in hops:
        candidates = F.expr(
            f"stack(2, vertex, time, hops, false, dst, leaves, {hop}, true)"
        )
        frontier = _best_arrivals(
            (hot_keys.copy(frontier, "vertex") if hot_keys else frontier)
            .join(out_edges, join_condition, "left")
            .select(candidates.alias("vertex", "time", "hops", "fresh"))
            .dropna(subset="vertex")
        )
    return frontier


def earliest_arrivals(
    edges: DataFrame, origins: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find the vertices reachable from ``origins`` along paths with non-decreasing ``time``.

    An origin is a ``vertex`` with its earliest departure ``time``. Every other reachable vertex
    is returned with the earliest arrival ``time`` and the minimum ``hops`` over all paths. Hop n
    expands only the frontier: the ``fresh`` vertices, whose arrival time improved at hop n - 1.
    The search ends when the frontier is empty. Every few hops, the best arrivals are checkpointed
    and the edges that can no longer improve one are pruned.
    """
    arrivals = scratch.store(
        origins.selectExpr("vertex", "time", "0 AS hops", "true AS fresh")
    )
    stale_checkpoints = []
    for first_hop in count(1, HOPS_PER_WRITE):
        reached = arrivals.select(
            F.col("vertex").alias("dst"), F.col("time").alias("reached")
        )
        edges = scratch.store(
            skewed_join(edges, reached, "dst", "src", "time", how="left")
            .where(F.isnull("reached") | (F.col("time") < F.col("reached")))
            .drop("reached")
        )
        expanded = _advanced(
            arrivals.where("fresh"), edges, range(first_hop, first_hop + HOPS_PER_WRITE)
        )
        settled = arrivals.withColumn("fresh", F.lit(False))
        updated_arrivals = scratch.store(_best_arrivals(settled.unionByName(expanded)))
        for checkpoint in (arrivals, *stale_checkpoints):
            scratch.discard(checkpoint)
        arrivals = updated_arrivals
        stale_checkpoints = [edges]
        if arrivals.where("fresh").isEmpty():
            break
    return arrivals.where(F.col("hops") > 0).drop("fresh")


def three_cycles(edges: DataFrame, scratch: Scratch, *group_cols: str) -> DataFrame:
    """Return each cycle ``a -> b -> c -> a`` once, with the total ``weight`` of its edges.

    Each group in ``group_cols`` is a separate graph, which must have no duplicate edges or
    self-loops. Vertices are ranked by degree, and adjacency lists hold only higher-ranked
    neighbours. With m edges, a list has at most sqrt(2m) entries, and a hub's is nearly empty.
    A cycle is found at the edge opposite its highest-ranked vertex by intersecting two adjacency
    lists, which avoids generating pairs of neighbours.
    """
    edges = scratch.store(edges)
    degrees = scratch.store(
        _bidirectional_edges(edges)
        .groupBy("vertex", *group_cols)
        .agg(F.count("*").alias("degree"))
    )
    dst_ranks_higher = F.struct("src_degree", "src") < F.struct("dst_degree", "dst")
    is_outgoing = F.col("outgoing")
    adjacency = scratch.store(
        _bidirectional_edges(
            _join_vertex_attribute(
                edges, degrees, degrees.count(), "degree", *group_cols
            )
        )
        .where(is_outgoing == dst_ranks_higher)
        .groupBy("vertex", *group_cols, is_outgoing)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("neighbour", "weight"))).alias(
                "weights"
            )
        )
    )
    successors = adjacency.where(is_outgoing).selectExpr(
        "vertex AS b", "weights AS bc", *group_cols
    )
    predecessors = adjacency.where(~is_outgoing).selectExpr(
        "vertex AS a", "weights AS ca", *group_cols
    )
    cycle_weight = F.col("ab") + F.col("bc")[F.col("c")] + F.col("ca")[F.col("c")]
    ab_edges = edges.withColumnsRenamed({"src": "a", "dst": "b", "weight": "ab"})
    hot_keys = HotKeys.of(ab_edges, "a", "b")
    # Semi-join first, so an adjacency list is attached only if the other endpoint also has one.
    ab_edges = hot_keys.join(
        ab_edges, predecessors.drop("ca"), ["a", *group_cols], "b", how="left_semi"
    )
    return (
        hot_keys.join(
            hot_keys.join(ab_edges, successors, ["b", *group_cols], "a"),
            predecessors,
            ["a", *group_cols],
            "b",
        )
        .withColumn(
            "c", F.explode(F.array_intersect(F.map_keys("bc"), F.map_keys("ca")))
        )
        .select(*group_cols, "a", "b", "c", cycle_weight.alias("weight"))
    )
