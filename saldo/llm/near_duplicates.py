"""Near-duplicate clustering using a multi-index Hamming join of MinHash signatures.

1. Documents with identical shingle sets are collapsed into one *vertex*.
2. Vertices that share a :class:`MultiIndex` key form a *bucket*. Every pair within the index's
   radius shares a bucket and is a candidate pair.
3. Each bucket's members are compared with a single leader. This connects a large cluster of near
   duplicates with only a few comparisons per member.
4. Members still outside their bucket's largest component are compared with all other members.

A candidate pair becomes an edge only after verification against the full shingle sets. Pairs are
skipped only if they cannot change a component or an exact bound rules them out. They exist only
inside the bounded tiles of :mod:`saldo.llm.tiles` and are never materialised as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.components import label_components
from saldo.llm.multi_index import MultiIndex
from saldo.llm.repeats import find_repeats, held_by_another
from saldo.llm.rows import restore_columns, row_key, stash_columns
from saldo.llm.shingles import Shingling
from saldo.llm.tiles import SimilarityMatcher, link_probes
from saldo.operators.skew import (
    MAX_BROADCAST_ROWS,
    HotKeys,
    broadcast_if_small,
    skewed_join,
)
from saldo.session import unless_set
from saldo.sources.scratch import Scratch

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# Tasks process 1 MB at a time, so larger Arrow batches would only waste off-heap memory.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def _find_candidates(
    vertices: DataFrame, documents: DataFrame, index: MultiIndex
) -> DataFrame:
    """Return vertices that share an index key, with their shared ``keys`` and ``text``."""
    signatures = vertices.select(F.col("vertex").alias("owner"), "signature")
    expected_keys = vertices.count() * index.symbols
    shared_keys = find_repeats(
        signatures, index.holdings, held_by_another, expected_keys
    )
    return (
        vertices.join(shared_keys.withColumnRenamed("owner", "vertex"), "vertex")
        .join(documents.select(row_key(), "text"), "row_key")
        .dropDuplicates(["vertex"])
    )


def _filter_by_shared_shingles(
    candidates: DataFrame, matcher: SimilarityMatcher
) -> DataFrame:
    """Keep candidates that share enough shingles to reach the similarity threshold.

    The added ``shared`` column counts shingles shared with any other candidate, an upper bound on
    any pairwise intersection. This prunes documents that only have boilerplate in common, whose
    large buckets could otherwise require all-pairs comparisons.
    """
    texts = candidates.select(F.col("vertex").alias("owner"), "text")
    count, expected_keys = candidates.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    shared_counts = find_repeats(
        texts, matcher.shingling.holdings, held_by_another, expected_keys
    ).select(
        F.col("owner").alias("vertex"), F.size("keys").cast("long").alias("shared")
    )
    if count <= MAX_BROADCAST_ROWS:
        shared_counts = F.broadcast(shared_counts)
    can_reach_threshold = 100 * F.col("shared") >= matcher.percent * F.col("size")
    return candidates.join(shared_counts, "vertex").where(can_reach_threshold)


def _assign_bucket_leaders(members: DataFrame) -> DataFrame:
    """Pair each ``vertex`` with the ``leader`` (likeliest original) of each of its buckets.

    Near duplicates share many buckets but few leaders, and every bucket is fully contained in its
    leader's group.
    """
    exploded = members.withColumn("key", F.explode("keys"))
    priority = F.struct(F.col("shared") / F.col("size"), "copies", "vertex")
    leaders = exploded.groupBy("key").agg(F.max(priority)["vertex"].alias("leader"))
    joined = HotKeys.of(exploded, "key").join(
        exploded.select("key", "vertex"), leaders, "key", "vertex"
    )
    return joined.select("leader", "vertex").distinct()


def _leader_probes(leader_groups: DataFrame) -> DataFrame:
    columns = (
        "leader AS group",
        "vertex",
        "vertex AS label",
        "vertex = leader AS is_probe",
    )
    return leader_groups.selectExpr(*columns)


def _cross_component_probes(
    leader_groups: DataFrame, labels: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build probes for leader groups that span several components, merged by largest component."""
    labelled = leader_groups.join(broadcast_if_small(labels), "vertex", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "vertex"))
    largest_component = F.max(F.struct("count", "label"))["label"]
    mixed_groups = scratch.store(
        labelled.groupBy("leader", "label")
        .count()
        .groupBy("leader")
        .agg(largest_component.alias("group"), F.count("*").alias("labels"))
        .where(F.col("labels") > 1)
    )
    return scratch.store(
        skewed_join(labelled, mixed_groups, "leader", "vertex")
        .selectExpr("group", "vertex", "label", "label != group AS is_probe")
        .distinct()
    )


def _label_candidates(
    members: DataFrame, matcher: SimilarityMatcher, scratch: Scratch
) -> DataFrame:
    """Return the connected component ``label`` of each ``vertex`` that has an edge."""
    leader_groups = scratch.store(_assign_bucket_leaders(members))
    edges = link_probes(_leader_probes(leader_groups), members, matcher, scratch)
    labels = label_components(edges, scratch)
    remaining_probes = _cross_component_probes(leader_groups, labels, scratch)
    if remaining_probes.isEmpty():
        return labels
    extra_edges = link_probes(remaining_probes, members, matcher, scratch)
    return label_components(edges.union(extra_edges), scratch)


def _cluster_documents(
    documents: DataFrame, scratch: Scratch, words: int, percent: int
) -> DataFrame:
    """Return each row's ``row_key``, ``size`` and ``first`` (its cluster's minimum row key)."""
    index = MultiIndex.for_similarity(percent / 100)
    matcher = SimilarityMatcher(Shingling(words), percent, index.radius)
    sketch = matcher.shingling.sketch("text", index.symbols).alias("sketch")
    is_eligible = F.col("row_key.id").isNotNull() & (F.col("size") > 0)
    with Scratch(scratch.spark) as local_scratch, unless_set(
        scratch.spark, _SMALL_BATCHES
    ):
        sketches = scratch.store(
            documents.select(row_key(), sketch).select("row_key", "sketch.*")
        )
        vertices = local_scratch.store(
            sketches.where(is_eligible)
            .groupBy("digest", "size", "signature")
            .agg(F.min("row_key").alias("row_key"), F.count("*").alias("copies"))
            .withColumn("vertex", F.monotonically_increasing_id())
        )
        candidates = local_scratch.store(_find_candidates(vertices, documents, index))
        members = local_scratch.store(_filter_by_shared_shingles(candidates, matcher))
        local_scratch.discard(candidates)
        labels = broadcast_if_small(_label_candidates(members, matcher, local_scratch))
        clustered = local_scratch.store(
            vertices.join(labels, "vertex", "left")
            .where(F.col("label").isNotNull() | (F.col("copies") > 1))
            .select("digest", "row_key", F.coalesce("label", "vertex").alias("label"))
        )
        min_keys = local_scratch.store(
            clustered.groupBy("label").agg(F.min("row_key").alias("first"))
        )
        min_key_by_digest = scratch.store(
            skewed_join(clustered, min_keys, "label", "digest").select(
                "digest", "first"
            )
        )
    canonical_key = F.coalesce(F.when(is_eligible, F.col("first")), "row_key")
    return skewed_join(
        sketches, min_key_by_digest, "digest", "row_key", how="left"
    ).select("row_key", "size", canonical_key.alias("first"))


def group_near_duplicates(
    documents: DataFrame,
    scratch: Scratch,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Documents match if the Jaccard similarity of their :class:`Shingling` sets is at least
    ``similarity_percent``. Each connected component is identified by its smallest id, and that
    document is kept. A pair exactly at the threshold is missed at most 3 times in 100,000, when
    its signatures are too far apart to become a candidate.

    Null texts and texts without words never match. Rows with a null id never match either, and are
    kept with a null component. Rows with duplicate ids are all returned, each with the component
    of its own text.
    """
    return _cluster_documents(
        documents, scratch, shingle_words, similarity_percent
    ).select(
        F.col("row_key.id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("first.id").alias("component_id"),
        F.col("row_key.id").eqNullSafe(F.col("first.id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    scratch: Scratch,
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by :func:`group_near_duplicates`.

    The retained row has the cluster's smallest id. Rows with the same id and text are deduplicated.
    """
    duplicate_keys = scratch.store(
        _cluster_documents(documents, scratch, shingle_words, similarity_percent)
        .groupBy("row_key", (F.col("row_key") == F.col("first")).alias("stays"))
        .count()
        .where("NOT stays OR count > 1")
    )
    keyed = stash_columns(documents, row_key())
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_keys), "row_key", "left_anti"
    )
    if not duplicate_keys.where("stays").isEmpty():
        exact_duplicates = keyed.join(
            broadcast_if_small(duplicate_keys.where("stays")), "row_key", "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(["row_key"]))
    return restore_columns(deduplicated, documents, {})
