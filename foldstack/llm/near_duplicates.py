"""Near-duplicate clustering using one-permutation MinHash, LSH banding and star-graph candidate edges.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. Each node is compared only with the minimum node of each of its buckets. A bucket of n nodes yields n - 1 edges
   rather than n^2 / 2 pairs. Every edge is verified against the full shingle sets.
3. A star misses a link between two members that are both dissimilar to its center. Nodes in buckets that still span
   multiple components therefore go through an exact search with prefix filtering: two sets that meet the threshold
   must share one of their rarest shingles. Those shingles become the buckets, and more stars are built until every
   bucket is resolved. Documents that only share boilerplate have no rare shingle in common and are never compared.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldstack.llm.batches import Batches, to_list_array, map_batches
from foldstack.llm.components import connected_components
from foldstack.llm.corpus import (
    with_join_hint,
    measured,
    row_key,
    write_scratch_table,
    text_or_empty,
    drop_rows_by_key,
)
from foldstack.llm.minhash import ShingleSets
from foldstack.sources.storage import checkpoint

_KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>"
_STAR_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Two documents are linked if their shingle Jaccard similarity is at least ``percent``.

    With the default banding, the probability that a pair shares no LSH bucket is 2 in a million at exactly 75%
    similarity and 5 in a billion at 80%.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with the given overlap and sizes meet the Jaccard threshold."""
        return (
            overlap.cast("bigint") * 100
            >= (size.cast("bigint") + other_size - overlap) * self.percent
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize a sketch per text: ``row`` id, ``key``, ``n_shingles``, shingle set ``digest`` and ``buckets``."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
            buckets = shingle_sets.buckets(similarity.bands, similarity.band_rows).view(
                np.int64
            )
            columns = {
                "n_shingles": np.diff(shingle_sets.offsets),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets.each()), pa.binary()
                ),
                "buckets": to_list_array(
                    buckets.ravel(), np.arange(len(batch) + 1) * similarity.bands
                ),
            }
            yield pa.record_batch({"key": batch["key"]} | columns)

    sketches = map_batches(
        texts,
        sketch_batches,
        f"{_KEY_SCHEMA}, n_shingles bigint, digest binary, buckets array<bigint>",
    )
    return write_scratch_table(
        sketches.withColumn("row", F.monotonically_increasing_id()), "sketches"
    )


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize ``shingles`` for the given nodes only, since shingle sets are larger than the source texts."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
            shingles = to_list_array(
                shingle_sets.hashes.view(np.int64), shingle_sets.offsets
            )
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    node_texts = (
        texts.join(measured(nodes.select("key", "node"), row_bytes=56), "key")
        .select("node", "text")
        .distinct()
    )
    return write_scratch_table(
        map_batches(node_texts, shingle_batches, "node bigint, shingles array<bigint>"),
        "shingle-sets",
    )


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Return an edge (``bucket``, ``node``, ``center``) from each bucket member to the bucket's minimum node."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    centers = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("center"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    edges = members.join(measured(centers.drop("size"), row_bytes=32), "bucket").filter(
        "node != center"
    )
    return write_scratch_table(edges, "stars")


def _verify_edges(
    edges: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``node``, ``center``) edges whose full shingle sets meet the Jaccard threshold."""
    center_sets = shingle_sets.toDF("center", "center_shingles")
    pairs = (
        edges.select("node", "center")
        .distinct()
        .join(shingle_sets.hint("merge"), "node")
    )
    pairs = pairs.join(center_sets.hint("merge"), "center")
    overlap = F.size(F.array_intersect("shingles", "center_shingles")).cast("bigint")
    size_sum = F.size("shingles").cast("bigint") + F.size("center_shingles")
    return pairs.filter(
        overlap * (100 + similarity.percent) >= size_sum * similarity.percent
    ).select("node", "center")


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    return df.join(roots.toDF(node_col, root_col), node_col, "left").withColumn(
        root_col, F.coalesce(root_col, node_col)
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    roots = connected_components(edges)
    return with_join_hint(roots, 32 * roots.count())


def _find_unresolved_nodes(star_edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-center nodes of buckets in which those nodes still span multiple components."""
    members = _with_root(star_edges, roots)
    split_buckets = (
        members.groupBy("bucket")
        .agg(F.expr("min(root) < max(root) AS torn"))
        .filter("torn")
        .select("bucket")
    )
    return (
        star_edges.join(measured(split_buckets, row_bytes=16), "bucket", "semi")
        .select("node")
        .distinct()
    )


def _select_prefix_shingles(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each set's rarest-first prefix for prefix filtering, excluding shingles unique to that set.

    The output columns are ``node``, the set's ``size``, the shingle as ``bucket``, and ``rest``. ``rest`` counts the
    shingles from this one onward, which is an upper bound on the overlap with any set that shares no rarer shingle.
    """
    shingles = shingle_sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("bucket")
    )
    shared_counts = measured(
        shingles.groupBy("bucket").count().filter("count > 1"), row_bytes=32
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("bucket")
    )
    ranked = shingles.join(shared_counts, "bucket").withColumn(
        "rest", F.row_number().over(frequency_window)
    )
    return ranked.filter(
        similarity.reached(F.col("rest"), F.col("size"), F.col("rest"))
    ).drop("count")


def _with_centers(
    members: DataFrame, roots: DataFrame, stars_per_bucket: int
) -> DataFrame:
    """Return the members of multi-component buckets, flagging about ``stars_per_bucket`` in each as ``is_center``.

    Every missing link has an endpoint outside the bucket's largest component, so only those members are sampled.
    """
    members = _with_root(members, roots)
    component_sizes = members.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.expr("max(struct(count, root)).root AS largest"),
        F.expr("sum(count) - max(count) AS outsiders"),
    )
    unresolved = members.join(
        measured(bucket_stats.filter("outsiders > 0"), row_bytes=40), "bucket"
    )
    is_sampled = (
        F.pmod(F.xxhash64("node"), 2**32) / 2**32 * F.col("outsiders")
        < stars_per_bucket
    )
    return unresolved.withColumn(
        "is_center", (F.col("root") != F.col("largest")) & is_sampled
    ).drop("largest", "outsiders")


def _add_missing_links(
    roots: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge components linked by any similar pair in ``shingle_sets``, using more stars per bucket on each pass."""
    members = checkpoint(_select_prefix_shingles(shingle_sets, similarity))
    stars_per_bucket = _STAR_GROWTH_FACTOR
    while not (
        unresolved := checkpoint(_with_centers(members, roots, stars_per_bucket))
    ).isEmpty():
        centers = unresolved.filter("is_center").select(
            "bucket", F.struct("node", "root", "size", "rest").alias("center")
        )
        can_match = similarity.reached(
            F.least("rest", "center.rest"), F.col("size"), F.col("center.size")
        )
        is_new_pair = F.expr(
            "root != center.root AND NOT (is_center AND node < center.node)"
        )
        edges = unresolved.join(centers.hint("merge"), "bucket").filter(
            is_new_pair & can_match
        )
        verified_edges = _verify_edges(
            edges.withColumn("center", F.col("center.node")), shingle_sets, similarity
        )
        roots = _find_component_roots(roots.union(verified_edges))
        members = unresolved.filter("NOT is_center").drop("root", "is_center")
        stars_per_bucket *= _STAR_GROWTH_FACTOR
    return roots


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``first`` (the minimum key in the row's component) for each row."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").select(
        row_key(), text_or_empty().alias("text")
    )
    sketches = _compute_sketches(texts, similarity)
    is_eligible = F.expr("n_shingles > 0 AND key.doc_id IS NOT NULL")
    duplicates = (
        sketches.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    )
    duplicates = measured(duplicates.filter("copies > 1").drop("copies"), row_bytes=48)
    rows = (
        sketches.filter(is_eligible)
        .join(duplicates, "digest", "left")
        .withColumn("node", F.coalesce("node", "row"))
    )
    nodes = rows.filter("node = row")

    star_edges = _build_star_edges(nodes)
    endpoints = star_edges.select(
        F.explode(F.array("node", "center")).alias("node")
    ).distinct()
    shingle_sets = _compute_shingle_sets(
        texts, nodes.join(measured(endpoints, row_bytes=16), "node", "semi"), similarity
    )
    roots = _find_component_roots(_verify_edges(star_edges, shingle_sets, similarity))
    unresolved_sets = shingle_sets.join(
        measured(_find_unresolved_nodes(star_edges, roots), row_bytes=16),
        "node",
        "semi",
    )
    with_roots = _with_root(
        rows, _add_missing_links(roots, unresolved_sets, similarity)
    )

    min_keys = (
        with_roots.groupBy("root")
        .agg(F.min("key").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    clustered = with_roots.join(
        measured(min_keys.drop("size"), row_bytes=56), "root", "left"
    )
    ineligible = sketches.filter(~is_eligible).select(
        "key", "n_shingles", F.col("key").alias("first")
    )
    return clustered.select(
        "key", "n_shingles", F.coalesce("first", "key").alias("first")
    ).unionByName(ineligible)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if it equals the row's own
    id. Words are split on ASCII whitespace, and ASCII case is ignored.

    Rows whose text is null or has no words are never linked. Neither are rows with a null id, which get a null
    component and are kept. Rows with a duplicate id are linked independently, each by its own text.
    """
    clusters = _assign_components(docs, similarity).selectExpr(
        "key.doc_id", "n_shingles", "first.doc_id AS component_id"
    )
    return clusters.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`cluster_near_duplicates` cluster, preserving all columns.

    Rows with the same id and text are always deduplicated, whether or not they are linked to other rows.
    """
    key_counts = _assign_components(docs, similarity).groupBy("key", "first").count()
    duplicate_keys = checkpoint(key_counts.filter("key != first OR count > 1"))
    unique_docs = drop_rows_by_key(docs, duplicate_keys)
    keys_to_restore = duplicate_keys.filter("key = first").select("key")
    if keys_to_restore.isEmpty():
        return unique_docs
    rows_to_restore = docs.select(row_key(), F.struct("*").alias("row")).join(
        measured(keys_to_restore, row_bytes=48), "key", "semi"
    )
    return unique_docs.union(rows_to_restore.dropDuplicates(["key"]).select("row.*"))
