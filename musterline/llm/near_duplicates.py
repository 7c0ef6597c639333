"""Cluster documents that are exact or near duplicates of each other.

1. Texts with the same words are deduplicated, and one representative keeps its Order MinHash keys.
2. Texts that share a key form an LSH bucket. Its most central text is its pivot, and all buckets
   with the same pivot form a candidate group. Each member is aligned with the pivot and marked
   ``settled`` if it matches, which resolves most of them.
3. A member that does not match the pivot may still match another member. Members that share too
   few k-mers with the rest of the group, e.g. those that only collided on boilerplate, are pruned.
   The rest are compared in tiles of bounded size, which emit only edges that merge two clusters.
4. The clusters are the connected components of all edges.

Bucket size is not capped: any two similar texts that share a key end up in the same cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.llm.batches import apply_text_udf, slice_by_bytes
from musterline.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    text_or_empty,
    expand_struct,
)
from musterline.llm.order_minhash import SimilarityConfig, label_occurrences
from musterline.llm.words import split_words
from musterline.operators.graph import connected_components
from musterline.sources.scratch import materialize

# A tile holds two blocks of a group. Memory scales with word count, runtime also with member count.
WORDS_PER_BLOCK = 200_000
MEMBERS_PER_BLOCK = 128
EDGES_PER_TASK = 1_000_000

_SKETCH_TYPE = pa.struct({"digest": pa.binary(), "keys": pa.list_(pa.int64())})
_EDGE_SCHEMA = pa.schema({"doc_id": pa.int64(), "other_id": pa.int64()})
_BUNDLED_COLUMN_TYPES = {"doc_id": "long", "settled": "boolean", "kmer": "long"}


def find_duplicate_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, class_id (the lowest key in the cluster) and is_duplicate for each row.

    Case, whitespace and ASCII punctuation are ignored. Texts without words match only if they are
    equal, with null treated as empty. Rows that share an integer ``key`` count as one document.
    Rows with a null key are not compared: their class_id is null and is_duplicate is false. Other
    columns are ignored.
    """
    ids = docs.select(F.col(key).alias("high"))
    return ids.join(_find_duplicates(docs, config, key, text), "high", "left").select(
        F.col("high").alias(key),
        F.coalesce("low", "high").alias("class_id"),
        F.col("low").isNotNull().alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the lowest key per duplicate cluster, plus all rows with a null key.

    See ``find_duplicate_clusters`` for how documents are clustered.
    """
    temp_col = unique_column_name(docs, "listed")
    duplicates = _find_duplicates(docs, config, key, text).select(
        F.col("high").alias(temp_col)
    )
    key_counts = (
        docs.groupBy(F.col(key).alias(temp_col)).count().filter(F.col("count") > 1)
    )
    repeated_keys = broadcast_if_small(key_counts.select(temp_col).dropna())
    join_condition = F.col(key) == F.col(temp_col)
    deduplicated = docs.join(duplicates, join_condition, "left_anti")
    if repeated_keys.isEmpty():
        return deduplicated
    max_row = F.max_by(F.struct("*"), F.to_json(F.struct("*"))).alias(temp_col)
    one_per_key = (
        deduplicated.join(repeated_keys, join_condition, "left_semi")
        .groupBy(key)
        .agg(max_row)
    )
    return deduplicated.join(repeated_keys, join_condition, "left_anti").union(
        one_per_key.select(f"{temp_col}.*")
    )


def _find_duplicates(
    docs: DataFrame, config: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Return each duplicate's id as ``high`` and the lowest id in its cluster as ``low``."""
    texts = docs.filter(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    sketches = materialize(expand_struct(texts, _compute_sketch(config)).drop("text"))
    representatives = materialize(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.first("keys").alias("keys"),
            F.count("*").alias("n"),
        )
    )
    repeated_digests = representatives.filter(F.col("n") > 1).select(
        "digest", F.col("doc_id").alias("other_id")
    )
    exact_edges = sketches.join(broadcast_if_small(repeated_digests), "digest").select(
        _EDGE_SCHEMA.names
    )

    groups = _assign_pivots(representatives)
    candidates = texts.join(
        broadcast_if_small(groups.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    words = materialize(candidates.select("doc_id", _pack_word_hashes().alias("words")))
    members = materialize(_compare_with_pivots(groups, words, config))
    pivot_edges = members.filter("settled").select(
        "doc_id", F.col("pivot").alias("other_id")
    )
    tile_edges = _find_edges_by_tile(
        _prune_low_overlap_members(members, words, config), words, config
    )

    endpoints = F.greatest(*_EDGE_SCHEMA.names).alias("high"), F.least(
        *_EDGE_SCHEMA.names
    ).alias("low")
    edges = materialize(
        exact_edges.union(pivot_edges)
        .union(tile_edges)
        .select(*endpoints)
        .filter("high > low")
    )
    return broadcast_if_small(
        connected_components(edges.coalesce(edges.count() // EDGES_PER_TASK + 1))
    )


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    return split_words(pc.utf8_lower(texts)).hashes_by_text()


def _compute_sketch(config: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> Iterator[tuple]:
        for text, words in zip(texts, _hash_words(texts), strict=True):
            digest = sha256(words if len(words) else text.as_py().encode()).digest()[
                :16
            ]
            kmers = config.kmers(words.astype(np.uint32))
            allows_edits = len(words) and config.allowed_edits(len(kmers) + 1)
            yield digest, config.keys(kmers) if allows_edits else []

    return apply_text_udf(sketch_batch, _SKETCH_TYPE, F.col("text"))


def _pack_word_hashes() -> Column:
    def pack_batch(texts: pa.Array) -> list[bytes]:
        return [words.astype(np.uint32).tobytes() for words in _hash_words(texts)]

    return apply_text_udf(pack_batch, pa.binary(), F.col("text"))


def _unpack_kmers(packed: pa.Array, config: SimilarityConfig) -> Iterator[np.ndarray]:
    return (config.kmers(np.frombuffer(words.as_py(), np.uint32)) for words in packed)


def _assign_pivots(representatives: DataFrame) -> DataFrame:
    """Pair each text with the pivot of every bucket that it shares with another text.

    A bucket's pivot is the member whose shared buckets have the largest total size.
    """
    entries = representatives.select("doc_id", F.explode("keys").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("pull")
    collisions = materialize(
        entries.join(broadcast_if_small(bucket_sizes), "bucket").select(
            "bucket", "doc_id", centrality
        )
    )
    pivots = collisions.groupBy("bucket").agg(
        F.max(F.struct("pull", "doc_id"))["doc_id"].alias("pivot")
    )
    return materialize(
        collisions.join(broadcast_if_small(pivots), "bucket")
        .select("pivot", "doc_id")
        .distinct()
    )


def _compare_with_pivots(
    groups: DataFrame, words: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the non-pivot members of each group, marked ``settled`` if they match the pivot."""

    @F.arrow_udf("boolean")
    def is_similar(member_words: pa.Array, pivot_words: pa.Array) -> pa.Array:
        matches = map(
            config.alike,
            _unpack_kmers(member_words, config),
            _unpack_kmers(pivot_words, config),
        )
        return pa.array(matches, pa.bool_())

    return (
        groups.filter(F.col("doc_id") != F.col("pivot"))
        .join(words, "doc_id")
        .join(words.toDF("pivot", "pivot_words"), "pivot")
        .select(
            "pivot",
            "doc_id",
            F.shiftright(F.length("words"), 2).alias("n_words"),
            is_similar("words", "pivot_words").alias("settled"),
        )
    )


def _num_blocks(condition: Column) -> Column:
    total_words = F.sum(F.when(condition, F.col("n_words")))
    return F.ceil(
        F.greatest(
            total_words / WORDS_PER_BLOCK, F.count_if(condition) / MEMBERS_PER_BLOCK
        )
    )


def _prune_low_overlap_members(
    members: DataFrame, words: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members of large groups that share too few k-mers with the group to match any member.

    A group's k-mers are hash-partitioned into shards of one block each, so the work is linear.
    Each task bundles its k-mers for a shard into one row before the shuffle.
    """

    def shard_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[part]
            for full_batch in batches
            for part in slice_by_bytes(full_batch["words"])
        ):
            kmers, member_indices = _concat_member_kmers(
                list(_unpack_kmers(batch["words"], config))
            )
            columns = {
                name: batch[name].take(member_indices)
                for name in ("pivot", "doc_id", "settled")
            }
            columns |= {
                "kmer": kmers,
                "share": kmers % batch["n_shares"].to_numpy()[member_indices],
            }
            shards = pa.table(columns).group_by(["pivot", "share"], use_threads=False)
            yield from shards.aggregate(
                [(name, "list") for name in _BUNDLED_COLUMN_TYPES]
            ).to_batches()

    def count_shared_kmers(shard: pa.Table) -> pa.Table:
        ids, settled, kmers = (
            pc.list_flatten(shard[f"{c}_list"]).to_numpy()
            for c in _BUNDLED_COLUMN_TYPES
        )
        ids, first_indices, member_indices = np.unique(
            ids, return_index=True, return_inverse=True
        )
        n_shared = _count_cross_cluster_kmers(
            kmers, member_indices, _initial_clusters(settled[first_indices])
        )
        pivots = pa.repeat(shard["pivot"][0], len(ids))
        return pa.table(
            {
                "pivot": pivots,
                "doc_id": ids,
                "n_shared": n_shared,
                "n_kmers": np.bincount(member_indices),
            }
        )

    large_groups = (
        members.groupBy("pivot")
        .agg(
            F.ceil(F.sum("n_words") / WORDS_PER_BLOCK).alias("n_shares"),
            ((_num_blocks(F.lit(True)) > 1) & ~F.bool_and("settled")).alias("crowded"),
        )
        .filter("crowded")
    )
    list_fields = [
        f"{name}_list array<{dtype}>" for name, dtype in _BUNDLED_COLUMN_TYPES.items()
    ]
    low_overlap_members = (
        members.join(broadcast_if_small(large_groups), "pivot")
        .join(words, "doc_id")
        .mapInArrow(shard_kmers, f"pivot long, share long, {', '.join(list_fields)}")
        .groupBy("pivot", "share")
        .applyInArrow(
            count_shared_kmers, "pivot long, doc_id long, n_shared long, n_kmers long"
        )
        .groupBy("pivot", "doc_id")
        .agg((F.sum("n_shared") - config.similarity * F.sum("n_kmers")).alias("margin"))
        .filter(F.col("margin") < -1e-3)
    )
    return materialize(
        members.join(low_overlap_members, ["pivot", "doc_id"], "left_anti")
    )


def _find_edges_by_tile(
    members: DataFrame, words: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each block of unsettled members with every block in its group, settled or not."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        pairs = np.array(list(_find_connecting_pairs(tile, config)), np.int64).reshape(
            -1, 2
        )
        return pa.table([ids[pairs[:, 0]], ids[pairs[:, 1]]], schema=_EDGE_SCHEMA)

    settled = F.col("settled")
    block = F.col("block")
    other_block = F.col("other")
    n_unsettled = F.col("n_open")
    n_settled = F.col("n_settled")
    unsettled_groups = (
        members.groupBy("pivot")
        .agg(
            _num_blocks(~settled).alias("n_open"),
            _num_blocks(settled).alias("n_settled"),
            F.count("*").alias("n_members"),
        )
        .filter((n_unsettled > 0) & (F.col("n_members") > 1))
    )
    id_hash = F.xxhash64("doc_id")
    assigned_block = F.when(
        settled, n_unsettled + F.pmod(id_hash, n_settled)
    ).otherwise(F.pmod(id_hash, n_unsettled))
    n_tiles = F.when(settled, n_unsettled).otherwise(n_unsettled + n_settled)
    return (
        members.join(broadcast_if_small(unsettled_groups), "pivot")
        .join(words, "doc_id")
        .withColumn("block", assigned_block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(
            "pivot",
            F.least(block, other_block).alias("first"),
            F.greatest(block, other_block).alias("second"),
            (block <= other_block).alias("in_first"),
            (block >= other_block).alias("in_second"),
            "doc_id",
            "settled",
            "words",
        )
        .groupBy("pivot", "first", "second")
        .applyInArrow(find_tile_edges, "doc_id long, other_id long")
    )


def _find_connecting_pairs(
    tile: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of similar rows across a tile's two blocks that are not yet connected."""
    kmers = list(_unpack_kmers(tile["words"], config))
    labelled, member_indices = _concat_member_kmers(kmers)
    clusters = _initial_clusters(tile["settled"].to_numpy())
    sizes = np.bincount(member_indices)
    n_unshared = sizes - _count_cross_cluster_kmers(labelled, member_indices, clusters)
    candidates = np.flatnonzero(n_unshared <= config.allowed_edits(sizes))
    if len(candidates) < 2:
        return
    clusters = clusters[candidates]
    sizes = sizes[candidates]
    in_first, in_second = (
        tile[side].to_numpy()[candidates] for side in ("in_first", "in_second")
    )
    distinct_kmers, kmer_ids = np.unique(
        labelled[np.isin(member_indices, candidates)], return_inverse=True
    )
    offsets = np.cumsum(sizes) - sizes
    for i in np.flatnonzero(in_first):
        present = np.zeros(len(distinct_kmers), np.int32)
        present[kmer_ids[offsets[i] : offsets[i] + sizes[i]]] = 1
        max_sizes = np.maximum(sizes, sizes[i])
        n_unmatched = max_sizes - np.add.reduceat(
            present.take(kmer_ids), offsets, dtype=np.int32
        )
        may_match = n_unmatched <= config.allowed_edits(max_sizes)
        for j in np.flatnonzero(may_match & in_second & (clusters != clusters[i])):
            disconnected = clusters[j] != clusters[i]
            if disconnected and config.alike(
                kmers[candidates[i]], kmers[candidates[j]]
            ):
                clusters[clusters == clusters[j]] = clusters[i]
                yield candidates[i], candidates[j]


def _concat_member_kmers(
    member_kmers: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return all members' labelled k-mers in one array, and the member index of each k-mer."""
    labelled = np.concatenate([label_occurrences(kmers) for kmers in member_kmers])
    return labelled.view(np.int64), np.repeat(
        np.arange(len(member_kmers)), list(map(len, member_kmers))
    )


def _initial_clusters(settled: np.ndarray) -> np.ndarray:
    """Put all members that match the pivot in one cluster, and each other member in its own."""
    return np.where(settled, -1, np.arange(len(settled)))


def _count_cross_cluster_kmers(
    kmers: np.ndarray, member_indices: np.ndarray, clusters: np.ndarray
) -> np.ndarray:
    """Count each member's labelled k-mers that also occur in a member of another cluster."""
    order = np.argsort(kmers)
    member_indices = member_indices[order]
    same_kmer = np.diff(kmers[order]) == 0
    kmer_ids = np.concatenate([[0], np.cumsum(~same_kmer)])
    is_cross_cluster = np.zeros(len(kmers), bool)
    is_cross_cluster[
        kmer_ids[1:][same_kmer & (np.diff(clusters[member_indices]) != 0)]
    ] = True
    return np.bincount(
        member_indices[is_cross_cluster[kmer_ids]], minlength=len(clusters)
    )
