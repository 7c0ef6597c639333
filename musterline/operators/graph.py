"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized. This truncates the lineage and makes both sides of every join
plain scans, which lets adaptive query execution split a skewed key across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.operators.rows import union_all
from musterline.schemas import MEMBER_KEY, SEGMENT_KEY, TENANT_KEY
from musterline.session import run_concurrently
from musterline.sources.scratch import materialize

# Limits task memory: two million edges at the default of 10,000 rows per Arrow record batch.
CHUNKS_PER_CONTRACTION = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``high``) in ``edges`` to the minimum node (``low``) of its component.

    The minimum node has no row of its own. Each task first contracts its own edges, so colocating
    related edges improves performance. Components that span tasks are merged by the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    # A retried task may contract differently, so materialize the output before any shuffle.
    edges = materialize(_contract_within_partitions(edges))
    while True:
        min_neighbours = materialize(_get_min_neighbours(edges))
        if _is_star_forest(edges, min_neighbours):
            return edges
        edges = materialize(_large_star(edges, min_neighbours))
        edges = materialize(_small_star(edges, materialize(_get_min_neighbours(edges))))


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    def contract_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(record_batches, CHUNKS_PER_CONTRACTION):
            endpoints = np.concatenate(
                [
                    column.to_numpy()
                    for column in pa.Table.from_batches(batch_group).columns
                ]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            left, right = np.split(node_indices, 2)
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                root_pairs = np.sort([root[left], root[right]], axis=0)
                np.minimum.at(root, root_pairs[1], root_pairs[0])
                while (root != root[root]).any():
                    root = root[root]
            is_non_root = nodes != nodes[root]
            yield pa.record_batch(
                {"high": nodes[is_non_root], "low": nodes[root][is_non_root]}
            )

    edges = edges.select("high", "low")
    return edges.mapInArrow(contract_partition, edges.schema)


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("lowest"), F.count("*").alias("lower_neighbours")
    )


def _is_star_forest(edges: DataFrame, min_neighbours: DataFrame) -> bool:
    """Return whether every node has at most one lower neighbour and no edge target has any."""
    branching_nodes = min_neighbours.filter(F.col("lower_neighbours") > 1).select(
        "node"
    )
    intermediate_nodes = (
        edges.select(F.col("low").alias("node"))
        .distinct()
        .join(min_neighbours, "node", "left_semi")
    )
    return branching_nodes.unionByName(intermediate_nodes).isEmpty()


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of the node and its neighbours."""
    return (
        edges.join(min_neighbours.withColumnRenamed("node", "low"), "low", "left")
        .select("high", F.coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(min_neighbours.withColumnRenamed("node", "high"), "high")
        .select(source_node.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def find_descendants(members: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each segment's non-member descendants, with ``hops`` to the nearest member ancestor.

    ``parents`` maps each supporter of a tenant to at most one ``ancestor``. Pointer jumping doubles
    the distance to that ancestor on each iteration: once all distances below ``stride`` are known,
    an unvisited supporter is ``stride`` hops further than their ancestor. Cycles need no special
    handling, because the traversal stops at the first iteration that finds no new supporters.
    """
    ancestor_key = [*TENANT_KEY, "ancestor"]
    frontiers = [materialize(members.withColumn("hops", F.lit(0)))]
    stride = 1
    while True:
        visited = union_all(frontiers)
        frontier = (
            parents.join(
                visited.withColumnRenamed("supporter_id", "ancestor"), ancestor_key
            )
            .select(
                *SEGMENT_KEY, "supporter_id", (F.col("hops") + stride).alias("hops")
            )
            .join(visited, MEMBER_KEY, "left_anti")
        )
        grandparents = parents.join(
            parents.toDF(*ancestor_key, "beyond"), ancestor_key
        ).select(*TENANT_KEY, "supporter_id", F.col("beyond").alias("ancestor"))
        frontier, parents = run_concurrently(
            members.sparkSession,
            [partial(materialize, frontier), partial(materialize, grandparents)],
        )
        frontiers.append(frontier)
        if parents.isEmpty() or frontier.isEmpty():
            return union_all(frontiers[1:])
        stride *= 2
