"""Overlap reports for each tenant's segments.

The exact reports operate on Venn *regions*: each distinct combination of segments, with the number
of supporters in exactly that combination. Supporters are aggregated into regions first, so later
stages do not scale with the supporter count, and only segments are ever paired.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterline.operators.membership import (
    get_live_members,
    collect_segments_by_supporter,
)
from musterline.operators.rows import union_all
from musterline.schemas import READ_MEMBERSHIP_TABLE, SEGMENT_KEY, TENANT_KEY
from musterline.sources.scratch import materialize_lookup, materialize
from musterline.sources.tables import TableCatalog

# 2^12 hashes use 32 kB per sketch and keep the similarity's standard error below 0.008.
SKETCH_PRECISION = 12

SEGMENTS_PER_BLOCK = 256

_SEGMENT_PAIR_KEY = [*TENANT_KEY, "segment_a", "segment_b"]


def count_venn_regions(membership: DataFrame) -> DataFrame:
    """Count ``supporters`` per tenant and distinct combination of ``segment_ids``."""
    return (
        collect_segments_by_supporter(membership)
        .groupBy(*TENANT_KEY, "segment_ids")
        .agg(F.count("*").alias("supporters"))
    )


def segment_overlap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute shared and exclusive member counts and the Jaccard index for each segment pair."""
    tables = TableCatalog(spark, data_dir, work_dir)
    regions = materialize(count_venn_regions(tables.read(READ_MEMBERSHIP_TABLE)))
    subsequent_ids = F.slice(
        "segment_ids", F.col("index") + 2, F.array_size("segment_ids")
    )
    intersections = (
        regions.select("*", F.posexplode("segment_ids").alias("index", "segment_a"))
        .withColumn("segment_b", F.explode(subsequent_ids))
        .groupBy(_SEGMENT_PAIR_KEY)
        .agg(F.sum("supporters").alias("in_both"))
    )
    shared_count = F.coalesce("in_both", F.lit(0))
    return (
        _build_segment_pairs(_compute_segment_sizes(regions), "size")
        .join(intersections, _SEGMENT_PAIR_KEY, "left")
        .select(
            *_SEGMENT_PAIR_KEY,
            shared_count.alias("in_both"),
            (F.col("size_a") - shared_count).alias("only_a"),
            (F.col("size_b") - shared_count).alias("only_b"),
            (shared_count / (F.col("size_a") + F.col("size_b") - shared_count)).alias(
                "jaccard"
            ),
        )
    )


def estimate_segment_overlap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the Jaccard ``similarity`` of each pair of a tenant's segments.

    Writes one theta sketch per segment to ``segment_sketches``. The union of two sketches is a
    uniform sample of the supporters in either segment, and the estimate is the fraction of that
    sample present in both.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    sketches = tables.save(
        "segment_sketches",
        get_live_members(tables.read(READ_MEMBERSHIP_TABLE))
        .groupBy(SEGMENT_KEY)
        .agg(
            F.count("*").alias("size"),
            F.theta_sketch_agg("supporter_id", SKETCH_PRECISION).alias("sketch"),
        ),
    )
    union_sketch = F.theta_union("sketch_a", "sketch_b", SKETCH_PRECISION)
    intersection_sketch = F.theta_intersection(
        F.theta_intersection("sketch_a", "sketch_b"), union_sketch
    )
    similarity = F.theta_sketch_estimate(intersection_sketch) / F.theta_sketch_estimate(
        union_sketch
    )
    pairs = _build_segment_pairs(sketches, "size", "sketch")
    return pairs.select(
        *_SEGMENT_PAIR_KEY, "size_a", "size_b", similarity.alias("similarity")
    )


def pick_covering_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank each tenant's segments by incremental supporter coverage, using greedy set cover.

    Each iteration picks the next segment for all tenants in one pass and reads only the regions
    that are still uncovered.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    uncovered_regions = materialize(
        count_venn_regions(tables.read(READ_MEMBERSHIP_TABLE))
    )
    picks = []
    for pick_no in count(1):
        largest_segments = materialize_lookup(_get_largest_segments(uncovered_regions))
        picks.append(largest_segments.withColumn("pick_no", F.lit(pick_no)))
        if largest_segments.isEmpty():
            break
        uncovered_regions = materialize(
            uncovered_regions.join(largest_segments, TENANT_KEY)
            .filter(~F.array_contains("segment_ids", F.col("segment_id")))
            .select(uncovered_regions.columns)
        )
    cumulative_window = Window.partitionBy(TENANT_KEY).orderBy("pick_no")
    return materialize(union_all(picks).coalesce(1)).select(
        *TENANT_KEY,
        "pick_no",
        "segment_id",
        "gained",
        F.sum("gained").over(cumulative_window).alias("covered"),
    )


def _get_largest_segments(regions: DataFrame) -> DataFrame:
    return (
        _compute_segment_sizes(regions)
        .groupBy(TENANT_KEY)
        .agg(
            F.min_by("segment_id", F.struct(-F.col("size"), "segment_id")).alias(
                "segment_id"
            ),
            F.max("size").alias("gained"),
        )
    )


def _compute_segment_sizes(regions: DataFrame) -> DataFrame:
    return (
        regions.withColumn("segment_id", F.explode("segment_ids"))
        .groupBy(SEGMENT_KEY)
        .agg(F.sum("supporters").alias("size"))
    )


def _build_segment_pairs(segments: DataFrame, *columns: str) -> DataFrame:
    """Self-join one row per segment into one row per unordered pair of a tenant's segments.

    The join key includes a pair of blocks, which spreads a tenant with many segments across tasks
    to avoid skew.
    """
    tenant_window = Window.partitionBy(TENANT_KEY)
    row_number = F.row_number().over(tenant_window.orderBy("segment_id"))
    segments_with_blocks = segments.withColumns(
        {
            "block": F.floor((row_number - 1) / SEGMENTS_PER_BLOCK),
            "last_block": F.floor(
                (F.count("*").over(tenant_window) - 1) / SEGMENTS_PER_BLOCK
            ),
        }
    )

    def build_join_side(
        suffix: str, other_suffix: str, other_blocks: Column
    ) -> DataFrame:
        return segments_with_blocks.select(
            *TENANT_KEY,
            F.col("segment_id").alias(f"segment_{suffix}"),
            *(F.col(name).alias(f"{name}_{suffix}") for name in ("block", *columns)),
            F.explode(other_blocks).alias(f"block_{other_suffix}"),
        )

    join_key = [*TENANT_KEY, "block_a", "block_b"]
    return (
        build_join_side("a", "b", F.sequence("block", "last_block"))
        .repartition(*join_key)
        .join(build_join_side("b", "a", F.sequence(F.lit(0), "block")), join_key)
        .filter(F.col("segment_a") < F.col("segment_b"))
    )
