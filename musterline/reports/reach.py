"""Reports on audience reach, cross-tenant membership leaks and referral reach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.predicates import is_contactable, is_not_deleted
from musterline.operators.graph import find_descendants
from musterline.operators.membership import get_live_members
from musterline.schemas import (
    EXTRACT_KEY,
    EXTRACTS_TABLE,
    MEMBER_KEY,
    READ_MEMBERSHIP_TABLE,
    SEGMENT_KEY,
    SUPPORTERS_TABLE,
    TENANT_KEY,
)
from musterline.sources.tables import TableCatalog

# 2^14 registers: 8 kB per sketch and a standard error below one percent.
SKETCH_PRECISION = 14


def audience_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count distinct members, contactable members and memberships per segment, tenant and overall.

    Rows are grouped by supporter once. Each supporter then contributes one row to each of their
    segments, each of their tenants and the grand total, so no level needs its own distinct count.
    """
    catalog = TableCatalog(spark, data_dir, work_dir)
    segments = F.col("segments")

    def build_rollup_row(
        level: str, tenant_id: Column | None, segment_id: Column | None, count: Column
    ) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            F.lit(tenant_id).cast("long").alias("nonprofit_id"),
            F.lit(segment_id).cast("long").alias("segment_id"),
            count.alias("memberships"),
        )

    def count_tenant_memberships(tenant_id: Column) -> Column:
        return F.array_size(
            F.filter(segments, lambda segment: segment.nonprofit_id == tenant_id)
        )

    rollup_rows = F.concat(
        F.transform(
            segments,
            lambda s: build_rollup_row(
                "segment", s.nonprofit_id, s.segment_id, F.lit(1)
            ),
        ),
        F.transform(
            F.array_distinct(segments.nonprofit_id),
            lambda tenant_id: build_rollup_row(
                "tenant", tenant_id, None, count_tenant_memberships(tenant_id)
            ),
        ),
        F.array(build_rollup_row("all", None, None, F.array_size(segments))),
    )
    contactable = (
        catalog.read(SUPPORTERS_TABLE)
        .filter(is_contactable())
        .select("supporter_id", F.lit(True).alias("reachable"))
    )
    # Ensure the grand total has a row even if there are no members.
    zero_total = spark.range(1, numPartitions=1).select(
        F.inline(F.array(build_rollup_row("all", None, None, F.lit(0))))
    )
    return (
        _collect_segments_by_supporter_id(catalog.read(READ_MEMBERSHIP_TABLE))
        .join(contactable, "supporter_id", "left")
        .select("supporter_id", "reachable", F.inline(rollup_rows))
        .unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", *SEGMENT_KEY)
        .agg(
            F.count("supporter_id").alias("members"),
            F.count("reachable").alias("contactable"),
            F.sum("memberships").alias("memberships"),
        )
    )


def estimate_audience_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct supporters per extract, segment and tenant.

    One HyperLogLog sketch per extract is saved to ``reach_sketches``. The segment and tenant levels
    merge those sketches, so no ids are shuffled and the extracts are scanned only once.
    """
    catalog = TableCatalog(spark, data_dir, work_dir)
    sketches = catalog.save(
        "reach_sketches",
        catalog.read(EXTRACTS_TABLE)
        .filter(F.isnotnull("supporter_id"))
        .groupBy(EXTRACT_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("supporter_id", SKETCH_PRECISION).alias("sketch"),
        ),
    )
    level = (
        F.when(F.isnull("segment_id"), "tenant")
        .when(F.isnull("run_date"), "segment")
        .otherwise("extract")
    )
    return (
        sketches.groupingSets([EXTRACT_KEY, SEGMENT_KEY, TENANT_KEY], *EXTRACT_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"),
        )
        .select(level.alias("level"), "*")
    )


def audit_tenant_leaks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return members who belong to another tenant or to none. Refreshes do not check for this."""
    catalog = TableCatalog(spark, data_dir, work_dir)
    owners = catalog.read(SUPPORTERS_TABLE).select(
        "supporter_id", F.col("nonprofit_id").alias("owner_id")
    )
    problem = F.when(F.isnull("owner_id"), "unknown").otherwise("foreign")
    return (
        get_live_members(catalog.read(READ_MEMBERSHIP_TABLE))
        .join(owners, "supporter_id", "left")
        .filter(~F.col("owner_id").eqNullSafe(F.col("nonprofit_id")))
        .select(*MEMBER_KEY, problem.alias("problem"), "owner_id")
    )


def referral_reach(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return non-members transitively referred by a segment's members, with their minimum depth."""
    catalog = TableCatalog(spark, data_dir, work_dir)
    referrals = (
        catalog.read(SUPPORTERS_TABLE)
        .filter(F.col("referred_by") != F.col("supporter_id"))
        .select(*TENANT_KEY, "supporter_id", F.col("referred_by").alias("ancestor"))
    )
    return find_descendants(
        get_live_members(catalog.read(READ_MEMBERSHIP_TABLE)), referrals
    )


def _collect_segments_by_supporter_id(membership: DataFrame) -> DataFrame:
    """Collect each live member's distinct ``segments`` across all tenants."""
    return (
        membership.filter(is_not_deleted())
        .groupBy("supporter_id")
        .agg(F.collect_set(F.struct(*SEGMENT_KEY)).alias("segments"))
    )
