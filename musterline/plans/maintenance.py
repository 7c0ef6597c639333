"""Jobs that reconcile, compact and purge the membership tables.

Each job materializes its report before modifying any table and rewrites only the affected segments.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.predicates import is_not_deleted
from musterline.operators.membership import count_by_segment, earliest_creation_metadata
from musterline.operators.rows import filter_by_keys
from musterline.plans.run import replace_in_both
from musterline.schemas import (
    DEFINITIONS_TABLE,
    MEMBER_KEY,
    MEMBERSHIP_TABLES,
    PRIMARY_MEMBERSHIP_TABLE,
    READ_MEMBERSHIP_TABLE,
    SEGMENT_KEY,
    SUPPORTERS_TABLE,
)
from musterline.session import run_concurrently
from musterline.sources.scratch import materialize_lookup, materialize
from musterline.sources.warehouse import ParquetWarehouse, Warehouse


def reconcile_membership_copies(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair the primary table from the read copy and return the members that differed.

    Only live and soft-deleted row counts are compared: the copies are written at different
    times, so their audit columns are expected to differ.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    in_primary = F.col("in_primary")
    is_live = is_not_deleted()
    drift = materialize(
        _union_membership_copies(warehouse)
        .groupBy(MEMBER_KEY)
        .agg(
            F.count_if(in_primary & is_live).alias("primary_live"),
            F.count_if(in_primary & ~is_live).alias("primary_deleted"),
            F.count_if(~in_primary & is_live).alias("read_live"),
            F.count_if(~in_primary & ~is_live).alias("read_deleted"),
        )
        .filter("primary_live != read_live OR primary_deleted != read_deleted")
        .withColumn(
            "membership_differs",
            (F.col("primary_live") > 0) != (F.col("read_live") > 0),
        )
    )
    drifted_segments = materialize_lookup(drift.select(SEGMENT_KEY).distinct())
    correct_rows = filter_by_keys(
        warehouse.read(READ_MEMBERSHIP_TABLE), drifted_segments, SEGMENT_KEY
    )
    warehouse.replace_segments(PRIMARY_MEMBERSHIP_TABLE, correct_rows, drifted_segments)
    return drift


def compact_membership(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the read copy, keeping each member's earliest live row and counting dropped rows."""
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    members = materialize(
        warehouse.read(READ_MEMBERSHIP_TABLE)
        .groupBy(MEMBER_KEY)
        .agg(
            earliest_creation_metadata(is_not_deleted()).alias("first"),
            F.count("*").alias("rows"),
        )
    )
    compacted = members.filter(F.isnotnull("first")).select(
        *MEMBER_KEY,
        "first.created_at",
        "first.created_by",
        F.lit(False).alias("deleted"),
        (F.col("rows") - 1).alias("rows_dropped"),
    )
    warehouse.replace_segments(
        READ_MEMBERSHIP_TABLE,
        compacted,
        materialize_lookup(members.select(SEGMENT_KEY).distinct()),
    )
    return compacted


def purge_orphan_membership(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete and return the members of deleted or undefined segments, which refreshes skip.

    Members in the read copy are also cached, so they are staged in ``staging/orphan_removals``.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    membership = _union_membership_copies(warehouse)
    definitions = warehouse.read(DEFINITIONS_TABLE).select(
        "nonprofit_id",
        F.col("segments_id").alias("segment_id"),
        is_not_deleted().alias("in_use"),
    )
    reason = F.when(F.isnull("in_use"), "undefined").when(~F.col("in_use"), "deleted")
    orphan_segments = materialize_lookup(
        membership.select(SEGMENT_KEY)
        .distinct()
        .join(definitions, SEGMENT_KEY, "left")
        .select(*SEGMENT_KEY, reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )
    purged_members = materialize(
        filter_by_keys(membership, orphan_segments, SEGMENT_KEY)
        .groupBy(MEMBER_KEY)
        .agg(
            F.count_if("in_primary").alias("primary_rows"),
            F.count_if(~F.col("in_primary")).alias("read_rows"),
        )
        .join(orphan_segments, SEGMENT_KEY)
        .select(*MEMBER_KEY, "reason", "primary_rows", "read_rows")
    )
    removals = purged_members.filter(F.col("read_rows") > 0).select(MEMBER_KEY)
    warehouse.save("staging/orphan_removals", removals)
    replace_in_both(warehouse, membership.limit(0), orphan_segments)
    return purged_members


def erase_supporters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete all membership rows of supporters who requested erasure; return counts per segment.

    A filter can leak a supporter into another tenant's segment, so the join key is ``supporter_id``
    alone. Cache removals are staged in ``staging/erasure_removals``.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    erasure_requests = warehouse.read(SUPPORTERS_TABLE).filter(
        F.isnotnull("erase_requested_at")
    )
    erased_ids = materialize(
        erasure_requests.select("supporter_id", F.lit(True).alias("erased"))
    )
    cached_members = warehouse.read(READ_MEMBERSHIP_TABLE).join(
        erased_ids, "supporter_id", "left_semi"
    )
    removals = warehouse.save(
        "staging/erasure_removals", cached_members.select(MEMBER_KEY).distinct()
    )

    in_primary = F.col("in_primary")
    is_erased = F.isnotnull("erased")
    report = materialize(
        _union_membership_copies(warehouse)
        .join(erased_ids, "supporter_id", "left")
        .groupBy(SEGMENT_KEY)
        .agg(
            F.count_if(in_primary & is_erased).alias("primary_erased"),
            F.count_if(in_primary & ~is_erased).alias("primary_left"),
            F.count_if(~in_primary & is_erased).alias("read_erased"),
            F.count_if(~in_primary & ~is_erased).alias("read_left"),
        )
        .join(count_by_segment(removals, "cache_removals"), SEGMENT_KEY, "left")
        .fillna({"cache_removals": 0})
    )
    affected_segments = materialize_lookup(
        report.filter("primary_erased + read_erased > 0").select(SEGMENT_KEY)
    )

    def erase_from_table(table: str) -> None:
        rows = filter_by_keys(warehouse.read(table), affected_segments, SEGMENT_KEY)
        warehouse.replace_segments(
            table, rows.join(erased_ids, "supporter_id", "left_anti"), affected_segments
        )

    run_concurrently(
        spark, [partial(erase_from_table, table) for table in MEMBERSHIP_TABLES]
    )
    return report


def _union_membership_copies(warehouse: Warehouse) -> DataFrame:
    primary = warehouse.read(PRIMARY_MEMBERSHIP_TABLE).withColumn(
        "in_primary", F.lit(True)
    )
    return primary.unionByName(
        warehouse.read(READ_MEMBERSHIP_TABLE).withColumn("in_primary", F.lit(False))
    )
