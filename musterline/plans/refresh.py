"""Jobs that rebuild membership from stored SQL for all segments or a subset."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.constants import CLEAR, DEFAULT_RUN_AT, REFRESH
from musterline.functions.predicates import is_not_deleted
from musterline.operators.catalog import (
    to_work_items,
    with_segment_key,
    eligible_segments,
    stuck_segments,
)
from musterline.operators.diff import get_feed_ids, get_staged_removals
from musterline.operators.filters import create_sql_session, make_sql_candidate_source
from musterline.operators.membership import count_by_segment, get_live_members
from musterline.operators.rows import filter_by_keys
from musterline.plans.job import MissingSettingsError
from musterline.plans.run import SegmentRun, read_filter_tables
from musterline.schemas import (
    ACTIVITY_TABLE,
    DEFINITIONS_TABLE,
    DONATIONS_TABLE,
    MEMBER_KEY,
    PRIMARY_MEMBERSHIP_TABLE,
    READ_MEMBERSHIP_TABLE,
    SEGMENT_KEY,
    TENANT_KEY,
)
from musterline.sources.scratch import materialize_lookup
from musterline.sources.warehouse import ParquetWarehouse, Warehouse


def refresh_all(warehouse: Warehouse, run_at: datetime | None = None) -> SegmentRun:
    """Refresh or clear every eligible segment of every tenant, active or not."""
    work_items = eligible_segments(warehouse.read(DEFINITIONS_TABLE))
    return SegmentRun(warehouse, run_at=run_at).refresh(work_items)


def refresh_tenant(
    warehouse: Warehouse, tenant: int, run_at: datetime | None = None
) -> SegmentRun:
    """Refresh or clear one tenant's eligible segments."""
    if tenant is None:
        raise MissingSettingsError("missing required settings: tenant")
    definitions = warehouse.read(DEFINITIONS_TABLE).filter(
        F.col("nonprofit_id") == tenant
    )
    return SegmentRun(warehouse, run_at=run_at).refresh(eligible_segments(definitions))


def refresh_with_definitions(
    warehouse: ParquetWarehouse, export: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Ingest a newer ``export`` of the definitions, refresh, and return one row per definition.

    Use this for external exports; an export in the warehouse's own folder is read automatically.
    """
    warehouse.take_in_definitions(export)
    count_columns = ["added_ids", "removed_ids", "journey_ids"]
    run_summary = (
        refresh_all(warehouse, run_at).summary().select(*SEGMENT_KEY, *count_columns)
    )
    return (
        with_segment_key(warehouse.read(DEFINITIONS_TABLE))
        .join(run_summary, SEGMENT_KEY, "left")
        .select(
            *SEGMENT_KEY,
            "segment_name",
            F.isnotnull("added_ids").alias("ran"),
            "status",
            *count_columns,
        )
        .fillna(0, count_columns)
    )


def refresh_segments(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Rebuild all eligible segments in both membership tables and return the read copy."""
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    refresh_all(warehouse, run_at)
    return warehouse.read(READ_MEMBERSHIP_TABLE)


def isolate_segment_failures(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Rebuild all eligible segments and return every definition's stored status and error."""
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    refresh_all(warehouse, run_at)
    return warehouse.read(DEFINITIONS_TABLE).select(
        "nonprofit_id",
        F.col("segments_id").alias("segment_id"),
        "status",
        "status_at",
        F.col("error_details").isNotNull().alias("has_error"),
        "error_details",
        "updated_at",
    )


def refresh_one_tenant(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tenant: int | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Refresh a single tenant; ``tenant`` is required.

    Returns every segment's row count in the primary table before and after the run, which shows
    both what changed and that other tenants were unaffected.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    counts_before = materialize_lookup(
        count_by_segment(warehouse.read(PRIMARY_MEMBERSHIP_TABLE), "rows_before")
    )
    run = refresh_tenant(warehouse, tenant, run_at)
    counts_after = (
        warehouse.read(PRIMARY_MEMBERSHIP_TABLE)
        .groupBy(SEGMENT_KEY)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct(F.when(is_not_deleted(), F.col("supporter_id"))).alias(
                "live_after"
            ),
        )
    )
    rewrite_status = run.outcomes.select(
        *SEGMENT_KEY, (~F.col("failed")).alias("rewritten")
    )
    return (
        counts_before.join(counts_after, SEGMENT_KEY, "full")
        .join(rewrite_status, SEGMENT_KEY, "left")
        .fillna(
            {"rows_before": 0, "rows_after": 0, "live_after": 0, "rewritten": False}
        )
    )


def refresh_busiest_tenant(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Run ``refresh_one_tenant`` for the tenant with the most definitions, breaking ties by lowest id."""
    counts = (
        ParquetWarehouse(spark, data_dir, work_dir)
        .read(DEFINITIONS_TABLE)
        .groupBy(TENANT_KEY)
        .count()
    )
    # If there are no definitions, any tenant id produces the same empty run.
    tenant, _ = counts.orderBy(F.desc("count"), *TENANT_KEY).first() or (0, 0)
    return refresh_one_tenant(spark, data_dir, work_dir, tenant, run_at)


def refresh_one_segment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    segment: tuple[int, int] | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Refresh one (tenant, segment) on demand and return its added, kept and removed members.

    Eligibility checks are skipped: the SQL runs regardless of the segment's list, author or status.
    """
    if segment is None:
        raise MissingSettingsError("missing required settings: segment")
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    tenant, segment_id = segment
    is_target = (F.col("nonprofit_id") == tenant) & (F.col("segments_id") == segment_id)
    work_items = to_work_items(
        warehouse.read(DEFINITIONS_TABLE).filter(is_target)
    ).withColumn("mode", F.lit(REFRESH))
    run = SegmentRun(warehouse, run_at=run_at).refresh(work_items)
    change_type = (
        F.when(F.col("is_new_supporter"), "added")
        .when(F.col("copies") > 0, "kept")
        .otherwise("removed")
    )
    return run.changes.select(
        *MEMBER_KEY, change_type.alias("change"), "copies", "journey_triggered"
    )


def refresh_largest_segment(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Run ``refresh_one_segment`` for the SQL-defined segment with the most rows, breaking ties by lowest key."""
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    segments_by_size = (
        to_work_items(
            warehouse.read(DEFINITIONS_TABLE).filter(
                F.isnotnull("filter_generated_sql")
            )
        )
        .join(
            count_by_segment(warehouse.read(READ_MEMBERSHIP_TABLE), "rows"),
            SEGMENT_KEY,
            "left",
        )
        .orderBy(F.desc_nulls_last("rows"), *SEGMENT_KEY)
        .select(SEGMENT_KEY)
    )
    # If no segment has SQL, fall back to null ids, which match no definition and give an empty run.
    return refresh_one_segment(
        spark, data_dir, work_dir, segments_by_size.first() or (None, None), run_at
    )


def clear_segments(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Clear the eligible segments whose rules were removed and return the staged removals."""
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    work_items = eligible_segments(warehouse.read(DEFINITIONS_TABLE)).filter(
        F.col("mode") == CLEAR
    )
    empty_source = make_sql_candidate_source(create_sql_session(spark, {}))
    run = SegmentRun(warehouse, run_at=run_at).refresh(work_items, empty_source)
    return get_staged_removals(run.changes).select(MEMBER_KEY)


def consecutive_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    interval: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Backfill the run due one ``interval`` ago, then run at ``run_at``; return the second run's feeds.

    The backfill reads only the donations and activity received before its run time.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    backfill_at = run_at - interval
    tables = read_filter_tables(warehouse)
    for name in (DONATIONS_TABLE, ACTIVITY_TABLE):
        tables[name] = tables[name].filter(F.col("received_at") < backfill_at)
    work_items = eligible_segments(warehouse.read(DEFINITIONS_TABLE))
    backfill_run = SegmentRun(warehouse, run_at=backfill_at)
    backfill_run.refresh(
        work_items, make_sql_candidate_source(create_sql_session(spark, tables))
    )
    return get_feed_ids(refresh_all(warehouse, run_at).changes)


def recover_stuck_segments(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
    timeout: timedelta = timedelta(days=1),
) -> DataFrame:
    """Rebuild segments stuck in processing for longer than ``timeout``, without triggering journeys.

    Regular runs skip these segments. Returns each one's status, change counts and live member count.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    work_items = stuck_segments(warehouse.read(DEFINITIONS_TABLE), run_at - timeout)
    run = SegmentRun(warehouse, run_at=run_at).refresh(work_items)
    members = get_live_members(
        filter_by_keys(warehouse.read(READ_MEMBERSHIP_TABLE), run.work, SEGMENT_KEY)
    )
    return (
        run.summary()
        .select(*SEGMENT_KEY, "status", "added_ids", "removed_ids")
        .join(count_by_segment(members, "members_after"), SEGMENT_KEY, "left")
        .fillna({"members_after": 0})
    )
