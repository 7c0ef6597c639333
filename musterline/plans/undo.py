"""Roll back a completed run, for example after a bad data load."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.constants import (
    DEFAULT_RUN_AT,
    FEED_OPERATIONS,
    INSERT,
    JOURNEY,
    REMOVE,
)
from musterline.operators.batching import build_outgoing_batches
from musterline.operators.catalog import with_segment_key, eligible_segments
from musterline.operators.delivery import delivered_ids
from musterline.operators.membership import get_live_members
from musterline.operators.rows import filter_by_keys
from musterline.plans.job import (
    DRY_RUN_SERVICES,
    ServiceConfig,
    report_losses,
    require_settings,
)
from musterline.plans.run import SegmentRun
from musterline.schemas import (
    DEFINITIONS_TABLE,
    MEMBER_KEY,
    MEMBERSHIP_TABLES,
    READ_MEMBERSHIP_TABLE,
    SEGMENT_KEY,
)
from musterline.session import run_concurrently
from musterline.sources.warehouse import ParquetWarehouse


class UndoError(RuntimeError):
    """Raised when a run is incomplete, has no snapshot, or was superseded by a later run."""


def undo(run: SegmentRun, services: ServiceConfig) -> DataFrame:
    """Restore the rows and statuses from before an ``undoable`` run, and correct the cache.

    No filters are evaluated and no journeys are triggered. Like a run, an undo is restartable, and
    repeating a completed one is a no-op. Returns each id delivered to the cache, with its
    ``operation`` and a ``journey_started`` flag for journeys that the original run triggered,
    which cannot be rolled back.
    """
    require_settings(cache_host=services.cache_host, cache_sender=services.cache_sender)

    def plan_undo() -> None:
        _check_undoable(run)
        run.save("corrections", _build_compensating_changes(run))

    def restore_membership(table: str) -> None:
        segments = run.sound_segments()
        snapshot_rows = filter_by_keys(
            run.table(f"earlier_{table}"), segments, SEGMENT_KEY
        )
        run.warehouse.replace_segments(table, snapshot_rows, segments)

    def restore_snapshots() -> None:
        run_concurrently(
            run.spark,
            [partial(restore_membership, table) for table in MEMBERSHIP_TABLES],
        )
        statuses = run.table("earlier_statuses").withColumnRenamed(
            "segment_id", "segments_id"
        )
        run.warehouse.update(DEFINITIONS_TABLE, statuses)

    run.once("plan_undo", plan_undo)
    run.once("restore", restore_snapshots)
    batches = build_outgoing_batches(run.table("corrections"), services.cache_host)
    receipts = run.send(
        "undo_receipts",
        batches,
        f"{run.run_id}/undo",
        services.cache_sender,
        services.cache_policy,
    )
    report_losses(run, receipts, "lost_corrections")
    started_journeys = delivered_ids(run.receipts(JOURNEY)).withColumnRenamed(
        "operation", "journey"
    )
    return (
        delivered_ids(receipts)
        .join(started_journeys, MEMBER_KEY, "left")
        .select(
            *MEMBER_KEY, "operation", F.isnotnull("journey").alias("journey_started")
        )
    )


def undo_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: ServiceConfig = DRY_RUN_SERVICES,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Exercise rollback: complete a run for all tenants, then undo it from persisted state only."""
    run = SegmentRun(
        ParquetWarehouse(spark, data_dir, work_dir), run_at=run_at, undoable=True
    )
    run.refresh(eligible_segments(run.warehouse.read(DEFINITIONS_TABLE)))
    for feed in FEED_OPERATIONS:
        services.deliver(run, feed)
    reopened_warehouse = ParquetWarehouse(spark, data_dir, run.warehouse.folder)
    return undo(SegmentRun(reopened_warehouse, run.run_id), services)


def _check_undoable(run: SegmentRun) -> None:
    if not (run.is_done("keep_statuses") and all(map(run.was_sent, FEED_OPERATIONS))):
        raise UndoError(
            f"run {run.run_id} is not finished, or was not started as undoable"
        )
    definitions = with_segment_key(run.warehouse.read(DEFINITIONS_TABLE))
    superseded_segments = definitions.filter(F.col("status_at") > run.run_at).join(
        run.work, SEGMENT_KEY, "left_semi"
    )
    if not superseded_segments.isEmpty():
        raise UndoError(
            f"segments of run {run.run_id} have run again; undo the later run first"
        )


def _build_compensating_changes(run: SegmentRun) -> DataFrame:
    """Build removes for added members and inserts for removed members not already soft-deleted."""
    added_members = run.changes.filter("is_new_supporter").select(MEMBER_KEY)
    removed_members = run.changes.filter(F.col("copies") == 0).select(MEMBER_KEY)
    restored_members = removed_members.join(
        get_live_members(run.table(f"earlier_{READ_MEMBERSHIP_TABLE}")),
        MEMBER_KEY,
        "left_semi",
    )
    return added_members.withColumn("operation", F.lit(REMOVE)).unionByName(
        restored_members.withColumn("operation", F.lit(INSERT))
    )
