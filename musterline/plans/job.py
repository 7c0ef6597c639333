"""Scheduled job that refreshes active tenants' segments, delivers the changes and closes the run."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.constants import (
    ADDED,
    DEFAULT_CACHE_HOST,
    DEFAULT_RUN_AT,
    FEED_OPERATIONS,
    JOURNEY,
    REMOVED,
)
from musterline.operators.candidates import CandidateSource
from musterline.operators.catalog import eligible_segments, select_active_tenants
from musterline.operators.delivery import delivered_ids, summarize_receipts
from musterline.operators.rows import union_all
from musterline.operators.status import mark_stopped
from musterline.plans.run import SegmentRun
from musterline.schemas import (
    CONTROL_TABLE,
    DEFINITIONS_TABLE,
    MEMBER_KEY,
    SEGMENT_KEY,
    TENANT_KEY,
    TENANTS_TABLE,
)
from musterline.session import run_concurrently
from musterline.sources import files
from musterline.sources.scratch import dataframe_from_rows, materialize_lookup
from musterline.sources.senders import (
    CACHE_POLICY,
    JOURNEY_POLICY,
    DeliveryPolicy,
    Sender,
    accept_all,
    no_wait,
    refuse_odd_sizes,
)
from musterline.sources.warehouse import ParquetWarehouse

log = logging.getLogger(__name__)


class MissingSettingsError(ValueError):
    """Raised when the job is started without required settings."""


class JourneyDeliveryError(RuntimeError):
    """Raised when journey batches fail for ``tenants``. Restart with the same run id to resend them."""

    def __init__(self, run_id: str, tenants: list[int]) -> None:
        super().__init__(f"run {run_id}: journeys failed for tenants {tenants}")
        self.tenants = tenants


def require_settings(**settings: object) -> None:
    """Raise ``MissingSettingsError`` listing all settings that are unset or empty."""
    if missing := [name for name, value in settings.items() if not value]:
        raise MissingSettingsError(f"missing required settings: {', '.join(missing)}")


@dataclass(frozen=True)
class ServiceConfig:
    """Connection and retry settings for the cache and journey services."""

    cache_host: str | None = None
    cache_sender: Sender | None = None
    journey_sender: Sender | None = None
    cache_policy: DeliveryPolicy = CACHE_POLICY
    journey_policy: DeliveryPolicy = JOURNEY_POLICY

    def deliver(self, run: SegmentRun, feed: str) -> DataFrame:
        """Send one of the run's feeds and return its receipts.

        On restart, failed journey batches are resent because they block the run from closing.
        Failed cache batches have exhausted their three attempts; retry them with ``SegmentRun.resend``.
        """
        if feed != JOURNEY:
            return run.deliver(
                feed, self.cache_sender, self.cache_policy, self.cache_host
            )
        if run.was_sent(JOURNEY):
            return run.resend(JOURNEY, self.journey_sender, self.journey_policy)
        return run.deliver(
            JOURNEY, self.journey_sender, self.journey_policy, self.cache_host
        )


DRY_RUN_SERVICES = ServiceConfig(DEFAULT_CACHE_HOST, accept_all, accept_all)
OUTAGE_DRILL_SERVICES = replace(
    DRY_RUN_SERVICES,
    cache_sender=refuse_odd_sizes,
    cache_policy=replace(CACHE_POLICY, sleep=no_wait),
)


def run_job(
    run: SegmentRun,
    services: ServiceConfig,
    tenant_ids: Collection[int] | DataFrame | None = None,
    source: CandidateSource | None = None,
) -> DataFrame:
    """Start or restart ``run`` for ``tenant_ids`` (active or not), defaulting to all active tenants.

    Failed segments and cache batches are recorded and logged without failing the job. A failed
    journey batch leaves its tenant's run open and raises ``JourneyDeliveryError`` after the other
    tenants are closed. Returns one row of staged and sent counts per tenant. This is saved as
    ``totals`` in the run folder, alongside the ``delivery_totals`` and ``lost_batches`` reports.
    """
    require_settings(**vars(services))
    warehouse = run.warehouse

    def select_tenants() -> DataFrame:
        if tenant_ids is None:
            return select_active_tenants(warehouse.read(TENANTS_TABLE))
        if isinstance(tenant_ids, DataFrame):
            return tenant_ids.select(TENANT_KEY).distinct()
        schema = warehouse.read(CONTROL_TABLE).select(TENANT_KEY).schema
        return dataframe_from_rows(
            run.spark, [(tenant,) for tenant in set(tenant_ids)], schema
        )

    def close_tenants() -> None:
        aborted_tenants = _get_aborted_tenants(run)
        finished_tenants = run.table("tenants").join(
            aborted_tenants, TENANT_KEY, "left_anti"
        )
        warehouse.update(CONTROL_TABLE, mark_stopped(finished_tenants, run.run_at))
        run.save("totals", _aggregate_tenant_totals(run))
        _raise_if_aborted(run, aborted_tenants)

    run.once("tenants", lambda: run.save("tenants", select_tenants()))
    definitions = warehouse.read(DEFINITIONS_TABLE).join(
        run.table("tenants"), TENANT_KEY, "left_semi"
    )
    run.refresh(eligible_segments(definitions), source)
    for feed in FEED_OPERATIONS:
        services.deliver(run, feed)
    _write_delivery_report(run)
    run.once("close", close_tenants)
    return run.table("totals")


def run_segment_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: ServiceConfig = DRY_RUN_SERVICES,
    run_id: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Run the full job on the tables in ``data_dir`` and return each active tenant's totals."""
    require_settings(data_dir=data_dir, **vars(services))
    run = SegmentRun(ParquetWarehouse(spark, data_dir, work_dir), run_id, run_at)
    return run_job(run, services)


def run_through_outage(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: ServiceConfig = OUTAGE_DRILL_SERVICES,
    tenant_ids: Collection[int] | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Run the full job during a simulated cache outage and count the failed deliveries.

    Defaults to all tenants in the control table. Returns the counts of delivered and lost batches
    and ids per tenant and feed.
    """
    run = SegmentRun(ParquetWarehouse(spark, data_dir, work_dir), run_at=run_at)
    run_job(
        run,
        services,
        run.warehouse.read(CONTROL_TABLE) if tenant_ids is None else tenant_ids,
    )
    return run.table("delivery_totals")


def sync_cache_inserts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: ServiceConfig = DRY_RUN_SERVICES,
) -> DataFrame:
    """Send added members to the cache, including initial builds; return one row per batch."""
    run = _stage_and_deliver(
        ParquetWarehouse(spark, data_dir, work_dir), services, ADDED
    )
    return _get_sent_batches(run, ADDED)


def sync_cache_removals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: ServiceConfig = DRY_RUN_SERVICES,
) -> DataFrame:
    """Send removals from refreshed or cleared segments to the cache; return one row per batch."""
    run = _stage_and_deliver(
        ParquetWarehouse(spark, data_dir, work_dir), services, REMOVED
    )
    return _get_sent_batches(run, REMOVED)


def trigger_journeys(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: ServiceConfig = DRY_RUN_SERVICES,
) -> DataFrame:
    """Trigger journeys for new members, excluding initial builds; return one row per batch.

    Delivery is at most once, since a retry could send people duplicate messages. A failed batch
    raises ``JourneyDeliveryError``.
    """
    run = _stage_and_deliver(
        ParquetWarehouse(spark, data_dir, work_dir), services, JOURNEY
    )
    _raise_if_aborted(run, _get_aborted_tenants(run))
    return _get_sent_batches(run, JOURNEY).drop("url")


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: ServiceConfig = DRY_RUN_SERVICES,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Simulate a restart: stop a run after publishing membership, then resume from persisted state.

    This is the worst case for recovery, as the baseline and the prior statuses have both been
    overwritten in the warehouse. Returns the ids delivered by each feed. A failed journey batch
    raises ``JourneyDeliveryError``.
    """
    stopped_run = SegmentRun(ParquetWarehouse(spark, data_dir, work_dir), run_at=run_at)
    stopped_run.plan(eligible_segments(stopped_run.warehouse.read(DEFINITIONS_TABLE)))
    stopped_run.claim()
    stopped_run.stage()
    stopped_run.publish()

    warehouse = ParquetWarehouse(spark, data_dir, stopped_run.warehouse.folder)
    resumed_run = SegmentRun(warehouse, stopped_run.run_id).resume()
    receipts = union_all(
        [services.deliver(resumed_run, feed) for feed in FEED_OPERATIONS]
    )
    report_losses(resumed_run, receipts)
    _raise_if_aborted(resumed_run, _get_aborted_tenants(resumed_run))
    return delivered_ids(receipts).select(_feed_from_operation(), *MEMBER_KEY)


def report_losses(
    run: SegmentRun, receipts: DataFrame, name: str = "lost_batches"
) -> None:
    """Save any failed batches with their last error and log the batch and id counts."""
    failed_batches = receipts.filter(~F.col("ok")).drop("ok", "url", "payload")
    batch_count, id_count = failed_batches.agg(
        F.count("*"), F.sum("batch_size")
    ).first()
    if batch_count or files.exists(run.spark, f"{run.folder}/{name}"):
        run.save(name, failed_batches)
    if batch_count:
        log.warning(
            "%s batches with %s ids were lost; see %s/%s",
            batch_count,
            id_count,
            run.folder,
            name,
        )


def _write_delivery_report(run: SegmentRun) -> None:
    """Save delivered and lost counts per tenant and feed, including zero counts."""
    receipts = union_all(run.receipts(feed) for feed in FEED_OPERATIONS)
    delivery_counts = summarize_receipts(receipts).select(
        *TENANT_KEY,
        _feed_from_operation(),
        "batches_delivered",
        "ids_delivered",
        F.col("batches_failed").alias("batches_lost"),
        F.col("ids_failed").alias("ids_lost"),
    )
    tenant_feeds = run.table("tenants").withColumn(
        "feed", F.explode(F.lit(list(FEED_OPERATIONS)))
    )
    totals = tenant_feeds.join(delivery_counts, tenant_feeds.columns, "left").fillna(0)
    save_totals = partial(run.save, "delivery_totals", totals)
    run_concurrently(run.spark, [save_totals, partial(report_losses, run, receipts)])


def _feed_from_operation() -> Column:
    feed_by_operation = F.map_from_arrays(
        F.lit(list(FEED_OPERATIONS.values())), F.lit(list(FEED_OPERATIONS))
    )
    return feed_by_operation[F.col("operation")].alias("feed")


def _stage_and_deliver(
    warehouse: ParquetWarehouse, services: ServiceConfig, feed: str
) -> SegmentRun:
    """Stage all eligible segments, send one feed and save its totals, leaving warehouse tables unchanged."""
    run = SegmentRun(warehouse)
    run.while_preparing(
        lambda: run.plan(eligible_segments(warehouse.read(DEFINITIONS_TABLE)))
    )
    run.stage()
    receipts = services.deliver(run, feed)
    save_totals = partial(run.save, "totals", summarize_receipts(receipts))
    run_concurrently(run.spark, [save_totals, partial(report_losses, run, receipts)])
    return run


def _get_sent_batches(run: SegmentRun, feed: str) -> DataFrame:
    return run.receipts(feed).select(
        *SEGMENT_KEY, "batch_idx", "batch_size", "url", "payload"
    )


def _get_aborted_tenants(run: SegmentRun) -> DataFrame:
    return materialize_lookup(
        run.receipts(JOURNEY).filter(~F.col("ok")).select(TENANT_KEY).distinct()
    )


def _raise_if_aborted(run: SegmentRun, aborted_tenants: DataFrame) -> None:
    if tenant_ids := sorted(row.nonprofit_id for row in aborted_tenants.collect()):
        raise JourneyDeliveryError(run.run_id, tenant_ids)


def _aggregate_tenant_totals(run: SegmentRun) -> DataFrame:
    segment_counts = run.outcomes.groupBy(TENANT_KEY).agg(
        F.count_if(~F.col("failed")).alias("segments_updated"),
        F.count_if("failed").alias("segments_failed"),
    )
    receipts = union_all(run.receipts(feed) for feed in FEED_OPERATIONS)
    sent_counts = receipts.groupBy(TENANT_KEY).agg(
        *(
            F.sum(F.when(F.col("operation") == operation, F.col("batch_size"))).alias(
                f"{feed}_ids"
            )
            for feed, operation in FEED_OPERATIONS.items()
        ),
        F.count_if(F.col("operation") != JOURNEY).alias("cache_batches"),
        F.count_if(F.col("operation") == JOURNEY).alias("journey_batches"),
    )
    control = run.warehouse.read(CONTROL_TABLE).select(
        *TENANT_KEY, F.col("status").alias("control_status")
    )
    return (
        run.table("tenants")
        .join(segment_counts, TENANT_KEY, "left")
        .join(sent_counts, TENANT_KEY, "left")
        .fillna(0, segment_counts.columns[1:] + sent_counts.columns[1:])
        .join(control, TENANT_KEY, "left")
    )
