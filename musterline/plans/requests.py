"""Jobs that process the change request log and the services' replies."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.constants import (
    CACHE_OPERATIONS,
    DEFAULT_CACHE_HOST,
    DEFAULT_RUN_AT,
    INSERT,
    JOURNEY,
    OPERATIONS,
    REMOVE,
)
from musterline.operators.batching import (
    with_url_and_payload,
    batch_ids,
    build_outgoing_batches,
)
from musterline.operators.delivery import (
    SEGMENT_BATCH_KEY,
    send_batches,
    summarize_receipts,
)
from musterline.operators.membership import get_live_members
from musterline.operators.requests import (
    REQUEST_BATCH_KEY,
    get_latest_request_per_member,
    parse_requests,
    rejected_requests,
    split_request_batches,
    explode_request_ids,
    with_delivery_status,
)
from musterline.operators.status import mark_stopped
from musterline.plans.job import DRY_RUN_SERVICES, ServiceConfig
from musterline.schemas import (
    CONTROL_TABLE,
    MEMBER_KEY,
    READ_MEMBERSHIP_TABLE,
    REPLIES_TABLE,
    REQUESTS_TABLE,
    SEGMENT_KEY,
    TENANT_KEY,
)
from musterline.sources.scratch import materialize_lookup, materialize
from musterline.sources.senders import CACHE_POLICY, no_wait, recorded_reply
from musterline.sources.tables import TableCatalog
from musterline.sources.warehouse import ParquetWarehouse

REPLAY_SERVICES = ServiceConfig(
    DEFAULT_CACHE_HOST,
    recorded_reply,
    cache_policy=replace(CACHE_POLICY, sleep=no_wait),
)


def parse_id_lists(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """One row per request and distinct id; unreadable lists go to ``malformed_requests``."""
    tables = TableCatalog(spark, data_dir, work_dir)
    requests = tables.read(REQUESTS_TABLE)
    malformed = rejected_requests(requests).filter("malformed_list")
    tables.save("malformed_requests", malformed)
    return explode_request_ids(parse_requests(requests)).select(
        "request_id", *MEMBER_KEY, "position"
    )


def route_change_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cache_host: str = DEFAULT_CACHE_HOST,
) -> DataFrame:
    """Return each request batch's URL and payload; save invalid requests to ``rejected_requests``."""
    tables = TableCatalog(spark, data_dir, work_dir)
    requests = tables.read(REQUESTS_TABLE)
    tables.save("rejected_requests", rejected_requests(requests))
    batches = with_url_and_payload(
        split_request_batches(parse_requests(requests, OPERATIONS)), cache_host
    )
    return batches.select(
        *REQUEST_BATCH_KEY, "operation", "batch_size", "url", "payload"
    )


def deliver_with_retry(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: ServiceConfig = REPLAY_SERVICES,
) -> DataFrame:
    """Send the batches of all cache requests and return the receipts saved to ``receipts``.

    By default, this replays the logged replies instead of calling the service and skips retry backoff.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    requests = parse_requests(tables.read(REQUESTS_TABLE), CACHE_OPERATIONS)
    batches = with_url_and_payload(
        split_request_batches(requests), services.cache_host
    ).drop("requested_at")
    replies = (
        tables.read(REPLIES_TABLE)
        .filter(F.col("attempt").between(1, len(services.cache_policy.waits)))
        .groupBy(REQUEST_BATCH_KEY)
        .agg(F.collect_set(F.struct("attempt", "status_code", "body")).alias("replies"))
    )
    receipts = send_batches(
        batches.join(replies, REQUEST_BATCH_KEY, "left"),
        REQUEST_BATCH_KEY,
        "request",
        services.cache_sender,
        services.cache_policy,
    ).select(
        *REQUEST_BATCH_KEY,
        "batch_size",
        "attempts",
        "ok",
        "wait_seconds",
        "status_code",
        "error",
    )
    return tables.save("receipts", receipts)


def delivery_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count delivered and failed batches and ids per tenant and operation."""
    tables = TableCatalog(spark, data_dir, work_dir)
    return summarize_receipts(_load_batch_delivery_status(tables, OPERATIONS))


def close_tenant_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Mark each tenant's run as stopped, unless a failed journey batch aborted it.

    Returns the updated control table with the lowest failed segment id of each aborted tenant.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    failed_batches = _load_batch_delivery_status(warehouse, (JOURNEY,)).filter(
        ~F.col("ok")
    )
    aborted_tenants = materialize_lookup(
        failed_batches.groupBy(TENANT_KEY).agg(
            F.min("segment_id").alias("failed_segment_id")
        )
    )
    finished_tenants = materialize_lookup(
        warehouse.read(CONTROL_TABLE)
        .select(TENANT_KEY)
        .join(aborted_tenants, TENANT_KEY, "left_anti")
    )
    warehouse.update(CONTROL_TABLE, mark_stopped(finished_tenants, run_at))
    control = warehouse.read(CONTROL_TABLE)
    return control.join(aborted_tenants, TENANT_KEY, "left").select(
        *control.columns,
        F.isnotnull("failed_segment_id").alias("aborted"),
        "failed_segment_id",
    )


def resend_failed_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: ServiceConfig = DRY_RUN_SERVICES,
) -> DataFrame:
    """Resend and return each member's latest cache change if it was never delivered.

    Earlier changes are skipped, as resending one would overwrite a newer change. Receipts are
    saved to ``resend_receipts``.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    batches = _load_batch_delivery_status(tables, CACHE_OPERATIONS)
    latest_changes = get_latest_request_per_member(batches, "operation", "got_through")
    undelivered = materialize(
        latest_changes.filter(~F.col("got_through")).select(
            *MEMBER_KEY, "operation", "request_id"
        )
    )
    tables.save("resend_receipts", _send_to_cache(undelivered, services))
    return undelivered


def reconcile_cache(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the inserts and removals needed to sync the cache with the current membership.

    The cache state is derived from the delivered requests.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    delivered_batches = _load_batch_delivery_status(tables, CACHE_OPERATIONS).filter(
        "got_through"
    )
    cache_state = get_latest_request_per_member(
        delivered_batches, (F.col("operation") == INSERT).alias("cached")
    )
    members = get_live_members(tables.read(READ_MEMBERSHIP_TABLE)).withColumn(
        "member", F.lit(True)
    )
    return (
        cache_state.filter("cached")
        .join(members, MEMBER_KEY, "full")
        .filter(F.isnull("cached") | F.isnull("member"))
        .select(
            *MEMBER_KEY,
            F.when(F.col("member"), INSERT).otherwise(REMOVE).alias("operation"),
        )
    )


def batch_member_ids(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_size: int = 25,
) -> DataFrame:
    """Split each segment's live members into deterministic, numbered batches for a cache rebuild."""
    tables = TableCatalog(spark, data_dir, work_dir)
    members = materialize(get_live_members(tables.read(READ_MEMBERSHIP_TABLE)))
    return batch_ids(members, SEGMENT_KEY, batch_size)


def refill_cache(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    services: ServiceConfig = DRY_RUN_SERVICES,
) -> DataFrame:
    """Repopulate the cache with all live members after data loss and return each tenant's totals.

    No journeys are triggered. Receipts are saved to ``refill_receipts``.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    members = materialize(get_live_members(tables.read(READ_MEMBERSHIP_TABLE)))
    inserts = members.withColumn("operation", F.lit(INSERT))
    return summarize_receipts(
        tables.save("refill_receipts", _send_to_cache(inserts, services))
    )


def _send_to_cache(changes: DataFrame, services: ServiceConfig) -> DataFrame:
    batches = build_outgoing_batches(changes, services.cache_host)
    return send_batches(
        batches,
        SEGMENT_BATCH_KEY,
        uuid4().hex,
        services.cache_sender,
        services.cache_policy,
    )


def _load_batch_delivery_status(
    tables: TableCatalog, operations: tuple[str, ...]
) -> DataFrame:
    requests = parse_requests(tables.read(REQUESTS_TABLE), operations)
    return with_delivery_status(
        split_request_batches(requests), tables.read(REPLIES_TABLE)
    )
