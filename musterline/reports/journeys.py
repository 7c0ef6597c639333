"""Journey reports: repeat triggers, throttling, conversion attribution and holdout groups."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.constants import JOURNEY, REMOVE
from musterline.functions.predicates import is_not_deleted
from musterline.functions.times import floor_div, to_micros
from musterline.operators.extracts import get_extract_candidates, get_latest_extracts
from musterline.operators.gifts import deduplicate_gifts
from musterline.operators.membership import count_by_segment
from musterline.operators.ordered import with_preceding_value
from musterline.operators.requests import (
    REQUEST_ORDER,
    parse_requests,
    explode_request_ids,
)
from musterline.operators.rows import except_distinct, filter_by_keys
from musterline.operators.throttle import throttle_requests
from musterline.schemas import (
    DONATIONS_TABLE,
    EXTRACTS_TABLE,
    MEMBER_KEY,
    READ_MEMBERSHIP_TABLE,
    REQUESTS_TABLE,
    SEGMENT_KEY,
    SUPPORTER_KEY,
)
from musterline.sources.scratch import materialize_lookup, materialize
from musterline.sources.tables import TableCatalog

_HOLDOUT_BUCKETS = 1_000_000


def audit_repeat_journeys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find journeys retriggered for a member with no removal since their previous journey."""
    tables = TableCatalog(spark, data_dir, work_dir)
    events = _materialize_request_supporters(tables, JOURNEY, REMOVE).withColumn(
        "event", F.struct("request_id", "requested_at", "operation")
    )
    gap_micros = F.unix_micros("requested_at") - F.unix_micros("previous.requested_at")
    return (
        with_preceding_value(events, MEMBER_KEY, REQUEST_ORDER, "event", "previous")
        .filter(
            (F.col("operation") == JOURNEY) & (F.col("previous.operation") == JOURNEY)
        )
        .select(
            "request_id",
            *MEMBER_KEY,
            F.col("previous.request_id").alias("previous_request_id"),
            floor_div(gap_micros, to_micros(timedelta(seconds=1))).alias("gap_seconds"),
        )
    )


def throttle_journeys(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cooldown: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Allow a journey only if ``cooldown`` has elapsed since the supporter's last allowed one."""
    tables = TableCatalog(spark, data_dir, work_dir)
    decisions = throttle_requests(
        _materialize_request_supporters(tables, JOURNEY), SUPPORTER_KEY, cooldown
    )
    return decisions.select(
        "request_id", *MEMBER_KEY, F.isnull("blocked_by").alias("allowed"), "blocked_by"
    )


def journey_conversions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    attribution_window: timedelta = timedelta(weeks=2),
) -> DataFrame:
    """Count each segment's journeys and the gifts credited to them by last-touch attribution.

    A gift is attributed to the donor's latest journey if that started less than
    ``attribution_window`` earlier. Gifts and journeys are unioned into one timeline per supporter
    to avoid a many-to-many join.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    journeys = _materialize_request_supporters(tables, JOURNEY)
    donations = _filter_to_attribution_period(
        tables.read(DONATIONS_TABLE), journeys, attribution_window
    )
    gifts = materialize(deduplicate_gifts(donations, "donated_at", "amount_cents"))
    timeline = _build_event_timeline(journeys, gifts)
    within_window = F.unix_micros("at") - F.unix_micros(
        "last.requested_at"
    ) < to_micros(attribution_window)
    conversions = (
        with_preceding_value(
            timeline, SUPPORTER_KEY, ["at", "is_gift", "id"], "journey", "last"
        )
        .filter(F.col("is_gift") & within_window)
        .groupBy("nonprofit_id", "last.segment_id")
        .agg(
            F.count_distinct("last.request_id", "supporter_id").alias("converted"),
            F.count("*").alias("gifts"),
            F.sum("amount_cents").alias("total_cents"),
        )
    )
    return (
        count_by_segment(journeys, "journeys")
        .join(conversions, SEGMENT_KEY, "left")
        .fillna(0, ["converted", "gifts", "total_cents"])
    )


def journey_holdout(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    holdout_fraction: float = 0.1,
    salt: str = "journey-holdout",
) -> DataFrame:
    """Return new members from the latest extracts, holding out a fraction as a control group.

    Segments whose latest extract failed are skipped. Assignment hashes only the salt and the
    member key, so it is deterministic across runs.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    extracts = tables.read(EXTRACTS_TABLE)
    valid_extracts = materialize_lookup(
        get_latest_extracts(extracts).filter(~F.col("failed"))
    )
    existing_members = filter_by_keys(
        tables.read(READ_MEMBERSHIP_TABLE), valid_extracts, SEGMENT_KEY
    ).filter(is_not_deleted())
    new_members = materialize(
        except_distinct(
            get_extract_candidates(extracts, valid_extracts), existing_members
        )
    )
    bucket = F.pmod(F.xxhash64(F.lit(salt), *MEMBER_KEY), F.lit(_HOLDOUT_BUCKETS))
    return new_members.join(
        materialize_lookup(count_by_segment(new_members, "new_members")), SEGMENT_KEY
    ).select(
        *MEMBER_KEY,
        "new_members",
        (bucket < holdout_fraction * _HOLDOUT_BUCKETS).alias("held_out"),
    )


def _materialize_request_supporters(
    tables: TableCatalog, *operations: str
) -> DataFrame:
    """Materialize one row per request and supporter, for requests matching ``operations``."""
    requests = parse_requests(tables.read(REQUESTS_TABLE), operations)
    return materialize(
        explode_request_ids(requests).select(*MEMBER_KEY, *REQUEST_ORDER, "operation")
    )


def _filter_to_attribution_period(
    donations: DataFrame, journeys: DataFrame, attribution_window: timedelta
) -> DataFrame:
    """Filter donations to the attributable period, using literal bounds for predicate pushdown."""
    requested_micros = F.unix_micros("requested_at")
    bounds = journeys.agg(
        F.min(requested_micros), F.max(requested_micros) + to_micros(attribution_window)
    ).first()
    start, end = (F.timestamp_micros(F.lit(micros).cast("long")) for micros in bounds)
    return donations.filter(F.col("donated_at").between(start, end))


def _build_event_timeline(journeys: DataFrame, gifts: DataFrame) -> DataFrame:
    journey_events = journeys.select(
        *SUPPORTER_KEY,
        F.col("requested_at").alias("at"),
        F.lit(False).alias("is_gift"),
        F.col("request_id").alias("id"),
        F.struct("segment_id", "request_id", "requested_at").alias("journey"),
    )
    gift_events = gifts.select(
        *SUPPORTER_KEY,
        F.col("donated_at").alias("at"),
        F.lit(True).alias("is_gift"),
        F.col("donation_id").alias("id"),
        "amount_cents",
    )
    return journey_events.unionByName(gift_events, allowMissingColumns=True)
