"""Diff candidates against the previous membership.

The result is the *changes* table, with one row per segment and supporter:

- ``copies``: the number of candidate rows for the supporter, 0 if they left the segment;
- ``removed_rows``: the number of previous rows reported as removed;
- ``is_new_supporter``, ``journey_triggered`` and the segment's ``mode``.

Members, removals and the three feeds are all derived from this table, so they stay consistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.constants import ADDED, CLEAR, FEED_OPERATIONS, JOURNEY, REMOVED
from musterline.functions.predicates import is_first_build, is_not_deleted
from musterline.operators.rows import repeat_rows, union_all, filter_by_keys
from musterline.schemas import MEMBER_KEY, SEGMENT_KEY


def diff_members(
    candidates: DataFrame, previous_membership: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compute the changes table for ``segments``, which supplies ``prior_status`` and ``mode``.

    Exclude failed segments from ``segments``: a segment with no candidates loses all its members.
    A soft-deleted member who qualifies again counts as new. One who does not is dropped without
    being reported, unless the segment is cleared, in which case every previous row is reported.

    The two sides are unioned and aggregated instead of joined. This takes one shuffle for any
    number of segments, on a key that includes the supporter, and partial aggregation collapses
    duplicates before the shuffle, so neither large segments nor heavy duplication cause skew.
    """
    combined = candidates.select(
        *MEMBER_KEY, F.lit(None).cast("boolean").alias("live")
    ).unionByName(
        filter_by_keys(previous_membership, segments, SEGMENT_KEY).select(
            *MEMBER_KEY, is_not_deleted().alias("live")
        )
    )
    counts = combined.groupBy(MEMBER_KEY).agg(
        F.count_if(F.col("live").isNull()).alias("copies"),
        F.count_if("live").alias("live_rows"),
        F.count("live").alias("previous_rows"),
    )
    is_new = (F.col("copies") > 0) & (F.col("live_rows") == 0)
    removed_rows = (
        F.when(F.col("mode") == CLEAR, F.col("previous_rows"))
        .when(F.col("copies") == 0, F.col("live_rows"))
        .otherwise(0)
    )
    return (
        counts.join(segments.select(*SEGMENT_KEY, "prior_status", "mode"), SEGMENT_KEY)
        .select(
            *MEMBER_KEY,
            "mode",
            "copies",
            removed_rows.alias("removed_rows"),
            is_new.alias("is_new_supporter"),
            (is_new & ~is_first_build()).alias("journey_triggered"),
        )
        .filter((F.col("copies") > 0) | (F.col("removed_rows") > 0))
    )


def get_staged_members(changes: DataFrame) -> DataFrame:
    """Return one row per candidate row with its change flags, preserving duplicates."""
    members = changes.select(
        *MEMBER_KEY, "is_new_supporter", "journey_triggered", "copies"
    )
    return repeat_rows(members, "copies")


def get_staged_removals(changes: DataFrame) -> DataFrame:
    """Return one row per removed membership row with the segment's mode, preserving duplicates."""
    return repeat_rows(
        changes.select(*MEMBER_KEY, "mode", "removed_rows"), "removed_rows"
    )


def is_in_feed(feed: str) -> Column:
    """Return a predicate for changes that belong to ``feed`` (added, removed or journey)."""
    return {
        ADDED: F.col("is_new_supporter"),
        REMOVED: F.col("removed_rows") > 0,
        JOURNEY: F.col("journey_triggered"),
    }[feed]


def get_feed_ids(changes: DataFrame, *feeds: str) -> DataFrame:
    """Return one row per feed, segment and distinct supporter. Defaults to all three feeds."""
    return union_all(
        changes.filter(is_in_feed(feed)).select(F.lit(feed).alias("feed"), *MEMBER_KEY)
        for feed in feeds or FEED_OPERATIONS
    )


def with_change_counts(segments: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each feed's id count and the ``members`` count to ``segments``, defaulting to 0."""
    counts = changes.groupBy(SEGMENT_KEY).agg(
        *(
            F.count_if(is_in_feed(feed)).alias(f"{feed}_ids")
            for feed in FEED_OPERATIONS
        ),
        F.count_if(F.col("copies") > 0).alias("members"),
    )
    return segments.join(counts, SEGMENT_KEY, "left").fillna(
        0, counts.columns[len(SEGMENT_KEY) :]
    )
