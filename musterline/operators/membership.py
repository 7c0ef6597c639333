"""Read, build and merge membership rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.constants import WRITER_TAG
from musterline.functions.predicates import is_not_deleted
from musterline.schemas import MEMBER_KEY, SEGMENT_KEY, SUPPORTER_KEY


def to_membership_rows(
    members: DataFrame, created_at: datetime, deleted: bool = False
) -> DataFrame:
    """Convert ``members`` to the membership schema, adding the run timestamp and writer tag."""
    return members.select(
        "segment_id",
        "nonprofit_id",
        "supporter_id",
        F.lit(created_at).alias("created_at"),
        F.lit(WRITER_TAG).alias("created_by"),
        F.lit(deleted).alias("deleted"),
    )


def get_live_members(membership: DataFrame) -> DataFrame:
    """Return the distinct member keys of rows that are not soft-deleted."""
    return membership.filter(is_not_deleted()).select(MEMBER_KEY).distinct()


def collect_segments_by_supporter(membership: DataFrame) -> DataFrame:
    """Collect each live member's sorted ``segment_ids``, bounded by the tenant's segment count."""
    return (
        membership.filter(is_not_deleted())
        .groupBy(SUPPORTER_KEY)
        .agg(F.sort_array(F.collect_set("segment_id")).alias("segment_ids"))
    )


def count_by_segment(df: DataFrame, output_col: str) -> DataFrame:
    """Count rows per segment as ``output_col``. Segments with no rows are omitted."""
    return df.groupBy(SEGMENT_KEY).agg(F.count("*").alias(output_col))


def earliest_creation_metadata(condition: Column) -> Column:
    """Aggregate ``created_at`` and ``created_by`` from the earliest row matching ``condition``.

    Ties are broken by the lowest ``created_by``, and nulls sort last in both columns. The result
    is null if no row in the group matches.
    """
    sort_key = F.struct(
        F.isnull("created_at").alias("undated"),
        "created_at",
        F.isnull("created_by").alias("untagged"),
        "created_by",
    )
    return F.min(F.when(condition, sort_key))


def merge_members(
    candidates: DataFrame, previous_membership: DataFrame, run_at: datetime
) -> DataFrame:
    """Merge candidates with the previous membership into one row per member with its ``action``."""
    combined = candidates.withColumn("old", F.lit(False)).unionByName(
        previous_membership.withColumn("old", F.lit(True)), allowMissingColumns=True
    )
    is_previous = F.col("old")
    merged = combined.groupBy(MEMBER_KEY).agg(
        F.bool_or(~is_previous).alias("wanted"),
        F.bool_or(is_previous & is_not_deleted()).alias("was_live"),
        earliest_creation_metadata(is_previous).alias("first"),
    )
    is_candidate = F.col("wanted")
    was_live = F.col("was_live")
    is_new = is_candidate & ~was_live
    action = (
        F.when(is_candidate & was_live, "kept")
        .when(is_candidate & F.col("first").isNotNull(), "revived")
        .when(is_candidate, "inserted")
        .when(was_live, "left")
        .otherwise("gone")
    )
    return merged.select(
        *MEMBER_KEY,
        action.alias("action"),
        F.when(is_new, run_at).otherwise(F.col("first.created_at")).alias("created_at"),
        F.when(is_new, WRITER_TAG)
        .otherwise(F.col("first.created_by"))
        .alias("created_by"),
        (~is_candidate).alias("deleted"),
    )
