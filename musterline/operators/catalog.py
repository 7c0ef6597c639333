"""Select the tenants and segments to process in a run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.constants import (
    CLEAR,
    EXEMPT_AUTHOR,
    PENDING,
    PROCESSING,
    REFRESH,
    RUNNABLE_STATUSES,
)
from musterline.functions.predicates import is_empty_list, is_not_deleted
from musterline.schemas import TENANT_KEY


def select_active_tenants(
    tenants: DataFrame, allowlist: DataFrame | None = None
) -> DataFrame:
    """Return the ids of the active tenants, restricted to ``allowlist`` if one is given."""
    active = tenants.filter("is_active").select(TENANT_KEY)
    return (
        active if allowlist is None else active.join(allowlist, TENANT_KEY, "left_semi")
    )


def with_segment_key(definitions: DataFrame) -> DataFrame:
    """Rename ``segments_id`` to ``segment_id``, the join key used by all other tables."""
    return definitions.withColumnRenamed("segments_id", "segment_id")


def is_managed() -> Column:
    """Match definitions that are not deleted and whose membership this library maintains."""
    return is_not_deleted() & ~F.col("segment_added_by").eqNullSafe(EXEMPT_AUTHOR)


def to_work_items(definitions: DataFrame) -> DataFrame:
    """Convert definitions to work items with a ``mode`` and a ``position`` within their tenant.

    An empty rule list clears a segment even if it still has SQL. The most recently updated
    definition comes first.
    """
    recency_window = Window.partitionBy(TENANT_KEY).orderBy(
        F.desc_nulls_last("updated_at"), "segments_id"
    )
    return definitions.select(
        "nonprofit_id",
        F.col("segments_id").alias("segment_id"),
        "segment_name",
        F.col("status").alias("prior_status"),
        F.when(is_empty_list(), CLEAR).otherwise(REFRESH).alias("mode"),
        F.row_number().over(recency_window).alias("position"),
        "filter_generated_sql",
        "list",
        "updated_at",
    )


def eligible_segments(definitions: DataFrame) -> DataFrame:
    """Return a regular run's work items: managed, runnable segments with SQL or an empty list."""
    has_work = F.col("filter_generated_sql").isNotNull() | is_empty_list()
    is_runnable = F.col("status").isin(*RUNNABLE_STATUSES)
    return to_work_items(definitions.filter(is_managed() & is_runnable & has_work))


def stuck_segments(definitions: DataFrame, claimed_before: datetime) -> DataFrame:
    """Return work items for segments left in ``processing`` by an abandoned run.

    Their prior status is lost, so they are treated as initial builds, which trigger no journeys.
    """
    is_stale = F.col("status_at").isNull() | (F.col("status_at") < claimed_before)
    stuck = definitions.filter(
        is_managed() & (F.col("status") == PROCESSING) & is_stale
    )
    return to_work_items(stuck.withColumn("status", F.lit(PENDING)))
