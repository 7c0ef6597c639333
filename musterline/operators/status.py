"""Status transitions for segments and tenants, as rows for ``ParquetWarehouse.update``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.constants import (
    ERROR,
    PENDING,
    PENDING_ERROR,
    PROCESSING,
    STOPPED,
    UPDATED,
)


def status_after(prior_status: Column, failed: Column) -> Column:
    """Return a segment's status after a run.

    Only the first failure keeps a segment marked as never built. A second failure moves it to
    ``error``, so its first successful build then triggers a journey for every member.
    """
    return (
        F.when(~failed, UPDATED)
        .when(prior_status == PENDING, PENDING_ERROR)
        .otherwise(ERROR)
    )


def outcome_status() -> Column:
    """Derive the ``status`` column from a run's outcome row."""
    return status_after(F.col("prior_status"), F.col("failed")).alias("status")


def set_status(
    segments: DataFrame,
    status: Column,
    timestamp: datetime,
    error: Column | None = None,
) -> DataFrame:
    """Build updates that set the status of ``segments`` and set or clear their error."""
    return segments.select(
        "nonprofit_id",
        F.col("segment_id").alias("segments_id"),
        status.alias("status"),
        F.lit(timestamp).alias("status_at"),
        F.lit(error).cast("string").alias("error_details"),
    )


def mark_processing(segments: DataFrame, timestamp: datetime) -> DataFrame:
    """Build updates that claim ``segments`` for a run."""
    return set_status(segments, F.lit(PROCESSING), timestamp)


def mark_finished(outcomes: DataFrame, timestamp: datetime) -> DataFrame:
    """Build updates that record each outcome as updated or failed, with its error."""
    return set_status(outcomes, outcome_status(), timestamp, F.col("error_details"))


def mark_stopped(tenants: DataFrame, timestamp: datetime) -> DataFrame:
    """Build updates that mark the runs of ``tenants`` as stopped."""
    return tenants.select(
        "nonprofit_id",
        F.lit(STOPPED).alias("status"),
        F.lit(timestamp).alias("last_running_at"),
    )
