"""Request URLs and JSON payloads for batches, built from tenant, segment and ``supporter_ids``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterline.constants import (
    CACHE_BATCH_SIZE,
    CACHE_URL_TEMPLATE,
    JOURNEY,
    JOURNEY_BATCH_SIZE,
)


def cache_payload() -> Column:
    """Build the cache service payload. Ids are sent as strings, and the tenant goes in the URL."""
    return F.to_json(
        F.struct(
            F.col("segment_id").cast("string").alias("segmentId"),
            F.col("supporter_ids").cast("array<string>").alias("supporterIds"),
        )
    )


def journey_payload() -> Column:
    """Build the journey service payload. Ids are sent as numbers."""
    return F.to_json(
        F.struct(
            F.col("nonprofit_id").alias("nonprofitId"),
            F.col("segment_id").alias("segmentId"),
            F.col("supporter_ids").alias("supporterIds"),
        )
    )


def payload_for(operation: Column) -> Column:
    """Build the payload for the service that handles ``operation``."""
    return F.when(operation == JOURNEY, journey_payload()).otherwise(cache_payload())


def url_for(operation: Column, cache_host: str) -> Column:
    """Build the tenant's cache URL for ``operation``, or null for journey operations."""
    url = F.format_string(
        CACHE_URL_TEMPLATE,
        F.lit(cache_host),
        F.col("nonprofit_id").cast("string"),
        operation,
    )
    return F.when(operation != JOURNEY, url)


def batch_size_for(operation: Column) -> Column:
    """Return the maximum ids per request for the service that handles ``operation``."""
    return F.when(operation == JOURNEY, JOURNEY_BATCH_SIZE).otherwise(CACHE_BATCH_SIZE)
