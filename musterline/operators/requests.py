"""Parse and batch change requests, which are id lists grouped upstream and received as JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.constants import CACHE_RETRY_DELAYS, JOURNEY, OPERATIONS
from musterline.functions.payloads import batch_size_for
from musterline.functions.predicates import null_as_false, is_success
from musterline.functions.text import normalize_operation, parse_id_list
from musterline.functions.times import floor_div
from musterline.schemas import MEMBER_KEY, SEGMENT_KEY

REQUEST_BATCH_KEY = ["request_id", "batch_idx"]
REQUEST_ORDER = ["requested_at", "request_id"]


def clean_requests(
    requests: DataFrame, operations: Sequence[str] | None = None
) -> DataFrame:
    """Normalize the operation and parse the ids into a distinct array, null if malformed."""
    cleaned = requests.withColumn("operation", normalize_operation())
    if operations is not None:
        cleaned = cleaned.filter(F.col("operation").isin(*operations))
    return cleaned.withColumn("supporter_ids", parse_id_list("supporter_ids"))


def parse_requests(
    requests: DataFrame, operations: Sequence[str] | None = None
) -> DataFrame:
    """Return cleaned, deduplicated, non-empty requests, optionally filtered by ``operations``."""
    deduplicated = clean_requests(requests, operations).dropDuplicates(["request_id"])
    return deduplicated.filter(F.array_size("supporter_ids") > 0)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the raw requests flagged with ``unknown_operation`` or ``malformed_list``."""
    return (
        requests.select(
            "request_id",
            *SEGMENT_KEY,
            "operation",
            (~null_as_false(normalize_operation().isin(*OPERATIONS))).alias(
                "unknown_operation"
            ),
            parse_id_list("supporter_ids").isNull().alias("malformed_list"),
        )
        .filter(F.col("unknown_operation") | F.col("malformed_list"))
        .distinct()
    )


def explode_request_ids(parsed_requests: DataFrame) -> DataFrame:
    """Explode to one row per request and id, with its 1-based ``position`` and ``batch_idx``."""
    offset = F.col("_offset")
    batch_idx = floor_div(offset, batch_size_for(F.col("operation"))) + 1
    return (
        parsed_requests.select(
            "*", F.posexplode("supporter_ids").alias("_offset", "supporter_id")
        )
        .withColumns({"position": offset + 1, "batch_idx": batch_idx.cast("int")})
        .drop("supporter_ids", "_offset")
    )


def split_request_batches(parsed_requests: DataFrame) -> DataFrame:
    """Return one row per request and batch, slicing id lists in order without a shuffle."""
    max_batch_size = batch_size_for(F.col("operation"))
    num_batches = (
        floor_div(F.array_size("supporter_ids") - 1, max_batch_size) + 1
    ).cast("int")
    start = (F.col("batch_idx") - 1) * max_batch_size + 1
    return (
        parsed_requests.withColumn(
            "batch_idx", F.explode(F.sequence(F.lit(1), num_batches))
        )
        .withColumn("supporter_ids", F.slice("supporter_ids", start, max_batch_size))
        .withColumn("batch_size", F.array_size("supporter_ids"))
    )


def with_delivery_status(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``got_through`` (any attempt succeeded) and ``ok`` (an automatic attempt succeeded).

    A run attempts a journey batch once and a cache batch up to three times; later attempts are
    manual.
    """
    successes = (
        responses.filter(is_success())
        .groupBy(REQUEST_BATCH_KEY)
        .agg(
            F.lit(True).alias("got_through"),
            F.min(F.when(F.col("attempt") >= 1, F.col("attempt"))).alias("_first"),
        )
    )
    max_attempts = F.when(F.col("operation") == JOURNEY, 1).otherwise(
        len(CACHE_RETRY_DELAYS)
    )
    return (
        batches.join(successes, REQUEST_BATCH_KEY, "left")
        .fillna({"got_through": False})
        .withColumn("ok", null_as_false(F.col("_first") <= max_attempts))
        .drop("_first")
    )


def get_latest_request_per_member(
    requests: DataFrame, *columns: str | Column
) -> DataFrame:
    """Return the timestamp, id and ``columns`` of the latest request per segment and supporter."""
    return (
        requests.withColumn("supporter_id", F.explode("supporter_ids"))
        .groupBy(MEMBER_KEY)
        .agg(F.max(F.struct(*REQUEST_ORDER, *columns)).alias("last"))
        .select(*MEMBER_KEY, "last.*")
    )
