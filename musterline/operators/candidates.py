"""Fetch each segment's candidate members, isolating failures per segment."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.constants import REFRESH, SNAPSHOT_RETRY_DELAYS
from musterline.functions.predicates import is_snapshot_conflict
from musterline.operators.rows import union_all, filter_by_keys
from musterline.schemas import SEGMENT_KEY
from musterline.sources.scratch import materialize_lookup

NULL_ID_ERROR = "null supporter_id"


class Candidates(NamedTuple):
    """Candidate ``rows`` (tenant, segment, supporter) and ``failures`` (segment, error_details)."""

    rows: DataFrame
    failures: DataFrame


# Called with the work items to refresh and the attempt number.
CandidateSource = Callable[[DataFrame, int], Candidates]


def collect_failures(candidates: Candidates) -> DataFrame:
    """Return the failures reported by the source, plus any other segments with a null supporter id."""
    null_id_failures = candidates.rows.filter(F.col("supporter_id").isNull()).select(
        *SEGMENT_KEY,
        F.lit(NULL_ID_ERROR).alias("error_details"),
        F.lit(1).alias("_rank"),
    )
    return (
        candidates.failures.withColumn("_rank", F.lit(0))
        .unionByName(null_id_failures)
        .groupBy(SEGMENT_KEY)
        .agg(F.min_by("error_details", "_rank").alias("error_details"))
    )


def fetch_candidates(
    work_items: DataFrame,
    source: CandidateSource,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate rows of the successful segments, and one outcome per work item.

    Segments that hit a snapshot conflict are retried together after a backoff. Only rows from a
    segment's successful attempt are kept, so retries never add duplicates. Each outcome has
    ``prior_status``, ``mode``, ``attempts``, ``wait_seconds``, ``failed`` and ``error_details``.
    """
    candidate_dfs, outcome_dfs = [], []
    for attempt, delay in enumerate(SNAPSHOT_RETRY_DELAYS, start=1):
        if delay:
            sleep(delay)
        candidates = source(work_items.filter(F.col("mode") == REFRESH), attempt)
        outcomes = materialize_lookup(
            _build_outcomes(work_items, collect_failures(candidates), attempt)
        )
        should_retry = is_snapshot_conflict() & F.lit(
            attempt < len(SNAPSHOT_RETRY_DELAYS)
        )
        candidate_dfs.append(
            filter_by_keys(
                candidates.rows, outcomes.filter(~F.col("failed")), SEGMENT_KEY
            )
        )
        outcome_dfs.append(outcomes.filter(~should_retry))
        if outcomes.filter(should_retry).isEmpty():
            break
        work_items = filter_by_keys(
            work_items, outcomes.filter(should_retry), SEGMENT_KEY
        )
    return union_all(candidate_dfs), union_all(outcome_dfs)


def _build_outcomes(
    work_items: DataFrame, failures: DataFrame, attempt: int
) -> DataFrame:
    return work_items.join(
        failures.withColumn("failed", F.lit(True)), SEGMENT_KEY, "left"
    ).select(
        *SEGMENT_KEY,
        "prior_status",
        "mode",
        F.lit(attempt).alias("attempts"),
        F.lit(sum(SNAPSHOT_RETRY_DELAYS[:attempt])).alias("wait_seconds"),
        F.col("failed").isNotNull().alias("failed"),
        "error_details",
    )
