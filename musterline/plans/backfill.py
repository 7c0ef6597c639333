"""Backfill missed runs from their extracts.

Each valid extract replaces a segment's members, so the changes for a date depend only on that
extract and the previous valid one. All dates are therefore computed together, in a single shuffle
of the extracts, rather than by sequential refreshes.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterline.constants import DEFAULT_RUN_AT, RUNNABLE_STATUSES
from musterline.functions.predicates import is_first_build, is_not_deleted
from musterline.operators.candidates import NULL_ID_ERROR
from musterline.operators.extracts import (
    build_extract_index,
    get_extract_candidates,
    number_valid_extracts,
    get_member_observations,
    get_membership_transitions,
)
from musterline.operators.membership import (
    count_by_segment,
    get_live_members,
    to_membership_rows,
)
from musterline.operators.rows import filter_by_keys
from musterline.operators.status import set_status, status_after
from musterline.plans.run import replace_in_both
from musterline.schemas import (
    DEFINITIONS_TABLE,
    EXTRACT_KEY,
    EXTRACTS_TABLE,
    MEMBER_KEY,
    READ_MEMBERSHIP_TABLE,
    SEGMENT_KEY,
)
from musterline.session import run_concurrently
from musterline.sources.partitioned import PartitionedTable
from musterline.sources.scratch import materialize_lookup
from musterline.sources.warehouse import ParquetWarehouse


def backfill_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Apply the runnable segments' extracts in date order and return one row per segment and date.

    Each date's changes are written to ``backfill_changes``. Membership and statuses reflect the
    state after the last date.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    extracts = warehouse.read(EXTRACTS_TABLE)
    runs = materialize_lookup(
        _get_missed_runs(extracts, warehouse.read(DEFINITIONS_TABLE))
    )
    extract_sequence = materialize_lookup(number_valid_extracts(runs))
    baseline = filter_by_keys(warehouse.read(READ_MEMBERSHIP_TABLE), runs, SEGMENT_KEY)
    baseline_counts = materialize_lookup(
        count_by_segment(get_live_members(baseline), "members_at_start")
    )

    changes = _compute_changes_by_date(extracts, baseline, runs, extract_sequence)
    change_log = PartitionedTable(
        spark, f"{warehouse.folder}/backfill_changes", changes.schema, ["run_date"]
    )
    change_log.overwrite(changes)

    latest_valid = extract_sequence.filter(F.col("step") == F.col("steps"))
    members = to_membership_rows(get_extract_candidates(extracts, latest_valid), run_at)
    error = F.when(F.col("failed"), NULL_ID_ERROR)
    statuses = set_status(runs.filter("is_last"), F.col("status_after"), run_at, error)
    run_concurrently(
        spark,
        [
            partial(replace_in_both, warehouse, members, latest_valid),
            partial(warehouse.update, DEFINITIONS_TABLE, statuses),
        ],
    )
    return _build_backfill_report(runs, change_log.read(), baseline_counts)


def _get_missed_runs(extracts: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return each extract of a runnable segment, with the segment's status before and after it."""
    runnable = definitions.filter(F.col("status").isin(*RUNNABLE_STATUSES)).select(
        "nonprofit_id", F.col("segments_id").alias("segment_id"), "status"
    )
    date_window = Window.partitionBy(SEGMENT_KEY).orderBy("run_date")
    # The prior status matters only if it is "pending", which is never the result of a run.
    initial_status = F.when(F.row_number().over(date_window) == 1, F.col("status"))
    return (
        build_extract_index(extracts)
        .join(runnable, SEGMENT_KEY)
        .withColumn("status_after", status_after(initial_status, F.col("failed")))
        .withColumn(
            "prior_status",
            F.coalesce(F.lag("status_after").over(date_window), "status"),
        )
        .withColumn("is_last", F.lead("run_date").over(date_window).isNull())
    )


def _compute_changes_by_date(
    extracts: DataFrame,
    baseline: DataFrame,
    runs: DataFrame,
    extract_sequence: DataFrame,
) -> DataFrame:
    """Return the members added or removed on each date, using the stored membership as step 0."""
    initial_members = baseline.filter(is_not_deleted()).select(
        *MEMBER_KEY, F.lit(0).alias("step")
    )
    return (
        get_membership_transitions(
            initial_members.unionByName(
                get_member_observations(extracts, extract_sequence)
            ),
            extract_sequence,
        )
        .join(runs, EXTRACT_KEY)
        .select(
            *MEMBER_KEY,
            "entered",
            (F.col("entered") & ~is_first_build()).alias("journey_triggered"),
            "run_date",
        )
    )


def _build_backfill_report(
    runs: DataFrame, changes: DataFrame, baseline_counts: DataFrame
) -> DataFrame:
    change_counts = changes.groupBy(EXTRACT_KEY).agg(
        F.count_if("entered").alias("added_ids"),
        F.count_if(~F.col("entered")).alias("removed_ids"),
        F.count_if("journey_triggered").alias("journey_ids"),
    )
    count_cols = ["added_ids", "removed_ids", "journey_ids"]
    date_window = Window.partitionBy(SEGMENT_KEY).orderBy("run_date")
    cumulative_change = F.sum(F.col("added_ids") - F.col("removed_ids")).over(
        date_window
    )
    return (
        runs.join(change_counts, EXTRACT_KEY, "left")
        .join(baseline_counts, SEGMENT_KEY, "left")
        .fillna(0, [*count_cols, "members_at_start"])
        .withColumn("members_after", F.col("members_at_start") + cumulative_change)
        .select(*EXTRACT_KEY, "status_after", *count_cols, "members_after")
    )
