"""Process extracts, the ids exported per segment and day. Any null id invalidates its extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterline.constants import CLEAR, REFRESH
from musterline.functions.predicates import is_empty_list
from musterline.operators.diff import diff_members
from musterline.operators.rows import filter_by_keys
from musterline.schemas import EXTRACT_KEY, MEMBER_KEY, SEGMENT_KEY
from musterline.sources.scratch import materialize_lookup


def build_extract_index(extracts: DataFrame) -> DataFrame:
    """Return one row per extract, with ``failed`` set if it contains a null id."""
    return extracts.groupBy(EXTRACT_KEY).agg(
        F.bool_or(F.isnull("supporter_id")).alias("failed")
    )


def get_latest_extracts(extracts: DataFrame) -> DataFrame:
    """Return each segment's latest ``run_date`` and whether that extract ``failed``."""
    latest_failed_date = F.max(F.when(F.isnull("supporter_id"), F.col("run_date")))
    return extracts.groupBy(SEGMENT_KEY).agg(
        F.max("run_date").alias("run_date"),
        latest_failed_date.eqNullSafe(F.max("run_date")).alias("failed"),
    )


def get_extract_candidates(
    extracts: DataFrame, selected_extracts: DataFrame
) -> DataFrame:
    """Return the rows of the selected extracts as candidates, preserving duplicates."""
    return filter_by_keys(
        extracts, selected_extracts.filter(F.isnotnull("run_date")), EXTRACT_KEY
    ).select(MEMBER_KEY)


def build_extract_work_items(
    extracts: DataFrame, definitions: DataFrame, clear: bool = False
) -> DataFrame:
    """Return each segment's latest extract ``run_date``, ``failed``, ``prior_status`` and ``mode``.

    Segments do not need to be defined or eligible. If ``clear`` is set, a segment with an empty
    rule list is cleared instead of refreshed, whether or not it has extracts.
    """
    defined_segments = definitions.select(
        "nonprofit_id",
        F.col("segments_id").alias("segment_id"),
        F.col("status").alias("prior_status"),
        (is_empty_list() & F.lit(clear)).alias("cleared"),
    )
    is_cleared = F.col("cleared").eqNullSafe(True)
    return materialize_lookup(
        get_latest_extracts(extracts)
        .join(defined_segments, SEGMENT_KEY, "full" if clear else "left")
        .filter(is_cleared | F.col("run_date").isNotNull())
        .select(
            *SEGMENT_KEY,
            F.when(~is_cleared, F.col("run_date")).alias("run_date"),
            (~is_cleared & F.col("failed")).alias("failed"),
            "prior_status",
            F.when(is_cleared, CLEAR).otherwise(REFRESH).alias("mode"),
        )
    )


def diff_latest_extracts(
    extracts: DataFrame,
    previous_membership: DataFrame,
    definitions: DataFrame,
    clear: bool = False,
) -> DataFrame:
    """Diff each segment's latest extract, if valid, against the previous membership."""
    valid_work_items = build_extract_work_items(extracts, definitions, clear).filter(
        ~F.col("failed")
    )
    return diff_members(
        get_extract_candidates(extracts, valid_work_items),
        previous_membership,
        valid_work_items,
    )


def number_valid_extracts(extract_index: DataFrame) -> DataFrame:
    """Number each segment's valid extracts by date: ``step`` is 1-based, ``steps`` is the total."""
    segment_window = Window.partitionBy(SEGMENT_KEY)
    return extract_index.filter(~F.col("failed")).select(
        *EXTRACT_KEY,
        F.row_number().over(segment_window.orderBy("run_date")).alias("step"),
        F.count("*").over(segment_window).cast("int").alias("steps"),
    )


def get_member_observations(
    extracts: DataFrame, numbered_extracts: DataFrame
) -> DataFrame:
    """Return the member key and ``step`` for each row of the numbered extracts."""
    return extracts.join(numbered_extracts, EXTRACT_KEY).select(*MEMBER_KEY, "step")


def get_membership_intervals(observations: DataFrame) -> DataFrame:
    """Collapse each member's consecutive steps into half-open [``start``, ``end``) intervals.

    ``joined`` is the member's first step overall. Only the member's own steps are scanned, so the
    cost scales with the number of observations rather than the length of the extract history.
    """
    steps = F.col("steps")
    start_steps = F.filter(
        steps, lambda step, i: ~F.get(steps, i - 1).eqNullSafe(step - 1)
    )
    last_steps = F.filter(
        steps, lambda step, i: ~F.get(steps, i + 1).eqNullSafe(step + 1)
    )
    intervals = F.inline(
        F.arrays_zip(start_steps.alias("start"), last_steps.alias("last"))
    )
    return (
        observations.groupBy(MEMBER_KEY)
        .agg(F.sort_array(F.collect_set("step")).alias("steps"))
        .select(*MEMBER_KEY, steps[0].alias("joined"), intervals)
        .select(*MEMBER_KEY, "joined", "start", (F.col("last") + 1).alias("end"))
    )


def get_membership_transitions(
    observations: DataFrame, numbered_extracts: DataFrame
) -> DataFrame:
    """Return one row per segment entry or exit, with ``entered``, step, date and ``joined``."""
    boundaries = F.expr("stack(2, start, true, end, false) AS (step, entered)")
    return (
        get_membership_intervals(observations)
        .select(*MEMBER_KEY, "joined", boundaries)
        .join(numbered_extracts, [*SEGMENT_KEY, "step"])
        .select(*MEMBER_KEY, "joined", "step", "run_date", "entered")
    )
