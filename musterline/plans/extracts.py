"""Jobs that read candidates from exported ID extracts rather than stored SQL."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterline.constants import (
    ADDED,
    DEFAULT_CACHE_HOST,
    DEFAULT_RUN_AT,
    INSERT,
    JOURNEY_BATCH_SIZE,
    REFRESH,
    REMOVE,
    REMOVED,
)
from musterline.operators.batching import batch_ids, build_outgoing_batches
from musterline.operators.candidates import Candidates
from musterline.operators.catalog import to_work_items
from musterline.operators.diff import (
    diff_members,
    get_feed_ids,
    get_staged_members,
    get_staged_removals,
    with_change_counts,
)
from musterline.operators.extracts import (
    get_extract_candidates,
    build_extract_work_items,
    diff_latest_extracts,
    get_latest_extracts,
)
from musterline.operators.membership import (
    count_by_segment,
    to_membership_rows,
    merge_members,
)
from musterline.operators.rows import filter_by_keys
from musterline.operators.status import outcome_status
from musterline.plans.run import SegmentRun, replace_in_both
from musterline.schemas import (
    DEFINITIONS_TABLE,
    EXTRACT_KEY,
    EXTRACTS_TABLE,
    MEMBER_KEY,
    PRIMARY_MEMBERSHIP_TABLE,
    READ_MEMBERSHIP_TABLE,
    SEGMENT_KEY,
    SUPPORTER_KEY,
    SUPPORTERS_TABLE,
    WAREHOUSE_ERRORS_TABLE,
)
from musterline.session import run_concurrently
from musterline.sources.scratch import materialize_lookup, materialize
from musterline.sources.senders import no_wait
from musterline.sources.tables import TableCatalog
from musterline.sources.warehouse import ParquetWarehouse


def cache_batches(
    extracts: DataFrame, previous: DataFrame, cache_host: str = DEFAULT_CACHE_HOST
) -> DataFrame:
    """Build the cache batches, by ``feed``, that update ``previous`` to the latest valid extracts.

    IDs keep their data type throughout, so 38-digit decimals lose no precision.
    """
    default_cols = {"prior_status": F.lit(None).cast("string"), "mode": F.lit(REFRESH)}
    valid_extracts = materialize_lookup(
        get_latest_extracts(extracts).filter(~F.col("failed")).withColumns(default_cols)
    )
    changes = _materialize_changed_members(
        diff_members(
            get_extract_candidates(extracts, valid_extracts), previous, valid_extracts
        )
    )
    operation = F.when(F.col("is_new_supporter"), INSERT).otherwise(REMOVE)
    batches = build_outgoing_batches(
        changes.withColumn("operation", operation), cache_host
    )
    feed = F.when(F.col("operation") == INSERT, ADDED).otherwise(REMOVED)
    return batches.withColumn("feed", feed)


def validate_extracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split extracts into ``accepted_extracts`` and ``quarantined_extracts``.

    Returns one summary row per extract. Only a null ID causes an extract to be rejected; duplicate
    IDs and IDs unknown to the tenant are just counted.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    extracts = tables.read(EXTRACTS_TABLE)
    rejected_keys = materialize_lookup(
        extracts.filter(F.isnull("supporter_id")).select(EXTRACT_KEY).distinct()
    )

    def write_extracts(name: str, join_type: str) -> None:
        tables.save(
            name,
            extracts.join(rejected_keys, EXTRACT_KEY, join_type).select(
                extracts.columns
            ),
        )

    run_concurrently(
        spark,
        [
            partial(write_extracts, "accepted_extracts", "left_anti"),
            partial(write_extracts, "quarantined_extracts", "left_semi"),
        ],
    )
    known_supporters = tables.read(SUPPORTERS_TABLE).select(
        *SUPPORTER_KEY, F.lit(True).alias("known")
    )
    return (
        extracts.groupBy(*EXTRACT_KEY, "supporter_id")
        .count()
        .join(known_supporters, SUPPORTER_KEY, "left")
        .groupBy(EXTRACT_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("supporter_id"), F.col("count")).otherwise(0)).alias(
                "null_ids"
            ),
            F.count("supporter_id").alias("distinct_ids"),
            (F.count("supporter_id") - F.count("known")).alias("unknown_ids"),
        )
        .withColumn("accepted", F.col("null_ids") == 0)
    )


def stage_members(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage each row of the latest valid extracts with new-member and journey-trigger flags."""
    tables = TableCatalog(spark, data_dir, work_dir)
    members = get_staged_members(_load_latest_changes(tables))
    return tables.save("staging/members", members)


def stage_removals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stage live rows missing from the latest valid extracts, and all rows of cleared segments."""
    tables = TableCatalog(spark, data_dir, work_dir)
    removals = get_staged_removals(_load_latest_changes(tables, clear=True))
    return tables.save("staging/removals", removals)


def replace_membership(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Publish the latest valid extracts to both membership tables and return the primary table.

    Segments with an empty rule list are cleared.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    extracts = warehouse.read(EXTRACTS_TABLE)
    valid_work = build_extract_work_items(
        extracts, warehouse.read(DEFINITIONS_TABLE), clear=True
    ).filter(~F.col("failed"))
    replace_in_both(
        warehouse,
        to_membership_rows(get_extract_candidates(extracts, valid_work), run_at),
        valid_work,
    )
    return warehouse.read(PRIMARY_MEMBERSHIP_TABLE)


def merge_membership(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Upsert the latest valid extracts into the read table and return each supporter's action.

    Unlike an overwrite, this preserves members' ``created_at`` and soft-deletes removed members.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    extracts = warehouse.read(EXTRACTS_TABLE)
    valid_extracts = materialize_lookup(
        get_latest_extracts(extracts).filter(~F.col("failed"))
    )
    previous = filter_by_keys(
        warehouse.read(READ_MEMBERSHIP_TABLE), valid_extracts, SEGMENT_KEY
    )
    merged = materialize(
        merge_members(
            get_extract_candidates(extracts, valid_extracts), previous, run_at
        )
    )
    warehouse.replace_segments(READ_MEMBERSHIP_TABLE, merged, valid_extracts)
    return merged.select(*MEMBER_KEY, "action", "created_at", "deleted")


def preview_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report how each segment's latest extract would change it, without writing or sending."""
    tables = TableCatalog(spark, data_dir, work_dir)
    extracts = tables.read(EXTRACTS_TABLE)
    work = build_extract_work_items(extracts, tables.read(DEFINITIONS_TABLE))
    # Failed segments are diffed against an empty candidate set, only to count their members.
    candidates = get_extract_candidates(extracts, work.filter(~F.col("failed")))
    changes = diff_members(candidates, tables.read(READ_MEMBERSHIP_TABLE), work)
    members_before = F.col("members") - F.col("added_ids") + F.col("removed_ids")
    return with_change_counts(work, changes).select(
        *EXTRACT_KEY,
        "failed",
        members_before.alias("members_before"),
        "added_ids",
        F.when(F.col("failed"), 0).otherwise(F.col("removed_ids")).alias("removed_ids"),
        "journey_ids",
        F.when(F.col("failed"), members_before)
        .otherwise(F.col("members"))
        .alias("members_after"),
    )


def group_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the changes from the latest valid extracts as one sorted ID list per feed and segment.

    Sorting is distributed, and the sorted batches are concatenated only in the final step. Each
    list must still fit in a single row, which is why delivery uses batches instead.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    ids = get_feed_ids(_materialize_changed_members(_load_latest_changes(tables)))
    group_cols = ["feed", *SEGMENT_KEY]
    position = F.row_number().over(Window.partitionBy("feed").orderBy(SEGMENT_KEY))
    group_summary = (
        ids.groupBy(group_cols)
        .agg(F.count("*").alias("id_count"))
        .withColumn("position", position)
    )
    sorted_batches = F.sort_array(
        F.collect_list(F.struct("batch_idx", "supporter_ids"))
    )
    return (
        batch_ids(ids, group_cols, JOURNEY_BATCH_SIZE)
        .groupBy(group_cols)
        .agg(F.flatten(sorted_batches["supporter_ids"]).alias("supporter_ids"))
        .join(materialize_lookup(group_summary), group_cols)
    )


def retry_snapshot_conflicts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Refresh all defined segments from their latest extracts, replaying the logged errors.

    Each attempt fails with the error, if any, that the warehouse logged for it. Retry delays are
    recorded without sleeping. Returns each segment's attempts, status, error and row count in the
    read table.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    extracts = warehouse.read(EXTRACTS_TABLE)
    errors = warehouse.read(WAREHOUSE_ERRORS_TABLE).withColumnRenamed(
        "error_text", "error_details"
    )

    def get_candidates_with_errors(work: DataFrame, attempt: int) -> Candidates:
        attempt_errors = errors.filter(F.col("attempt") == attempt).select(
            *SEGMENT_KEY, "error_details"
        )
        return Candidates(get_extract_candidates(extracts, work), attempt_errors)

    work = to_work_items(warehouse.read(DEFINITIONS_TABLE)).withColumn(
        "mode", F.lit(REFRESH)
    )
    run = SegmentRun(warehouse, run_at=run_at)
    run.plan(work.join(get_latest_extracts(extracts).select(EXTRACT_KEY), SEGMENT_KEY))
    run.claim()
    run.stage(get_candidates_with_errors, sleep=no_wait)
    run.resume()
    return (
        run.outcomes.select(
            *SEGMENT_KEY, "attempts", "wait_seconds", outcome_status(), "error_details"
        )
        .join(
            count_by_segment(warehouse.read(READ_MEMBERSHIP_TABLE), "member_rows"),
            SEGMENT_KEY,
            "left",
        )
        .fillna({"member_rows": 0})
    )


def _load_latest_changes(tables: TableCatalog, clear: bool = False) -> DataFrame:
    return diff_latest_extracts(
        *map(tables.read, (EXTRACTS_TABLE, READ_MEMBERSHIP_TABLE, DEFINITIONS_TABLE)),
        clear,
    )


def _materialize_changed_members(changes: DataFrame) -> DataFrame:
    return materialize(
        changes.filter(F.col("is_new_supporter") | (F.col("removed_rows") > 0))
    )
