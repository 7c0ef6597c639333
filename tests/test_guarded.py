"""Tests for refreshing segments under concurrent writes to definitions and memberships."""

import pytest
from pyspark.sql import functions as F

from musterline.operators.catalog import eligible_segments
from musterline.operators.diff import get_feed_ids
from musterline.operators.filters import create_sql_session, make_sql_candidate_source
from musterline.plans.guarded import GuardedRun, refresh_until_no_conflicts
from musterline.schemas import (
    DEFINITIONS_TABLE,
    MEMBERSHIP_TABLES,
    PRIMARY_MEMBERSHIP_TABLE,
    READ_MEMBERSHIP_TABLE,
    SEGMENT_KEY,
    get_table_schema,
)
from musterline.sources.scratch import dataframe_from_rows, materialize_lookup
from musterline.sources.warehouse import ParquetWarehouse
from tests.support.tables import (
    to_multiset,
    definition,
    member,
    make_filter_sql,
    utc,
    write_tables,
)


def make_warehouse(spark, data_dir, definitions, members):
    tables = dict.fromkeys(MEMBERSHIP_TABLES, members)
    return ParquetWarehouse(
        spark, write_tables(data_dir, supporter_segments=definitions, **tables)
    )


def refresh_with_interruptions(
    spark, data_dir, definitions, members, *concurrent_writes
):
    """Refresh segments, applying one of ``concurrent_writes`` during each run's filter evaluation."""
    warehouse = make_warehouse(spark, data_dir, definitions, members)
    pending_writes = list(concurrent_writes)

    def candidate_source(work_df, attempt):
        candidates = make_sql_candidate_source(create_sql_session(spark, {}))(
            work_df, attempt
        )
        if pending_writes:
            pending_writes.pop(0)(warehouse)
        return candidates

    runs, deferred = refresh_until_no_conflicts(GuardedRun(warehouse), candidate_source)
    assert deferred is None
    feeds = [
        sorted((row.feed, *row[2:]) for row in get_feed_ids(run.changes).collect())
        for run in runs
    ]
    return warehouse, feeds


def save(warehouse, *definitions):
    schema = get_table_schema(DEFINITIONS_TABLE)
    rows = [[row.get(name) for name in schema.names] for row in definitions]
    warehouse.save_definitions(dataframe_from_rows(warehouse.spark, rows, schema))


def soft_delete(warehouse, table, supporter_id):
    is_target = F.col("supporter_id") == supporter_id
    updated_df = materialize_lookup(
        warehouse.read(table).withColumn("deleted", F.col("deleted") | is_target)
    )
    warehouse.replace_segments(table, updated_df, updated_df.select(SEGMENT_KEY))


def read_membership_rows(warehouse):
    primary_rows, read_rows = (
        to_multiset(
            warehouse.read(table).select("segment_id", "supporter_id", "deleted")
        )
        for table in MEMBERSHIP_TABLES
    )
    assert primary_rows == read_rows
    return sorted(read_rows.elements())


def test_concurrent_definition_edits_are_preserved_and_stale_results_discarded(
    spark, tmp_path
):
    def edit_definitions(warehouse):
        save(
            warehouse,
            definition(1, make_filter_sql(2), "pending"),
            definition(2, make_filter_sql(3), "processing"),
            definition(3, make_filter_sql(1), "processing", deleted=True),
            definition(4, make_filter_sql(1), "processing", segment_name="renamed"),
            definition(5, make_filter_sql(1), "pending"),
        )

    definitions = [
        definition(segment_id, make_filter_sql(1)) for segment_id in (1, 2, 3, 4)
    ]
    warehouse, (first_feeds, second_feeds) = refresh_with_interruptions(
        spark, tmp_path, definitions, [member(3, 9)], edit_definitions
    )

    assert first_feeds == [("added", 4, 1), ("journey", 4, 1)]
    assert second_feeds == [
        ("added", 1, 2),
        ("added", 2, 3),
        ("added", 5, 1),
        ("journey", 2, 3),
    ]
    assert read_membership_rows(warehouse) == [
        (*row, False) for row in [(1, 2), (2, 3), (3, 9), (4, 1), (5, 1)]
    ]
    stored_df = warehouse.read(DEFINITIONS_TABLE).select(
        "segments_id", "status", "deleted", "segment_name"
    )
    assert sorted(stored_df.collect()) == [
        (1, "updated", None, None),
        (2, "updated", None, None),
        (3, "updated", True, None),
        (4, "updated", None, "renamed"),
        (5, "updated", None, None),
    ]


def test_repeatedly_edited_segment_is_eventually_refreshed(spark, tmp_path):
    def make_edit(supporter_id):
        return lambda warehouse: save(
            warehouse, definition(1, make_filter_sql(supporter_id), "processing")
        )

    warehouse, feeds = refresh_with_interruptions(
        spark,
        tmp_path,
        [definition(1, make_filter_sql(1), "pending")],
        [member(1, 9)],
        make_edit(2),
        make_edit(3),
        make_edit(4),
    )
    assert feeds == [[], [], [], [("added", 1, 4), ("removed", 1, 9)]]
    assert read_membership_rows(warehouse) == [(1, 4, False)]
    assert warehouse.read(DEFINITIONS_TABLE).select(
        "filter_generated_sql", "status"
    ).collect() == [(make_filter_sql(4), "updated")]


def test_expired_deadline_returns_deferred_segments(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, [definition(1, make_filter_sql(1), "pending")], []
    )

    def candidate_source(work_df, attempt):
        save(warehouse, definition(1, make_filter_sql(2), "processing"))
        return make_sql_candidate_source(create_sql_session(spark, {}))(
            work_df, attempt
        )

    runs, deferred = refresh_until_no_conflicts(
        GuardedRun(warehouse), candidate_source, deadline=utc(2024, 1, 1)
    )
    assert len(runs) == 1
    assert deferred.work.select("segment_id", "prior_status").collect() == [
        (1, "pending")
    ]


def test_soft_deletes_during_conflict_check_and_before_resume_are_preserved(
    spark, tmp_path, monkeypatch
):
    members = [member(1, supporter_id) for supporter_id in (1, 2, 3)]
    warehouse = make_warehouse(
        spark, tmp_path, [definition(1, make_filter_sql(1, 2, 3))], members
    )
    failed_run = GuardedRun(warehouse)
    original_save = failed_run.save

    def save_then_soft_delete(name, df):
        original_save(name, df)
        if name == "struck-1":
            soft_delete(warehouse, READ_MEMBERSHIP_TABLE, 1)

    monkeypatch.setattr(failed_run, "save", save_then_soft_delete)
    monkeypatch.setattr(failed_run, "new_rows", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failed_run.refresh(eligible_segments(warehouse.read(DEFINITIONS_TABLE)))
    assert failed_run.struck.collect() == [(1, 1, 1)]

    soft_delete(warehouse, READ_MEMBERSHIP_TABLE, 2)
    GuardedRun(warehouse, failed_run.run_id).resume()
    assert read_membership_rows(warehouse) == [
        (1, 1, True),
        (1, 2, True),
        (1, 3, False),
    ]


def test_concurrent_soft_deletes_are_preserved_and_previously_deleted_members_restored(
    spark, tmp_path
):
    def write_concurrently(warehouse):
        soft_delete(warehouse, PRIMARY_MEMBERSHIP_TABLE, 1)
        soft_delete(warehouse, READ_MEMBERSHIP_TABLE, 2)
        save(warehouse, definition(2, make_filter_sql(2, 5), "processing"))

    warehouse, (first_feeds, second_feeds) = refresh_with_interruptions(
        spark,
        tmp_path,
        [definition(1, make_filter_sql(1, 2, 3, 4)), definition(2, make_filter_sql(2))],
        [
            member(1, 1),
            member(1, 2),
            member(1, 2, True),
            member(1, 3, True),
            member(1, 4),
            member(2, 2),
        ],
        write_concurrently,
    )
    assert first_feeds == [
        ("added", 1, 3),
        ("journey", 1, 3),
        ("removed", 1, 1),
        ("removed", 1, 2),
    ]
    assert second_feeds == [("added", 2, 5), ("journey", 2, 5), ("removed", 2, 2)]
    assert read_membership_rows(warehouse) == [
        (1, 1, True),
        (1, 2, True),
        (1, 3, False),
        (1, 4, False),
        (2, 2, True),
        (2, 5, False),
    ]
