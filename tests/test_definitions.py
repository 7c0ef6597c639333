"""Tests for segment definition loading, filter SQL validation and error classification."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from musterline.operators.catalog import eligible_segments
from musterline.operators.diff import get_feed_ids
from musterline.operators.filters import create_sql_session, make_sql_candidate_source
from musterline.plans.refresh import refresh_all, refresh_with_definitions
from musterline.plans.run import SegmentRun
from musterline.schemas import DEFINITIONS_TABLE, STATUS_COLUMNS, SUPPORTERS_TABLE
from musterline.sources.warehouse import ParquetWarehouse
from tests.support.tables import (
    to_multiset,
    definition,
    member,
    make_filter_sql,
    utc,
    write_tables,
)


def make_warehouse(spark, data_dir, *definitions, **tables):
    return ParquetWarehouse(
        spark, write_tables(data_dir, supporter_segments=definitions, **tables)
    )


def get_single_file(warehouse, table):
    (file,) = Path(warehouse.data_dir).glob(f"{table}.parquet/*")
    return file


def read_statuses(warehouse):
    return dict(
        warehouse.read(DEFINITIONS_TABLE).select("segments_id", "status").collect()
    )


def test_second_run_merges_new_export_with_stored_statuses(spark, tmp_path):
    first_export = [
        definition(segment, make_filter_sql(1), "pending") for segment in (1, 2, 3, 4)
    ]
    warehouse = make_warehouse(spark, tmp_path, *first_export)
    warehouse.import_table(DEFINITIONS_TABLE)
    refresh_all(warehouse, utc(2024, 2, 1))

    second_export = [
        definition(1, make_filter_sql(1, 2), "pending", status_at=utc(2024, 1, 1)),
        definition(2, make_filter_sql(1, 2), "pending", status_at=utc(2024, 2, 2)),
        definition(3, make_filter_sql(1, 2), "pending", deleted=True),
        definition(5, make_filter_sql(2), "pending"),
    ]
    file = get_single_file(warehouse, DEFINITIONS_TABLE)
    pq.write_table(pa.Table.from_pylist(second_export, pq.read_schema(file)), file)
    assert read_statuses(warehouse) == {
        1: "updated",
        2: "pending",
        3: "updated",
        5: "pending",
    }

    changes_df = get_feed_ids(refresh_all(warehouse, utc(2024, 2, 3)).changes)
    assert sorted(changes_df.select("feed", "segment_id").collect()) == [
        ("added", 1),
        ("added", 2),
        ("added", 5),
        ("journey", 1),
    ]
    rerun_df = refresh_with_definitions(
        warehouse, warehouse.exported(DEFINITIONS_TABLE), utc(2024, 2, 4)
    )
    assert sorted(rerun_df.collect()) == [
        (1, segment, None, segment != 3, "updated", 0, 0, 0) for segment in (1, 2, 3, 5)
    ]


def test_status_updates_do_not_rewrite_definition_files(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, definition(1, make_filter_sql(1), "pending")
    )
    imported_df = warehouse.import_table(DEFINITIONS_TABLE).drop(*STATUS_COLUMNS)
    rows_before = to_multiset(imported_df)
    run = SegmentRun(warehouse)
    run.plan(eligible_segments(warehouse.read(DEFINITIONS_TABLE)))
    run.claim()
    assert read_statuses(warehouse) == {1: "processing"}
    assert to_multiset(imported_df) == rows_before


def test_invalid_filter_sql_fails_only_its_own_segment(spark, tmp_path):
    invalid_filters = [
        "supporters",
        "SELECT 5 AS supporter_id) UNION ALL (SELECT 2, 9, 666",
        "SELECT 5 AS supporter_id) UNION ALL (SELECT 666",
        "DROP VIEW supporters",
        "SELECT 5 AS supporter_id; DROP VIEW supporters",
        "SELECT raise_error('ExecutorLostFailure') AS supporter_id FROM supporters",
        "SELECT from_json(area, 'id long', map('mode', 'FAILFAST')).id AS supporter_id"
        " FROM supporters",
    ]
    valid_filter = "WITH own AS (SELECT * FROM supporters) SELECT SUPPORTER_ID FROM own -- a comment"
    warehouse = make_warehouse(
        spark,
        tmp_path,
        *(definition(segment, sql) for segment, sql in enumerate(invalid_filters)),
        definition(9, valid_filter, tenant=2),
        supporters=[member(0, 4, tenant=2, area="north")],
    )
    assert get_feed_ids(refresh_all(warehouse).changes, "journey").collect() == [
        ("journey", 2, 9, 4)
    ]
    assert read_statuses(warehouse) == dict.fromkeys(
        range(len(invalid_filters)), "error"
    ) | {9: "updated"}


def test_storage_error_leaves_run_resumable_without_failing_segments(spark, tmp_path):
    pending_definition = definition(1, "SELECT supporter_id FROM supporters", "pending")
    warehouse = make_warehouse(
        spark, tmp_path, pending_definition, supporters=[member(0, 4)]
    )
    session = create_sql_session(
        spark, {SUPPORTERS_TABLE: warehouse.read(SUPPORTERS_TABLE)}
    )
    file = get_single_file(warehouse, SUPPORTERS_TABLE)
    run = SegmentRun(warehouse)
    original_bytes = file.read_bytes()
    # Corrupt the file to simulate a storage error.
    file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(Py4JJavaError):
        run.refresh(
            eligible_segments(warehouse.read(DEFINITIONS_TABLE)),
            make_sql_candidate_source(session),
        )

    file.write_bytes(original_bytes)
    resumed = SegmentRun(warehouse, run.run_id).resume()
    assert get_feed_ids(resumed.changes).collect() == [("added", 1, 1, 4)]
    assert read_statuses(warehouse) == {1: "updated"}
