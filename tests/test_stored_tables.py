"""Tests for the table contents that jobs persist."""

import csv
from collections import Counter
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from musterline.plans import catalog, exports, extracts, maintenance, refresh, requests
from musterline.reports.reach import audience_reach
from musterline.schemas import (
    DEFINITIONS_TABLE,
    EXTRACTS_TABLE,
    MEMBER_KEY,
    MEMBERSHIP_TABLES,
    PRIMARY_MEMBERSHIP_TABLE,
    READ_MEMBERSHIP_TABLE,
)
from musterline.session import run_concurrently
from musterline.sources import scratch
from musterline.sources.warehouse import ParquetWarehouse, SchemaMismatchError
from tests.support.brute_force import (
    ReferenceWarehouse,
    load_extracts_by_segment,
    has_no_rules,
    is_eligible,
    key_of,
    get_live_member_sets,
)
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    load_rows,
    records,
    write_tables,
)


@pytest.fixture(params=["exported", "imported"])
def warehouse(request, spark, awkward_dir, work_dir):
    """Return a warehouse before or after import; imported tables are rewritten in place."""
    warehouse = ParquetWarehouse(spark, awkward_dir, work_dir)
    if request.param == "imported":
        catalog.import_warehouse_tables(spark, awkward_dir, work_dir)
    return warehouse


def run(job, warehouse):
    return records(job(warehouse.spark, warehouse.data_dir, warehouse.folder))


def stored(warehouse, name):
    return warehouse.spark.read.parquet(f"{warehouse.folder}/{name}")


def keys(rows):
    return {tuple(row[name] for name in MEMBER_KEY) for row in rows}


def test_import_copies_tables_exactly_and_is_idempotent(warehouse):
    run(catalog.import_warehouse_tables, warehouse)
    for table in catalog.WAREHOUSE_TABLES:
        assert warehouse.folder in warehouse.read(table).inputFiles()[0]
        assert_same_rows(warehouse.read(table), load_rows(warehouse.data_dir, table))


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        ({"NONPROFIT_ID": [1], "Is_Active": [True]}, None),
        ({"nonprofit_id": [1]}, "is_active should be boolean but is missing"),
        (
            {"nonprofit_id": ["1"], "is_active": [True]},
            "nonprofit_id should be bigint but is string",
        ),
    ],
)
def test_import_validates_schema_case_insensitively(
    spark, tmp_path, work_dir, columns, problem
):
    data_dir = write_tables(tmp_path / "data")
    (file,) = Path(data_dir).glob("nonprofits.parquet/*")
    pq.write_table(pa.table(columns), file)
    if problem is None:
        assert catalog.import_warehouse_tables(spark, data_dir).collect() == [
            ("nonprofits", 1, 1, 0, None)
        ]
    else:
        with pytest.raises(SchemaMismatchError, match=problem):
            catalog.import_warehouse_tables(spark, data_dir, work_dir)
        assert not Path(work_dir).exists()


def test_clear_segments_updates_both_membership_tables_and_statuses(warehouse):
    reference = ReferenceWarehouse(warehouse.data_dir)
    assert reference.refresh(lambda row: is_eligible(row) and has_no_rules(row))
    run(refresh.clear_segments, warehouse)
    for table, rows in {
        **reference.copies,
        DEFINITIONS_TABLE: reference.definitions,
    }.items():
        assert_same_rows(warehouse.read(table), rows)


def test_replace_membership_updates_both_tables_and_is_idempotent(warehouse):
    reference = ReferenceWarehouse(warehouse.data_dir)
    latest_extracts = {
        key: list(ids_by_date.values())[-1]
        for key, ids_by_date in load_extracts_by_segment(warehouse.data_dir).items()
    }
    cleared_segments = {
        key_of(row): [] for row in reference.definitions if has_no_rules(row)
    }
    for (tenant, segment), ids in (latest_extracts | cleared_segments).items():
        reference.apply(
            {"nonprofit_id": tenant, "segment_id": segment, "status": None}, ids
        )
    for _ in range(2):
        run(extracts.replace_membership, warehouse)
        for table, rows in reference.copies.items():
            assert_same_rows(warehouse.read(table), rows)


def test_merge_is_idempotent_and_preserves_other_segments(warehouse):
    merged_rows = run(extracts.merge_membership, warehouse)
    merged_segments = set(map(key_of, merged_rows))
    rows_after = records(warehouse.read(READ_MEMBERSHIP_TABLE))
    unaffected_rows = [
        row
        for row in load_rows(warehouse.data_dir, READ_MEMBERSHIP_TABLE)
        if key_of(row) not in merged_segments
    ]
    columns = [*MEMBER_KEY, "created_at", "deleted"]
    assert_same_rows(
        [row for row in rows_after if key_of(row) not in merged_segments],
        unaffected_rows,
    )
    assert_same_rows(
        [
            [row[name] for name in columns]
            for row in rows_after
            if key_of(row) in merged_segments
        ],
        [[row[name] for name in columns] for row in merged_rows],
    )
    assert {row["action"] for row in run(extracts.merge_membership, warehouse)} == {
        "kept",
        "gone",
    }
    assert_same_rows(warehouse.read(READ_MEMBERSHIP_TABLE), rows_after)


def test_reconciliation_copies_only_drifted_segments(warehouse):
    drifted_segments = set(
        map(key_of, run(maintenance.reconcile_membership_copies, warehouse))
    )
    primary_rows, read_rows = (
        load_rows(warehouse.data_dir, table) for table in MEMBERSHIP_TABLES
    )
    unaffected_rows = [
        row for row in primary_rows if key_of(row) not in drifted_segments
    ]
    assert unaffected_rows and drifted_segments
    assert_same_rows(
        warehouse.read(PRIMARY_MEMBERSHIP_TABLE),
        unaffected_rows + [row for row in read_rows if key_of(row) in drifted_segments],
    )
    assert_same_rows(warehouse.read(READ_MEMBERSHIP_TABLE), read_rows)
    assert run(maintenance.reconcile_membership_copies, warehouse) == []


def test_compaction_deduplicates_live_members_and_drops_deleted_rows(warehouse):
    run(maintenance.compact_membership, warehouse)
    compacted_rows = records(warehouse.read(READ_MEMBERSHIP_TABLE))
    assert get_live_member_sets(compacted_rows) == get_live_member_sets(
        load_rows(warehouse.data_dir, READ_MEMBERSHIP_TABLE)
    )
    assert len(compacted_rows) == len(keys(compacted_rows)) and {
        row["deleted"] for row in compacted_rows
    } == {False}


def test_purge_stages_removals_and_preserves_other_segments(warehouse):
    orphan_segments = set(
        map(key_of, run(maintenance.purge_orphan_membership, warehouse))
    )
    for table in MEMBERSHIP_TABLES:
        rows = load_rows(warehouse.data_dir, table)
        assert_same_rows(
            warehouse.read(table),
            [row for row in rows if key_of(row) not in orphan_segments],
        )
    expected_removals = keys(
        row
        for row in load_rows(warehouse.data_dir, READ_MEMBERSHIP_TABLE)
        if key_of(row) in orphan_segments
    )
    assert expected_removals
    assert_same_rows(stored(warehouse, "staging/orphan_removals"), expected_removals)


def test_erasure_stages_removals_and_preserves_other_rows(warehouse):
    erased_ids = {
        row["supporter_id"]
        for row in load_rows(warehouse.data_dir, "supporters")
        if row["erase_requested_at"]
    }
    run(maintenance.erase_supporters, warehouse)
    for table in MEMBERSHIP_TABLES:
        rows = load_rows(warehouse.data_dir, table)
        assert_same_rows(
            warehouse.read(table),
            [row for row in rows if row["supporter_id"] not in erased_ids],
        )
    expected_removals = keys(
        row
        for row in load_rows(warehouse.data_dir, READ_MEMBERSHIP_TABLE)
        if row["supporter_id"] in erased_ids
    )
    assert expected_removals
    assert_same_rows(stored(warehouse, "staging/erasure_removals"), expected_removals)


def test_writes_are_visible_to_jobs_sharing_work_dir(spark, awkward_dir, work_dir):
    maintenance.erase_supporters(spark, awkward_dir, work_dir)
    remaining_members = get_live_member_sets(
        records(
            ParquetWarehouse(spark, awkward_dir, work_dir).read(READ_MEMBERSHIP_TABLE)
        )
    )
    assert remaining_members != get_live_member_sets(
        load_rows(awkward_dir, READ_MEMBERSHIP_TABLE)
    )
    membership_count = sum(map(len, remaining_members.values()))

    refill_df = requests.refill_cache(spark, awkward_dir, work_dir)
    assert sum(row.ids_delivered for row in refill_df.collect()) == membership_count
    total_df = audience_reach(spark, awkward_dir, work_dir).filter("level = 'all'")
    assert total_df.first().memberships == membership_count


def test_preview_writes_nothing(spark, awkward_dir, work_dir):
    shared_dir = Path(scratch.get_shared_folder(spark))
    paths_before = set(shared_dir.glob("*/*"))
    assert extracts.preview_refresh(spark, awkward_dir, work_dir).collect()
    assert set(shared_dir.glob("*/*")) == paths_before and not Path(work_dir).exists()


def test_error_details_with_special_characters_are_stored_verbatim(
    spark, awkward_dir, work_dir
):
    outcomes_df = extracts.retry_snapshot_conflicts(spark, awkward_dir, work_dir)
    definitions_df = ParquetWarehouse(spark, awkward_dir, work_dir).read(
        DEFINITIONS_TABLE
    )
    reported_rows = to_multiset(
        outcomes_df.select("nonprofit_id", "segment_id", "status", "error_details")
    )
    assert reported_rows <= to_multiset(
        definitions_df.select("nonprofit_id", "segments_id", "status", "error_details")
    )
    assert any("$$" in (error or "") for *_, error in reported_rows)


def test_every_extract_row_is_accepted_or_quarantined(spark, awkward_dir, work_dir):
    extracts.validate_extracts(spark, awkward_dir, work_dir)
    extracts_by_segment = load_extracts_by_segment(awkward_dir)
    for name, has_null_id in (
        ("accepted_extracts", False),
        ("quarantined_extracts", True),
    ):
        expected_rows = [
            row
            for row in load_rows(awkward_dir, EXTRACTS_TABLE)
            if (None in extracts_by_segment[key_of(row)][row["run_date"]])
            == has_null_id
        ]
        assert expected_rows
        assert_same_rows(spark.read.parquet(f"{work_dir}/{name}"), expected_rows)


@pytest.mark.parametrize(
    "job",
    [extracts.stage_members, extracts.stage_removals, exports.export_segment_audiences],
)
def test_rerun_fully_overwrites_previous_output(
    spark, awkward_dir, empty_dir, work_dir, job
):
    populated_df = job(spark, awkward_dir, work_dir)
    assert not populated_df.isEmpty()
    empty_df = job(spark, empty_dir, work_dir)
    assert empty_df.isEmpty() and empty_df.dtypes == populated_df.dtypes


def test_export_writes_standard_csv_partitioned_by_segment(
    spark, awkward_dir, work_dir
):
    expected = to_multiset(
        exports.export_segment_audiences(spark, awkward_dir, work_dir)
    )
    actual = Counter()
    for file in Path(work_dir).glob("audiences/nonprofit_id=*/segment_id=*/*.csv"):
        tenant, segment = (int(part.partition("=")[2]) for part in file.parts[-3:-1])
        with file.open(encoding="utf-8", newline="") as csv_file:
            for row in csv.DictReader(csv_file):
                actual[
                    tenant,
                    segment,
                    int(row["supporter_id"]),
                    row["email"],
                    row["full_name"],
                ] += 1
    assert actual == expected


def test_adhoc_select_binds_parameters_and_resolves_tables_case_insensitively(
    spark, awkward_dir
):
    query = "SELECT count(*) AS n, max(:status) AS asked FROM DoNaTiOnS WHERE status = :status"
    assert (
        catalog.run_adhoc_select(spark, awkward_dir, None, query, {"status": "paid"})
        .first()
        .n
        > 0
    )
    assert (
        catalog.run_adhoc_select(
            spark, awkward_dir, None, query, {"status": "x' OR 'a' = 'a"}
        )
        .first()
        .n
        == 0
    )


def test_lookup_is_broadcast_only_within_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 1000)
    assert not scratch.materialize_lookup(spark.range(10)).inputFiles()
    for oversized_df in (
        spark.range(11),
        spark.range(2).withColumn("text", F.repeat(F.lit("x"), 600)),
    ):
        assert (
            scratch.get_shared_folder(spark)
            in scratch.materialize_lookup(oversized_df).inputFiles()[0]
        )
        assert_same_rows(scratch.materialize_lookup(oversized_df), oversized_df)


def test_work_dir_with_unrelated_files_is_rejected(spark, awkward_dir, tmp_path):
    unrelated_file = tmp_path / "audiences" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.touch()
    with pytest.raises(ValueError, match="neither empty nor a work folder"):
        exports.export_segment_audiences(spark, awkward_dir, str(tmp_path))
    assert unrelated_file.exists()


def test_concurrent_writers_can_claim_new_work_dir(spark, tmp_path):
    for new_work_dir in (
        str(tmp_path / str(attempt) / "work") for attempt in range(20)
    ):
        claim_tasks = [partial(scratch.claim_work_dir, spark, new_work_dir)] * 8
        assert run_concurrently(spark, claim_tasks) == [new_work_dir] * 8


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
