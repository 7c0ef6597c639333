"""Tests that streams match batch results regardless of micro-batching, row order or restarts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from musterline.schemas import (
    ACTIVITY_TABLE,
    DEFINITIONS_TABLE,
    DONATIONS_TABLE,
    EXTRACTS_TABLE,
    MEMBERSHIP_TABLES,
    REPLIES_TABLE,
    REQUESTS_TABLE,
)
from musterline.sources.scratch import get_shared_folder
from musterline.sources.warehouse import ParquetWarehouse
from musterline.streaming import delivery, giving, membership, tables
from tests.support.session import (
    counted_jobs,
    count_shuffled_rows,
    count_shuffled_rows_by_task,
)
from tests.support.tables import (
    add_file,
    assert_matches_sql,
    to_multiset,
    definition,
    member,
    get_member_ids,
    make_filter_sql,
    find_sql_files,
    utc,
    write_tables,
)

STREAMS = {
    "stream_refresh_membership": (membership.MembershipStream, [EXTRACTS_TABLE]),
    "stream_new_members": (membership.NewMemberStream, [EXTRACTS_TABLE]),
    "stream_cache_state": (membership.CacheStateStream, [REQUESTS_TABLE]),
    "stream_opt_outs": (membership.OptOutStream, [ACTIVITY_TABLE]),
    "stream_delivery_health": (delivery.DeliveryHealthStream, [REPLIES_TABLE]),
    "stream_overdue_requests": (
        delivery.OverdueRequestStream,
        [REQUESTS_TABLE, REPLIES_TABLE],
    ),
    "stream_giving_threshold": (giving.MajorGiverStream, [DONATIONS_TABLE]),
}


def inject_crash_before_checkpoint(stream):
    """Fail ``stream`` after it writes its next micro-batch, so the batch is replayed on restart."""
    original_process = stream.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("power cut")

    stream.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        stream.catch_up()


def extract(day, *ids):
    return [
        {
            "nonprofit_id": 1,
            "segment_id": 7,
            "supporter_id": supporter_id,
            "run_date": date(2024, 1, day),
        }
        for supporter_id in ids
    ]


def test_late_null_id_falls_back_to_previous_extract_then_to_empty(
    spark, tmp_path, work_dir
):
    data_dir = write_tables(tmp_path / "data")

    def ingest_and_get_members(rows):
        add_file(data_dir, EXTRACTS_TABLE, rows)
        return get_member_ids(
            membership.stream_refresh_membership(spark, data_dir, work_dir), 7
        )

    assert ingest_and_get_members(extract(4, 1) + extract(11, 2)) == [2]
    assert ingest_and_get_members(extract(4, 3)) == [2]
    assert ingest_and_get_members(extract(11, None)) == [1, 3]
    assert ingest_and_get_members(extract(4, None)) == []


@pytest.mark.parametrize("members", [4_000, 24_000])
def test_shuffled_rows_per_task_stay_bounded_as_extracts_grow(
    spark, tmp_path, monkeypatch, hot_groups, members
):
    monkeypatch.setattr("musterline.session.ROWS_PER_TASK", 500)
    rows = extract(4, *range(members)) + extract(11, *range(members), *[5] * 3000)
    data_dir = write_tables(tmp_path, filter_extracts=rows)
    stream = membership.MembershipStream(spark, data_dir)
    original_process = stream.process
    rows_per_task = []

    def process_with_metrics(batch_df, batch_id):
        with counted_jobs(spark) as jobs:
            original_process(batch_df, batch_id)
        rows_per_task.extend(count_shuffled_rows_by_task(spark, jobs))

    stream.process = process_with_metrics
    assert_matches_sql(
        stream.catch_up(), find_sql_files()["stream_refresh_membership"], data_dir
    )
    add_file(data_dir, EXTRACTS_TABLE, extract(11, None))
    assert_matches_sql(
        stream.catch_up(), find_sql_files()["stream_refresh_membership"], data_dir
    )
    assert 0 < max(rows_per_task) <= 2000


def test_null_ids_are_quarantined_per_row(spark, tmp_path, work_dir):
    data_dir = write_tables(
        tmp_path / "data", filter_extracts=extract(4, 1, None, None)
    )
    assert get_member_ids(
        membership.stream_new_members(spark, data_dir, work_dir), 7
    ) == [1]
    assert spark.read.parquet(f"{work_dir}/streams/new_members/quarantine").count() == 2


def test_pending_segments_are_built_as_definitions_arrive(spark, tmp_path, work_dir):
    initial_definitions = [
        definition(1, "no query", "pending"),
        definition(2, make_filter_sql(5), "pending_error"),
    ]
    data_dir = write_tables(tmp_path / "data", supporter_segments=initial_definitions)
    membership.stream_first_builds(spark, data_dir, work_dir)

    add_file(
        data_dir,
        DEFINITIONS_TABLE,
        [
            definition(3, make_filter_sql(6, 7, 7), "pending"),
            definition(4, make_filter_sql(8)),
        ],
    )
    inject_crash_before_checkpoint(
        membership.FirstBuildStream(spark, data_dir, work_dir)
    )
    builds_df = membership.stream_first_builds(spark, data_dir, work_dir)

    assert sorted(builds_df.collect()) == [
        (1, 1, "pending_error", 0, 0),
        (1, 2, "updated", 1, 0),
        (1, 3, "updated", 2, 0),
    ]
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    assert [
        get_member_ids(warehouse.read(table), 3) for table in MEMBERSHIP_TABLES
    ] == [[6, 7, 7]] * 2
    statuses = dict(
        warehouse.read(DEFINITIONS_TABLE).select("segments_id", "status").collect()
    )
    assert statuses == {1: "pending_error", 2: "updated", 3: "updated", 4: "updated"}
    assert (
        spark.read.parquet(f"{work_dir}/runs/*/changes")
        .filter("journey_triggered")
        .isEmpty()
    )


def test_keyed_table_preserves_rows_across_snapshots_and_replayed_batches(
    spark, work_dir, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = tables.KeyedTable(spark, work_dir, "id bigint, batch int", ["id"])
    expected = {}
    for batch_id in range(9):
        previous_state = dict(expected)
        expected |= {
            batch_id + 1: batch_id,
            batch_id + 2: batch_id,
            2 * batch_id + 10: batch_id,
        }
        expected.pop(batch_id, None)
        keys_df = spark.range(batch_id, batch_id + 3).union(
            spark.range(2 * batch_id + 10, 2 * batch_id + 11)
        )
        for _ in range(2):
            table.upsert(
                keys_df.withColumn("batch", F.lit(batch_id)),
                batch_id,
                delete=F.col("id") == batch_id,
            )
            assert to_multiset(table.read()) == to_multiset(expected.items())
        assert to_multiset(table.read(before=batch_id)) == to_multiset(
            previous_state.items()
        )
    assert len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) <= 2
    assert len(list(Path(work_dir).iterdir())) <= 4


@pytest.mark.parametrize("name", ["stream_new_members", "stream_opt_outs"])
def test_small_batch_shuffles_only_affected_keys_and_cleans_up_scratch(
    spark, tmp_path, name
):
    opt_out = {
        "activity_id": 1,
        "kind": "opt_out",
        "received_at": utc(2024, 1, 4),
        **member(7, 5),
    }
    data_dir = write_tables(
        tmp_path,
        segmented_supporter_read=[member(7, supporter) for supporter in range(5000)],
        filter_extracts=extract(4, 5, 5000),
        supporter_activity=[opt_out],
    )
    stream = STREAMS[name][0](spark, data_dir)
    scratch_dir = Path(get_shared_folder(spark), "musterline")
    original_process = stream.process
    shuffled_row_counts = []
    paths_before = set(scratch_dir.glob("scratch-*"))

    def process_with_metrics(batch_df, batch_id):
        with counted_jobs(spark) as jobs:
            original_process(batch_df, batch_id)
        shuffled_row_counts.append(count_shuffled_rows(spark, jobs))

    stream.process = process_with_metrics
    assert stream.catch_up().count() == 1
    assert 0 < sum(shuffled_row_counts) < 50
    assert set(scratch_dir.glob("scratch-*")) == paths_before
