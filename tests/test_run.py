"""Tests for segment run semantics and crash recovery, using hand-written cases."""

from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from musterline.constants import SNAPSHOT_CONFLICT
from musterline.operators.catalog import eligible_segments
from musterline.operators.diff import get_feed_ids
from musterline.operators.filters import create_sql_session, make_sql_candidate_source
from musterline.plans.job import (
    JourneyDeliveryError,
    MissingSettingsError,
    ServiceConfig,
    resume_stopped_run,
    run_job,
    run_segment_job,
)
from musterline.plans.refresh import refresh_all, refresh_one_segment, refresh_tenant
from musterline.plans.run import SegmentRun
from musterline.plans.undo import UndoError, undo
from musterline.schemas import (
    CONTROL_TABLE,
    DEFINITIONS_TABLE,
    MEMBERSHIP_TABLES,
    READ_MEMBERSHIP_TABLE,
    WIDE_ID_TYPE,
)
from musterline.sources import files
from musterline.sources.senders import accept_all
from musterline.sources.warehouse import ParquetWarehouse
from tests.support.services import RequestRecorder
from tests.support.tables import (
    to_multiset,
    definition,
    member,
    get_member_ids,
    make_filter_sql,
    utc,
    write_tables,
)

RUN_AT = utc(2024, 2, 1)

SEGMENT_DEFINITIONS = [
    definition(101, make_filter_sql(1, 2, 3, 3, 5)),
    definition(102, make_filter_sql(1, 2), "pending"),
    definition(103, make_filter_sql(2), "pending_error", error_details="an old error"),
    definition(104, make_filter_sql(2), "error", segment_added_by="superadmin"),
    definition(105, make_filter_sql(1), list="[]"),
    definition(106, None, list=None),
    definition(107, make_filter_sql()),
    definition(108, "SELECT FROM WHERE", "pending"),
    definition(109, make_filter_sql(1, None), "pending_error"),
    definition(110, None),
    definition(111, make_filter_sql(1), "processing"),
    definition(112, make_filter_sql(1), deleted=True),
    definition(113, make_filter_sql(1), segment_added_by="superAdmin"),
    definition(114, make_filter_sql(1), None),
    definition(101, make_filter_sql(1), tenant=2),
]
INITIAL_MEMBERSHIP = [
    *(
        member(101, *row)
        for row in [(1, False), (1, False), (2, None), (4, False), (7, None)]
    ),
    *(member(101, supporter, deleted=True) for supporter in (5, 6)),
    member(105, 1),
    member(105, 2, deleted=True),
    member(106, 3),
    member(107, 1),
    member(107, 2, deleted=True),
    member(109, 8),
    member(112, 9),
    member(101, 3, tenant=2),
]
EXPECTED_FEEDS = {
    "added": {101: [3, 5], 102: [1, 2], 103: [2], 104: [2]},
    "journey": {101: [3, 5], 104: [2]},
    "removed": {101: [4, 7], 105: [1, 2], 106: [3], 107: [1]},
}
EXPECTED_MEMBERSHIP = {
    101: [1, 2, 3, 3, 5],
    102: [1, 2],
    103: [2],
    104: [2],
    109: [8],
    112: [9],
}
EXPECTED_STATUSES = dict.fromkeys(range(101, 114), "updated") | {
    108: "pending_error",
    109: "error",
    111: "processing",
    114: None,
}


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def warehouse(spark, tmp_path, work_dir):
    data_dir = write_tables(
        tmp_path / "data",
        nonprofits=[{"nonprofit_id": tenant, "is_active": True} for tenant in (1, 2)],
        nonprofit_control_segment=[
            {"nonprofit_id": tenant, "status": "running"} for tenant in (1, 2)
        ],
        supporter_segments=SEGMENT_DEFINITIONS,
        segmented_supporter=[*INITIAL_MEMBERSHIP, member(101, 3)],
        segmented_supporter_read=INITIAL_MEMBERSHIP,
    )
    return ParquetWarehouse(spark, data_dir, work_dir)


@pytest.fixture
def inbox(tmp_path):
    return RequestRecorder(tmp_path)


def reopen_warehouse(warehouse):
    return ParquetWarehouse(warehouse.spark, warehouse.data_dir, warehouse.folder)


def get_segment_statuses(warehouse, tenant=1):
    definitions_df = warehouse.read(DEFINITIONS_TABLE).filter(
        F.col("nonprofit_id") == tenant
    )
    return dict(definitions_df.select("segments_id", "status").collect())


def get_run_statuses(warehouse):
    return dict(
        warehouse.read(CONTROL_TABLE).select("nonprofit_id", "status").collect()
    )


def assert_first_tenant_refreshed(warehouse, run):
    expected_feed_rows = [
        (feed, 1, segment, supporter_id)
        for feed in EXPECTED_FEEDS
        for segment, ids in EXPECTED_FEEDS[feed].items()
        for supporter_id in ids
    ]
    assert to_multiset(get_feed_ids(run.changes)) == Counter(expected_feed_rows)
    expected_members = [
        (1, segment, supporter_id)
        for segment, ids in EXPECTED_MEMBERSHIP.items()
        for supporter_id in ids
    ] + [(2, 101, 3)]
    for table in MEMBERSHIP_TABLES:
        members_df = warehouse.read(table).select(
            "nonprofit_id", "segment_id", "supporter_id"
        )
        assert to_multiset(members_df) == Counter(expected_members)
    assert get_segment_statuses(warehouse) == EXPECTED_STATUSES


def test_refresh_rewrites_only_target_tenant_partitions(warehouse):
    def list_other_tenant_files():
        return sorted(
            Path(warehouse.folder).glob("tables/*/nonprofit_id=2/**/*.parquet")
        )

    for table in (DEFINITIONS_TABLE, *MEMBERSHIP_TABLES):
        warehouse.import_table(table)
    files_before = list_other_tenant_files()

    assert_first_tenant_refreshed(warehouse, refresh_tenant(warehouse, 1))
    assert len(files_before) == 3 and list_other_tenant_files() == files_before


def test_second_run_has_no_changes_and_moves_failing_first_build_to_error(warehouse):
    assert_first_tenant_refreshed(warehouse, refresh_tenant(warehouse, 1))
    assert get_feed_ids(refresh_tenant(warehouse, 1).changes).isEmpty()
    assert get_segment_statuses(warehouse) == EXPECTED_STATUSES | {108: "error"}


def test_claim_marks_segments_as_processing_and_clears_errors(warehouse):
    run = SegmentRun(warehouse, run_at=RUN_AT)
    run.plan(eligible_segments(warehouse.read(DEFINITIONS_TABLE)))
    run.claim()
    claimed_df = warehouse.read(DEFINITIONS_TABLE).filter(
        "nonprofit_id = 1 AND segments_id <= 109"
    )
    assert to_multiset(claimed_df.select("status", "status_at", "error_details")) == {
        ("processing", RUN_AT, None): 9
    }


def test_job_sends_inserts_then_removals_then_journeys(warehouse, inbox):
    run_job(SegmentRun(warehouse, "nightly"), inbox.services(), tenant_ids=[1])
    cache_url = "https://cache.example/nonprofit/1/segments/cache-sync"
    sent_requests = inbox.requests()
    assert [request["url"] for request in sent_requests] == (
        [f"{cache_url}/insert-segment"] * 4
        + [f"{cache_url}/remove-segment"] * 4
        + [None] * 2
    )
    assert [
        (request["key"], request["body"])
        for request in sent_requests
        if "/101/" in request["key"]
    ] == [
        (
            "nightly/1/101/insert-segment/1",
            '{"segmentId":"101","supporterIds":["3","5"]}',
        ),
        (
            "nightly/1/101/remove-segment/1",
            '{"segmentId":"101","supporterIds":["4","7"]}',
        ),
        (
            "nightly/1/101/journey/1",
            '{"nonprofitId":1,"segmentId":101,"supporterIds":[3,5]}',
        ),
    ]
    assert get_run_statuses(warehouse) == {1: "stopped", 2: "running"}


@pytest.mark.parametrize(
    "step",
    [
        "plan",
        "claim",
        "stage",
        "publish",
        "record",
        "slice-0-of-receipts-removed-1",
        "close",
    ],
)
def test_restart_recovers_from_crash_before_completion_marker(
    warehouse, inbox, monkeypatch, step
):
    original_mark = files.mark

    def crash_before_marker(spark, path):
        if path.endswith(f"/done/{step}"):
            raise SimulatedCrash
        original_mark(spark, path)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "mark", crash_before_marker)
        run_job(
            SegmentRun(warehouse, "nightly", RUN_AT), inbox.services(), tenant_ids=[1]
        )

    run = SegmentRun(reopen_warehouse(warehouse), "nightly")
    run_job(run, inbox.services())
    assert run.run_at == RUN_AT
    assert_first_tenant_refreshed(warehouse, run)
    assert (
        len({(request["key"], request["body"]) for request in inbox.requests()}) == 10
    )
    assert len(inbox.requests()) == (14 if step.startswith("slice") else 10)
    assert get_run_statuses(warehouse) == {1: "stopped", 2: "running"}


def test_restart_sends_only_slices_without_receipts(warehouse, inbox, monkeypatch):
    monkeypatch.setattr("musterline.plans.run.SEGMENTS_PER_SLICE", 4)
    run = refresh_tenant(warehouse, 1)
    original_mark = files.mark

    def crash_after_marker(spark, path):
        original_mark(spark, path)
        if "/done/slice-" in path and inbox.requests():
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "mark", crash_after_marker)
        inbox.services().deliver(run, "added")
    assert 0 < len(inbox.requests()) < 4
    receipts_df = inbox.services().deliver(
        SegmentRun(reopen_warehouse(warehouse), run.run_id), "added"
    )
    assert receipts_df.count() == len(inbox.requests()) == 4


def test_resume_stopped_run_reports_only_delivered_ids(spark, warehouse, inbox):
    failing_cache_services = inbox.services(cache=lambda request: 500)
    assert sorted(
        resume_stopped_run(
            spark, warehouse.data_dir, services=failing_cache_services
        ).collect()
    ) == [
        ("journey", *key)
        for key in [(1, 101, 3), (1, 101, 5), (1, 104, 2), (2, 101, 1)]
    ]
    with pytest.raises(JourneyDeliveryError):
        resume_stopped_run(
            spark, warehouse.data_dir, None, inbox.services(journey=lambda _: 500)
        )


def test_undo_is_idempotent_and_limited_to_latest_undoable_run(
    warehouse, inbox, tmp_path
):
    first_run = SegmentRun(warehouse, "first", RUN_AT, undoable=True)
    with pytest.raises(UndoError, match="not finished"):
        undo(first_run, inbox.services())
    second_run = SegmentRun(warehouse, "second", utc(2024, 2, 2), undoable=True)
    for run in (first_run, second_run):
        run_job(run, inbox.services(), tenant_ids=[2])
    with pytest.raises(UndoError, match="run again"):
        undo(first_run, inbox.services())

    undo_recorder = RequestRecorder(tmp_path)
    assert undo(second_run, undo_recorder.services()).isEmpty()
    for _ in range(2):
        assert sorted(undo(first_run, undo_recorder.services()).collect()) == [
            (2, 101, 1, "remove-segment", True),
            (2, 101, 3, "insert-segment", False),
        ]
    assert sorted(request["key"] for request in undo_recorder.requests()) == [
        "first/undo/2/101/insert-segment/1",
        "first/undo/2/101/remove-segment/1",
    ]
    assert get_member_ids(warehouse.read(READ_MEMBERSHIP_TABLE), 101, tenant=2) == [3]


def test_lost_cache_batches_are_reported_and_not_resent_on_rerun(
    warehouse, inbox, caplog
):
    services = inbox.services(cache=lambda request: 503)
    run = SegmentRun(warehouse, "nightly")
    totals = to_multiset(run_job(run, services, tenant_ids=[1]))
    assert "8 batches with 12 ids were lost" in caplog.text
    assert sorted(run.table("delivery_totals").collect()) == [
        (1, "added", 0, 0, 4, 6),
        (1, "journey", 2, 3, 0, 0),
        (1, "removed", 0, 0, 4, 6),
    ]
    lost_batches_df = run.table("lost_batches").select(
        "attempts", "wait_seconds", "error"
    )
    assert to_multiset(lost_batches_df) == {(3, 90, "HTTP 503 body=no thanks"): 8}
    assert totals == {(1, 7, 2, 6, 6, 3, 8, 2, "stopped"): 1}
    assert len(inbox.requests()) == 8 * 3 + 2

    assert (
        to_multiset(
            run_job(SegmentRun(reopen_warehouse(warehouse), "nightly"), services)
        )
        == totals
    )
    assert len(inbox.requests()) == 8 * 3 + 2


def test_journey_failure_leaves_only_affected_tenant_running_until_restart(
    warehouse, inbox, tmp_path
):
    services = inbox.services(
        journey=lambda request: 500 if request.batch["nonprofit_id"] == 2 else 200
    )
    with pytest.raises(JourneyDeliveryError) as exc_info:
        run_job(SegmentRun(warehouse, "nightly"), services)
    assert exc_info.value.tenants == [2]
    assert get_run_statuses(warehouse) == {1: "stopped", 2: "running"}

    restart_recorder = RequestRecorder(tmp_path)
    run_job(
        SegmentRun(reopen_warehouse(warehouse), "nightly"), restart_recorder.services()
    )
    assert restart_recorder.bodies() == [
        '{"nonprofitId":2,"segmentId":101,"supporterIds":[1]}'
    ]
    assert get_run_statuses(warehouse) == {1: "stopped", 2: "stopped"}


def test_missing_settings_are_reported_before_any_write(spark, warehouse, work_dir):
    with pytest.raises(MissingSettingsError, match="cache_host, journey_sender$"):
        run_segment_job(
            spark, warehouse.data_dir, work_dir, ServiceConfig(cache_sender=accept_all)
        )
    with pytest.raises(MissingSettingsError, match="tenant"):
        refresh_tenant(warehouse, None)
    assert not Path(work_dir).exists()


def test_run_id_rejects_path_traversal(warehouse):
    with pytest.raises(ValueError, match="plain name"):
        SegmentRun(warehouse, "../tables")


def test_on_demand_refresh_ignores_list_and_status(spark, warehouse, work_dir):
    changes_df = refresh_one_segment(
        spark, warehouse.data_dir, work_dir, segment=(1, 105)
    )
    assert to_multiset(changes_df) == {(1, 105, 1, "kept", 1, False): 1}
    assert refresh_one_segment(
        spark, warehouse.data_dir, work_dir, segment=(1, 109)
    ).isEmpty()
    assert get_member_ids(warehouse.read(READ_MEMBERSHIP_TABLE), 109) == [8]


def test_only_snapshot_conflicts_are_retried(spark, tmp_path):
    def make_flaky_sql(succeed_on_attempt, error):
        return f"SELECT if(id < {succeed_on_attempt}, raise_error('{error}'), 5) AS supporter_id FROM attempt"

    data_dir = write_tables(
        tmp_path,
        supporter_segments=[
            definition(1, make_flaky_sql(3, SNAPSHOT_CONFLICT)),
            definition(2, make_flaky_sql(4, SNAPSHOT_CONFLICT)),
            definition(3, make_flaky_sql(2, "out of $$ credit")),
            definition(4, make_filter_sql(5)),
        ],
    )

    def candidate_source(segments, attempt):
        session = create_sql_session(
            spark, {"attempt": spark.range(attempt, attempt + 1)}
        )
        return make_sql_candidate_source(session)(segments, attempt)

    run = SegmentRun(ParquetWarehouse(spark, data_dir))
    retry_delays = []
    run.plan(eligible_segments(run.warehouse.read(DEFINITIONS_TABLE)))
    run.stage(candidate_source, sleep=retry_delays.append)
    assert retry_delays == [30, 30]
    outcomes_df = run.outcomes.select("segment_id", "attempts", "failed")
    assert sorted(outcomes_df.collect()) == [
        (1, 3, False),
        (2, 3, True),
        (3, 1, True),
        (4, 1, False),
    ]
    assert to_multiset(run.changes.select("segment_id", "supporter_id", "copies")) == {
        (1, 5, 1): 1,
        (4, 5, 1): 1,
    }


def test_filters_can_use_registered_udfs_but_not_caller_temp_views(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        supporter_segments=[
            definition(1, "SELECT twice(21) AS supporter_id"),
            definition(2, "SELECT id AS supporter_id FROM private_notes"),
        ],
    )
    spark.range(3).createOrReplaceTempView("private_notes")
    session = create_sql_session(spark, {})
    session.udf.register("twice", lambda value: 2 * value, "long")
    warehouse = ParquetWarehouse(spark, data_dir)
    SegmentRun(warehouse).refresh(
        eligible_segments(warehouse.read(DEFINITIONS_TABLE)),
        make_sql_candidate_source(session),
    )
    spark.catalog.dropTempView("private_notes")

    assert get_member_ids(warehouse.read(READ_MEMBERSHIP_TABLE), 1) == [42]
    assert get_segment_statuses(warehouse) == {1: "updated", 2: "error"}


def test_run_leaves_caller_session_unchanged(spark, warehouse):
    conf_before = spark.conf.getAll
    refresh_all(warehouse)
    assert spark.conf.getAll == conf_before
    assert spark.catalog.listTables("global_temp") == []


def test_job_preserves_38_digit_ids_end_to_end(spark, tmp_path, inbox):
    tenant, segment, old_supporter_id, new_supporter_id = (
        Decimal(10**38 - offset) for offset in (1, 2, 3, 4)
    )
    data_dir = write_tables(
        tmp_path / "wide",
        WIDE_ID_TYPE,
        nonprofits=[{"nonprofit_id": tenant, "is_active": True}],
        supporter_segments=[
            definition(segment, make_filter_sql(new_supporter_id), tenant=tenant)
        ],
        segmented_supporter_read=[member(segment, old_supporter_id, tenant=tenant)],
    )
    warehouse = ParquetWarehouse(spark, data_dir, id_type=WIDE_ID_TYPE)
    run_job(SegmentRun(warehouse), inbox.services())
    assert get_member_ids(warehouse.read(READ_MEMBERSHIP_TABLE), segment, tenant) == [
        new_supporter_id
    ]
    assert [request["body"] for request in inbox.requests()] == [
        f'{{"segmentId":"{segment}","supporterIds":["{new_supporter_id}"]}}',
        f'{{"segmentId":"{segment}","supporterIds":["{old_supporter_id}"]}}',
        f'{{"nonprofitId":{tenant},"segmentId":{segment},"supporterIds":[{new_supporter_id}]}}',
    ]
