"""Tests for batching, payload serialization and delivery policies."""

import json
import os
from base64 import b64encode
from dataclasses import replace
from datetime import date
from decimal import Decimal
from io import BytesIO
from threading import Event
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from musterline.operators.batching import batch_ids, build_outgoing_batches
from musterline.plans import job, requests
from musterline.plans.extracts import cache_batches
from musterline.schemas import EXTRACTS_TABLE, READ_MEMBERSHIP_TABLE, WIDE_ID_TYPE
from musterline.sources.senders import (
    CACHE_POLICY,
    JOURNEY_POLICY,
    BatchDispatcher,
    CloudFunctionSender,
    HttpsSender,
    Receipt,
    Reply,
    Request,
)
from musterline.sources.tables import TableCatalog
from tests.support.services import RequestRecorder
from tests.support.tables import (
    to_multiset,
    definition,
    member,
    make_filter_sql,
    utc,
    write_tables,
)


def batch(batch_key, tenant=1):
    return {
        "batch_key": batch_key,
        "nonprofit_id": tenant,
        "url": None,
        "payload": '"é"',
    }


def make_scripted_sender(**replies_by_key):
    """Build a stub sender that returns each batch's replies in order, raising any exceptions."""

    def send(request):
        reply = replies_by_key[request.key].pop(0)
        if isinstance(reply, Exception):
            raise reply
        return reply

    return send


def make_request_row(request_id, operation, supporter_ids):
    return {
        "request_id": request_id,
        "nonprofit_id": 1,
        "segment_id": 7,
        "operation": operation,
        "supporter_ids": supporter_ids,
        "requested_at": utc(2023, 12, request_id),
    }


def test_failed_batches_share_backoff_and_do_not_block_others():
    delays = []
    sender = make_scripted_sender(
        recovers=[Reply(500), TimeoutError(), Reply(204)],
        gives_up=[Reply(304), OSError("reset"), Reply(304, "🙂" * 600)],
        succeeds=[Reply(200)],
    )
    dispatcher = BatchDispatcher(sender, replace(CACHE_POLICY, sleep=delays.append))
    assert dispatcher.send_all(
        [batch("recovers"), batch("gives_up"), batch("succeeds")]
    ) == [
        Receipt(3, True, 90, 204, None),
        Receipt(3, False, 90, 304, "HTTP 304 body=" + "🙂" * 500),
        Receipt(1, True, 0, 200, None),
    ]
    assert delays == [30, 60]


def test_hanging_sender_times_out():
    release_event = Event()
    dispatcher = BatchDispatcher(
        lambda request: release_event.wait(), replace(JOURNEY_POLICY, timeout=0.05)
    )
    assert dispatcher.send_all([batch("hangs")]) == [
        Receipt(1, False, 0, None, "timeout")
    ]
    release_event.set()


def test_missing_reply_returns_error_receipt_instead_of_raising():
    (receipt,) = BatchDispatcher(lambda request: None, JOURNEY_POLICY).send_all(
        [batch("mute")]
    )
    assert not receipt.ok and "AttributeError" in receipt.error


def test_failed_journey_is_not_retried_and_halts_only_its_tenant():
    dispatcher = BatchDispatcher(
        make_scripted_sender(first=[OSError("denied")], other=[Reply(200)]),
        JOURNEY_POLICY,
    )
    receipts = dispatcher.send_all(
        [batch("first"), batch("second"), batch("other", tenant=2)]
    )
    receipts += dispatcher.send_all([batch("third")])
    assert [(receipt.attempts, receipt.ok) for receipt in receipts] == [
        (1, False),
        (0, False),
        (1, True),
        (0, False),
    ]


def test_https_sender_posts_json_with_bearer_token_and_idempotency_key():
    calls = []

    def connect(host, timeout):
        return SimpleNamespace(
            request=lambda *args: calls.append((host, timeout, *args)),
            getresponse=lambda: SimpleNamespace(status=429, read=lambda: b"slow down"),
            close=lambda: calls.append("closed"),
        )

    # Dummy token, not a real credential.
    sender = HttpsSender("made-up-token", headers={"X-Team": "a"}, connect=connect)
    reply = sender(Request("run/1", "https://cache.example/a/b?c=d", b"{}", 1, 60, {}))
    expected_headers = {
        "Authorization": "Bearer made-up-token",
        "Content-Type": "application/json",
        "Idempotency-Key": "run/1",
        "X-Team": "a",
    }
    assert calls == [
        ("cache.example", 60, "POST", "/a/b?c=d", b"{}", expected_headers),
        "closed",
    ]
    assert reply == Reply(429, "slow down")
    assert "made-up-token" not in repr(sender)


def test_function_sender_reuses_client_and_sends_utf8():
    clients = []

    def connect():
        clients.append(Mock(**{"invoke.return_value": {"StatusCode": 200}}))
        return clients[-1]

    dispatcher = BatchDispatcher(
        CloudFunctionSender("start-journey", connect), JOURNEY_POLICY
    )
    assert all(
        receipt.ok for receipt in dispatcher.send_all([batch("first"), batch("second")])
    )
    (client,) = clients
    client.invoke.assert_called_with(
        FunctionName="start-journey",
        InvocationType="RequestResponse",
        ClientContext=b64encode(b'{"custom": {"idempotencyKey": "second"}}').decode(),
        Payload=b'"\xc3\xa9"',
    )


def test_function_error_with_status_200_is_a_failed_delivery():
    response = {
        "StatusCode": 200,
        "FunctionError": "Unhandled",
        "Payload": BytesIO(b"out of memory"),
    }
    sender = CloudFunctionSender(
        "start-journey", lambda: Mock(**{"invoke.return_value": response})
    )
    assert BatchDispatcher(sender, JOURNEY_POLICY).send_all([batch("first")]) == [
        Receipt(1, False, 0, 200, "Unhandled function error body=out of memory")
    ]


def test_cache_batches_serialize_38_digit_ids_at_full_precision(spark, tmp_path):
    segment_id, old_id, new_id = (Decimal(10**38 - offset) for offset in (1, 2, 3))
    input_dir = write_tables(
        tmp_path,
        WIDE_ID_TYPE,
        filter_extracts=[member(segment_id, new_id, run_date=date(2024, 1, 4))],
        segmented_supporter_read=[member(segment_id, old_id)],
    )
    catalog = TableCatalog(spark, input_dir, id_type=WIDE_ID_TYPE)
    batches_df = cache_batches(
        catalog.read(EXTRACTS_TABLE), catalog.read(READ_MEMBERSHIP_TABLE)
    )
    assert dict(batches_df.select("feed", "payload").collect()) == {
        "added": '{"segmentId":"99999999999999999999999999999999999999",'
        '"supporterIds":["99999999999999999999999999999999999997"]}',
        "removed": '{"segmentId":"99999999999999999999999999999999999999",'
        '"supporterIds":["99999999999999999999999999999999999998"]}',
    }


@pytest.mark.parametrize(
    ("operation", "count", "sizes"),
    [
        ("insert-segment", 12_001, [5000, 5000, 2001]),
        ("remove-segment", 10_000, [5000, 5000]),
        ("journey", 12_001, [8000, 4001]),
        ("journey", 400_001, [8000] * 50 + [1]),
    ],
)
def test_batches_fill_to_size_limit_and_contain_all_ids_in_order(
    spark, operation, count, sizes
):
    ids_df = spark.range(count, 0, -1).select(
        F.lit(1).alias("nonprofit_id"),
        F.lit(7).alias("segment_id"),
        F.lit(operation).alias("operation"),
        F.col("id").alias("supporter_id"),
    )
    batches = (
        build_outgoing_batches(ids_df, "cache.example").orderBy("batch_idx").collect()
    )
    assert [(row.batch_idx, row.batch_size) for row in batches] == list(
        enumerate(sizes, start=1)
    )
    sent_ids = [
        int(supporter_id)
        for row in batches
        for supporter_id in json.loads(row.payload)["supporterIds"]
    ]
    assert sent_ids == list(range(1, count + 1))


def test_batch_size_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        batch_ids(spark.range(1), [], 0)


def test_long_id_lists_preserve_order_and_invalid_requests_are_reported(
    spark, tmp_path, work_dir
):
    ids = [*range(60_000, 0, -1), 60_000]
    input_dir = write_tables(
        tmp_path / "data",
        change_requests=[
            make_request_row(1, " Insert-Segment ", json.dumps(ids, indent=2)),
            make_request_row(2, "upsert", "[1]"),
            make_request_row(3, "journey", json.dumps(ids)[:-1]),
            make_request_row(3, "journey", json.dumps(ids)[:-1]),
            make_request_row(4, "journey", "[]"),
        ],
    )
    batches = (
        requests.route_change_requests(spark, input_dir, work_dir)
        .orderBy("batch_idx")
        .collect()
    )
    assert [
        int(supporter_id)
        for row in batches
        for supporter_id in json.loads(row.payload)["supporterIds"]
    ] == ids[:-1]
    rejected_df = spark.read.parquet(f"{work_dir}/rejected_requests")
    reasons_df = rejected_df.select("request_id", "unknown_operation", "malformed_list")
    assert to_multiset(reasons_df) == {(2, True, False): 1, (3, False, True): 1}

    assert requests.parse_id_lists(spark, input_dir, work_dir).count() == 60_001
    assert to_multiset(
        spark.read.parquet(f"{work_dir}/malformed_requests").select("request_id")
    ) == {(3,): 1}


def test_reading_receipts_does_not_resend_batches(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "data",
        change_requests=[make_request_row(1, "remove-segment", "[3,1,3]")],
    )
    recorder = RequestRecorder(tmp_path)
    services = recorder.services(
        cache=lambda request: 200 if request.attempt == 2 else 500
    )
    receipts_df = requests.deliver_with_retry(spark, input_dir, services=services)
    assert (
        to_multiset(receipts_df)
        == to_multiset(receipts_df)
        == {(1, 1, 2, 2, True, 30, 200, None): 1}
    )
    assert recorder.bodies() == ['{"segmentId":"7","supporterIds":["3","1"]}'] * 2


def test_task_retry_reuses_idempotency_keys_without_duplicating_receipts(
    spark, tmp_path
):
    rows = [
        make_request_row(request_id, "insert-segment", f"[{request_id}]")
        for request_id in range(1, 6)
    ]
    input_dir = write_tables(tmp_path / "data", change_requests=rows)
    crash_marker = tmp_path / "died"

    def crash_once(request):
        if request.batch["request_id"] == 3 and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return 200

    recorder = RequestRecorder(tmp_path)
    receipts_df = requests.deliver_with_retry(
        spark, input_dir, services=recorder.services(crash_once)
    )
    assert to_multiset(receipts_df.select("request_id", "ok")) == {
        (request_id, True): 1 for request_id in range(1, 6)
    }
    sent = [(request["key"], request["body"]) for request in recorder.requests()]
    assert len(sent) > len(set(sent)) == 5


def test_resend_skips_changes_superseded_by_later_requests(spark, tmp_path, work_dir):
    reply = {
        "request_id": 2,
        "batch_idx": 1,
        "attempt": 5,
        "status_code": 200,
        "replied_at": utc(2024, 1, 1),
    }
    input_dir = write_tables(
        tmp_path / "data",
        change_requests=[
            make_request_row(1, "insert-segment", "[10,9,2,1]"),
            make_request_row(2, "remove-segment", "[1]"),
            make_request_row(3, "remove-segment", "[2]"),
        ],
        service_replies=[reply],
    )
    recorder = RequestRecorder(tmp_path)
    requests.resend_failed_changes(spark, input_dir, work_dir, recorder.services())
    assert sorted(
        (request["url"].rsplit("/")[-1], request["body"])
        for request in recorder.requests()
    ) == [
        ("insert-segment", '{"segmentId":"7","supporterIds":["9","10"]}'),
        ("remove-segment", '{"segmentId":"7","supporterIds":["2"]}'),
    ]
    assert to_multiset(
        spark.read.parquet(f"{work_dir}/resend_receipts").select("ok")
    ) == {(True,): 2}


def test_cache_sync_writes_totals_and_journey_error_fails_job(
    spark, tmp_path, work_dir
):
    definitions = [
        definition(1, make_filter_sql(1, 2, 2)),
        definition(2, make_filter_sql(3)),
    ]
    input_dir = write_tables(tmp_path / "data", supporter_segments=definitions)

    def accept_only_first_segment(request):
        return 200 if request.batch["segment_id"] == 1 else 500

    services = RequestRecorder(tmp_path).services(
        accept_only_first_segment, accept_only_first_segment
    )
    job.sync_cache_inserts(spark, input_dir, work_dir, services)
    totals_df = spark.read.parquet(f"{work_dir}/runs/*/totals")
    assert to_multiset(totals_df) == {(1, "insert-segment", 1, 2, 1, 1): 1}
    with pytest.raises(job.JourneyDeliveryError):
        job.trigger_journeys(spark, input_dir, services=services)
