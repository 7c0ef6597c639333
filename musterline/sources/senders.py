"""Send batches to a downstream service, with retries.

A sender is any picklable callable from ``Request`` to ``Reply``. It raises ``TimeoutError`` when
the service does not respond. This module is pickled by value with each task, so executors do not
need the package installed.
"""

from __future__ import annotations

import json
import sys
import time
from base64 import b64encode
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property
from http.client import HTTPSConnection
from typing import Any
from urllib.parse import urlsplit

from pyspark import cloudpickle

from musterline.constants import ATTEMPT_TIMEOUT, CACHE_RETRY_DELAYS

MAX_ERROR_BODY_LENGTH = 500


@dataclass(frozen=True)
class Request:
    """A single attempt to send a batch.

    ``key`` is an idempotency key: it is stable for a batch, so the service can deduplicate.
    ``batch`` holds all columns of the batch's row.
    """

    key: str
    url: str | None
    body: bytes
    attempt: int
    timeout: float
    batch: Mapping[str, Any]


@dataclass(frozen=True)
class Reply:
    """A service response. ``failure`` holds any error reported independently of the status code."""

    status_code: int
    body: str | None = None
    failure: str | None = None

    @property
    def error(self) -> str | None:
        """The error message for the receipt, or None for a 2xx status with no ``failure``."""
        if self.status_code // 100 == 2 and not self.failure:
            return None
        reason = self.failure or f"HTTP {self.status_code}"
        return f"{reason} body={(self.body or '')[:MAX_ERROR_BODY_LENGTH]}"


@dataclass(frozen=True)
class Receipt:
    """The outcome of sending a batch, including any retries."""

    attempts: int
    ok: bool
    wait_seconds: int
    status_code: int | None
    error: str | None


Sender = Callable[[Request], Reply]


@dataclass(frozen=True)
class DeliveryPolicy:
    """Retry, timeout and concurrency settings for delivery.

    ``waits`` is the delay before each attempt and ``timeout`` the limit per attempt, in seconds.
    ``halt_tenant`` makes a task skip a tenant's remaining batches once one of them has failed.
    ``parallelism`` caps the requests in flight; the default is one per core.
    """

    waits: tuple[int, ...] = CACHE_RETRY_DELAYS
    timeout: float = ATTEMPT_TIMEOUT
    halt_tenant: bool = False
    parallelism: int | None = None
    sleep: Callable[[float], None] = time.sleep


CACHE_POLICY = DeliveryPolicy()
JOURNEY_POLICY = DeliveryPolicy(waits=(0,), halt_tenant=True)

_NOT_SENT_RECEIPT = Receipt(
    0, False, 0, None, "not sent: an earlier batch of this tenant failed"
)


def no_wait(seconds: float) -> None:
    """No-op replacement for ``time.sleep``, for replays in which delays are only recorded."""


def accept_all(request: Request) -> Reply:
    """Dry-run sender: report every batch as delivered without sending anything."""
    return Reply(200)


def refuse_odd_sizes(request: Request) -> Reply:
    """Outage simulation sender: like ``accept_all``, but odd-sized batches always fail."""
    return (
        Reply(503, "service unavailable")
        if request.batch["batch_size"] % 2
        else Reply(200)
    )


def recorded_reply(request: Request) -> Reply:
    """Replay sender: return this attempt's response from the batch's ``replies`` column."""
    for reply in request.batch["replies"] or ():
        if reply["attempt"] == request.attempt and reply["status_code"] is not None:
            return Reply(reply["status_code"], reply["body"])
    raise TimeoutError


@dataclass(frozen=True)
class HttpsSender:
    """Posts each batch to its own URL, falling back to ``url`` if it has none."""

    token: str = field(repr=False)
    url: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connect: Callable[..., HTTPSConnection] = HTTPSConnection

    def __call__(self, request: Request) -> Reply:
        url_parts = urlsplit(request.url or self.url)
        target = (
            f"{url_parts.path}?{url_parts.query}" if url_parts.query else url_parts.path
        )
        headers = {
            "Authorization": f"Bearer {self.token}",
            "Content-Type": "application/json",
            "Idempotency-Key": request.key,
            **self.headers,
        }
        with closing(
            self.connect(url_parts.netloc, timeout=request.timeout)
        ) as connection:
            connection.request("POST", target, request.body, headers)
            response = connection.getresponse()
            return Reply(response.status, response.read().decode(errors="replace"))


@dataclass
class CloudFunctionSender:
    """Invokes a cloud function synchronously for each batch.

    ``connect`` is a client factory called once per task, e.g. ``partial(boto3.client, "lambda")``.
    The request key is passed in the client context as the custom field ``idempotencyKey``.
    """

    function_name: str
    connect: Callable[[], Any]

    @cached_property
    def _client(self) -> Any:
        return self.connect()

    def __call__(self, request: Request) -> Reply:
        client_context = json.dumps({"custom": {"idempotencyKey": request.key}})
        response = self._client.invoke(
            FunctionName=self.function_name,
            InvocationType="RequestResponse",
            ClientContext=b64encode(client_context.encode()).decode(),
            Payload=request.body,
        )
        if error_type := response.get("FunctionError"):
            details = response["Payload"].read() if "Payload" in response else b""
            failure = f"{error_type} function error"
            return Reply(
                response["StatusCode"], details.decode(errors="replace"), failure
            )
        return Reply(response["StatusCode"])


class BatchDispatcher:
    """Sends one task's batches according to a delivery policy."""

    def __init__(self, sender: Sender, policy: DeliveryPolicy) -> None:
        self.sender = sender
        self.policy = policy
        self.halted: set[Any] = set()
        self._line = ThreadPoolExecutor(1)

    def send_all(self, batches: Sequence[Mapping[str, Any]]) -> list[Receipt]:
        """Send ``batches`` and return a receipt for each. Failed batches share each retry delay."""
        receipts = [_NOT_SENT_RECEIPT] * len(batches)
        for attempt, delay in enumerate(self.policy.waits, start=1):
            pending_indices = [
                index for index, receipt in enumerate(receipts) if not receipt.ok
            ]
            if pending_indices and delay:
                self.policy.sleep(delay)
            halt_on_failure = self.policy.halt_tenant and attempt == len(
                self.policy.waits
            )
            for index in pending_indices:
                tenant_id = batches[index]["nonprofit_id"]
                if tenant_id not in self.halted:
                    receipts[index] = self._attempt(batches[index], attempt)
                if halt_on_failure and not receipts[index].ok:
                    self.halted.add(tenant_id)
        return receipts

    def _attempt(self, batch: Mapping[str, Any], attempt: int) -> Receipt:
        """Send once, recording errors in the receipt since a task retry would resend everything."""
        wait_seconds = sum(self.policy.waits[:attempt])
        key = batch["batch_key"]
        body = batch["payload"].encode()
        request = Request(key, batch["url"], body, attempt, self.policy.timeout, batch)
        try:
            reply = self._reply_in_time(request)
            return Receipt(
                attempt,
                reply.error is None,
                wait_seconds,
                reply.status_code,
                reply.error,
            )
        except TimeoutError:
            return Receipt(attempt, False, wait_seconds, None, "timeout")
        except Exception as error:
            return Receipt(attempt, False, wait_seconds, None, repr(error))

    def _reply_in_time(self, request: Request) -> Reply:
        """Call the sender on a worker thread to enforce the timeout even if the sender does not."""
        future = self._line.submit(self.sender, request)
        try:
            return future.result(request.timeout)
        finally:
            if not future.done():
                self._line = ThreadPoolExecutor(1)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
