"""Streaming jobs that monitor the downstream services."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.predicates import is_success
from musterline.functions.times import to_micros, utc_hour
from musterline.schemas import REPLIES_TABLE, REQUESTS_TABLE, SEGMENT_KEY
from musterline.session import run_concurrently
from musterline.sources.scratch import materialize
from musterline.streaming.job import StreamJob
from musterline.streaming.tables import KeyedTable, DeduplicatedEventLog

REPLY_DEADLINE = timedelta(minutes=10)

_REQUEST_DDL = (
    "request_id bigint, nonprofit_id bigint, segment_id bigint, requested_at timestamp"
)


def _open_reply_log(job: StreamJob) -> DeduplicatedEventLog:
    columns = (
        "request_id bigint, batch_idx int, attempt int,"
        " status_code int, latency_ms int, replied_at timestamp"
    )
    key = ["request_id", "batch_idx", "attempt"]
    return DeduplicatedEventLog(
        job.spark, f"{job.folder}/replies", columns, key, "replied_at"
    )


class DeliveryHealthStream(StreamJob):
    """Aggregates service replies into hourly metrics by event time."""

    name = "delivery_health"

    @cached_property
    def hours(self) -> KeyedTable:
        """Hourly metrics. Latency is stored as a sum and a count so that it is additive."""
        columns = (
            "hour_start timestamp, replies bigint, successes bigint, timeouts bigint,"
            " retries bigint, timed bigint, total_latency_ms bigint, max_latency_ms int"
        )
        return KeyedTable(self.spark, f"{self.folder}/hours", columns, ["hour_start"])

    def source(self, session: SparkSession) -> DataFrame:
        return self.tables.stream(REPLIES_TABLE, session).drop("body")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        additive_metrics = {
            "replies": F.count("*"),
            "successes": F.count_if(is_success()),
            "timeouts": F.count_if(F.isnull("status_code")),
            "retries": F.count_if(F.col("attempt") > 1),
            "timed": F.count("latency_ms"),
            "total_latency_ms": F.sum("latency_ms"),
        }
        new_replies, _ = _open_reply_log(self).admit(batch_df, batch_id)
        batch_metrics = new_replies.groupBy(
            utc_hour("replied_at").alias("hour_start")
        ).agg(
            *(metric.alias(name) for name, metric in additive_metrics.items()),
            F.max("latency_ms").alias("max_latency_ms"),
        )
        totals = (
            batch_metrics.unionByName(self.hours.read(batch_id, batch_metrics))
            .groupBy("hour_start")
            .agg(
                *(F.sum(name).alias(name) for name in additive_metrics),
                F.max("max_latency_ms").alias("max_latency_ms"),
            )
        )
        self.hours.upsert(totals, batch_id)

    def result(self) -> DataFrame:
        mean_latency = F.try_divide("total_latency_ms", "timed").alias(
            "mean_latency_ms"
        )
        return self.hours.read().select(
            "hour_start",
            "replies",
            "successes",
            "timeouts",
            "retries",
            mean_latency,
            "max_latency_ms",
        )


class OverdueRequestStream(StreamJob):
    """Tracks requests with no known successful reply within ``REPLY_DEADLINE``.

    Requests and replies may arrive out of order or days late, so no status is final: each batch
    re-evaluates the requests it contains or has replies for. On-time replies are close to their
    request in event time, so only the same and adjacent days of both event logs are read.
    """

    name = "overdue_requests"

    @cached_property
    def overdue(self) -> KeyedTable:
        """The overdue requests. A row is deleted once an on-time successful reply is ingested."""
        columns = f"{_REQUEST_DDL}, timely_replies bigint"
        return KeyedTable(self.spark, f"{self.folder}/overdue", columns, ["request_id"])

    def source(self, session: SparkSession) -> DataFrame:
        requests = self.tables.stream(REQUESTS_TABLE, session).drop(
            "operation", "supporter_ids"
        )
        replies = self.tables.stream(REPLIES_TABLE, session).drop("body")
        return requests.unionByName(replies, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        request_log = DeduplicatedEventLog(
            self.spark,
            f"{self.folder}/requests",
            _REQUEST_DDL,
            ["request_id"],
            "requested_at",
        )
        reply_log = _open_reply_log(self)
        (new_requests, request_days), (new_replies, reply_days) = run_concurrently(
            self.spark,
            [
                partial(log.admit, batch_df.filter(F.isnotnull(log.time)), batch_id)
                for log in (request_log, reply_log)
            ],
        )
        days = {
            day + timedelta(offset)
            for day in request_days | reply_days
            for offset in (-1, 0, 1)
        }
        affected_ids = new_requests.select("request_id").union(
            new_replies.select("request_id")
        )
        candidate_requests = request_log.read(days)
        affected_requests = materialize(
            candidate_requests.join(affected_ids.distinct(), "request_id", "left_semi")
        )

        delay = F.unix_micros("replied_at") - F.unix_micros("requested_at")
        timely_replies = affected_requests.join(
            reply_log.read(days), "request_id"
        ).filter(delay.between(0, to_micros(REPLY_DEADLINE)))
        request_statuses = (
            timely_replies.unionByName(affected_requests, allowMissingColumns=True)
            .groupBy("request_id", *SEGMENT_KEY, "requested_at")
            .agg(
                F.count("replied_at").alias("timely_replies"),
                F.bool_or(is_success()).alias("accepted"),
            )
        )
        self.overdue.upsert(request_statuses, batch_id, delete=F.col("accepted"))

    def result(self) -> DataFrame:
        return self.overdue.read()


def stream_delivery_health(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process all available replies and return the hourly metrics."""
    return DeliveryHealthStream(spark, data_dir, work_dir).catch_up()


def stream_overdue_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process all available requests and replies and return the overdue requests."""
    return OverdueRequestStream(spark, data_dir, work_dir).catch_up()
