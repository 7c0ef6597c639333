"""Refresh a set of segments as a sequence of checkpointed, restartable steps."""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import cached_property, partial
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterline.constants import FEED_OPERATIONS
from musterline.operators.batching import build_outgoing_batches
from musterline.operators.candidates import CandidateSource, fetch_candidates
from musterline.operators.catalog import with_segment_key
from musterline.operators.delivery import (
    SEGMENT_BATCH_KEY,
    failed_batches,
    send_batches,
)
from musterline.operators.diff import (
    diff_members,
    is_in_feed,
    get_staged_members,
    with_change_counts,
)
from musterline.operators.filters import create_sql_session, make_sql_candidate_source
from musterline.operators.membership import to_membership_rows
from musterline.operators.rows import filter_by_keys
from musterline.operators.status import mark_finished, mark_processing, outcome_status
from musterline.schemas import (
    DEFINITIONS_TABLE,
    FILTER_TABLES,
    MEMBERSHIP_TABLES,
    READ_MEMBERSHIP_TABLE,
    SEGMENT_KEY,
    STATUS_COLUMNS,
)
from musterline.session import run_concurrently
from musterline.sources import files
from musterline.sources.partitioned import materialize_partitioned
from musterline.sources.scratch import materialize_lookup, write_and_reload
from musterline.sources.senders import DeliveryPolicy, Sender
from musterline.sources.tables import TableCatalog
from musterline.sources.warehouse import Warehouse

# Delivery receipts are checkpointed per slice, so a restart resends at most one slice. These
# thresholds scale the slice count with the number of staged changes and segments.
CHANGES_PER_SLICE = 20_000_000
SEGMENTS_PER_SLICE = 2000

_TIME_FORMAT = "%Y%m%dT%H%M%S.%f%z"

log = logging.getLogger(__name__)


def read_filter_tables(tables: TableCatalog | Warehouse) -> dict[str, DataFrame]:
    """Read the tables available to stored SQL (supporters, donations, activity) by tenant."""
    read_tasks = [partial(tables.read_by_tenant, name) for name in FILTER_TABLES]
    return dict(zip(FILTER_TABLES, run_concurrently(tables.spark, read_tasks)))


class SegmentRun:
    """A segment refresh: ``plan``, ``claim``, ``stage``, ``publish``, ``record``, then ``deliver``.

    There is no cross-table transaction, so each step checkpoints its result in the run folder and
    writes a completion marker. A new run id starts with empty staging. Reusing a run id skips the
    completed steps and resumes from their checkpoints: the statuses from before the claim, and
    the diff against the membership from before the overwrite. Steps are idempotent, so an
    interrupted step is safe to rerun. Concurrent runs must not share a tenant.

    An ``undoable`` run also snapshots the statuses and membership rows that it replaces.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str | None = None,
        run_at: datetime | None = None,
        undoable: bool = False,
    ) -> None:
        self.warehouse = warehouse
        self.undoable = undoable
        self.spark = warehouse.spark
        self.run_id = run_id or uuid4().hex
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.run_id):
            raise ValueError(f"a run id must be a plain name, not {self.run_id!r}")
        self.folder = f"{warehouse.folder}/runs/{self.run_id}"
        self.run_at = self._first_start(run_at or datetime.now(timezone.utc))
        self._tables: dict[str, DataFrame] = {}
        self._schemas: dict[str, StructType] = {}

    def refresh(
        self, work_items: DataFrame, source: CandidateSource | None = None
    ) -> SegmentRun:
        """Run every step except delivery."""

        def plan_and_claim() -> None:
            self.plan(work_items)
            self.claim()

        self.while_preparing(plan_and_claim, source)
        return self.resume(source)

    def while_preparing(
        self, action: Callable[[], object], source: CandidateSource | None = None
    ) -> None:
        """Call ``action``, concurrently preparing the SQL session if staging will need it."""
        needs_sql_session = source is None and not self.is_done("stage")
        run_concurrently(
            self.spark,
            [action, lambda: self.session] if needs_sql_session else [action],
        )

    def resume(self, source: CandidateSource | None = None) -> SegmentRun:
        """Run the remaining steps of a planned run, except delivery."""
        self.claim()
        self.stage(source)
        self.publish()
        self.record()
        return self

    def plan(self, work_items: DataFrame) -> None:
        """Checkpoint the work items before ``claim`` overwrites their prior statuses."""
        self.once("plan", lambda: self.save("work", work_items))

    def claim(self) -> None:
        """Mark the planned segments as processing and clear their errors."""

        def snapshot_statuses() -> None:
            planned_definitions = with_segment_key(
                self.warehouse.read(DEFINITIONS_TABLE)
            ).join(self.work, SEGMENT_KEY, "left_semi")
            self.save(
                "earlier_statuses",
                planned_definitions.select(*SEGMENT_KEY, *STATUS_COLUMNS),
            )

        def claim_segments() -> None:
            if self.undoable:
                self.once("keep_statuses", snapshot_statuses)
            self.warehouse.update(
                DEFINITIONS_TABLE, mark_processing(self.work, self.run_at)
            )

        self.once("claim", claim_segments)

    def stage(
        self,
        source: CandidateSource | None = None,
        sleep: Callable[[float], None] = time.sleep,
    ) -> None:
        """Stage each segment's outcome and changes. Candidates come from stored SQL by default."""

        def stage_changes() -> None:
            candidates, outcomes = self.gather(source, sleep)
            baseline = self.warehouse.read(READ_MEMBERSHIP_TABLE, of=self.work)
            changes = diff_members(
                candidates, baseline, outcomes.filter(~F.col("failed"))
            )
            run_concurrently(
                self.spark,
                [
                    partial(self.save, "outcomes", outcomes),
                    partial(self.save, "changes", changes),
                ],
            )

        self.once("stage", stage_changes)

    def publish(self) -> None:
        """Overwrite successful segments in both membership tables with the staged members."""

        def snapshot_membership(table: str) -> None:
            rows = filter_by_keys(
                self.warehouse.read(table, of=self.work), self.work, SEGMENT_KEY
            )
            self.once(f"keep_{table}", lambda: self.save(f"earlier_{table}", rows))

        def replace_membership() -> None:
            if self.is_done("keep_statuses"):
                run_concurrently(
                    self.spark,
                    [partial(snapshot_membership, name) for name in MEMBERSHIP_TABLES],
                )
            self.before_replacing()
            replace_in_both(self.warehouse, self.new_rows(), self.sound_segments())

        self.once("publish", replace_membership)

    def record(self) -> None:
        """Write each segment's final status, timestamp and error."""
        self.once(
            "record",
            lambda: self.warehouse.update(DEFINITIONS_TABLE, self.final_statuses()),
        )

    def deliver(
        self, feed: str, sender: Sender, policy: DeliveryPolicy, cache_host: str
    ) -> DataFrame:
        """Send a staged feed if it has not been sent yet, and return its stored receipts."""
        if not self.was_sent(feed):
            operation = F.lit(FEED_OPERATIONS[feed])
            feed_changes = self.changes.filter(is_in_feed(feed)).withColumn(
                "operation", operation
            )
            batches = build_outgoing_batches(feed_changes, cache_host)
            self.send(f"receipts-{feed}-1", batches, self.run_id, sender, policy)
        return self.receipts(feed)

    def resend(self, feed: str, sender: Sender, policy: DeliveryPolicy) -> DataFrame:
        """Retry a feed's failed batches with the same idempotency keys and return all receipts."""
        previous_receipts = self.receipts(feed)
        retry_batches = failed_batches(previous_receipts)
        if not retry_batches.isEmpty():
            table_name = f"receipts-{feed}-{self._sendings(feed) + 1}"
            write_and_reload(
                previous_receipts.filter("ok"), f"{self.folder}/{table_name}/earlier"
            )
            self.send(table_name, retry_batches, self.run_id, sender, policy)
        return self.receipts(feed)

    def send(
        self,
        table_name: str,
        batches: DataFrame,
        scope: str,
        sender: Sender,
        policy: DeliveryPolicy,
    ) -> DataFrame:
        """Send the slices of ``batches`` that have no receipts in ``table_name`` yet."""

        def send_slice(slice_id: int, slice_batches: DataFrame) -> None:
            receipts = send_batches(
                slice_batches, SEGMENT_BATCH_KEY, scope, sender, policy
            )
            write_and_reload(receipts, f"{self.folder}/{table_name}/{slice_id}")
            self._schemas[table_name] = receipts.schema

        def send_slices() -> None:
            for slice_id, slice_batches in enumerate(self._slices(batches)):
                self.once(
                    f"slice-{slice_id}-of-{table_name}",
                    partial(send_slice, slice_id, slice_batches),
                )

        self.once(table_name, send_slices)
        return self.table(table_name)

    def follow_up(self, tenants: DataFrame | None = None) -> SegmentRun | None:
        """Return the planned run that must follow this one once it finishes; None by default."""
        return None

    @cached_property
    def session(self) -> SparkSession:
        """The default session for running stored SQL."""
        return create_sql_session(self.spark, read_filter_tables(self.warehouse))

    @property
    def work(self) -> DataFrame:
        """The planned work items."""
        return self.table("work")

    @property
    def outcomes(self) -> DataFrame:
        """Each segment's failure flag, attempt count and error."""
        return self.table("outcomes")

    @property
    def changes(self) -> DataFrame:
        """The staged changes, as described in ``operators.diff``."""
        return self.table("changes")

    def gather(
        self, source: CandidateSource | None, sleep: Callable[[float], None]
    ) -> tuple[DataFrame, DataFrame]:
        """Fetch the candidate rows and segment outcomes for ``stage``."""
        return fetch_candidates(
            self.work, source or make_sql_candidate_source(self.session), sleep
        )

    def before_replacing(self) -> None:
        """Hook called just before ``publish`` writes, on every attempt. A no-op by default."""

    def sound_segments(self) -> DataFrame:
        """Return the keys of the successful segments, whose rows ``publish`` replaces."""
        return materialize_lookup(
            self.outcomes.filter(~F.col("failed")).select(SEGMENT_KEY)
        )

    def new_rows(self) -> DataFrame:
        """Return the membership rows that ``publish`` writes."""
        return to_membership_rows(get_staged_members(self.changes), self.run_at)

    def final_statuses(self) -> DataFrame:
        """Return the status updates that ``record`` applies."""
        return mark_finished(self.outcomes, self.run_at)

    def summary(self) -> DataFrame:
        """Return each segment's final ``status``, feed sizes and count of staged ``members``."""
        return with_change_counts(
            self.outcomes.select(*SEGMENT_KEY, outcome_status()), self.changes
        )

    def was_sent(self, feed: str) -> bool:
        """Return whether the feed has receipts from a completed send."""
        return self._sendings(feed) > 0

    def receipts(self, feed: str) -> DataFrame:
        """Return every batch of a sent feed with its payload and latest receipt."""
        return self.table(f"receipts-{feed}-{self._sendings(feed)}")

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Call ``action`` and mark ``step`` complete, unless it is already complete."""
        if not self.is_done(step):
            log.info("run %s: %s", self.run_id, step)
            action()
            files.mark(self.spark, f"{self.folder}/done/{step}")

    def is_done(self, step: str) -> bool:
        """Return whether the current or a previous attempt of this run completed ``step``."""
        return files.exists(self.spark, f"{self.folder}/done/{step}")

    def times_done(self, step: str) -> int:
        """Count the consecutive completed steps named ``step-1``, ``step-2`` and so on."""
        return next(
            completed
            for completed in count()
            if not self.is_done(f"{step}-{completed + 1}")
        )

    def save(self, table_name: str, rows: DataFrame) -> DataFrame:
        """Write a table to the run folder and return the reloaded DataFrame."""
        self._tables[table_name] = write_and_reload(rows, f"{self.folder}/{table_name}")
        return self._tables[table_name]

    def table(self, table_name: str) -> DataFrame:
        """Load a table saved by the current or a previous attempt of this run."""
        if table_name not in self._tables:
            path = f"{self.folder}/{table_name}"
            schema = self._schemas.get(table_name)
            reader = self.spark.read.option("recursiveFileLookup", True)
            self._tables[table_name] = reader.load(path, "parquet", schema)
        return self._tables[table_name]

    @cached_property
    def _slice_count(self) -> int:
        change_count, segment_count = run_concurrently(
            self.spark, [self.table("changes").count, self.work.count]
        )
        return (
            1 + change_count // CHANGES_PER_SLICE + segment_count // SEGMENTS_PER_SLICE
        )

    def _slices(self, batches: DataFrame) -> Iterator[DataFrame]:
        if self._slice_count == 1:
            yield batches
            return
        slice_col = F.pmod(F.xxhash64(*SEGMENT_BATCH_KEY), F.lit(self._slice_count))
        partitioned_batches = materialize_partitioned(
            batches.withColumn("slice", slice_col), ["slice"]
        )
        for slice_id in range(self._slice_count):
            yield partitioned_batches.filter(F.col("slice") == slice_id).drop("slice")

    def _sendings(self, feed: str) -> int:
        return self.times_done(f"receipts-{feed}")

    def _first_start(self, now: datetime) -> datetime:
        """Return the run's original start time, persisted so restarts use the same timestamp."""
        folder = f"{self.folder}/started"
        if not files.list_folder(self.spark, folder):
            files.mark(
                self.spark, f"{folder}/{now.astimezone(timezone.utc):{_TIME_FORMAT}}"
            )
        return datetime.strptime(files.list_folder(self.spark, folder)[0], _TIME_FORMAT)


def replace_in_both(warehouse: Warehouse, rows: DataFrame, segments: DataFrame) -> None:
    """Overwrite ``segments`` with ``rows`` in the primary membership table and its read copy."""
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace_segments, table, rows, segments)
            for table in MEMBERSHIP_TABLES
        ],
    )
