"""Refresh segments while handling concurrent definition edits and member soft deletes."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.constants import PROCESSING
from musterline.operators.candidates import CandidateSource
from musterline.operators.catalog import eligible_segments, is_managed
from musterline.operators.membership import to_membership_rows
from musterline.operators.rows import union_all, filter_by_keys
from musterline.operators.status import set_status
from musterline.plans.run import SegmentRun
from musterline.schemas import (
    DEFINITIONS_TABLE,
    MEMBER_KEY,
    MEMBERSHIP_TABLES,
    PRIMARY_KEYS,
    SEGMENT_KEY,
    TENANT_KEY,
)
from musterline.session import run_concurrently

_EDITABLE_COLUMNS = ["filter_generated_sql", "list", "updated_at"]
_PASS_SUFFIX = ".pass"


class GuardedRefreshResult(NamedTuple):
    """The completed ``runs``, whose changes must be delivered in order, and any ``deferred`` run.

    A deferred run is planned but not started; its ``work`` lists the segments left unprocessed at
    the deadline.
    """

    runs: list[GuardedRun]
    deferred: GuardedRun | None


def refresh_until_no_conflicts(
    first_run: GuardedRun,
    source: CandidateSource | None = None,
    deadline: datetime | None = None,
) -> GuardedRefreshResult:
    """Refresh all eligible segments, then any edited concurrently, until a pass detects no edits.

    No follow-up pass starts after ``deadline``.
    """
    runs = [
        first_run.refresh(
            eligible_segments(first_run.warehouse.read(DEFINITIONS_TABLE)), source
        )
    ]
    while next_run := runs[-1].follow_up():
        if deadline is not None and datetime.now(timezone.utc) >= deadline:
            break
        runs.append(next_run.resume(source))
    return GuardedRefreshResult(runs, next_run)


class GuardedRun(SegmentRun):
    """A run that checks for concurrent changes since its claim, just before it publishes.

    - A segment whose definition has changed is ``superseded``: the run neither publishes nor
      delivers it, and defers it to its ``follow_up``.
    - A member who has been soft-deleted in either table is listed in ``struck``: they stay
      soft-deleted in both tables, trigger no journey and are removed from the cache.

    The check is repeated on every restart, and whenever membership changes during the check. No
    lock is taken, so a soft delete made during the publishing write itself can still be lost.
    """

    @property
    def pass_number(self) -> int:
        """The pass number: 1 for the initial run, 2 for its follow-up, and so on."""
        _, separator, number = self.run_id.rpartition(_PASS_SUFFIX)
        return int(number) if separator and number.isdecimal() else 1

    def claim(self) -> None:
        """Snapshot all definition versions and existing soft deletes, then claim the segments."""
        self.once("versions", lambda: self.save("versions", self._versions()))
        if self.pass_number == 1:
            tenants = self.table("tenants") if self.is_done("tenants") else None
            self.once(
                "known", lambda: self.save("soft_deletes", self._soft_deletes(tenants))
            )
        super().claim()

    def before_replacing(self) -> None:
        """Detect superseded segments and concurrently soft-deleted members.

        Superseded segments are determined only once. After a restart, a segment's rows may already
        be written, so its changes must be delivered and any later edit is left to the follow-up.
        """

        def detect_soft_deletes() -> None:
            checked_versions = None
            while checked_versions != (current_versions := self._membership_versions()):
                self._strike()
                checked_versions = current_versions

        def detect_definition_edits() -> None:
            self.once("superseded", lambda: self.save("superseded", self._edited()))

        run_concurrently(self.spark, [detect_soft_deletes, detect_definition_edits])

    def record(self) -> None:
        """Record outcomes and exclude members soft-deleted just after publishing from delivery."""
        run_concurrently(
            self.spark, [super().record, partial(self.once, "last_look", self._strike)]
        )

    def outdated(self) -> DataFrame:
        """Return work items for the eligible segments that have been modified since the claim."""
        modified_keys = (
            self._versions().subtract(self.table("versions")).select(SEGMENT_KEY)
        )
        outdated_keys = modified_keys.union(self.superseded.select(SEGMENT_KEY))
        return eligible_segments(self.warehouse.read(DEFINITIONS_TABLE)).join(
            outdated_keys, SEGMENT_KEY, "semi"
        )

    def follow_up(self, tenants: DataFrame | None = None) -> GuardedRun | None:
        """Plan a run for the ``outdated`` segments of ``tenants``; return None if there are none."""

        def save_follow_up_work() -> None:
            work = self.outdated()
            self.save(
                "follow_up",
                work if tenants is None else work.join(tenants, TENANT_KEY, "semi"),
            )

        self.once("follow_up", save_follow_up_work)
        if self.table("follow_up").isEmpty():
            return None
        run_id = f"{self._first_id}{_PASS_SUFFIX}{self.pass_number + 1}"
        # Status timestamps identify the latest run, so each pass needs a distinct timestamp.
        run = type(self)(
            self.warehouse, run_id, self.run_at + timedelta.resolution, self.undoable
        )
        run.plan(self.table("follow_up"))
        return run

    @property
    def superseded(self) -> DataFrame:
        """The segments that were edited during the run, with their prior statuses."""
        return self.table("superseded")

    @property
    def struck(self) -> DataFrame:
        """The members who have been soft-deleted since the first pass began."""
        return self.table(f"struck-{self.times_done('struck')}")

    @property
    def outcomes(self) -> DataFrame:
        """The outcomes of the segments that were not superseded."""
        return super().outcomes.join(self.superseded, SEGMENT_KEY, "left_anti")

    @property
    def changes(self) -> DataFrame:
        """The staged changes, excluding superseded segments, with ``struck`` members as removals."""
        staged = super().changes
        removal_values = dict(
            copies=0, removed_rows=1, is_new_supporter=False, journey_triggered=False
        )
        return (
            staged.join(self.superseded, SEGMENT_KEY, "left_anti")
            .join(self.struck.withColumn("struck", F.lit(True)), MEMBER_KEY, "left")
            .withColumns(
                {
                    name: F.when(F.col("struck"), value).otherwise(F.col(name))
                    for name, value in removal_values.items()
                }
            )
            .select(staged.columns)
        )

    def new_rows(self) -> DataFrame:
        """Return the membership rows, plus one soft-deleted row for each member in ``struck``."""
        succeeded = self.outcomes.filter(~F.col("failed"))
        deleted_members = self.struck.join(succeeded, SEGMENT_KEY, "left_semi")
        return (
            super()
            .new_rows()
            .unionByName(to_membership_rows(deleted_members, self.run_at, deleted=True))
        )

    def final_statuses(self) -> DataFrame:
        """Return outcome statuses and released claims, skipping statuses set by another writer."""
        released_claims = set_status(
            self.superseded, F.col("prior_status"), self.run_at
        )
        statuses = super().final_statuses().unionByName(released_claims)
        return statuses.join(
            self._still_claimed(), PRIMARY_KEYS[DEFINITIONS_TABLE], "left_semi"
        )

    @property
    def _first_id(self) -> str:
        return self.run_id.removesuffix(f"{_PASS_SUFFIX}{self.pass_number}")

    def _edited(self) -> DataFrame:
        current = (
            self._still_claimed()
            .filter(is_managed())
            .select(*PRIMARY_KEYS[DEFINITIONS_TABLE], *_EDITABLE_COLUMNS)
        )
        edited = self.work.select(*SEGMENT_KEY, *_EDITABLE_COLUMNS).subtract(current)
        return self.work.join(edited, SEGMENT_KEY, "left_semi").select(
            *SEGMENT_KEY, "prior_status"
        )

    def _strike(self) -> None:
        """Add members with a newly soft-deleted row to ``struck``."""
        check_count = self.times_done("struck")
        baseline_deletes = SegmentRun(self.warehouse, self._first_id).table(
            "soft_deletes"
        )
        current_deletes = filter_by_keys(
            self._soft_deletes(self.work), self.work, SEGMENT_KEY
        )
        deleted_members = current_deletes.exceptAll(baseline_deletes).select(MEMBER_KEY)
        if check_count:
            deleted_members = deleted_members.union(self.struck)
        name = f"struck-{check_count + 1}"
        self.once(name, lambda: self.save(name, deleted_members.distinct()))

    def _versions(self) -> DataFrame:
        version = F.sha2(
            F.to_json(F.struct(*_EDITABLE_COLUMNS, is_managed().alias("managed"))), 256
        )
        return self.warehouse.read(DEFINITIONS_TABLE).select(
            "nonprofit_id",
            F.col("segments_id").alias("segment_id"),
            version.alias("version"),
        )

    def _membership_versions(self) -> list[str | None]:
        tasks = [
            partial(self.warehouse.version, table, self.work)
            for table in MEMBERSHIP_TABLES
        ]
        return run_concurrently(self.spark, tasks)

    def _still_claimed(self) -> DataFrame:
        return self.warehouse.read(DEFINITIONS_TABLE).filter(
            F.col("status") == PROCESSING
        )

    def _soft_deletes(self, tenants: DataFrame | None) -> DataFrame:
        return union_all(
            self.warehouse.read(table, of=tenants)
            .filter("deleted")
            .select(*MEMBER_KEY, "created_at", F.lit(table).alias("table"))
            for table in MEMBERSHIP_TABLES
        )
