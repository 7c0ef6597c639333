"""Streaming jobs that build and track segment membership."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterline.constants import CACHE_OPERATIONS, DEFAULT_RUN_AT, INSERT
from musterline.functions.predicates import (
    null_as_false,
    is_first_build,
    is_not_deleted,
)
from musterline.operators.catalog import with_segment_key, eligible_segments
from musterline.operators.extracts import build_extract_index
from musterline.operators.requests import clean_requests, get_latest_request_per_member
from musterline.operators.rows import except_distinct, filter_by_keys
from musterline.plans.run import SegmentRun
from musterline.schemas import (
    ACTIVITY_TABLE,
    DEFINITIONS_TABLE,
    EXTRACT_KEY,
    EXTRACTS_TABLE,
    MEMBER_KEY,
    READ_MEMBERSHIP_TABLE,
    REQUESTS_TABLE,
    SEGMENT_KEY,
    SUPPORTER_KEY,
    TENANT_KEY,
)
from musterline.session import bind_to_session, create_small_task_session
from musterline.sources.definitions import get_latest_definitions
from musterline.sources.partitioned import PartitionedTable
from musterline.sources.scratch import materialize_lookup, materialize
from musterline.sources.warehouse import ParquetWarehouse
from musterline.streaming.job import StreamJob
from musterline.streaming.tables import KeyedTable

_SEGMENT_KEY_DDL = "nonprofit_id bigint, segment_id bigint"
_MEMBER_KEY_DDL = f"{_SEGMENT_KEY_DDL}, supporter_id bigint"


class MembershipStream(StreamJob):
    """Keeps each segment in sync with its latest valid extract, regardless of row arrival order.

    A late null id can invalidate any extract, so all extracts are retained as fallbacks. A batch
    rewrites only the segments whose latest valid extract it extends, invalidates or supersedes.
    Duplicates are counted during that rewrite, with parallelism scaled to the size of those
    extracts, so a large backlog does not produce oversized tasks.
    """

    name = "membership"

    @cached_property
    def pieces(self) -> PartitionedTable:
        """Extract rows by run date and batch. Summing ``copies`` gives a member's row count."""
        schema = StructType.fromDDL(
            f"{_MEMBER_KEY_DDL}, copies bigint, run_date date, batch bigint"
        )
        session = create_small_task_session(self.spark)
        path = f"{self.folder}/pieces"
        return PartitionedTable(
            session, path, schema, ["run_date", "batch"], rebalance=False
        )

    @cached_property
    def index(self) -> KeyedTable:
        """The failure status of each extract seen so far."""
        columns = f"{_SEGMENT_KEY_DDL}, run_date date, failed boolean"
        return KeyedTable(self.spark, f"{self.folder}/index", columns, EXTRACT_KEY)

    @cached_property
    def members(self) -> PartitionedTable:
        """The membership table."""
        schema = StructType.fromDDL(f"{_MEMBER_KEY_DDL}, run_date date, copies bigint")
        path = f"{self.folder}/members"
        return PartitionedTable(
            self.spark, path, schema, SEGMENT_KEY, never_null="supporter_id"
        )

    def source(self, session: SparkSession) -> DataFrame:
        return self.tables.stream(EXTRACTS_TABLE, create_small_task_session(session))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = batch_df.withColumns(
            {"copies": F.lit(1).cast("long"), "batch": F.lit(batch_id)}
        )
        self.pieces.overwrite_partitions(bind_to_session(self.pieces.spark, tagged_df))
        extracts = self.pieces.read()

        batch_index = materialize_lookup(
            build_extract_index(extracts.filter(F.col("batch") == batch_id))
        )
        combined_index = batch_index.unionByName(self.index.read(batch_id, batch_index))
        self.index.upsert(
            combined_index.groupBy(EXTRACT_KEY).agg(
                F.bool_or("failed").alias("failed")
            ),
            batch_id,
        )

        stale_segments = materialize_lookup(self._stale_segments(batch_index))
        latest_keys = stale_segments.filter(F.isnotnull("run_date"))
        latest_extracts = filter_by_keys(extracts, latest_keys, EXTRACT_KEY)
        members = latest_extracts.groupBy(*MEMBER_KEY, "run_date").agg(
            F.sum("copies").alias("copies")
        )
        # Counting whole run_date partitions reads only the Parquet footers, not the rows.
        max_rows = filter_by_keys(
            extracts, latest_keys.select("run_date").distinct(), ["run_date"]
        ).count()
        self.members.replace(
            bind_to_session(create_small_task_session(self.spark, max_rows), members),
            stale_segments,
        )

    def result(self) -> DataFrame:
        return self.members.read()

    def _stale_segments(self, batch_index: DataFrame) -> DataFrame:
        """Return the segments to rewrite, each with its latest valid ``run_date`` or null."""
        valid_extracts = self.index.read().filter(~F.col("failed"))
        return (
            batch_index.groupBy(SEGMENT_KEY)
            .agg(F.max("run_date").alias("newest_arrival"))
            .join(
                valid_extracts.groupBy(SEGMENT_KEY).agg(
                    F.max("run_date").alias("run_date")
                ),
                SEGMENT_KEY,
                "left",
            )
            .filter(~null_as_false(F.col("newest_arrival") < F.col("run_date")))
        )


class NewMemberStream(StreamJob):
    """Emits each candidate who is not yet a member to a feed, exactly once.

    The feed doubles as the deduplication state. Rows with null ids are written to ``quarantine``.
    """

    name = "new_members"

    @cached_property
    def feed(self) -> PartitionedTable:
        """The emitted new members, partitioned by batch."""
        schema = StructType.fromDDL(
            f"{_MEMBER_KEY_DDL}, journey_triggered boolean, batch bigint"
        )
        return PartitionedTable(
            self.spark, f"{self.folder}/feed", schema, ["batch"], rebalance=False
        )

    def source(self, session: SparkSession) -> DataFrame:
        return self.tables.stream(EXTRACTS_TABLE, session)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        null_id_df = batch_df.filter(F.isnull("supporter_id")).withColumn(
            "batch", F.lit(batch_id)
        )
        PartitionedTable(
            self.spark,
            f"{self.folder}/quarantine",
            null_id_df.schema,
            ["batch"],
            rebalance=False,
        ).overwrite_partitions(null_id_df)
        candidates = materialize_lookup(
            batch_df.select(MEMBER_KEY).filter(F.isnotnull("supporter_id")).distinct()
        )
        definitions = self.tables.read(DEFINITIONS_TABLE)
        segments = materialize_lookup(
            candidates.select(SEGMENT_KEY)
            .distinct()
            .join(with_segment_key(definitions), SEGMENT_KEY, "left")
            .select(
                *SEGMENT_KEY, (~is_first_build("status")).alias("journey_triggered")
            )
        )
        members = self.tables.read(READ_MEMBERSHIP_TABLE, of=segments).filter(
            is_not_deleted()
        )
        already_emitted = self.feed.read().filter(F.col("batch") < batch_id)
        known_members = filter_by_keys(
            members.select(MEMBER_KEY).unionByName(already_emitted.select(MEMBER_KEY)),
            segments,
            SEGMENT_KEY,
        )
        known_candidates = known_members.join(candidates, MEMBER_KEY, "left_semi")
        new_members = except_distinct(candidates, known_candidates).join(
            segments, SEGMENT_KEY
        )
        self.feed.overwrite_partitions(new_members.withColumn("batch", F.lit(batch_id)))

    def result(self) -> DataFrame:
        return self.feed.read().drop("batch")


class FirstBuildStream(StreamJob):
    """Runs a segment's first build as soon as its definition is saved.

    Each batch is a separate run named after the batch id, so a retried batch restarts that run.
    """

    name = "first_builds"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        run_at: datetime | None = None,
    ) -> None:
        super().__init__(spark, data_dir, work_dir)
        self.run_at = run_at
        self.warehouse = ParquetWarehouse(spark, data_dir, self.tables.folder)
        columns = (
            f"{_SEGMENT_KEY_DDL}, status string, added_ids bigint, removed_ids bigint"
        )
        self.builds = KeyedTable(spark, f"{self.folder}/builds", columns, SEGMENT_KEY)

    def source(self, session: SparkSession) -> DataFrame:
        return self.tables.stream(DEFINITIONS_TABLE, session).filter(
            is_first_build("status")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        run = SegmentRun(self.warehouse, f"first-builds-{batch_id}", self.run_at)
        definitions = materialize(get_latest_definitions(batch_df))
        self.builds.upsert(
            run.refresh(eligible_segments(definitions)).summary(), batch_id
        )

    def result(self) -> DataFrame:
        return self.builds.read()


class CacheStateStream(StreamJob):
    """Derives the expected cache state from the latest request for each member.

    The latest request is a max aggregate, so duplicates and late data cannot corrupt it.
    """

    name = "cache_state"

    @cached_property
    def state(self) -> KeyedTable:
        """The latest change for each member that appears in a request."""
        columns = f"{_MEMBER_KEY_DDL}, is_member boolean, request_id bigint, changed_at timestamp"
        return KeyedTable(self.spark, f"{self.folder}/state", columns, MEMBER_KEY)

    def source(self, session: SparkSession) -> DataFrame:
        requests = clean_requests(
            self.tables.stream(REQUESTS_TABLE, session), CACHE_OPERATIONS
        )
        latest_requests = get_latest_request_per_member(
            requests, (F.col("operation") == INSERT).alias("is_member")
        )
        return latest_requests.withColumnRenamed("requested_at", "changed_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.state.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.state.read()


class OptOutStream(StreamJob):
    """Tracks the memberships of opted-out supporters. Opt-out takes precedence on timestamp ties."""

    name = "opt_outs"

    @cached_property
    def suppressed(self) -> KeyedTable:
        """The memberships that must not be messaged."""
        columns = f"{_MEMBER_KEY_DDL}, opted_out_at timestamp"
        return KeyedTable(self.spark, f"{self.folder}/suppressed", columns, MEMBER_KEY)

    def source(self, session: SparkSession) -> DataFrame:
        def latest_event_time(kind: str) -> Column:
            return F.max(
                F.when(F.col("kind") == kind, F.coalesce("occurred_at", "received_at"))
            )

        return (
            self.tables.stream(ACTIVITY_TABLE, session)
            .filter(
                F.col("kind").isin("opt_out", "opt_in") & F.isnotnull("supporter_id")
            )
            .groupBy(SUPPORTER_KEY)
            .agg(
                latest_event_time("opt_out").alias("opted_out_at"),
                latest_event_time("opt_in").alias("opted_in_at"),
            )
            .filter(F.isnotnull("opted_out_at"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so it must run in full and exactly once.
        consent = materialize_lookup(materialize(batch_df))
        members = (
            self.tables.read(READ_MEMBERSHIP_TABLE, of=consent)
            .filter(is_not_deleted())
            .select(MEMBER_KEY)
        )
        tenant_members = filter_by_keys(
            members, consent.select(TENANT_KEY).distinct(), TENANT_KEY
        )
        opted_back_in = null_as_false(F.col("opted_in_at") > F.col("opted_out_at"))
        self.suppressed.upsert(
            tenant_members.join(consent, SUPPORTER_KEY).distinct(),
            batch_id,
            delete=opted_back_in,
        )

    def result(self) -> DataFrame:
        return self.suppressed.read()


def stream_refresh_membership(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process all available extracts and return the latest valid one for each segment."""
    return MembershipStream(spark, data_dir, work_dir).catch_up()


def stream_new_members(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process all available candidate rows and return the feed of new members."""
    return NewMemberStream(spark, data_dir, work_dir).catch_up()


def stream_first_builds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Build newly saved segments without triggering journeys and return each build's summary."""
    return FirstBuildStream(spark, data_dir, work_dir, run_at).catch_up()


def stream_cache_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process all available cache requests and return the state of each member they reference."""
    return CacheStateStream(spark, data_dir, work_dir).catch_up()


def stream_opt_outs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process all available opt-outs and opt-ins and return the suppressed memberships."""
    return OptOutStream(spark, data_dir, work_dir).catch_up()
