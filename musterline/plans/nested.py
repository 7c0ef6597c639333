"""Refresh nested segments, whose SQL includes or excludes the members of other segments."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.constants import DEFAULT_RUN_AT, REFRESH
from musterline.functions.predicates import null_as_false
from musterline.operators.candidates import CandidateSource, fetch_candidates
from musterline.operators.catalog import eligible_segments
from musterline.operators.dependencies import (
    MEMBERSHIP_TABLE_PATTERN,
    SegmentKey,
    build_dependency_graph,
    find_strongly_connected_components,
)
from musterline.operators.filters import (
    filters_in_order,
    resolve_filter,
    make_sql_candidate_source,
)
from musterline.operators.membership import to_membership_rows
from musterline.operators.rows import union_all, upsert_rows, filter_by_keys
from musterline.plans.run import SegmentRun
from musterline.schemas import (
    DEFINITIONS_TABLE,
    NESTED_DEFINITIONS_TABLE,
    PRIMARY_KEYS,
    SEGMENT_KEY,
)
from musterline.session import bind_to_session
from musterline.sources.partitioned import materialize_partitioned
from musterline.sources.scratch import (
    dataframe_from_rows,
    materialize_lookup,
    materialize,
)
from musterline.sources.warehouse import ParquetWarehouse, Warehouse

NON_CONVERGENCE_ERROR = (
    "membership does not settle: the filter is part of a contradictory cycle"
)
NONDETERMINISTIC_CYCLE_ERROR = (
    "the filter is part of a cycle but gives a different result each time"
)

# (candidate rows, outcomes) for a set of segments.
MembershipOverlay = tuple[DataFrame, DataFrame]


def refresh_nested(warehouse: Warehouse, run_at: datetime | None = None) -> SegmentRun:
    """Refresh all eligible segments in dependency order, so each reads up-to-date upstream members."""
    work_items = eligible_segments(warehouse.read(DEFINITIONS_TABLE))
    return NestedRun(warehouse, run_at=run_at).refresh(work_items)


def refresh_nested_segments(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Refresh all segments, including nested ones, and return one row of counts per segment.

    The definitions in ``nested_segments`` are first upserted into the definitions table.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    plain = warehouse.read(DEFINITIONS_TABLE)
    nested = warehouse.read(NESTED_DEFINITIONS_TABLE)
    warehouse.take_in_definitions(
        upsert_rows(plain, nested, PRIMARY_KEYS[DEFINITIONS_TABLE])
    )
    return refresh_nested(warehouse, run_at).summary()


class NestedRun(SegmentRun):
    """A run whose filters can read the current run's results through the membership tables.

    Acyclic filters run once, in topological order. If a dependency fails, its stored members are
    used instead. Cyclic filters, including self-references, start out empty, as in recursive SQL,
    and iterate to a fixed point. If a cycle oscillates instead of converging, only that cycle
    fails. Nothing is staged until evaluation finishes, so intermediate states are never written
    to the tables and never trigger a journey.
    """

    def gather(
        self, source: CandidateSource | None, sleep: Callable[[float], None]
    ) -> MembershipOverlay:
        """Return the final candidates and outcomes of all planned segments.

        ``source`` overrides the candidate source for plain (non-nested) filters only.
        """
        reads_membership = null_as_false(
            F.col("filter_generated_sql").rlike(MEMBERSHIP_TABLE_PATTERN)
        )
        is_nested = reads_membership & (F.col("mode") == REFRESH)
        plain_source = source or make_sql_candidate_source(self.session)
        plain_result = fetch_candidates(
            self.work.filter(~is_nested), plain_source, sleep
        )
        nested_results = _NestedFilterEvaluator(
            self, self.work.filter(is_nested), plain_result, sleep
        ).evaluate()
        candidates, outcomes = zip(plain_result, *nested_results, strict=True)
        return union_all(candidates), materialize_lookup(union_all(outcomes))


@dataclass(frozen=True)
class _SegmentGroup:
    """A strongly connected component of segments, with its state history for convergence checks."""

    segments: frozenset[SegmentKey]
    needs: set[SegmentKey]
    is_cycle: bool
    states: list[frozenset] = field(default_factory=list)


class _NestedFilterEvaluator:
    """Evaluates a run's nested filters. Each pass runs all groups whose dependencies are finalized."""

    def __init__(
        self,
        run: SegmentRun,
        work_items: DataFrame,
        plain: MembershipOverlay,
        sleep: Callable[[float], None],
    ) -> None:
        self.run = run
        self.session = run.session
        self.work = materialize_lookup(work_items)
        self.sleep = sleep
        self.filters = {
            item[:2]: item.filter_generated_sql for item in filters_in_order(self.work)
        }
        self.inputs = build_dependency_graph(self.filters)
        self.passes: list[MembershipOverlay] = []
        self.last_pass: dict[SegmentKey, int] = {}
        self.failed: set[SegmentKey] = set()
        self.refused: dict[SegmentKey, str] = {}

        # Rows of all other segments do not change between passes, so materialize them once.
        candidates, outcomes = plain
        replaced_keys = (
            outcomes.filter(~F.col("failed"))
            .select(SEGMENT_KEY)
            .union(self.work.select(SEGMENT_KEY))
        )
        self.fixed_rows = {}
        for table in set(
            re.findall(
                MEMBERSHIP_TABLE_PATTERN, " ".join(self.filters.values()).lower()
            )
        ):
            unchanged_rows = run.warehouse.read(table).join(
                replaced_keys, SEGMENT_KEY, "left_anti"
            )
            membership = to_membership_rows(candidates, run.run_at).unionByName(
                unchanged_rows
            )
            self.fixed_rows[table] = materialize_partitioned(membership, SEGMENT_KEY)

    def evaluate(self) -> list[MembershipOverlay]:
        """Return the final candidates and outcomes of all nested filters."""
        groups = []
        for segments in find_strongly_connected_components(self.inputs):
            dependencies = set().union(*(self.inputs[segment] for segment in segments))
            groups.append(
                _SegmentGroup(
                    segments, dependencies - segments, bool(dependencies & segments)
                )
            )
        finalized: set[SegmentKey] = set()
        while ready_groups := [
            g for g in groups if g.needs <= finalized and not g.segments <= finalized
        ]:
            fingerprints = self._pass(ready_groups)
            for group in ready_groups:
                state = frozenset(
                    (key, fingerprints.get(key)) for key in group.segments - self.failed
                )
                if not group.is_cycle or state in group.states:
                    finalized |= group.segments
                if state in group.states[:-1]:
                    self.refused |= dict.fromkeys(
                        group.segments - self.failed, NON_CONVERGENCE_ERROR
                    )
                    self.failed |= group.segments
                group.states.append(state)
        return list(map(self._final_part, range(len(self.passes))))

    def _pass(self, groups: list[_SegmentGroup]) -> dict[SegmentKey, tuple]:
        """Evaluate ``groups`` once and return a (member count, hash) fingerprint per cyclic segment."""
        segments = {segment for group in groups for segment in group.segments}
        cyclic = {
            segment for group in groups if group.is_cycle for segment in group.segments
        }
        self._show(set().union(*(self.inputs[segment] for segment in segments)), cyclic)
        unchecked = cyclic - self.last_pass.keys()
        self.refused |= {
            key: NONDETERMINISTIC_CYCLE_ERROR
            for key in unchecked
            if self._is_random(key)
        }

        work_items = self._of(segments, self.work)
        candidates, outcomes = fetch_candidates(
            work_items, make_sql_candidate_source(self.session), self.sleep
        )
        self.last_pass |= dict.fromkeys(segments, len(self.passes))
        self.passes.append((candidates, outcomes))
        failed_keys = map(
            tuple, outcomes.filter("failed").select(SEGMENT_KEY).collect()
        )
        self.failed = self.failed.difference(segments).union(failed_keys, self.refused)
        if not cyclic:
            return {}
        members_by_segment = (
            self._of(cyclic, candidates).distinct().groupBy(SEGMENT_KEY)
        )
        fingerprints = members_by_segment.agg(
            F.count("*"), F.bit_xor(F.xxhash64("supporter_id"))
        )
        return {row[:2]: row[2:] for row in fingerprints.collect()}

    def _show(self, dependencies: set[SegmentKey], cyclic: set[SegmentKey]) -> None:
        """Register the membership tables as temp views with the latest results of ``dependencies``.

        Members of cyclic segments are deduplicated, or duplicates would multiply with each pass.
        """
        evaluated = dependencies.intersection(self.last_pass) - self.failed
        latest_members = []
        for pass_idx in {self.last_pass[segment] for segment in evaluated}:
            segments, (rows, _) = (
                evaluated & self._last_in(pass_idx),
                self.passes[pass_idx],
            )
            latest_members += [
                self._of(segments - cyclic, rows),
                self._of(segments & cyclic, rows).distinct(),
            ]
        for table, rows in self.fixed_rows.items():
            dfs = [
                to_membership_rows(members, self.run.run_at)
                for members in latest_members
            ]
            if failed_dependencies := dependencies & self.failed:
                dfs.append(
                    self._of(
                        failed_dependencies,
                        self.run.warehouse.read(table, of=self.work),
                    )
                )
            if dfs:
                rows = rows.unionByName(
                    materialize(union_all(dfs).sortWithinPartitions(SEGMENT_KEY))
                )
            bind_to_session(self.session, rows).createOrReplaceTempView(table)

    def _is_random(self, segment: SegmentKey) -> bool:
        try:
            query = resolve_filter(self.session, self.filters[segment])
        except (PySparkException, Py4JJavaError):
            return False
        return not query._jdf.queryExecution().analyzed().deterministic()

    def _final_part(self, pass_idx: int) -> MembershipOverlay:
        """Return the candidates and outcomes of the segments last evaluated in pass ``pass_idx``."""
        segments, (candidates, outcomes) = (
            self._last_in(pass_idx),
            self.passes[pass_idx],
        )
        accepted = segments - self.refused.keys()
        outcome_dfs = [self._of(accepted, outcomes)]
        for error in {self.refused[segment] for segment in segments - accepted}:
            rejected_outcomes = self._of(
                {key for key in segments if self.refused.get(key) == error}, outcomes
            )
            failure_columns = {"failed": F.lit(True), "error_details": F.lit(error)}
            outcome_dfs.append(rejected_outcomes.withColumns(failure_columns))
        return self._of(accepted, candidates), union_all(outcome_dfs)

    def _last_in(self, pass_idx: int) -> set[SegmentKey]:
        return {
            segment
            for segment, last_idx in self.last_pass.items()
            if last_idx == pass_idx
        }

    def _of(self, segments: Collection[SegmentKey], df: DataFrame) -> DataFrame:
        if not segments:
            return df.limit(0)
        keys = dataframe_from_rows(
            self.run.spark, segments, self.work.select(SEGMENT_KEY).schema
        )
        return filter_by_keys(df, keys, SEGMENT_KEY)
