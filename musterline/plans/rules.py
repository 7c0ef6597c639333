"""Jobs that compute segment membership from rule lists instead of stored SQL.

Stored SQL needs one scan per segment, while all rule lists share a single scan. Prefer rule lists
for large catalogs, wherever ``audit_rule_drift`` shows that both give the same members.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.constants import DEFAULT_RUN_AT
from musterline.operators.candidates import (
    Candidates,
    CandidateSource,
    collect_failures,
)
from musterline.operators.catalog import to_work_items, eligible_segments
from musterline.operators.filters import evaluate_filters, create_sql_session
from musterline.operators.rules import match_rules, parse_rules
from musterline.plans.run import SegmentRun, read_filter_tables
from musterline.schemas import DEFINITIONS_TABLE, FILTER_TABLES, MEMBER_KEY, SEGMENT_KEY
from musterline.sources.scratch import materialize_lookup
from musterline.sources.tables import TableCatalog
from musterline.sources.warehouse import ParquetWarehouse


def make_rule_candidate_source(
    filter_tables: Mapping[str, DataFrame],
) -> CandidateSource:
    """Build a candidate source that uses each segment's rule list if valid, otherwise its SQL."""

    def get_candidates(work_items: DataFrame, attempt: int) -> Candidates:
        rules = materialize_lookup(parse_rules(work_items))
        fallback_items = work_items.join(rules, SEGMENT_KEY, "left_anti")
        sql_candidates = evaluate_filters(
            create_sql_session(work_items.sparkSession, filter_tables), fallback_items
        )
        return Candidates(
            _match_rules_on_inputs(rules, filter_tables).unionByName(
                sql_candidates.rows
            ),
            sql_candidates.failures,
        )

    return get_candidates


def evaluate_rule_lists(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the members of every segment with a valid rule list, scanning each table once."""
    tables = TableCatalog(spark, data_dir, work_dir)
    rules = parse_rules(to_work_items(tables.read(DEFINITIONS_TABLE)))
    return match_rules(rules, *map(tables.read, FILTER_TABLES))


def audit_rule_drift(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare SQL and rule-based membership for each segment with both SQL and a valid rule list.

    SQL that fails or returns a null id is flagged as ``sql_failed`` and treated as an empty result.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    filter_tables = read_filter_tables(tables)
    definitions = tables.read(DEFINITIONS_TABLE)
    items_with_sql = to_work_items(
        definitions.filter(F.isnotnull("filter_generated_sql"))
    )
    rules = materialize_lookup(parse_rules(items_with_sql))
    work_items = materialize_lookup(
        items_with_sql.join(rules, SEGMENT_KEY, "left_semi")
    )
    sql_candidates = evaluate_filters(
        create_sql_session(spark, filter_tables), work_items
    )
    failed_segments = materialize_lookup(
        collect_failures(sql_candidates).select(
            *SEGMENT_KEY, F.lit(True).alias("sql_failed")
        )
    )

    by_sql = F.col("by_sql")
    by_rules = F.col("by_rules")
    drift_counts = (
        sql_candidates.rows.join(failed_segments, SEGMENT_KEY, "left_anti")
        .withColumn("by_sql", F.lit(True))
        .unionByName(
            _match_rules_on_inputs(rules, filter_tables).withColumn(
                "by_sql", F.lit(False)
            )
        )
        .groupBy(MEMBER_KEY)
        .agg(F.bool_or(by_sql).alias("by_sql"), F.bool_or(~by_sql).alias("by_rules"))
        .groupBy(SEGMENT_KEY)
        .agg(
            F.count_if(by_sql & by_rules).alias("in_both"),
            F.count_if(~by_rules).alias("only_sql"),
            F.count_if(~by_sql).alias("only_rules"),
        )
    )
    return (
        work_items.select(SEGMENT_KEY)
        .join(failed_segments, SEGMENT_KEY, "left")
        .join(drift_counts, SEGMENT_KEY, "left")
        .fillna({"sql_failed": False, "in_both": 0, "only_sql": 0, "only_rules": 0})
    )


def refresh_from_rule_lists(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_at: datetime = DEFAULT_RUN_AT,
) -> DataFrame:
    """Rebuild all eligible segments from their rule lists and return one summary row per segment.

    Segments without a valid rule list fall back to their stored SQL.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    work_items = eligible_segments(warehouse.read(DEFINITIONS_TABLE))
    run = SegmentRun(warehouse, run_at=run_at)
    return run.refresh(
        work_items, make_rule_candidate_source(read_filter_tables(warehouse))
    ).summary()


def _match_rules_on_inputs(
    rules: DataFrame, filter_tables: Mapping[str, DataFrame]
) -> DataFrame:
    return match_rules(rules, *(filter_tables[name] for name in FILTER_TABLES))
