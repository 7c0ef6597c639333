"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from musterline.models.lookalikes import score_profiles
from musterline.operators.extracts import diff_latest_extracts
from musterline.operators.filters import create_sql_session
from musterline.operators.rows import filter_by_keys
from musterline.plans.requests import delivery_totals
from musterline.plans.rules import evaluate_rule_lists
from musterline.schemas import (
    DEFINITIONS_TABLE,
    EXTRACTS_TABLE,
    FILTER_TABLES,
    READ_MEMBERSHIP_TABLE,
    SEGMENT_KEY,
    SUPPORTERS_TABLE,
)
from musterline.sources.tables import TableCatalog
from musterline.sources.warehouse import ParquetWarehouse
from tests.support.session import counted_jobs
from tests.support.tables import add_file, member, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.fixture
def warehouse(spark, sample_dir):
    return ParquetWarehouse(spark, sample_dir)


def test_extract_diff_uses_single_shuffle_and_pruned_scans(warehouse, plan_of):
    plan = plan_of(
        diff_latest_extracts(
            *map(
                warehouse.read,
                (EXTRACTS_TABLE, READ_MEMBERSHIP_TABLE, DEFINITIONS_TABLE),
            )
        )
    )
    shuffle_keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    assert shuffle_keys == ["nonprofit_id, segment_id, supporter_id"]
    assert "SortMergeJoin" not in plan and "SortAggregate" not in plan
    assert re.search(r"PushedFilters: .*In\(run_date", plan)
    assert "created_by" not in plan


def test_single_segment_read_uses_partition_pruning(warehouse, plan_of):
    members_df = warehouse.import_table(READ_MEMBERSHIP_TABLE)
    segment_key_df = warehouse.spark.range(1).select(
        *(F.lit(7).alias(name) for name in SEGMENT_KEY)
    )
    (partition_filters,) = re.findall(
        r"PartitionFilters: .*",
        plan_of(filter_by_keys(members_df, segment_key_df, SEGMENT_KEY)),
    )
    assert (
        "(nonprofit_id = 7)" in partition_filters
        and "(segment_id = 7)" in partition_filters
    )


def test_tenant_partitioned_copy_is_reused_until_export_changes(
    spark, tmp_path, work_dir, plan_of
):
    data_dir = write_tables(
        tmp_path / "data", supporters=[member(0, n, tenant=n) for n in (1, 2)]
    )
    first_df, second_df = (
        TableCatalog(spark, data_dir, work_dir).read_by_tenant(SUPPORTERS_TABLE)
        for _ in range(2)
    )
    assert sorted(first_df.inputFiles()) == sorted(second_df.inputFiles())
    session = create_sql_session(spark, {SUPPORTERS_TABLE: first_df})
    tenant_df = session.sql("FROM supporters SELECT * WHERE nonprofit_id = 2")
    assert re.search(r"PartitionFilters: .*\(nonprofit_id = 2\)", plan_of(tenant_df))

    add_file(data_dir, SUPPORTERS_TABLE, [member(0, 3)])
    assert (
        TableCatalog(spark, data_dir, work_dir).read_by_tenant(SUPPORTERS_TABLE).count()
        == 3
    )


def test_new_sql_session_reuses_codegen_cache(spark):
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.CodegenMetrics")

    def count_compiled_classes():
        count_before = metrics.METRIC_COMPILATION_TIME().getCount()
        session = create_sql_session(spark, {"numbers": spark.range(9)})
        assert session.sql("SELECT id * 4711 FROM numbers WHERE id = 2").collect() == [
            (9422,)
        ]
        return metrics.METRIC_COMPILATION_TIME().getCount() - count_before

    assert count_compiled_classes() > 0
    assert count_compiled_classes() == 0


def test_job_count_does_not_grow_with_number_of_cleared_segments(spark, tmp_path):
    rows = [member(segment, 1) for segment in range(111)] + [member(1, 1, tenant=2)]
    warehouse = ParquetWarehouse(
        spark, write_tables(tmp_path, segmented_supporter_read=rows)
    )
    empty_df = warehouse.import_table(READ_MEMBERSHIP_TABLE).limit(0)

    def count_jobs_to_clear(segment_range):
        keys_df = spark.range(*segment_range).selectExpr(
            "1L AS nonprofit_id", "id AS segment_id"
        )
        with counted_jobs(spark) as jobs:
            warehouse.replace_segments(READ_MEMBERSHIP_TABLE, empty_df, keys_df)
        return len(jobs)

    assert 0 < count_jobs_to_clear((10, 110)) <= count_jobs_to_clear((0, 10))
    tenant_df = warehouse.read(
        READ_MEMBERSHIP_TABLE, of=spark.sql("SELECT 1 AS nonprofit_id")
    )
    assert tenant_df.select(SEGMENT_KEY).collect() == [(1, 110)]


def test_profiles_are_scored_and_filtered_without_shuffle(spark, plan_of):
    profiles_df = spark.range(3).selectExpr(
        "1 AS nonprofit_id", "array(string(id), '0') AS traits"
    )
    weights_df = spark.range(3).selectExpr(
        "1 AS nonprofit_id",
        "7 AS segment_id",
        "string(id) AS trait",
        "id - 0.75 AS weight",
    )
    scored_df = score_profiles(profiles_df, weights_df, 0.0)
    assert not re.search(r"Generate|\bExchange", plan_of(scored_df))
    assert scored_df.collect() == [(1, 7, ["2", "0"], 0.5)]


def test_rule_lists_scan_each_table_once(spark, sample_dir, plan_of):
    plan = plan_of(evaluate_rule_lists(spark, sample_dir))
    assert sorted(re.findall(r"Location: .*/(\w+)\.parquet", plan)) == sorted(
        FILTER_TABLES
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_delivery_totals_parses_json_once_and_prunes_body_column(
    spark, sample_dir, plan_of
):
    plan = plan_of(delivery_totals(spark, sample_dir))
    assert plan.count("from_json") == 1
    assert "body" not in plan
