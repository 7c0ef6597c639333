"""Tests for nested segments, whose filters depend on other segments."""

from collections import Counter

import pytest

from musterline.operators import filters
from musterline.operators.dependencies import (
    build_dependency_graph,
    find_strongly_connected_components,
)
from musterline.operators.diff import get_feed_ids
from musterline.plans.nested import (
    NONDETERMINISTIC_CYCLE_ERROR,
    NON_CONVERGENCE_ERROR,
    refresh_nested,
    refresh_nested_segments,
)
from musterline.schemas import (
    DEFINITIONS_TABLE,
    MEMBERSHIP_TABLES,
    READ_MEMBERSHIP_TABLE,
)
from musterline.sources.warehouse import ParquetWarehouse
from tests.support.brute_force import (
    ReferenceWarehouse,
    has_no_rules,
    key_of,
    get_live_member_sets,
)
from tests.support.tables import (
    definition,
    member,
    records,
    make_filter_sql,
    write_tables,
)


def of(condition, table="segmented_supporter_read"):
    return f"SELECT supporter_id FROM {table} WHERE segment_id {condition} AND deleted IS NOT TRUE"


def run_refresh(spark, data_dir, definitions, initial_members=()):
    tables = dict.fromkeys(MEMBERSHIP_TABLES, list(initial_members))
    warehouse = ParquetWarehouse(
        spark, write_tables(data_dir, supporter_segments=definitions, **tables)
    )
    run = refresh_nested(warehouse)
    primary_members, read_members = (
        get_live_member_sets(records(warehouse.read(table)))
        for table in MEMBERSHIP_TABLES
    )
    assert primary_members == read_members
    return run, {segment_id: ids for (_, segment_id), ids in read_members.items()}


def get_segment_errors(run):
    return dict(
        run.outcomes.filter("failed").select("segment_id", "error_details").collect()
    )


@pytest.mark.parametrize(
    ("condition", "read"),
    [
        ("= 20", {20}),
        ("= 10 -- itself\n", {10}),
        ("in (20,30, 99)", {20, 30}),
        ("= 20 AND supporter_id = 30", {20}),
        ("= 20 + 10", {20, 30, 40}),
        ("NOT IN (20)", {20, 30, 40}),
        ("= 20 OR segment_id > 5", {20, 30, 40}),
        ("= 20 OR NOT (segment_id = 20)", {20, 30, 40}),
    ],
)
def test_dependencies_use_literal_ids_or_fall_back_to_all_other_tenant_segments(
    condition, read
):
    other_filters = {key: of("= 0") for key in [(1, 20), (1, 30), (1, 40), (2, 20)]}
    assert build_dependency_graph({(1, 10): of(condition)} | other_filters)[1, 10] == {
        (1, segment_id) for segment_id in read
    }


def test_components_are_topologically_sorted_even_for_long_chains():
    assert find_strongly_connected_components(
        {1: {2}, 2: {3}, 3: {2, 4}, 4: set()}
    ) == [{4}, {2, 3}, {1}]
    chain = {node: {min(node + 1, 5000)} for node in range(5001)}
    assert find_strongly_connected_components(chain) == [
        {node} for node in range(5000, -1, -1)
    ]


def test_filters_read_current_members_of_refreshed_cleared_and_failed_segments(
    spark, tmp_path
):
    run, members = run_refresh(
        spark,
        tmp_path,
        [
            definition(10, f"{of('= 20')} EXCEPT {of('= 40')}"),
            definition(20, of("IN (30, 40, 50, 60)", "SEGMENTED_SUPPORTER")),
            definition(30, make_filter_sql(1, 2)),
            definition(40, make_filter_sql(2, 3)),
            definition(50, make_filter_sql(4), list="[]"),
            definition(60, "no query"),
            definition(70, of("= 4 + 6")),
        ],
        [member(30, 7), member(50, 8), member(60, 9), member(10, 1), member(10, 6)],
    )
    assert members == {
        10: {1, 9},
        20: {1, 2, 3, 9},
        30: {1, 2},
        40: {2, 3},
        60: {9},
        70: {1, 9},
    }
    journeys_df = get_feed_ids(run.changes, "journey").filter("segment_id IN (10, 70)")
    assert sorted(row[2:] for row in journeys_df.collect()) == [
        (10, 9),
        (70, 1),
        (70, 9),
    ]


def test_cycles_converge_or_fail_in_isolation_and_acyclic_filters_run_once(
    spark, tmp_path, monkeypatch
):
    submit_counts = Counter()
    original_filters_in_order = filters.filters_in_order

    def count_submissions(work_df):
        items = original_filters_in_order(work_df)
        submit_counts.update(item.segment_id for item in items)
        return items

    monkeypatch.setattr(filters, "filters_in_order", count_submissions)
    successors_sql = (
        f"SELECT supporter_id + 1 FROM ({of('= 60')}) WHERE supporter_id < 6"
    )
    run, members = run_refresh(
        spark,
        tmp_path,
        [
            definition(10, f"{make_filter_sql(1)} UNION ALL {of('= 20')}"),
            definition(20, f"{make_filter_sql(2)} UNION ALL {of('= 10')}"),
            definition(30, f"{make_filter_sql(5, 6)} EXCEPT {of('= 30')}"),
            definition(40, of("IN (10, 30, 50)")),
            definition(50, f"{of('= 50')} AND rand() < 0.5"),
            definition(60, f"{make_filter_sql(1)} UNION {successors_sql}"),
            definition(70, f"{make_filter_sql(7)} UNION {of('= 80')}"),
            definition(80, f"{of('= 70')} AND no_such_column"),
        ],
        [member(10, 99), member(20, 99), member(30, 5), member(50, 4), member(80, 8)],
    )
    assert members == {
        10: {1, 2},
        20: {1, 2},
        30: {5},
        40: {1, 2, 4, 5},
        50: {4},
        60: {1, 2, 3, 4, 5, 6},
        70: {7, 8},
        80: {8},
    }
    assert get_segment_errors(run) | {80: "?"} == {
        30: NON_CONVERGENCE_ERROR,
        50: NONDETERMINISTIC_CYCLE_ERROR,
        80: "?",
    }
    assert submit_counts[40] == 1 and submit_counts[10] < submit_counts[60]


def test_updated_segments_match_their_filters_evaluated_on_final_tables(
    spark, sample_dir, work_dir
):
    summary_df = refresh_nested_segments(spark, sample_dir, work_dir)
    statuses = {row[:2]: row.status for row in summary_df.collect()}
    warehouse = ParquetWarehouse(spark, sample_dir, work_dir)
    reference = ReferenceWarehouse(sample_dir)
    final_table = warehouse.read(READ_MEMBERSHIP_TABLE).toArrow()
    reference.sql.register(READ_MEMBERSHIP_TABLE, final_table)
    before = get_live_member_sets(reference.copies[READ_MEMBERSHIP_TABLE])
    after = get_live_member_sets(final_table.to_pylist())
    for row in records(warehouse.read(DEFINITIONS_TABLE)):
        key = key_of(row)
        ids = [] if has_no_rules(row) else reference.evaluate(row)
        is_updated = statuses.get(key) == "updated"
        assert after.get(key, set()) == (
            set(ids) if is_updated else before.get(key, set())
        )
        if key in statuses and not is_updated:
            assert (
                ids is None
                or None in ids
                or row["error_details"] == NON_CONVERGENCE_ERROR
            )


def test_refresh_without_nested_filters(spark, tmp_path):
    assert run_refresh(spark, tmp_path, [definition(10, make_filter_sql(1))])[1] == {
        10: {1}
    }
