"""Tests that sketch estimates and holdout samples stay within tolerance of exact counts."""

from datetime import date
from itertools import combinations
from math import sqrt

import pytest

from musterline.reports.journeys import journey_holdout
from musterline.reports.overlap import estimate_segment_overlap
from musterline.reports.reach import estimate_audience_reach
from tests.support.brute_force import (
    load_extracts_by_segment,
    key_of,
    get_live_member_sets,
)
from tests.support.tables import (
    to_multiset,
    connect_duckdb,
    load_rows,
    member,
    records,
    write_tables,
)

# The ID counts far exceed sketch capacity, and the values are too large for double precision.
SEGMENT_ID_BOUNDS = [
    (0, 60_000),
    (0, 60_000),
    (30_000, 110_000),
    (0, 900),
    (200_000, 230_000),
]
LARGE_SEGMENTS = {
    segment_id: range(2**60 + start, 2**60 + stop)
    for segment_id, (start, stop) in enumerate(SEGMENT_ID_BOUNDS)
}


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    rows = [
        member(segment_id, supporter_id)
        for segment_id, ids in LARGE_SEGMENTS.items()
        for supporter_id in ids
    ]
    extracts = [
        {**row, "nonprofit_id": 2, "run_date": date(2024, 1, 4)} for row in rows
    ]
    return write_tables(
        tmp_path_factory.mktemp("large"),
        segmented_supporter_read=rows + rows[::-7],
        filter_extracts=extracts,
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_reach_is_within_five_percent(spark, data_dir, work_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT ['extract', 'segment', NULL, 'tenant'][grouping(segment_id, run_date) + 1],
               nonprofit_id, segment_id, run_date, count(*), count(DISTINCT supporter_id)
        FROM filter_extracts WHERE supporter_id IS NOT NULL
        GROUP BY nonprofit_id, ROLLUP (segment_id, run_date)
        """)
    expected = {row[:5]: row[5] for row in exact_counts.fetchall()}
    estimates = estimate_audience_reach(spark, data_dir, work_dir).collect()
    assert to_multiset([row[:5] for row in estimates]) == to_multiset(list(expected))
    assert all(
        abs(row.reach - expected[row[:5]]) <= max(2, 0.05 * expected[row[:5]])
        for row in estimates
    )
    assert all(
        len(row.sketch) < 20_000
        for row in spark.read.parquet(f"{work_dir}/reach_sketches").collect()
    )


def test_jaccard_similarity_is_within_tolerance_and_exact_for_equal_or_disjoint_segments(
    spark, data_dir, work_dir
):
    member_sets = get_live_member_sets(load_rows(data_dir, "segmented_supporter_read"))
    expected = {
        (tenant_a, segment_a, segment_b, len(a), len(b)): len(a & b) / len(a | b)
        for ((tenant_a, segment_a), a), ((tenant_b, segment_b), b) in combinations(
            sorted(member_sets.items()), 2
        )
        if tenant_a == tenant_b
    }
    estimates = estimate_segment_overlap(spark, data_dir, work_dir).collect()
    assert to_multiset([row[:5] for row in estimates]) == to_multiset(list(expected))
    for row in estimates:
        assert abs(row.similarity - expected[row[:5]]) <= (
            0 if expected[row[:5]] in (0, 1) else 0.05
        )
    assert all(
        len(row.sketch) < 40_000
        for row in spark.read.parquet(f"{work_dir}/segment_sketches").collect()
    )


def test_holdout_rate_is_about_ten_percent_in_every_subset(spark, data_dir):
    existing_members = get_live_member_sets(
        load_rows(data_dir, "segmented_supporter_read")
    )
    latest_extracts = {
        key: list(by_date.values())[-1]
        for key, by_date in load_extracts_by_segment(data_dir).items()
    }
    new_members = {
        key: sorted(set(ids) - existing_members.get(key, set()))
        for key, ids in latest_extracts.items()
        if None not in ids
    }
    rows = records(journey_holdout(spark, data_dir))
    expected = [
        (*key, supporter_id, len(ids))
        for key, ids in new_members.items()
        for supporter_id in ids
    ]
    assert to_multiset([list(row.values())[:4] for row in rows]) == to_multiset(
        expected
    )

    holdout_flags = {
        (key_of(row), row["supporter_id"]): row["held_out"] for row in rows
    }
    subsets = [list(holdout_flags.values())]
    for key, ids in new_members.items():
        flags = [holdout_flags[key, supporter_id] for supporter_id in ids]
        subsets += [flags, flags[: len(flags) // 2], flags[len(flags) // 2 :]]
    assert all(
        abs(sum(subset) - len(subset) / 10) <= 2 + 1.5 * sqrt(len(subset))
        for subset in subsets
    )


def test_holdout_does_not_depend_on_other_rows(spark, large_dir, tmp_path):
    subset_dir = write_tables(
        tmp_path, filter_extracts=load_rows(large_dir, "filter_extracts")[::-50]
    )
    subset_rows, all_rows = (
        to_multiset(journey_holdout(spark, input_dir).drop("new_members"))
        for input_dir in (subset_dir, large_dir)
    )
    assert subset_rows and subset_rows <= all_rows
