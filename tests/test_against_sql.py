"""Compare each job that has reference SQL against the result of running that SQL in DuckDB."""

from datetime import date, timedelta
from itertools import product
from random import Random

import pytest

from musterline.jobs import discover_jobs
from tests.support.tables import (
    assert_matches_sql,
    member,
    find_sql_files,
    write_tables,
)

JOBS = discover_jobs()
SQL_FILES = find_sql_files()

JOBS_WITH_HOT_GROUP_PATH = [
    "audit_repeat_journeys",
    "batch_member_ids",
    "estimate_gift_quantiles",
    "giving_tiers",
    "group_changes",
    "journey_conversions",
    "stage_members",
    "stage_removals",
    "stream_giving_threshold",
    "throttle_journeys",
]
JOBS_WITH_LOOKUPS = [
    "close_tenant_runs",
    "erase_supporters",
    "evaluate_rule_lists",
    "membership_history",
    "preview_refresh",
    "retry_snapshot_conflicts",
]


@pytest.mark.parametrize("name", SQL_FILES)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), SQL_FILES[name], data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_job_matches_reference_sql_without_broadcast(
    spark, awkward_dir, nothing_is_small, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), SQL_FILES[name], awkward_dir)


@pytest.mark.parametrize(
    "name", ["membership_history", "segment_retention", "segment_moves"]
)
@pytest.mark.parametrize("days", [63, 140])
def test_job_matches_reference_sql_on_long_history(spark, tmp_path, name, days):
    rng = Random(days)
    extracts = [
        {**member(segment, supporter), "run_date": date(2023, 1, 1) + timedelta(day)}
        for segment, supporter, day in product([1, 2], range(6), range(days))
        if rng.random() >= supporter / 6
    ]
    input_dir = write_tables(tmp_path, filter_extracts=extracts)
    assert_matches_sql(JOBS[name](spark, input_dir), SQL_FILES[name], input_dir)


def test_export_preserves_special_characters_in_names(spark, tmp_path):
    # The names and email address are synthetic test data.
    characters = 'a,"\\\r\n\t #\x00\x85\u2028\ufeff🙂'
    full_names = [
        "".join(chars)
        for length in range(4)
        for chars in product(characters, repeat=length)
    ]
    contact = {"nonprofit_id": 1, "email": "a@x.example", "opted_in": True}
    input_dir = write_tables(
        tmp_path,
        supporters=[
            {**contact, "supporter_id": i, "full_name": name}
            for i, name in enumerate(full_names)
        ],
        segmented_supporter_read=[
            member(1, supporter) for supporter in range(len(full_names))
        ],
    )
    job_name = "export_segment_audiences"
    assert_matches_sql(JOBS[job_name](spark, input_dir), SQL_FILES[job_name], input_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    expected = [("all", None, None, 0, 0, 0)] if name == "audience_reach" else []
    required_kwargs = {
        "refresh_one_tenant": {"tenant": 1},
        "refresh_one_segment": {"segment": (1, 1)},
    }
    assert (
        JOBS[name](spark, empty_dir, **required_kwargs.get(name, {})).collect()
        == expected
    )
