"""Compare stored-SQL and iterative jobs against a per-segment Python reference implementation."""

import json
from collections import Counter
from itertools import batched
from math import ceil

import pytest

from musterline.plans import job, refresh, rules
from musterline.plans.backfill import backfill_runs
from musterline.plans.catalog import evaluate_stored_filters
from musterline.plans.undo import undo_run
from musterline.reports.overlap import pick_covering_segments
from musterline.schemas import (
    DEFINITIONS_TABLE,
    PRIMARY_MEMBERSHIP_TABLE,
    READ_MEMBERSHIP_TABLE,
)
from musterline.sources.warehouse import ParquetWarehouse
from musterline.streaming.membership import stream_first_builds
from tests.support.brute_force import (
    ReferenceWarehouse,
    load_extracts_by_segment,
    to_feed_rows,
    has_valid_rules,
    is_eligible,
    is_managed,
    key_of,
    get_live_member_sets,
    to_summary_rows,
)
from tests.support.tables import (
    assert_same_rows,
    load_rows,
    records,
    find_sql_files,
    utc,
)


@pytest.fixture
def plain(data_dir):
    return ReferenceWarehouse(data_dir)


@pytest.fixture
def assert_tables_agree(spark, data_dir, work_dir, plain):
    """Return a check that membership and definitions match the reference, ignoring error text."""

    def normalize_errors(definitions):
        return [
            {**row, "error_details": bool(row["error_details"])} for row in definitions
        ]

    def check():
        warehouse = ParquetWarehouse(spark, data_dir, work_dir)
        for table, rows in plain.copies.items():
            assert_same_rows(warehouse.read(table), rows)
        stored = records(warehouse.read(DEFINITIONS_TABLE))
        assert_same_rows(normalize_errors(stored), normalize_errors(plain.definitions))

    return check


def test_segment_job_end_to_end(spark, data_dir, work_dir, plain, assert_tables_agree):
    active_tenants = {
        row["nonprofit_id"]
        for row in load_rows(data_dir, "nonprofits")
        if row["is_active"]
    }
    control_tenants = {
        row["nonprofit_id"] for row in load_rows(data_dir, "nonprofit_control_segment")
    }
    outcomes = plain.refresh(
        lambda row: is_eligible(row) and row["nonprofit_id"] in active_tenants
    )

    def compute_totals(tenant):
        tenant_outcomes = [
            outcome for key, outcome in outcomes.items() if key[0] == tenant
        ]
        return (
            tenant,
            sum(outcome.status == "updated" for outcome in tenant_outcomes),
            sum(outcome.status != "updated" for outcome in tenant_outcomes),
            sum(len(outcome.added) for outcome in tenant_outcomes),
            sum(len(outcome.removed) for outcome in tenant_outcomes),
            sum(len(outcome.journey) for outcome in tenant_outcomes),
            sum(
                ceil(len(outcome.added) / 5000) + ceil(len(outcome.removed) / 5000)
                for outcome in tenant_outcomes
            ),
            sum(ceil(len(outcome.journey) / 8000) for outcome in tenant_outcomes),
            "stopped" if tenant in control_tenants else None,
        )

    assert_same_rows(
        job.run_segment_job(spark, data_dir, work_dir),
        map(compute_totals, active_tenants),
    )
    assert_tables_agree()


def test_refresh_all_segments(spark, data_dir, work_dir, plain, assert_tables_agree):
    plain.refresh()
    assert_same_rows(
        refresh.refresh_segments(spark, data_dir, work_dir),
        plain.copies[READ_MEMBERSHIP_TABLE],
    )
    assert_tables_agree()


def test_records_segment_statuses_and_errors(spark, data_dir, plain):
    plain.refresh()
    expected = [
        (
            *key_of(row),
            row["status"],
            row["status_at"],
            row["error_details"] is not None,
            row["updated_at"],
        )
        for row in plain.definitions
    ]
    assert_same_rows(
        refresh.isolate_segment_failures(spark, data_dir).drop("error_details"),
        expected,
    )


def test_refresh_busiest_tenant(spark, data_dir, work_dir, plain, assert_tables_agree):
    segment_counts = Counter(row["nonprofit_id"] for row in plain.definitions)
    tenant = min(segment_counts, key=lambda tenant: (-segment_counts[tenant], tenant))
    counts_before = Counter(map(key_of, plain.copies[PRIMARY_MEMBERSHIP_TABLE]))
    outcomes = plain.refresh(
        lambda row: is_eligible(row) and row["nonprofit_id"] == tenant
    )
    counts_after = Counter(map(key_of, plain.copies[PRIMARY_MEMBERSHIP_TABLE]))
    live_members = get_live_member_sets(plain.copies[PRIMARY_MEMBERSHIP_TABLE])
    updated_keys = {
        key for key, outcome in outcomes.items() if outcome.status == "updated"
    }
    expected = [
        (
            *key,
            counts_before[key],
            counts_after[key],
            len(live_members.get(key, ())),
            key in updated_keys,
        )
        for key in counts_before | counts_after
    ]
    assert_same_rows(
        refresh.refresh_busiest_tenant(spark, data_dir, work_dir), expected
    )
    assert_tables_agree()


def test_refresh_largest_segment(spark, data_dir, work_dir, plain, assert_tables_agree):
    sizes = Counter(map(key_of, plain.copies[READ_MEMBERSHIP_TABLE]))
    sql_definitions = [
        row for row in plain.definitions if row["filter_generated_sql"] is not None
    ]
    largest = min(sql_definitions, key=lambda row: (-sizes[key_of(row)], key_of(row)))
    outcome = plain.apply(largest, plain.evaluate(largest))
    row_counts = Counter(outcome.members)
    changes = dict.fromkeys(row_counts, "kept") | dict.fromkeys(outcome.added, "added")
    expected = [
        (
            *key_of(largest),
            supporter,
            change,
            row_counts[supporter],
            supporter in outcome.journey,
        )
        for supporter, change in (
            changes | dict.fromkeys(outcome.removed, "removed")
        ).items()
    ]
    assert_same_rows(
        refresh.refresh_largest_segment(spark, data_dir, work_dir), expected
    )
    assert_tables_agree()


@pytest.mark.parametrize(
    ("sync", "feed", "operation"),
    [
        (job.sync_cache_inserts, "added", "insert-segment"),
        (job.sync_cache_removals, "removed", "remove-segment"),
    ],
)
def test_cache_batches(spark, data_dir, plain, sync, feed, operation):
    expected = [
        (
            tenant,
            segment,
            index,
            len(ids),
            f"https://cache.example/nonprofit/{tenant}/segments/cache-sync/{operation}",
            to_compact_json(
                {"segmentId": str(segment), "supporterIds": list(map(str, ids))}
            ),
        )
        for (tenant, segment), outcome in plain.refresh().items()
        for index, ids in enumerate(
            batched(sorted(getattr(outcome, feed)), 5000), start=1
        )
    ]
    assert_same_rows(sync(spark, data_dir), expected)


def test_journey_batches(spark, data_dir, plain):
    expected = [
        (
            tenant,
            segment,
            index,
            len(ids),
            to_compact_json(
                {"nonprofitId": tenant, "segmentId": segment, "supporterIds": ids}
            ),
        )
        for (tenant, segment), outcome in plain.refresh().items()
        for index, ids in enumerate(batched(sorted(outcome.journey), 8000), start=1)
    ]
    assert_same_rows(job.trigger_journeys(spark, data_dir), expected)


def test_resumed_run_matches_uninterrupted_run(
    spark, data_dir, work_dir, plain, assert_tables_agree
):
    assert_same_rows(
        job.resume_stopped_run(spark, data_dir, work_dir), to_feed_rows(plain.refresh())
    )
    assert_tables_agree()


def test_second_run_delivers_only_incremental_changes(spark, data_dir, plain):
    tables = {
        name: plain.sql.table(name).to_arrow_table()
        for name in ("donations", "supporter_activity")
    }
    for name, rows in tables.items():
        before_cutoff = [
            received_at < utc(2024, 1, 25)
            for received_at in rows["received_at"].to_pylist()
        ]
        plain.sql.register(name, rows.filter(before_cutoff))
    plain.refresh()
    for name, rows in tables.items():
        plain.sql.register(name, rows)
    assert_same_rows(
        refresh.consecutive_runs(spark, data_dir), to_feed_rows(plain.refresh())
    )


def test_stored_filters_return_rows_and_record_failures(
    spark, data_dir, work_dir, plain
):
    results = {
        key_of(row): plain.evaluate(row)
        for row in plain.definitions
        if row["filter_generated_sql"] is not None
    }
    expected = [
        (*key, supporter) for key, ids in results.items() for supporter in ids or ()
    ]
    assert_same_rows(evaluate_stored_filters(spark, data_dir, work_dir), expected)
    failures = records(spark.read.parquet(f"{work_dir}/failed_filters"))
    assert sorted(map(key_of, failures)) == sorted(
        key for key, ids in results.items() if ids is None
    )
    assert all(failure["error_details"] for failure in failures)


def test_delivery_totals_during_simulated_outage(
    spark, data_dir, work_dir, plain, assert_tables_agree
):
    control_tenants = {
        row["nonprofit_id"] for row in load_rows(data_dir, "nonprofit_control_segment")
    }
    outcomes = plain.refresh(
        lambda row: is_eligible(row) and row["nonprofit_id"] in control_tenants
    )

    def compute_totals(tenant, feed):
        id_sets = [
            getattr(outcome, feed)
            for key, outcome in outcomes.items()
            if key[0] == tenant
        ]
        sizes = [
            len(ids)
            for id_set in id_sets
            for ids in batched(id_set, 8000 if feed == "journey" else 5000)
        ]
        failed_sizes = [size for size in sizes if size % 2 and feed != "journey"]
        return (
            tenant,
            feed,
            len(sizes) - len(failed_sizes),
            sum(sizes) - sum(failed_sizes),
            len(failed_sizes),
            sum(failed_sizes),
        )

    expected = [
        compute_totals(tenant, feed)
        for tenant in control_tenants
        for feed in ("added", "removed", "journey")
    ]
    assert_same_rows(job.run_through_outage(spark, data_dir, work_dir), expected)
    assert_tables_agree()


def test_undo_rolls_back_refresh(spark, data_dir, work_dir, plain, assert_tables_agree):
    refreshed = ReferenceWarehouse(data_dir)
    outcomes = refreshed.refresh()
    before, after = (
        get_live_member_sets(warehouse.copies[READ_MEMBERSHIP_TABLE])
        for warehouse in (plain, refreshed)
    )
    expected = []
    for key, outcome in outcomes.items():
        old_ids, new_ids = before.get(key, set()), after.get(key, set())
        expected += [
            (*key, supporter, "remove-segment", supporter in outcome.journey)
            for supporter in new_ids - old_ids
        ]
        expected += [
            (*key, supporter, "insert-segment", False)
            for supporter in old_ids - new_ids
        ]
    assert_same_rows(undo_run(spark, data_dir, work_dir), expected)
    assert_tables_agree()


def test_recover_stuck_segments(spark, data_dir, work_dir, plain, assert_tables_agree):
    stuck_definitions = [
        row
        for row in plain.definitions
        if is_managed(row)
        and row["status"] == "processing"
        and (row["status_at"] is None or row["status_at"] < utc(2024, 1, 31))
    ]
    for row in stuck_definitions:
        row["status"] = "pending"
    outcomes = plain.refresh(stuck_definitions.__contains__)
    live_members = get_live_member_sets(plain.copies[READ_MEMBERSHIP_TABLE])
    expected = [
        (
            *key,
            outcome.status,
            len(outcome.added),
            len(outcome.removed),
            len(live_members.get(key, ())),
        )
        for key, outcome in outcomes.items()
    ]
    assert_same_rows(
        refresh.recover_stuck_segments(spark, data_dir, work_dir), expected
    )
    assert_tables_agree()


def test_stream_builds_pending_segments(
    spark, data_dir, work_dir, plain, assert_tables_agree
):
    outcomes = plain.refresh(
        lambda row: is_eligible(row) and row["status"].startswith("pending")
    )
    expected = [
        (*key, outcome.status, len(outcome.added), len(outcome.removed))
        for key, outcome in outcomes.items()
    ]
    assert_same_rows(stream_first_builds(spark, data_dir, work_dir), expected)
    assert_tables_agree()


def test_backfill_matches_one_run_per_date(
    spark, data_dir, work_dir, plain, assert_tables_agree
):
    extracts = load_extracts_by_segment(data_dir)
    members = get_live_member_sets(plain.copies[READ_MEMBERSHIP_TABLE])
    expected_report, expected_changes = [], []
    for row in plain.definitions:
        key = key_of(row)
        if row["status"] not in ("pending", "pending_error", "error", "updated"):
            continue
        for run_date, ids in extracts.get(key, {}).items():
            outcome = plain.apply(row, ids)
            if outcome.status == "updated":
                members[key] = set(ids)
            counts = map(
                len,
                (outcome.added, outcome.removed, outcome.journey, members.get(key, ())),
            )
            expected_report.append((*key, run_date, outcome.status, *counts))
            expected_changes += [
                (
                    *key,
                    supporter,
                    supporter in outcome.added,
                    supporter in outcome.journey,
                    run_date,
                )
                for supporter in outcome.added | outcome.removed
            ]
    assert_same_rows(backfill_runs(spark, data_dir, work_dir), expected_report)
    assert_same_rows(
        spark.read.parquet(f"{work_dir}/backfill_changes"), expected_changes
    )
    assert_tables_agree()


def compute_members_by_rules(plain, definitions):
    """Return the member IDs, keyed by segment, of each definition with a valid rule list."""
    sql = find_sql_files()["evaluate_rule_lists"].read_text(encoding="utf-8")
    members = {key_of(row): set() for row in definitions if has_valid_rules(row)}
    for *key, supporter in plain.sql.sql(sql).fetchall():
        members.get(tuple(key), set()).add(supporter)
    return members


def test_drift_between_rules_and_sql(spark, data_dir, plain):
    sql_definitions = {
        key_of(row): row
        for row in plain.definitions
        if row["filter_generated_sql"] is not None
    }
    expected = []
    for key, rule_members in compute_members_by_rules(
        plain, sql_definitions.values()
    ).items():
        ids = plain.evaluate(sql_definitions[key])
        failed = ids is None or None in ids
        sql_members = set() if failed else set(ids)
        expected.append(
            (
                *key,
                failed,
                *map(
                    len,
                    (
                        sql_members & rule_members,
                        sql_members - rule_members,
                        rule_members - sql_members,
                    ),
                ),
            )
        )
    assert_same_rows(rules.audit_rule_drift(spark, data_dir), expected)


def test_refresh_from_rule_lists(spark, data_dir, work_dir, plain, assert_tables_agree):
    rule_members = compute_members_by_rules(plain, plain.definitions)
    evaluate_sql = plain.evaluate
    plain.evaluate = lambda row: (
        list(rule_members[key_of(row)])
        if key_of(row) in rule_members
        else evaluate_sql(row)
    )
    expected = to_summary_rows(plain.refresh())
    assert_same_rows(rules.refresh_from_rule_lists(spark, data_dir, work_dir), expected)
    assert_tables_agree()


def test_greedy_set_cover(spark, data_dir):
    member_sets = get_live_member_sets(load_rows(data_dir, READ_MEMBERSHIP_TABLE))
    expected = []
    for tenant in {tenant for tenant, _ in member_sets}:
        uncovered = {
            segment: ids
            for (segment_tenant, segment), ids in member_sets.items()
            if segment_tenant == tenant
        }
        covered_count = 0
        for pick_no in range(1, len(uncovered) + 1):
            best_segment, new_ids = min(
                uncovered.items(), key=lambda item: (-len(item[1]), item[0])
            )
            covered_count += len(new_ids)
            uncovered = {segment: ids - new_ids for segment, ids in uncovered.items()}
            if new_ids:
                expected.append(
                    (tenant, pick_no, best_segment, len(new_ids), covered_count)
                )
    assert_same_rows(pick_covering_segments(spark, data_dir), expected)


def to_compact_json(payload):
    return json.dumps(payload, separators=(",", ":"))
