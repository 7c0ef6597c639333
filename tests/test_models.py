"""Tests of model scores against future outcomes, simple baselines and synthetic patterns."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from musterline.models import clusters
from musterline.models.clusters import assign_clusters, discover_segments
from musterline.models.exits import predict_segment_exit
from musterline.models.lookalikes import lookalike_audiences
from musterline.models.propensity import score_giving_propensity
from musterline.schemas import (
    ACTIVITY_TABLE,
    DONATIONS_TABLE,
    EXTRACTS_TABLE,
    READ_MEMBERSHIP_TABLE,
    SUPPORTERS_TABLE,
)
from tests.support.brute_force import (
    load_extracts_by_segment,
    key_of,
    get_live_member_sets,
)
from tests.support.tables import (
    assert_same_rows,
    connect_duckdb,
    load_rows,
    member,
    records,
    utc,
    write_tables,
)

SUPPORTER_DONATIONS_SQL = """
    FROM (SELECT DISTINCT * FROM donations) d
    WHERE d.nonprofit_id = s.nonprofit_id AND d.supporter_id = s.supporter_id
      AND status = 'paid' AND amount_cents > 0
"""


def area_under_roc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(list(scores)).rank().to_numpy()
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (ranks[labels].sum() - num_pos * (num_pos + 1) / 2) / (num_pos * num_neg)


def load_rows_received_before(data_dir, cutoff):
    return {
        table: [
            row for row in load_rows(data_dir, table) if row["received_at"] < cutoff
        ]
        for table in (DONATIONS_TABLE, ACTIVITY_TABLE)
    }


def test_propensity_rows_and_labels_match_reference(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT supporter_id, nonprofit_id,
               (SELECT count(*) {SUPPORTER_DONATIONS_SQL} AND received_at < '2023-12-01'),
               EXISTS ({SUPPORTER_DONATIONS_SQL} AND donated_at >= '2023-12-01')
        FROM supporters s WHERE created_at IS NULL OR created_at < '2023-12-01'
        """)
    scores_df = score_giving_propensity(spark, data_dir)
    assert_same_rows(scores_df.drop("score"), expected.fetchall())
    assert all(0 < row.score < 1 for row in scores_df.collect())


def test_propensity_beats_gift_count_baseline_without_data_leakage(
    spark, sample_dir, tmp_path, work_dir
):
    scores_pdf = (
        score_giving_propensity(spark, sample_dir, work_dir)
        .orderBy("supporter_id")
        .toPandas()
    )
    auc = area_under_roc(scores_pdf.gave, scores_pdf.score)
    assert auc >= area_under_roc(scores_pdf.gave, scores_pdf.prior_gifts)
    assert abs(scores_pdf.score.mean() - scores_pdf.gave.mean()) <= 0.08
    metrics = spark.read.parquet(f"{work_dir}/propensity/quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.002)

    pre_cutoff_dir = write_tables(
        tmp_path / "past",
        supporters=load_rows(sample_dir, SUPPORTERS_TABLE),
        **load_rows_received_before(sample_dir, utc(2023, 12, 1)),
    )
    pre_cutoff_pdf = (
        score_giving_propensity(spark, pre_cutoff_dir)
        .orderBy("supporter_id")
        .toPandas()
    )
    np.testing.assert_allclose(pre_cutoff_pdf.score, scores_pdf.score, atol=1e-9)


def get_last_three_extracts(data_dir):
    valid_extracts = {
        key: [
            (run_date, set(ids)) for run_date, ids in by_date.items() if None not in ids
        ]
        for key, by_date in load_extracts_by_segment(data_dir).items()
    }
    return {
        key: extracts[-3:]
        for key, extracts in valid_extracts.items()
        if len(extracts) >= 3
    }


def test_exit_rows_and_labels_match_reference(spark, data_dir):
    expected = [
        (*key, supporter_id, supporter_id not in last_ids)
        for key, (_, (_, middle_ids), (_, last_ids)) in get_last_three_extracts(
            data_dir
        ).items()
        for supporter_id in middle_ids
    ]
    risks_df = predict_segment_exit(spark, data_dir)
    assert_same_rows(risks_df.drop("risk"), expected)
    assert all(0 < row.risk < 1 for row in risks_df.collect())


def test_exit_risk_beats_historical_rate_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    sort_cols = ["nonprofit_id", "segment_id", "supporter_id"]
    recent_extracts = get_last_three_extracts(sample_dir)
    exit_rates = {
        key: len(first_ids - middle_ids) / len(first_ids)
        for key, ((_, first_ids), (_, middle_ids), _) in recent_extracts.items()
    }
    risks_pdf = predict_segment_exit(spark, sample_dir).orderBy(sort_cols).toPandas()
    baseline = [
        exit_rates[key] for key in zip(risks_pdf.nonprofit_id, risks_pdf.segment_id)
    ]
    assert area_under_roc(risks_pdf.did_leave, risks_pdf.risk) >= area_under_roc(
        risks_pdf.did_leave, baseline
    )
    assert abs(risks_pdf.risk.mean() - risks_pdf.did_leave.mean()) <= 0.03

    holdout_keys = {(key, extracts[-1][0]) for key, extracts in recent_extracts.items()}
    assert max(extracts[1][0] for extracts in recent_extracts.values()) == date(
        2024, 1, 18
    )
    masked_extracts = [
        (
            {**row, "supporter_id": 1}
            if (key_of(row), row["run_date"]) in holdout_keys
            else row
        )
        for row in load_rows(sample_dir, EXTRACTS_TABLE)
    ]
    pre_cutoff_dir = write_tables(
        tmp_path,
        filter_extracts=masked_extracts,
        **load_rows_received_before(sample_dir, utc(2024, 1, 18)),
    )
    pre_cutoff_pdf = (
        predict_segment_exit(spark, pre_cutoff_dir).orderBy(sort_cols).toPandas()
    )
    np.testing.assert_allclose(pre_cutoff_pdf.risk, risks_pdf.risk, atol=1e-9)


def test_cluster_features_match_reference_and_saved_centroids_reproduce_assignments(
    spark, data_dir, work_dir
):
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT supporter_id, nonprofit_id, (SELECT count(*) {SUPPORTER_DONATIONS_SQL}),
               (SELECT coalesce(sum(amount_cents), 0) {SUPPORTER_DONATIONS_SQL}),
               (SELECT count(DISTINCT activity_id) FROM supporter_activity a
                WHERE a.nonprofit_id = s.nonprofit_id AND a.supporter_id = s.supporter_id)
        FROM supporters s
        """)
    clustered_df = discover_segments(spark, data_dir, work_dir)
    assert_same_rows(clustered_df.drop("cluster"), expected.fetchall())
    assert_same_rows(
        assign_clusters(clustered_df.drop("cluster"), f"{work_dir}/behaviour_groups"),
        clustered_df,
    )
    assert {row.cluster for row in clustered_df.collect()} == {0, 1, 2, 3}


def test_clusters_are_compact_and_stable(spark, sample_dir):
    clustered_pdf = discover_segments(spark, sample_dir).toPandas()
    points = np.log1p(
        np.column_stack(
            [
                clustered_pdf.gifts,
                clustered_pdf.total_cents / 100,
                clustered_pdf.actions,
            ]
        )
    )
    centroids = np.array(
        [points[clustered_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clustered_pdf.cluster).mean() >= 0.98
    assert ((points - centroids[clustered_pdf.cluster]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 4


def test_fewer_distinct_points_than_clusters(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        supporters=[
            {"nonprofit_id": 1, "supporter_id": supporter_id}
            for supporter_id in range(9)
        ],
    )
    assert [row.cluster for row in discover_segments(spark, input_dir).collect()] == [
        0
    ] * 9


def test_lookalikes_are_ranked_non_members_of_the_same_tenant(spark, data_dir):
    supporters = [
        row
        for row in load_rows(data_dir, SUPPORTERS_TABLE)
        if not row["erase_requested_at"]
    ]
    lookalikes_by_segment = {}
    top_df = lookalike_audiences(spark, data_dir, size=5, min_likeness=-np.inf)
    for row in records(top_df.orderBy("rank")):
        lookalikes_by_segment.setdefault(key_of(row), []).append(row)
    for key, member_ids in get_live_member_sets(
        load_rows(data_dir, READ_MEMBERSHIP_TABLE)
    ).items():
        tenant_supporter_ids = {
            row["supporter_id"] for row in supporters if row["nonprofit_id"] == key[0]
        }
        rows = lookalikes_by_segment.pop(key, [])
        expected_count = (
            min(5, len(tenant_supporter_ids - member_ids))
            if tenant_supporter_ids & member_ids
            else 0
        )
        assert [row["rank"] for row in rows] == list(range(1, expected_count + 1))
        assert {
            row["supporter_id"] for row in rows
        } <= tenant_supporter_ids - member_ids
        assert rows == sorted(
            rows, key=lambda row: (-row["likeness"], row["supporter_id"])
        )
    assert not lookalikes_by_segment


def test_lookalikes_recover_held_out_members(spark, sample_dir, tmp_path):
    member_ids = {
        key: sorted(ids)
        for key, ids in get_live_member_sets(
            load_rows(sample_dir, READ_MEMBERSHIP_TABLE)
        ).items()
    }
    held_out = {
        (key, supporter_id)
        for key, ids in member_ids.items()
        for supporter_id in ids[::3]
    }
    seed_members = [
        member(key[1], supporter_id, tenant=key[0])
        for key, ids in member_ids.items()
        for supporter_id in ids
        if (key, supporter_id) not in held_out
    ]
    tables = {
        table: load_rows(sample_dir, table)
        for table in (SUPPORTERS_TABLE, DONATIONS_TABLE, ACTIVITY_TABLE)
    }
    input_dir = write_tables(tmp_path, segmented_supporter_read=seed_members, **tables)

    def hit_rate(rows):
        return np.mean([(key_of(row), row["supporter_id"]) in held_out for row in rows])

    lookalikes, all_candidates = (
        records(lookalike_audiences(spark, input_dir, **kwargs))
        for kwargs in ({}, {"min_likeness": -np.inf})
    )
    top_candidates = [row for row in all_candidates if row["rank"] <= 10]
    assert hit_rate(top_candidates) > 2.5 * hit_rate(all_candidates)
    assert_same_rows(lookalikes, [row for row in all_candidates if row["likeness"] > 0])
    assert max(row["rank"] for row in lookalikes) > 100


def test_clusters_are_refitted_until_they_converge(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(clusters, "STARTS", 1)
    converged = records(discover_segments(spark, awkward_dir))
    monkeypatch.setattr(clusters, "FIRST_ITERATIONS", 1)
    assert_same_rows(discover_segments(spark, awkward_dir), converged)
