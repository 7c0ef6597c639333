"""Tests of generic operators against pure-Python reference results on generated data."""

from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterline.operators import graph
from musterline.operators.diff import diff_members, get_feed_ids, get_staged_members
from musterline.operators.ordered import (
    with_preceding_value,
    with_row_number,
    split_hot,
    with_preceding_sum,
)
from musterline.operators.rows import repeat_rows
from musterline.operators.throttle import throttle_requests
from musterline.sources.scratch import dataframe_from_rows
from tests.support.tables import assert_same_rows, to_multiset, utc

MEMBER_SCHEMA = "nonprofit_id long, segment_id long, supporter_id long"

hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
members = st.tuples(st.just(1), st.integers(1, 2), st.integers(0, 9))


def create_df(spark, rows, schema_ddl):
    return dataframe_from_rows(spark, rows, StructType.fromDDL(schema_ddl))


@hypothesis_settings
@given(
    st.lists(members),
    st.lists(st.tuples(members, st.sampled_from([True, False, None]))),
)
def test_applying_diff_to_previous_members_yields_candidates(
    spark, candidates, previous
):
    segments = [(1, 1, "updated", "refresh"), (1, 2, "pending", "refresh")]
    changes_df = diff_members(
        create_df(spark, candidates, MEMBER_SCHEMA),
        create_df(
            spark,
            [(*key, deleted) for key, deleted in previous],
            f"{MEMBER_SCHEMA}, deleted boolean",
        ),
        create_df(
            spark,
            segments,
            "nonprofit_id long, segment_id long, prior_status string, mode string",
        ),
    )
    feed_rows = to_multiset(get_feed_ids(changes_df))
    added, removed, journey = (
        {row[1:] for row in feed_rows if row[0] == feed}
        for feed in ("added", "removed", "journey")
    )
    live_members = {key for key, deleted in previous if not deleted}

    assert set(feed_rows.values()) <= {1}
    assert (live_members - removed) | added == set(candidates)
    assert removed <= live_members and not added & live_members
    assert journey == {key for key in added if key[1] == 1}
    assert Counter(
        row[:3] for row in get_staged_members(changes_df).collect()
    ) == Counter(candidates)


@pytest.mark.parametrize("seed", [1, 2])
def test_skew_aware_windows_match_reference(spark, hot_groups, seed):
    rng = Random(seed)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(2, 60)]),
            sort_key,
            rng.choice([None] * 12 + [-3, 4]),
        )
        for sort_key in rng.sample(range(-(10**18), 10**18), 300)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: row[:2]), key=lambda row: row[0]
    ):
        preceding = []
        for row_number, row in enumerate(group, start=1):
            expected.append(
                (*row, row_number, sum(preceding), preceding[-1] if preceding else None)
            )
            preceding += [row[2]] * (row[2] is not None)

    df = create_df(spark, rows, "g int, o long, v long")
    assert_same_rows(
        with_row_number(df, ["g"], ["o"], "x"), [row[:4] for row in expected]
    )
    assert_same_rows(
        with_preceding_sum(df, ["g"], ["o"], "v", "x"),
        [(*row[:3], row[4]) for row in expected],
    )
    assert_same_rows(
        with_preceding_value(df, ["g"], ["o"], "v", "x"),
        [(*row[:3], row[5]) for row in expected],
    )


def test_only_large_groups_count_as_hot(spark):
    df = spark.range(900_000).withColumn(
        "g", F.when(F.col("id") < 300_000, -1).otherwise(F.col("id") % 30)
    )
    regular_df, hot_df = split_hot(df, ["g"])
    assert (regular_df.count(), hot_df.count()) == (600_000, 300_000)
    assert split_hot(regular_df, ["g"])[1] is None


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeated_df = repeat_rows(
        create_df(
            spark, [("hot", 1_000_001), ("two", 2), ("none", 0)], "k string, n long"
        ),
        "n",
    )
    partition_counts = (
        repeated_df.groupBy("k", F.spark_partition_id()).count().collect()
    )
    totals = Counter()
    for key, _, count in partition_counts:
        totals[key] += count
    assert totals == {"hot": 1_000_001, "two": 2}
    if spark.sparkContext.defaultParallelism > 1:
        assert max(count for _, _, count in partition_counts) < 700_000


@pytest.mark.parametrize("hot", [False, True])
def test_blocked_requests_do_not_extend_throttle_window(spark, request, hot):
    if hot:
        request.getfixturevalue("hot_groups")
    hour_offsets = {5: 0, 6: 0, 4: 100, 3: 167, 2: 168, 7: 168, 1: 335, 8: 900}
    rows = [
        (1, utc(2024, 1, 1) + timedelta(hours=offset), request_id)
        for request_id, offset in hour_offsets.items()
    ]
    throttled_df = throttle_requests(
        create_df(spark, rows, "who int, requested_at timestamp, request_id long"),
        ["who"],
        timedelta(weeks=1),
    )
    blocked_by = dict(throttled_df.select("request_id", "blocked_by").collect())
    assert blocked_by == {5: None, 6: 5, 4: 5, 3: 5, 2: None, 7: 2, 1: 2, 8: None}


@pytest.fixture
def graph_writes(monkeypatch):
    writes = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph, "materialize", lambda df: writes.append(1) or original_materialize(df)
    )
    return writes


def test_connected_components_converge_in_few_iterations_on_chains_stars_and_rings(
    spark, graph_writes
):
    rng = Random(3)
    ids = rng.sample(range(-5000, 5000), 2600)
    chain = ids[:2000]
    star = ids[2000:2500]
    ring = ids[2500:]
    ascending_chain = list(range(10_000, 11_000))
    edges = [
        *pairwise(chain),
        *pairwise(ascending_chain),
        *pairwise(ring + ring[:1]),
        *((star[0], leaf) for leaf in star),
    ]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    components_df = graph.connected_components(edges_df.repartition(8, "high"))
    expected = [
        (node, min(component))
        for component in (chain, star, ring, ascending_chain)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(components_df, expected)
    assert 10 < len(graph_writes) < 60


def test_find_descendants_converges_in_few_iterations_on_long_cycle(
    spark, graph_writes
):
    cycle_length = 700
    parent_edges = [
        (1, node, (node - 1) % cycle_length) for node in range(cycle_length)
    ] + [(2, 1000, 0)]
    descendants_df = graph.find_descendants(
        create_df(spark, [(1, 1, 0), (1, 2, 0), (1, 2, 300)], MEMBER_SCHEMA),
        create_df(
            spark, parent_edges, "nonprofit_id long, supporter_id long, ancestor long"
        ),
    )
    expected_single_root = [(1, 1, node, node) for node in range(1, cycle_length)]
    expected_two_roots = [
        (1, 2, node, node if node < 300 else node - 300)
        for node in range(1, cycle_length)
        if node != 300
    ]
    assert_same_rows(descendants_df, expected_single_root + expected_two_roots)
    assert len(graph_writes) < 25
