"""Test near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from musterline.llm import near_duplicates, order_minhash
from musterline.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from musterline.llm.order_minhash import SimilarityConfig, banded_edit_distance
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    with_conflicting_columns,
    words,
)
from tests.support.tables import assert_same_rows

SEQUENCES = st.lists(st.integers(0, 3), max_size=20)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (left_symbol != right_symbol),
                )
            )
    return row[-1]


def apply_random_edits(tokens, num_edits, rng):
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = words(rng.randint(0, 1), rng.random())
    return tokens


def brute_force_clusters(texts):
    kmers = [list(zip(*(text[shift:] for shift in range(5)))) for text in texts]
    cluster_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        max_len = max(len(kmers[i]), len(kmers[j]))
        is_candidate = 5 * len(set(kmers[i]) & set(kmers[j])) >= 4 * max_len
        min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
        if (
            min_id < max_id
            and is_candidate
            and 5 * edit_distance(kmers[i], kmers[j]) <= max_len
        ):
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return cluster_ids


@given(SEQUENCES, SEQUENCES, st.integers(0, 20), st.integers(1, 8))
def test_banded_distance_is_exact_within_band_and_never_underestimates(
    left, right, band, stripe_rows
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(order_minhash, "STRIPE_ROWS", stripe_rows)
        banded = banded_edit_distance(*sorted((left, right), key=len), band)
        is_similar = SimilarityConfig(similarity=0.5).alike(
            np.array(left, np.uint64), np.array(right, np.uint64)
        )
    exact = edit_distance(left, right)
    assert banded == exact if exact <= band else banded >= exact
    assert is_similar == (2 * exact <= max(len(left), len(right)))


def test_minhash_keys_are_sensitive_to_order_and_repetition():
    config = SimilarityConfig(keys_per_text=400)
    kmers = np.arange(300, dtype=np.uint64)

    def collision_rate(other_kmers):
        return np.mean(config.keys(kmers) == config.keys(other_kmers))

    assert collision_rate(kmers + 60) == pytest.approx((240 / 360) ** 3, abs=0.08)
    assert collision_rate(np.tile(kmers, 2)) == pytest.approx(0.5**3, abs=0.06)
    assert collision_rate(kmers[::-1]) == 0


@pytest.mark.parametrize("block", [near_duplicates.WORDS_PER_BLOCK, 600])
def test_clusters_match_brute_force_for_any_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "WORDS_PER_BLOCK", block)
    rng = Random(3)
    base = words(100, "base")
    shared_prefix = words(60, "passage")
    texts = [apply_random_edits(base, rng.randint(0, 9), rng) for _ in range(120)]
    texts += [shared_prefix + words(25, seed) for seed in range(60)]
    texts += [
        apply_random_edits(texts[-1], 1, rng),
        base[50:] + base[:50],
        words(80, "chain"),
    ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rng.shuffle(texts)
    expected = [
        (n, label, n != label) for n, label in enumerate(brute_force_clusters(texts))
    ]
    docs_df = make_dataframe(spark, "documents", enumerate(map(" ".join, texts)))
    assert_same_rows(find_duplicate_clusters(docs_df), expected)


def test_deduplication_keeps_one_row_per_cluster_with_edge_cases(spark):
    long_tokens = words(30_000, "long")
    expected_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join(long_tokens)),
        (21, "Öl, and Wine"),
        (None, "x"),
        (None, "x"),
    ]
    duplicate_rows = [
        expected_rows.pop(1),
        (30, " ".join(apply_random_edits(long_tokens, 200, Random(4)))),
        (31, "öl AND\nwine!"),
        expected_rows[3],
    ]
    docs_df, expected_df = (
        with_conflicting_columns(
            make_dataframe(spark, "documents", rows),
            "listed",
            "high",
            "low",
            "class_id",
        )
        for rows in (duplicate_rows + expected_rows, expected_rows)
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df, expected_df)
