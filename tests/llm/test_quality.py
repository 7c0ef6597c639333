"""Test the quality model and outlier filtering. The low-quality texts here are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from musterline.llm import quality_model, queries
from musterline.llm.comparison_sql import QUALITY_COUNTS_SQL
from musterline.llm.isotonic import fit_isotonic
from musterline.llm.quality_model import (
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    score_quality,
)
from musterline.llm.quality_rules import drop_outliers
from musterline.llm.robust_covariance import chi_squared_quantile, fit_robust_covariance
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    by_sql,
    make_dataframe,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows, load_rows, records


def test_isotonic_fit_matches_minimax_formula():
    labels = np.random.default_rng(0).random(40) < np.linspace(0, 1, 40)
    expected = [
        max(
            min(labels[start:end].mean() for end in range(i + 1, 41))
            for start in range(i + 1)
        )
        for i in range(40)
    ]
    assert fit_isotonic(np.arange(40), labels, np.ones(40))(
        np.arange(40)
    ) == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((20, 3))
    features = FourierFeatures(np.zeros(3), rng.standard_normal((3, 5000)))(
        pa.array(points.tolist())
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T - 1 == pytest.approx(kernel, abs=0.05)


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    results = collect_by_id(queries.quality_scores(spark, sample_dir))
    scored_rows = [
        row | results[row["doc_id"]] for row in load_rows(sample_dir, "labels")
    ]
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored_rows
            if row["held_out"] and row["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_model_learns_length_range_for_any_partitioning_and_scores_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_model, "ROWS_PER_TASK", 10)
    sizes = [20, 200, 2000]
    rows = [(n, generate_prose(sizes[n % 3], n)) for n in range(90)] + [(None, None)]
    labelled_df = make_dataframe(spark, "documents", rows).withColumn(
        "quality", F.col("doc_id") % 3 == 1
    )
    model, repartitioned_model = (
        fit_quality_model(labelled_df.repartition(n), document_statistics())
        for n in (1, 3)
    )
    assert repartitioned_model.weights == pytest.approx(model.weights, abs=1e-6)

    texts = [generate_prose(size, "new") for size in sizes] + EDGE_CASE_TEXTS
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "documents", enumerate(texts)), "score", "x"
    )
    scores = [row["score"] for row in records(score_quality(docs_df, model))]
    assert [round(score) for score in scores[:3]] == [0, 1, 0]
    assert all(0 <= score <= 1 for score in scores) and scores[3] == scores[4]


def test_chi_squared_quantiles_match_tabulated_values():
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_squared_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)


def test_robust_covariance_fits_each_cohort_and_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    true_covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    clean = rng.multivariate_normal([5, -5], true_covariance, 6000)
    contaminated = np.vstack([clean[:4000], rng.normal([9, -9], 0.1, (2000, 2))])
    points = pa.table(
        {
            "cohort": [0] * 6000 + [1] * 6000 + [2],
            "x": [*clean, *contaminated, clean[0]],
        }
    )
    estimates = collect_by_id(
        fit_robust_covariance(spark.createDataFrame(points), [0.01, 0.01], 0.6),
        "cohort",
    )
    covariances = [
        np.linalg.inv(np.reshape(estimates[n]["precision"], (2, 2))) for n in range(3)
    ]
    assert covariances[0] == pytest.approx(true_covariance, abs=0.1)
    assert covariances[1] / covariances[1][0, 0] == pytest.approx(
        true_covariance, abs=0.1
    )
    assert estimates[1]["center"] == pytest.approx([5, -5], abs=0.1)
    assert estimates[2]["center"] == pytest.approx(clean[0])


def test_counts_match_reference_sql_and_filter_decisions_match_labels(
    spark, sample_dir, tmp_path
):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b\x0bc\r\n \n \na b c\na b c",
        "a\xa0b <c> & 5%",
    ]
    rows = [tuple(row.values()) for row in load_rows(sample_dir, "documents")]
    corpus_dir = write_corpus(
        tmp_path, documents=rows + [*enumerate(edge_cases, start=-len(edge_cases))]
    )
    results = collect_by_id(queries.quality_rules(spark, corpus_dir))
    assert_same_rows(
        [list(row.values())[:-2] for row in results.values()],
        by_sql(QUALITY_COUNTS_SQL, corpus_dir),
    )
    labelled_rows = [
        row | results[row["doc_id"]] for row in load_rows(sample_dir, "labels")
    ]
    assert not any(
        row["kept"] for row in labelled_rows if row["base_failed"] or not row["quality"]
    )
    assert (
        np.mean(
            [
                row["kept"]
                for row in labelled_rows
                if row["quality"] and not row["base_failed"]
            ]
        )
        > 0.99
    )


def test_outlier_detection_is_per_cohort_and_unaffected_by_duplicates(spark):
    def symbol_heavy_text(seed):
        return generate_prose(80, seed).replace(" ", " ## ")

    inliers = [(n, generate_prose(80, n), "aa", None) for n in range(200)]
    inliers += [(None, symbol_heavy_text(n), "aa", "tables") for n in range(60)]
    inliers += [
        (300, generate_prose(80, 300), "aa", "rare"),
        (301, generate_prose(80, 301), None, None),
        inliers[0],
    ]
    outliers = [(400, symbol_heavy_text(400), "aa", None)] * 500 + [
        (401, symbol_heavy_text(401), "aa", "rare"),
        (402,),
    ]
    docs_df, expected_df = (
        with_conflicting_columns(
            make_dataframe(spark, "documents", rows),
            "kept",
            "x",
            "words",
            "cohort",
            "carried",
        )
        for rows in (inliers + outliers, inliers)
    )
    assert_same_rows(drop_outliers(docs_df), expected_df)
