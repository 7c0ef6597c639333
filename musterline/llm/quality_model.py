"""Score document quality with kernel ridge regression over per-document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition
accumulates its own normal equations and Spark sums them, so every labelled row is used and only
fixed-size matrices are collected to the driver. The sums are kept per fold, which allows
cross-validating the ridge penalty and fitting the out-of-fold models without another pass over the
data. Isotonic calibration is then fitted on the out-of-fold scores.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.llm.batches import apply_text_udf
from musterline.llm.frames import text_or_empty
from musterline.llm.isotonic import CalibrationCurve, fit_isotonic
from musterline.llm.words import split_words, hash_ngrams
from musterline.sources.scratch import materialize

NUM_FOLDS = 5
RIDGE_PENALTIES = (1e-3, 1e-2, 1e-1, 1.0)
ROWS_PER_TASK = 250_000

# Character classes whose relative frequencies are used as document statistics.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>^~{}\\",
    "\n",
)
_OTHER_CHAR_CLASS = len(_CHAR_CLASSES)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        _OTHER_CHAR_CLASS,
    )
    for byte in range(256)
)
N_STATISTICS = len(_CHAR_CLASSES) + 7

# Prevents a statistic with near-zero variance in the training data from dominating all distances.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus a bias term."""

    center: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        points = statistics.flatten().to_numpy().reshape(-1, len(self.center))
        angles = (points - self.center) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([features, np.ones((len(points), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, with a curve that calibrates scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: CalibrationCurve

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text is high quality, given its ``document_statistics``."""

        @F.arrow_udf("double")
        def calibrated_score(batch: pa.Array) -> pa.Array:
            return pa.array(self.calibration(self.features(batch) @ self.weights))

        return calibrated_score(statistics)


def document_statistics(text: str = "text") -> Column:
    """Return an array of length, character and repetition statistics; null is treated as empty."""
    return apply_text_udf(
        _compute_statistics, pa.list_(pa.float64()), text_or_empty(text)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a quality ``score`` column to ``docs``. Null and empty texts are scored too."""
    return docs.withColumn("score", model.score(document_statistics(text)))


def fit_quality_model(
    labelled_df: DataFrame,
    statistics: Column,
    label: str = "quality",
    num_frequencies: int = 128,
    bandwidth: float = 1.5,
) -> QualityModel:
    """Fit a model on the ``document_statistics`` of all rows whose ``label`` is 0 or 1.

    The kernel width is ``bandwidth`` times the typical distance of a standardised row from the
    mean. Duplicate rows are kept, but are assigned to the same fold. If there are no labelled rows,
    every score is 0.5.
    """
    valid_df = labelled_df.filter(F.col(label).cast("double").isin(0, 1))
    examples = materialize(
        valid_df.select(statistics.alias("x"), F.col(label).cast("double").alias("y"))
    ).withColumn("fold", F.pmod(F.xxhash64("x"), F.lit(NUM_FOLDS)))
    columns = [F.col("x")[i] for i in range(N_STATISTICS)]
    num_rows, means, stddevs = examples.agg(
        F.count("*"),
        F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in columns)),
        F.array(
            *(
                F.greatest(F.stddev_pop(column), F.lit(_MIN_STDDEV))
                for column in columns
            )
        ),
    ).first()
    length_scales = bandwidth * np.sqrt(N_STATISTICS) * np.array(stddevs)
    directions = np.random.default_rng(0).standard_normal(
        (N_STATISTICS, num_frequencies)
    )
    features = FourierFeatures(np.array(means), directions / length_scales[:, None])
    if not num_rows:
        return QualityModel(
            features, np.zeros(features.width), CalibrationCurve((0.0,), (0.5,))
        )

    num_partitions = max(
        num_rows // ROWS_PER_TASK,
        labelled_df.sparkSession.sparkContext.defaultParallelism,
    )
    fold_grams = _build_normal_equations(examples.coalesce(num_partitions), features)
    total_gram = fold_grams.sum(axis=0)

    def fit_out_of_fold_weights(penalty: float) -> np.ndarray:
        return np.array(
            [_solve_ridge(total_gram - fold_gram, penalty) for fold_gram in fold_grams]
        )

    def cv_squared_error(penalty: float) -> float:
        residual_coefs = np.hstack(
            [fit_out_of_fold_weights(penalty), -np.ones((NUM_FOLDS, 1))]
        )
        return np.einsum("fi,fij,fj->", residual_coefs, fold_grams, residual_coefs)

    best_penalty = min(RIDGE_PENALTIES, key=cv_squared_error)
    calibration = _calibrate(examples, features, fit_out_of_fold_weights(best_penalty))
    return QualityModel(features, _solve_ridge(total_gram, best_penalty), calibration)


def _compute_statistics(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's statistics. Ratios are smoothed, as short texts are noisy, and square-rooted."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    for text, word_hashes in zip(
        encoded, split_words(texts).hashes_by_text(), strict=True
    ):
        char_classes = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
        char_ratios = np.bincount(char_classes, minlength=_OTHER_CHAR_CLASS)[
            :_OTHER_CHAR_CLASS
        ] / (len(text) + 50)
        lines = [line for line in text.split(b"\n") if line.strip()]
        repeat_ratios = [
            np.count_nonzero(sequence[1:] == sequence[:-1]) / (len(word_hashes) + 10)
            for sequence in (
                word_hashes,
                np.sort(word_hashes),
                np.sort(hash_ngrams(word_hashes, 3)),
            )
        ]
        duplicate_line_ratio = (len(lines) - len(set(lines))) / (len(lines) + 5)
        length_stats = [
            len(word_hashes) + 10,
            (len(text) + 60) / (len(word_hashes) + 10),
            (text.count(b" ") + 10) / (len(word_hashes) + 10),
        ]
        yield np.concatenate(
            [
                np.sqrt([*char_ratios, *repeat_ratios, duplicate_line_ratio]),
                np.log(length_stats),
            ]
        )


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return each fold's Gram matrix of the features, with the label appended as the last column."""
    shape = (NUM_FOLDS, features.width + 1, features.width + 1)

    def accumulate_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros(shape)
        for batch in batches:
            rows = np.column_stack([features(batch["x"]), batch["y"].to_numpy()])
            for fold in range(NUM_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                grams[fold] += fold_rows.T @ fold_rows
        flat_indices = np.flatnonzero(np.triu(grams))
        yield pa.record_batch(
            {"cell": flat_indices, "value": grams.ravel()[flat_indices]}
        )

    partial_sums = examples.mapInArrow(accumulate_grams, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros(shape)
    upper.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return upper + np.triu(upper, 1).transpose(0, 2, 1)


def _solve_ridge(augmented_gram: np.ndarray, penalty: float) -> np.ndarray:
    gram = augmented_gram[:-1, :-1]
    moments = augmented_gram[:-1, -1]
    return np.linalg.solve(gram + penalty * np.eye(len(gram)), moments)


def _calibrate(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> CalibrationCurve:
    """Fit the calibration curve to a histogram (at most 3,001 bins) of all out-of-fold scores."""

    @F.arrow_udf("double")
    def out_of_fold_score(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        scores = np.einsum(
            "ij,ij->i", features(statistics), out_of_fold_weights[fold.to_numpy()]
        )
        return pa.array(scores.clip(-1, 2).round(3))

    scored_df = examples.select(out_of_fold_score("x", "fold").alias("score"), "y")
    bins = scored_df.groupBy("score").agg(F.sum("y"), F.count("*")).collect()
    return fit_isotonic(*np.array(bins).T)
