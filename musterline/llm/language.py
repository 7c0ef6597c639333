"""Language identification from averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It is
trained on a bounded sample and then applied to the full text of each document without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.llm.batches import apply_text_udf
from musterline.llm.frames import hash_fraction, text_or_empty, expand_struct

UNDETERMINED = "und"

MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 18
EMBEDDING_DIM = 16

_WORD_BOUNDARY = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Long texts are processed in chunks, split at word boundaries where possible.
_CHUNK_PATTERN = re.compile(r"(?s).{1,8192}\S{0,64}")
_WINDOWS_PER_EXAMPLE = 4
_CALIBRATION_SAMPLES = 3000

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

Example = tuple[int, list[str]]


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, a softmax layer and probability calibration parameters.

    Averaging discards the text length, so the logits are scaled by
    ``sharpness * subwords ** growth`` before ``log_priors`` are added. A text is out of
    distribution if the fraction of its subwords seen in training is below ``least_familiar``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    log_priors: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    least_familiar: float = 0.5

    def logits(self, buckets: np.ndarray) -> np.ndarray:
        """Compute the logits for the mean embedding of ``buckets``."""
        total = np.ones(len(buckets), np.float32) @ self.embeddings.take(
            buckets, axis=0
        )
        return total.astype(float) / len(buckets) @ self.weights

    def predict(self, text: str, min_score: float) -> tuple[str, float, bool]:
        """Return the most likely language, its probability and whether it is rejected."""
        logit_sum = n_subwords = n_seen = 0
        for chunk in _CHUNK_PATTERN.finditer(text):
            if len(buckets := hash_subwords(chunk[0])):
                logit_sum += len(buckets) * self.logits(buckets)
                n_subwords += len(buckets)
                n_seen += np.count_nonzero(self.seen.take(buckets))
        if not n_subwords or not self.languages:
            return UNDETERMINED, 0.0, True
        probs = _softmax(
            self.sharpness * n_subwords**self.growth * logit_sum / n_subwords
            + self.log_priors
        )
        out_of_distribution = n_seen < self.least_familiar * n_subwords
        best = probs.argmax()
        return (
            self.languages[best],
            probs[best],
            bool(out_of_distribution or probs[best] < min_score),
        )


def fit_language_model(
    labelled_df: DataFrame,
    label: str = "lang",
    text: str = "text",
    max_examples: int = 8000,
    chars_per_example: int = 1024,
    steps_per_language: int = 5000,
) -> LanguageModel:
    """Train a model on the rows of ``labelled_df`` that have a label and at least one letter.

    Samples up to ``max_examples`` distinct texts, balanced across languages, and takes
    ``chars_per_example`` characters from evenly spaced windows of each. A fifth of the examples
    are held out for calibration. With no examples, the model labels every text as undetermined.
    """
    examples_df = labelled_df.select(
        F.col(label).cast("string").alias("label"), text_or_empty(text).alias("text")
    ).filter(F.col("label").isNotNull())
    counts = dict(
        examples_df.groupBy("label").count().limit(max_examples + 1).collect()
    )
    if len(counts) > max_examples:
        raise ValueError(f"{label} has more values than max_examples")
    sample = (
        _stratified_sample(examples_df, counts, max_examples, chars_per_example)
        if counts
        else []
    )
    by_language: dict[str, list[list[str]]] = {}
    for language, excerpt in sample:
        if words := [word for word in excerpt.split() if any(map(str.isalpha, word))]:
            by_language.setdefault(language, []).append(words)
    languages = tuple(sorted(by_language))
    train_set, calibration_set = [], []
    for language_idx, language in enumerate(languages):
        for i, words in enumerate(by_language[language]):
            (calibration_set if i % 5 == 4 else train_set).append((language_idx, words))

    rng = np.random.default_rng(0)
    embeddings, weights = _train_sgd(train_set, len(languages), steps_per_language, rng)
    log_priors = np.log([counts[language] for language in languages])
    model = LanguageModel(
        languages, embeddings, weights, log_priors, embeddings.any(axis=1)
    )
    return _calibrate(model, calibration_set, rng) if calibration_set else model


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.9
) -> DataFrame:
    """Add lang_pred, score (its calibrated probability) and rejected columns to ``docs``.

    A prediction is rejected if its score is below ``min_score`` or the text is out of
    distribution. Null texts and texts without letters are labelled ``und``, scored 0 and rejected.
    Ties between languages are broken alphabetically.
    """

    def predict_batch(texts: pa.Array) -> list[tuple]:
        return [model.predict(doc_text, min_score) for doc_text in texts.to_pylist()]

    return expand_struct(
        docs, apply_text_udf(predict_batch, _PREDICTION_TYPE, text_or_empty(text))
    )


def hash_subwords(text: str) -> np.ndarray:
    """Hash the character n-grams of each word, including word boundaries, to bucket indices."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, _WORD_BOUNDARY)
    hashes = code_points * _HASH_MULTIPLIER
    ngram_hashes = [hashes[is_letter]]
    in_word = np.ones(len(code_points), bool)
    for offset in range(1, MAX_SUBWORD_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        in_word = in_word[:-1] & (
            is_letter[offset - 1 : -1] if offset > 1 else is_letter[:-1] | is_letter[1:]
        )
        ngram_hashes.append(hashes[in_word])
    return (np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS)).astype(np.intp)


def _stratified_sample(
    df: DataFrame, counts: dict[str, int], size: int, max_chars: int
) -> list[tuple]:
    fractions = [size / len(counts) / count for count in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col("label")]
    text, length = F.col("text"), F.length("text")
    windows = [
        text.substr(
            (length * (i / _WINDOWS_PER_EXAMPLE)).cast("int") + 1,
            F.lit(max_chars // _WINDOWS_PER_EXAMPLE),
        )
        for i in range(_WINDOWS_PER_EXAMPLE)
    ]
    excerpt = F.when(length <= max_chars, text).otherwise(F.concat_ws(" ", *windows))
    sampled_df = (
        df.filter(hash_fraction("text") < fraction)
        .select("label", excerpt.alias("text"))
        .distinct()
    )
    return (
        sampled_df.orderBy(hash_fraction("label", "text"), "label", "text")
        .limit(size)
        .collect()
    )


def _sample_word_windows(
    examples: list[Example], count: int, rng: np.random.Generator
) -> Iterator[tuple]:
    """Sample word windows of varying length from random examples, so short texts are covered."""
    for example_frac, length_exponent, start_frac in rng.random((count, 3)):
        language, words = examples[int(example_frac * len(examples))]
        length = round(len(words) ** length_exponent)
        start = int(start_frac * (len(words) - length + 1))
        yield language, hash_subwords(" ".join(words[start : start + length]))


def _train_sgd(
    examples: list[Example],
    n_languages: int,
    steps_per_language: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy by stochastic gradient descent with linear learning rate decay.

    Embeddings are initialized to zero so that unseen subwords do not favour any language.
    """
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    weights = rng.standard_normal((EMBEDDING_DIM, n_languages), np.float32)
    n_steps = steps_per_language * n_languages
    for step, (language, buckets) in enumerate(
        _sample_word_windows(examples, n_steps, rng)
    ):
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        frequencies = (counts / len(buckets)).astype(np.float32)
        vectors = embeddings[unique_buckets]
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ weights)
        error[language] -= 1
        error *= 0.5 * (1 - step / n_steps)
        embeddings[unique_buckets] = vectors - np.outer(frequencies, weights @ error)
        weights -= np.outer(mean_embedding, error)
    return embeddings, weights


def _calibrate(
    model: LanguageModel, examples: list[Example], rng: np.random.Generator
) -> LanguageModel:
    """Grid-search the logit scaling by log loss and set the out-of-distribution threshold."""
    labels, samples = zip(
        *_sample_word_windows(examples, _CALIBRATION_SAMPLES, rng), strict=True
    )
    logits = np.array([model.logits(buckets) for buckets in samples])
    subword_counts = np.array([[len(buckets)] for buckets in samples])

    def log_loss(scaling: tuple[float, float]) -> float:
        probs = _softmax(scaling[0] * subword_counts ** scaling[1] * logits)
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-12).mean()

    scale, exponent = min(
        product(np.geomspace(0.01, 4, 27), np.linspace(0, 1, 6)), key=log_loss
    )
    min_coverage = np.quantile(
        [model.seen[buckets].mean() for buckets in samples], 0.001
    )
    # Leave a margin so that names and loanwords missing from the sample do not cause rejections.
    return replace(
        model, sharpness=scale, growth=exponent, least_familiar=0.9 * min_coverage
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
