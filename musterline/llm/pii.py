"""Detect and redact PII using strict patterns and a boosted-tree classifier for other candidates.

The trees are trained on a bounded sample of labelled candidates. Their scores are calibrated on a
holdout set, which is also used to choose a threshold per PII type that meets the target precision.
Documents are then scanned whole, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from musterline.llm.batches import apply_text_udf
from musterline.llm.boosting import BoostedTrees, fit_boosted_trees
from musterline.llm.frames import hash_fraction, text_or_empty
from musterline.llm.isotonic import CalibrationCurve, fit_isotonic
from musterline.llm.pii_candidates import (
    PII_TYPES,
    Span,
    extract_features,
    generate_candidates,
)
from musterline.sources.scratch import materialize

_CANDIDATES_PER_BATCH = 5000
_CALIBRATION_FRACTION = 0.3

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "certain": pa.bool_(),
        "chance": pa.float64(),
    }
)
_TRAINING_SCHEMA = pa.schema(
    {
        "x": pa.list_(pa.float64()),
        "y": pa.bool_(),
        "kind": pa.string(),
        "calibrates": pa.bool_(),
    }
)

Finding = tuple[str, int, int, bool, float]


@dataclass(frozen=True)
class PiiDetector:
    """A candidate classifier with its calibration curve and a probability threshold per PII type."""

    trees: BoostedTrees
    calibration: CalibrationCurve
    thresholds: dict[str, float]

    def find(self, texts: list[str]) -> list[list[Finding]]:
        """Return each text's findings (kind, start, end, certain, chance), by kind, then start."""
        certain = [[] for _ in texts]
        likely = [[] for _ in texts]

        def iter_uncertain_candidates() -> Iterator[tuple[int, Span]]:
            for row_index, text in enumerate(texts):
                for span, is_certain in generate_candidates(text):
                    if is_certain:
                        certain[row_index].append(span)
                    else:
                        yield row_index, span

        for batch in batched(iter_uncertain_candidates(), _CANDIDATES_PER_BATCH):
            features = np.array(
                [extract_features(texts[row_index], span) for row_index, span in batch],
                float,
            )
            probabilities = self.calibration(self.trees.margins(features)).tolist()
            for (row_index, span), probability in zip(
                batch, probabilities, strict=True
            ):
                if probability >= self.thresholds[span.kind]:
                    likely[row_index].append((probability, span))
        return list(map(_select_findings, certain, likely))


def fit_detector(
    labelled_df: DataFrame, precision: float = 0.98, max_candidates: int = 30_000
) -> PiiDetector:
    """Train on rows of text and spans (kind, start, end), e.g. from ``generate_synthetic_examples``.

    A candidate is a positive example if it exactly matches a labelled span; null spans are treated
    as absent. At most ``max_candidates`` distinct candidates are sampled. Each PII type's threshold
    is the lowest probability, at least 0.5, at which the calibration set reaches ``precision``.
    Raises ``ValueError`` if there are too few candidates for both training and calibration.
    """

    def generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            true_spans = {
                (label["kind"], label["start"], label["end"])
                for label in row["spans"] or []
                if label
            }
            for span, is_certain in generate_candidates(row["text"]):
                if not is_certain:
                    x = list(map(float, extract_features(row["text"], span)))
                    yield x, span in true_spans, span.kind, row["calibrates"]

    def build_example_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for examples in batched(generate_examples(batches), _CANDIDATES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(
                pa.array(examples, pa.struct(_TRAINING_SCHEMA))
            )

    holdout_flag = (hash_fraction("text") < _CALIBRATION_FRACTION).alias("calibrates")
    texts = labelled_df.select(
        text_or_empty("text").alias("text"), "spans", holdout_flag
    )
    examples_df = materialize(
        texts.mapInArrow(build_example_batches, from_arrow_schema(_TRAINING_SCHEMA))
    )
    sample_key = hash_fraction(*_TRAINING_SCHEMA.names)
    sampled_df = examples_df.where(
        sample_key * examples_df.count() < max_candidates
    ).distinct()
    sample = (
        sampled_df.orderBy(sample_key, *_TRAINING_SCHEMA.names)
        .limit(max_candidates)
        .toArrow()
    )
    x, y, kinds, is_holdout = (column.to_numpy() for column in sample.columns)
    if is_holdout.all() or not is_holdout.any():
        raise ValueError("the labelled texts hold too few candidates")

    trees = fit_boosted_trees(np.stack(x[~is_holdout]), y[~is_holdout])
    margins, y, kinds = (
        trees.margins(np.stack(x[is_holdout])),
        y[is_holdout],
        kinds[is_holdout],
    )
    calibration = fit_isotonic(margins, y, np.ones(len(y)))
    probabilities = calibration(margins)
    thresholds = {
        k: _threshold_for_precision(probabilities[kinds == k], y[kinds == k], precision)
        for k in PII_TYPES
    }
    return PiiDetector(trees, calibration, thresholds)


def find_pii(docs: DataFrame, detector: PiiDetector, text: str = "text") -> DataFrame:
    """Add a spans column: an array of (kind, start, end, certain, chance), by kind, then start.

    Offsets are 0-based code point positions, end exclusive; a null text has no spans. Strict
    pattern matches are marked certain and always kept, even where different kinds overlap. Overlaps
    between other candidates are resolved by highest probability, then longest span, then earliest
    start.
    """
    spans = apply_text_udf(
        lambda texts: detector.find(texts.to_pylist()),
        pa.list_(_FINDING_TYPE),
        text_or_empty(text),
    )
    return docs.withColumn("spans", spans)


def redact_pii(docs: DataFrame, detector: PiiDetector, text: str = "text") -> DataFrame:
    """Replace each span that ``find_pii`` detects with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null.
    """

    def redact_batch(texts: pa.Array) -> Iterator[str | None]:
        values = texts.to_pylist()
        for value, findings in zip(values, detector.find(values), strict=True):
            yield "".join(_redact_spans(value, findings)) if findings else None

    redacted = apply_text_udf(redact_batch, pa.string(), text_or_empty(text))
    return docs.withColumn(text, F.coalesce(redacted, text))


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    thresholds = np.unique([0.5, *probabilities[probabilities >= 0.5]]).tolist()
    for threshold in thresholds:
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return threshold
    return np.inf


def _select_findings(
    certain: list[Span], likely: list[tuple[float, Span]]
) -> list[Finding]:
    findings = [(*span, True, 1.0) for span in certain]
    covered = bytearray(max((span.end for _, span in likely), default=0))
    likely.sort(
        key=lambda scored: (
            -scored[0],
            scored[1].start - scored[1].end,
            scored[1].start,
        )
    )
    for probability, (kind, start, end) in likely:
        if covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            findings.append((kind, start, end, False, probability))
    return sorted(
        findings, key=lambda finding: (PII_TYPES.index(finding[0]), *finding[1:3])
    )


def _redact_spans(text: str, findings: Iterable[Finding]) -> Iterator[str]:
    cursor = 0
    for kind, start, end, *_ in sorted(findings, key=lambda finding: finding[1]):
        if start >= cursor:
            yield f"{text[cursor:start]}[{kind.upper()}]"
        cursor = max(cursor, end)
    yield text[cursor:]
