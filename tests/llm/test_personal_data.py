"""Test PII detection and redaction. All addresses, numbers and keys here are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from musterline.llm.boosting import fit_boosted_trees
from musterline.llm.pii import fit_detector, redact_pii
from musterline.llm.pii_candidates import generate_candidates
from musterline.llm.pii_examples import (
    inject_synthetic_value,
    generate_synthetic_examples,
)
from musterline.llm.queries import personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_dataframe,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support.tables import assert_same_rows, load_rows

TEXT_FRAGMENTS = [
    *"@.+- ()\néa",
    "b.c",
    "a@b.c",
    "1",
    "255",
    "256",
    "0001",
    "1.2.3",
    "4111 1111 1111 1111",
    "5550100",
]
REDACTION_CASES = {
    "Ask ann@mail.example.com at 10.0.0.1": "Ask [EMAIL] at [IP]",
    "Write to ann [at] mail [dot] org today": "Write to [EMAIL] today",
    "Paid with 4111 1111 1111 1111 12 times": "Paid with [CARD] 12 times",
    "Ring (202) 555-0143 or +44 20 7946 0958": "Ring [PHONE] or [PHONE]",
    "My SSN: 219099999": "My SSN: [NATIONAL_ID]",
    "Pay to DE89370400440532013000 now": "Pay to [IBAN] now",
    "Seen from 2001:db8::8a2e:7334 twice": "Seen from [IP] twice",
    'Set password = "h7Kq2xPz9w" there': 'Set password = "[SECRET]" there',
    "Both 10.0.0.1@mail.example.com at once": "Both [EMAIL] at once",
}
NON_PII_TEXTS = [
    "My order: 219099999",
    "Released on 2021-03-14 under the Apache License, Version 2.0.",
    "See commit 9fceb02d0ae598e95dc970b74767f19372d61af8 and ISBN 978-3-16-148410-0",
    "Note: Donaudampfschifffahrtsgesellschaft has 1 200 000 friends",
]


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    texts = EDGE_CASE_TEXTS + [generate_prose(40, n) for n in range(50)]
    return fit_detector(
        generate_synthetic_examples(
            make_dataframe(spark, "documents", enumerate(texts))
        )
    )


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_rule_based_spans_match_reference_regexes(text):
    assert sorted(
        span for span, is_certain in generate_candidates(text) if is_certain
    ) == sorted(reference_pii_spans(text))


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).standard_normal((3000, 4))
    labels = features[:, 0] * features[:, 1] > 0
    trees = fit_boosted_trees(features[:2000], labels[:2000])
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_detector_has_high_precision_and_recall_on_unseen_examples(detector):
    texts, spans = zip(
        *(inject_synthetic_value(words(12, n, "bb"), Random(n)) for n in range(3000))
    )
    ambiguous_indices = [
        n for n, text in enumerate(texts) if not reference_pii_spans(text)
    ]
    detections = detector.find(list(texts))
    predicted = {
        (n, *detection[:3]) for n in ambiguous_indices for detection in detections[n]
    }
    expected = {(n, *span) for n in ambiguous_indices for span in spans[n]}
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_redaction_replaces_only_pii(spark, detector):
    stress_texts = ["1" * 200_000, "a@" * 100_000, "999." * 50_000, *EDGE_CASE_TEXTS]

    def make_docs(texts):
        return with_conflicting_columns(
            make_dataframe(
                spark,
                "documents",
                [(None, t) for t in [*texts, *NON_PII_TEXTS, *stress_texts] * 2],
            ),
            "spans",
        )

    assert_same_rows(
        redact_pii(make_docs(REDACTION_CASES), detector),
        make_docs(REDACTION_CASES.values()),
    )


def test_sample_detections_are_rule_based_spans_plus_secrets(spark, sample_dir):
    results = collect_by_id(personal_data(spark, sample_dir))
    for doc in load_rows(sample_dir, "documents"):
        row, reference_spans = results[doc["doc_id"]], reference_pii_spans(doc["text"])
        kinds = [kind for kind, *_ in reference_spans]
        assert all(
            row[f"n_{kind}"] == kinds.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )
        assert {":".join(map(str, span)) for span in reference_spans} <= set(
            row["spans"].split(",")
        )
        has_secret = bool(re.search(r"(?i)AKIA\w{16}|password=|token = ", doc["text"]))
        assert ("secret" in row["spans"]) == has_secret
        assert bool(row["spans"]) == bool(reference_spans or has_secret)


def test_fit_detector_raises_without_candidates(spark):
    with pytest.raises(ValueError, match="too few candidates"):
        fit_detector(spark.sql("SELECT 'plain words' AS text, array() AS spans"))
