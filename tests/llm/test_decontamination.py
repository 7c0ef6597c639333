"""Test benchmark decontamination against a reference SQL join on all word n-grams."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from musterline.llm import decontamination
from musterline.llm.comparison_sql import BENCHMARK_OVERLAP_SQL
from musterline.llm.decontamination import mask_contaminated_spans, drop_contaminated
from musterline.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_sql,
    make_dataframe,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows


def test_sample_overlap_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        benchmark_overlap(spark, sample_dir), by_sql(BENCHMARK_OVERLAP_SQL, sample_dir)
    )


@pytest.mark.parametrize(
    "bytes_per_pass", [decontamination.BENCHMARK_BYTES_PER_PASS, 300]
)
def test_dense_overlaps_and_edge_cases_match_sql_for_any_pass_count(
    spark, tmp_path, monkeypatch, bytes_per_pass
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES_PER_PASS", bytes_per_pass)
    rng = Random(6)

    def random_text(num_words):
        return "".join(
            rng.choice("aAAÉé") + rng.choice([" ", "_\n", "-"])
            for _ in range(num_words)
        )

    items = [(n % 12, random_text(rng.randint(4, 16))) for n in range(20)] + [
        (20, None),
        (21, "..."),
        (None, "x"),
    ]
    docs = [*enumerate([*EDGE_CASE_TEXTS[:-1], *(random_text(n) for n in range(120))])]
    corpus_dir = write_corpus(tmp_path, documents=docs, benchmark=items + items[:2])
    assert_same_rows(
        benchmark_overlap(spark, corpus_dir), by_sql(BENCHMARK_OVERLAP_SQL, corpus_dir)
    )


def test_hash_collisions_do_not_count_as_matches(monkeypatch):
    monkeypatch.setattr("musterline.llm.words.mix", np.zeros_like)
    index = decontamination._NgramIndex.of(
        pa.table({"item_id": ["1"], "text": ["a b"]}), 10
    )
    assert list(index.scan(pa.array(["c d", "c A b"]))) == [
        (2, [], []),
        (3, ["1"], [(1, 3, 2, 5)]),
    ]


def test_drop_and_mask_only_affect_contaminated_documents(spark):
    def make_docs(rows):
        return with_conflicting_columns(
            make_dataframe(spark, "documents", rows), "hits", "spans", "n_hit"
        )

    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "two one"), (None, "two one")]
    long_text = "word " * 100_000
    input_df = make_docs(
        [
            *clean_rows,
            (20, "🙂é One, two; then one two three."),
            (21, long_text + "one two"),
        ]
    )
    masked_rows = [(20, "🙂é […]; then […]."), (21, long_text + "[…]")]
    benchmark_df = make_dataframe(
        spark, "benchmark", [(1, "one two"), (2, "two three")]
    )
    assert_same_rows(drop_contaminated(input_df, benchmark_df), make_docs(clean_rows))
    assert_same_rows(
        mask_contaminated_spans(input_df, benchmark_df),
        make_docs(clean_rows + masked_rows),
    )
    assert_same_rows(drop_contaminated(input_df, benchmark_df.limit(0)), input_df)
