"""Test the pipeline end to end and the queries on empty tables. All texts are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from musterline.llm import queries
from musterline.llm.tokens import TOKEN_ID_DTYPE, read_vocabulary
from musterline.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import records


def test_each_stage_filters_expected_documents_and_remainder_is_packed(spark, tmp_path):
    valid_texts = {n: generate_prose(100 + 20 * n, n) for n in range(30)}
    valid_texts[None] = generate_prose(100, "nameless")
    invalid_texts = {
        40: generate_prose(100, 40).replace(" ", "### "),
        41: valid_texts[5] + " Extra.",
        42: valid_texts[6],
    }
    invalid_texts |= {
        43: generate_prose(100, 43) + " " + generate_prose(12, "item"),
        **dict(enumerate(EDGE_CASE_TEXTS, start=50)),
    }
    input_texts = {
        **valid_texts,
        **invalid_texts,
        7: valid_texts[7] + " Ask ann@mail.example.com.",
    }
    rows = [
        (doc_id, text, "aa", None, len(text or ""))
        for doc_id, text in input_texts.items()
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows + rows[:1], benchmark=[(1, generate_prose(12, "item"))]
    )

    docs_df = with_conflicting_columns(
        queries.read_table(spark, corpus_dir, "documents"), "kept", "spans", "length"
    )
    input_dtypes = docs_df.dtypes
    remaining_invalid_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
        remaining_invalid_ids.append(
            {row["doc_id"] for row in records(docs_df)} - valid_texts.keys()
        )
    assert remaining_invalid_ids == [{41, 42, 43}, {43}, set(), set()]
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    ids_by_doc = {}
    for chunk in records(
        corpus_pipeline.pack(spark, docs_df, corpus_dir).orderBy("start")
    ):
        ids_by_doc.setdefault(chunk["doc_id"], []).extend(
            np.frombuffer(chunk["ids"], TOKEN_ID_DTYPE).tolist()
        )
    decode = Tokenizer.from_str(read_vocabulary()).decode
    assert {
        doc_id: decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == valid_texts | {7: valid_texts[7] + " Ask [EMAIL]."}


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.language_id,
        queries.quality_scores,
        queries.benchmark_overlap,
        queries.warc_round_trip,
        queries.page_texts,
    ],
)
def test_empty_tables_return_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
