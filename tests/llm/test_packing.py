"""Test tokenization and sequence packing against the reference tokenizer and naive bin packing."""

from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from musterline.llm import tokens
from musterline.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_packing_patterns,
)
from musterline.llm.queries import packed_pieces
from musterline.llm.tokens import (
    TOKEN_ID_DTYPE,
    Encoder,
    get_merge_ranks,
    read_vocabulary,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, load_rows, records

TEXT_FRAGMENTS = [*" \n\t\xa0 \x85\x00.,!aé語1", " ", "the", "'s", "<|endoftext|>"]
TEXTS = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_vocabulary())


@pytest.fixture(scope="module")
def encoder():
    ranks = get_merge_ranks(read_vocabulary())
    assert ranks
    return Encoder(read_vocabulary(), ranks)


def reference_token_ids(tokenizer, text, suffix_ids=()):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *suffix_ids], TOKEN_ID_DTYPE)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([0, tokens.MEMO_BYTES]))
def test_word_cache_does_not_change_token_ids(tokenizer, encoder, texts, cache_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "MEMO_BYTES", cache_bytes)
        assert encoder.encode(pa.array(texts)) == [
            reference_token_ids(tokenizer, t).tobytes() for t in texts
        ]


def test_encodes_full_text_when_normalizer_crosses_word_boundaries():
    cross_word_tokenizer = Tokenizer.from_str(read_vocabulary())
    cross_word_tokenizer.normalizer = normalizers.Replace("a b", "c")
    encoder = Encoder(
        cross_word_tokenizer.to_str(), get_merge_ranks(cross_word_tokenizer.to_str())
    )
    assert encoder.encode(pa.array(["a b"])) == [
        reference_token_ids(cross_word_tokenizer, "c").tobytes()
    ]


@given(st.lists(st.integers(1, 24), max_size=80))
def test_packing_patterns_match_worst_fit_decreasing(lengths):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        fits = pack_sizes and pack_sizes[0] + length <= 24
        pack_sizes = sorted(
            [pack_sizes[0] + length, *pack_sizes[1:]] if fits else [length, *pack_sizes]
        )
    patterns = list(Counter(plan_packing_patterns(Counter(lengths), 24)).elements())
    assert (
        sorted(
            sum(length * repeats for length, repeats in pattern) for pattern in patterns
        )
        == pack_sizes
    )
    assert sum((Counter(dict(pattern)) for pattern in patterns), Counter()) == Counter(
        lengths
    )


def test_sample_tokens_are_packed_exactly_once_with_little_padding(
    spark, sample_dir, tokenizer
):
    chunks = records(packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset"))
    ids_by_doc = {
        row["doc_id"]: reference_token_ids(tokenizer, row["text"], [0])
        for row in load_rows(sample_dir, "documents")
    }
    seq_lengths = Counter()
    coverage = {doc_id: np.zeros(len(ids)) for doc_id, ids in ids_by_doc.items()}
    for chunk in chunks:
        ids, span = ids_by_doc[chunk["doc_id"]], slice(
            chunk["start"], chunk["start"] + chunk["length"]
        )
        assert (chunk["ids_crc32"], chunk["doc_tokens"]) == (crc32(ids[span]), len(ids))
        assert chunk["offset"] == seq_lengths[chunk["sequence_id"]]
        seq_lengths[chunk["sequence_id"]] += chunk["length"]
        coverage[chunk["doc_id"]][span] += 1
    assert all((counts == 1).all() for counts in coverage.values())
    assert list(seq_lengths) == list(range(len(seq_lengths)))
    assert max(
        seq_lengths.values()
    ) == 1024 and seq_lengths.total() > 0.99 * 1024 * len(seq_lengths)


def test_edge_case_documents_round_trip_through_sequences(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_prose(50, 1)),
        *[(9, generate_prose(70, 2))] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "documents", rows), "start", "length", "ids"
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(docs_df, capacity=64, end_id=7), capacity=64
    )
    actual_chunks = []
    for sequence in records(assemble_sequences(packed_df, capacity=64, pad_id=300)):
        ids = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist()
        assert ids[sequence["n_tokens"] :] == [300] * (64 - sequence["n_tokens"])
        actual_chunks += [
            (chunk["doc_id"], chunk["start"], ids[chunk["offset"] :][: chunk["length"]])
            for chunk in sequence["pieces"]
        ]
    tokenized_docs = [
        (doc_id, reference_token_ids(tokenizer, text, [7]).tolist())
        for doc_id, text in rows
    ]
    assert_same_rows(
        actual_chunks,
        [
            (doc_id, start, ids[start : start + 64])
            for doc_id, ids in tokenized_docs
            for start in range(0, len(ids), 64)
        ],
    )


def test_packing_is_independent_of_row_order_and_rejects_oversized_chunks(spark):
    rng = Random(5)
    rows = [(n, rng.choice([8, 8, 8, 5, 3, 2])) for n in range(600)]

    def make_chunks(rows):
        df = spark.createDataFrame(rows, "id long, length long")
        return with_conflicting_columns(df, "piece", "rank", "shard", "offset")

    assert_same_rows(
        pack_chunks(make_chunks(rows), 8),
        pack_chunks(make_chunks(rows[::-1]).coalesce(1), 8),
    )
    with pytest.raises(ValueError, match="from 1 to 7"):
        pack_chunks(make_chunks(rows), 7)
