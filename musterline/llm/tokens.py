"""Encode texts as token ids, using a cache to tokenize each distinct word only once."""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# The word cache is cleared when it reaches this size; frequent words are quickly cached again.
MEMO_BYTES = 20 * 1024 * 1024

# The pre-tokenization regex that byte-level BPE tokenizers apply before merging.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Rank-based merging is quadratic in word length.
_MAX_PLAIN_WORD_LENGTH = 200

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def read_vocabulary(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, by default the byte-level one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return file.read_text(encoding="utf-8")


def get_merge_ranks(vocabulary: str) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if merging by lowest id may differ from the merge list.

    The two are equivalent for a byte-level BPE tokenizer whose ids increase in merge order, and
    whose merges encode every token's own bytes as that single token.
    """
    tokenizer = Tokenizer.from_str(vocabulary)
    model = json.loads(vocabulary)["model"]
    if (
        model.get("type") != "BPE"
        or model.get("dropout")
        or not _preserves_word_boundaries(tokenizer)
    ):
        return None
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    printable = {byte: byte for byte in range(256) if byte not in unprintable}
    unicode_to_byte = printable | dict(enumerate(unprintable, 256))
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokenized = {
        token: tokenizer.model.tokenize(token)
        for token in [*map(chr, unicode_to_byte), *merged_tokens]
    }
    if any(
        [piece.value for piece in pieces] != [token]
        for token, pieces in tokenized.items()
    ):
        return None
    if any(
        tokenized[earlier][0].id >= tokenized[later][0].id
        for earlier, later in pairwise(merged_tokens)
    ):
        return None
    return {
        token.translate(unicode_to_byte).encode("latin-1"): piece.id
        for token, (piece,) in tokenized.items()
    }


class Encoder:
    """A faster equivalent of ``Tokenizer.encode`` with ``add_special_tokens=False``.

    A tokenizer supported by ``get_merge_ranks`` never merges across a word boundary, so texts are
    split into words and each word's ids are cached. Other tokenizers encode each text in full.
    """

    def __init__(self, vocabulary: str, ranks: dict[bytes, int] | None) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_rank = ranks and Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[_UNICODE_SPACE_LEAD_BYTES] = False
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word[[token.encode()[0] for token in added_tokens]] = False
        self._unusual = "|".join([r"[^\pL\n -~]", *map(re.escape, added_tokens)])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each non-null text, packed as ``TOKEN_ID_DTYPE``."""
        if not self._by_rank:
            return list(map(self._tokenize, texts.to_pylist()))
        words, word_offsets = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        _, offsets, data = (
            self._ids.take(cache_indices).take(dict_encoded.indices).buffers()
        )
        byte_offsets = np.frombuffer(offsets, np.int64)[word_offsets].tolist()
        return [data[start:end].to_pybytes() for start, end in pairwise(byte_offsets)]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat word array; also return each text's offset into it, plus the end.

        Splits occur before a space that starts a word, before whitespace that follows visible
        ASCII, and before a comma or period that follows a lowercase letter.
        """
        encoded = texts.cast(pa.large_binary()).to_pylist()
        text_offsets = np.cumsum([0, *map(len, encoded)])
        joined = b"".join(encoded)
        data = np.frombuffer(joined, np.uint8)
        prev_byte = data[:-2]
        curr_byte = data[1:-1]
        next_byte = data[2:]
        is_space = curr_byte == ord(" ")
        prev_is_visible = (prev_byte > ord(" ")) & (prev_byte < 127)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        starts_word = is_space & self._opens_word.take(next_byte) & ~is_boundary[2:-1]
        ends_word = (is_space | (curr_byte == ord("\n"))) & prev_is_visible
        ends_clause = ((curr_byte == ord(",")) | (curr_byte == ord("."))) & (
            prev_byte - ord("a") < 26
        )
        is_boundary[1:-2] |= starts_word | ends_word | ends_clause
        offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(offsets), pa.py_buffer(joined)
        words = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
        return words, np.searchsorted(offsets, text_offsets)

    def _remember(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any new words."""
        if self._words.nbytes + self._ids.nbytes >= MEMO_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        # Build the hash table from the batch's words rather than the cache, to keep it small.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenize_words(new_words)])
        return cache_indices

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words of only letters and ASCII take the tiktoken fast path."""
        is_plain = ~pc.match_substring_regex(words, self._unusual).to_numpy(False)
        is_plain &= pc.binary_length(words).to_numpy() <= _MAX_PLAIN_WORD_LENGTH
        id_lists = list(
            map(self._by_rank.encode_ordinary, words.filter(is_plain).to_numpy(False))
        )
        id_array = pa.array(id_lists, pa.large_list(pa.uint32()))
        offsets = id_array.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(id_array.values.to_numpy()),
        ]
        fast_path_ids = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        fallback_ids = pa.array(
            map(self._tokenize, words.filter(~is_plain).to_pylist()), pa.large_binary()
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(fast_path_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([fast_path_ids, fallback_ids]).take(indices)

    def _tokenize(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return required_config.items() <= pre_tokenizer_config.items() and not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(" \n,.")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
