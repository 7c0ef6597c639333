"""Vectorized word tokenization and hashing for batches of texts.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in range(256)
).lower()

# The odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_CONSTANTS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class TokenizedTexts:
    """Word offsets and hashes for a batch of texts, normalized and concatenated in ``folded``.

    Word ``w`` is ``folded[starts[w]:ends[w]]``. Text ``t`` starts at byte offset ``origins[t]``
    and contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive). All other bytes are spaces.
    """

    folded: bytes
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def hashes_by_text(self) -> list[np.ndarray]:
        """Return the 64-bit word hashes of each text."""
        return np.split(self.hashes, self.bounds[1:])[:-1]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` into words and hash them. The input must not contain nulls."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    normalized = b" ".join([b"", *encoded, b" " * 8]).translate(_NORMALIZATION_TABLE)
    word_mask = np.frombuffer(normalized, np.uint8) != _SPACE
    starts, ends = (
        (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    hashes = _hash_ranges(normalized, starts, ends)
    return TokenizedTexts(
        normalized,
        text_offsets,
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
        hashes,
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``ngram_size`` values."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += hashes[offset : offset + num_ngrams]
        ngram_hashes *= HASH_MULTIPLIER
    return ngram_hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer, so that every output bit depends on all input bits."""
    for multiplier in _MIX_CONSTANTS:
        values = (values ^ (values >> 30)) * multiplier
    return values ^ (values >> 31)


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. ``data`` needs 8 bytes of padding after the last range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    first_chunk_idx = np.cumsum(chunk_counts) - chunk_counts
    range_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_pos = np.arange(len(range_idx)) - first_chunk_idx[range_idx]
    byte_offsets = starts[range_idx] + 8 * chunk_pos
    excess_bits = (8 * np.maximum(byte_offsets + 8 - ends[range_idx], 0)).view(
        np.uint64
    )
    chunks = (uint64_view[byte_offsets] << excess_bits) >> excess_bits
    return np.add.reduceat(
        mix(chunks + chunk_pos.view(np.uint64) * HASH_MULTIPLIER), first_chunk_idx
    )
