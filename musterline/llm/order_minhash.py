"""Edit similarity of word k-mer sequences: Order MinHash finds candidates, alignment verifies them.

The sketch follows Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
The alignment uses Myers' bit-vector algorithm (1999), restricted to Ukkonen's band.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from musterline.llm.words import HASH_MULTIPLIER, mix, hash_ngrams

# Number of alignment matrix rows packed into one integer bit vector.
STRIPE_ROWS = 2048

_RANKS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A text is represented as its sequence of k-mers (shingles of ``words_per_kmer`` words); a
    shorter text is a single k-mer. Similarity is 1 minus the edit distance between two sequences
    divided by the longer length. A pair at 0.8 has two thirds of its k-mers in common and in order,
    so it collides on a given key with probability about (2/3)^3, and misses all 32 keys with
    probability about 1 in 70,000.
    """

    words_per_kmer: int = 5
    similarity: float = 0.8
    kmers_per_key: int = 3
    keys_per_text: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    def kmers(self, words: np.ndarray) -> np.ndarray:
        """Return the k-mer hashes for a sequence of word hashes."""
        return hash_ngrams(words, min(self.words_per_kmer, len(words)))

    def allowed_edits(self, max_length: np.ndarray | int) -> np.ndarray:
        """Return the edit distance limit for a pair whose longer side has ``max_length`` k-mers."""
        return np.int64((1 - self.similarity) * max_length + 1e-6)

    def keys(self, kmers: np.ndarray) -> np.ndarray:
        """Return one LSH key per hash function: its lowest-ranked labelled k-mers in text order."""
        labelled = label_occurrences(kmers)
        truncated = labelled.astype(np.uint32)
        multipliers = self._coefficients[0].astype(np.uint32)
        weights = self._coefficients[1:]
        min_positions = np.empty(
            (min(self.kmers_per_key, len(kmers)), self.keys_per_text), np.int64
        )
        batch_size = max(_RANKS_PER_BATCH // len(kmers), 1)
        for start in range(0, self.keys_per_text, batch_size):
            ranks = multipliers[start : start + batch_size, None] * truncated
            hash_indices = np.arange(len(ranks))
            for positions in min_positions[:, start : start + batch_size]:
                positions[:] = ranks.argmin(axis=1)
                ranks[hash_indices, positions] = 0xFFFFFFFF
        min_positions.sort(axis=0)
        return (
            (labelled[min_positions] * weights[: len(min_positions)])
            .sum(axis=0)
            .view(np.int64)
        )

    def alike(self, kmers: np.ndarray, other: np.ndarray) -> bool:
        """Return whether two k-mer sequences are within the allowed edit distance.

        Each unmatched k-mer in the longer sequence costs one edit. The band starts at that lower
        bound and doubles, so near-identical sequences are cheap to verify regardless of length.
        """
        shorter, longer = sorted((kmers, other), key=len)
        max_edits = int(self.allowed_edits(len(longer)))
        if len(longer) - len(shorter) > max_edits:
            return False
        combined = np.sort(
            np.concatenate([label_occurrences(shorter), label_occurrences(longer)])
        )
        band = len(longer) - int(np.count_nonzero(combined[1:] == combined[:-1]))
        if band > max_edits:
            return False
        rows, columns = shorter.tolist(), longer.tolist()
        while banded_edit_distance(rows, columns, band) > max_edits:
            if band == max_edits:
                return False
            band = min(2 * band + STRIPE_ROWS, max_edits)
        return True

    @cached_property
    def _coefficients(self) -> np.ndarray:
        count = (1 + self.kmers_per_key) * self.keys_per_text
        return (
            mix(np.arange(1, count + 1, dtype=np.uint64)).reshape(
                -1, self.keys_per_text
            )
            | 1
        )


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its 1-based occurrence number."""
    sorted_kmers = np.sort(kmers)
    if not (sorted_kmers[1:] == sorted_kmers[:-1]).any():
        return mix(kmers + HASH_MULTIPLIER)
    prior_counts = np.empty(len(kmers), np.uint64)
    prior_counts[np.argsort(kmers, stable=True)] = np.arange(
        len(kmers)
    ) - sorted_kmers.searchsorted(sorted_kmers)
    return mix(kmers + (prior_counts + 1) * HASH_MULTIPLIER)


def banded_edit_distance(rows: Sequence[int], columns: Sequence[int], band: int) -> int:
    """Return the edit distance if it is at most ``band``, otherwise an upper bound on it.

    ``rows`` must be the shorter sequence. The matrix is filled in stripes of rows, each limited to
    the columns that an alignment with ``band`` edits can reach.
    """
    length_diff = len(columns) - len(rows)
    slack = max(band - length_diff, 0) // 2
    deltas = [1] * len(columns)
    corner_distance = left = 0
    for top in range(0, len(rows), STRIPE_ROWS):
        stripe = rows[top : top + STRIPE_ROWS]
        window = slice(max(top - slack, 0), top + len(stripe) + length_diff + slack)
        corner_distance += sum(deltas[left : window.start]) + len(stripe)
        left = window.start
        deltas[window] = _process_stripe(stripe, columns[window], deltas[window])
    return corner_distance + sum(deltas[left:])


def _process_stripe(
    stripe: Sequence[int], columns: Sequence[int], top_deltas: list[int]
) -> list[int]:
    """Compute the horizontal deltas of a stripe's last row from those of the row above the stripe."""
    match_masks: dict[int, int] = {}
    for row, symbol in enumerate(stripe):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << row
    height = len(stripe)
    mask = (1 << height) - 1
    vert_pos, vert_neg, bottom_deltas = mask, 0, []
    for symbol, delta in zip(columns, top_deltas, strict=True):
        zero_cost = match_masks.get(symbol, 0) | vert_neg | (delta < 0)
        diag_zero = (
            (((zero_cost & vert_pos) + vert_pos) ^ vert_pos) | zero_cost
        ) & mask
        horiz_pos = (vert_neg | mask ^ (diag_zero | vert_pos)) << 1 | (delta > 0)
        horiz_neg = (vert_pos & diag_zero) << 1 | (delta < 0)
        bottom_deltas.append((horiz_pos >> height) - (horiz_neg >> height))
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & mask
        vert_neg = horiz_pos & diag_zero
    return bottom_deltas
