"""Detect and remove benchmark contamination in training text.

The word n-grams of all benchmark items are hashed into a broadcast index. Documents are scanned
without a shuffle, and each hash match is verified against the actual words to rule out collisions.
A benchmark too large for one broadcast is processed in multiple passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.llm.batches import apply_text_udf, slice_by_bytes
from musterline.llm.frames import unique_column_name, text_or_empty, expand_struct
from musterline.llm.words import TokenizedTexts, split_words, hash_ngrams
from musterline.sources.scratch import materialize

NGRAM_SIZE = 10

# Bytes of benchmark text per broadcast. The index uses about eight times as much memory.
BENCHMARK_BYTES_PER_PASS = 16 * 1024 * 1024

_SPAN_TYPE = pa.struct(
    dict.fromkeys(("first_word", "end_word", "start", "end"), pa.int64())
)
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE, text: str = "text"
) -> DataFrame:
    """Add n_words, n_hit, the sorted matching item_ids (as strings) and the matched spans.

    ``benchmark`` must have item_id and text columns. A word matches if it is part of an n-gram of
    ``window`` words that also occurs in an item; shorter items must match in full. ASCII case,
    whitespace and ASCII punctuation are ignored. Spans are sorted and disjoint, with zero-based,
    end-exclusive offsets in words (first_word, end_word) and code points (start, end). Null texts
    and items are treated as empty. Items with a null id still match but are omitted from item_ids,
    and duplicate ids are listed once.
    """
    scanned_df, matches_col = _scan(docs, benchmark, window, text)
    n_hit = F.aggregate(
        f"{matches_col}.spans",
        F.lit(0).cast("long"),
        lambda acc, s: acc + s["end_word"] - s["first_word"],
    )
    return expand_struct(scanned_df, F.col(matches_col).withField("n_hit", n_hit)).drop(
        matches_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE, text: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` finds no match, unchanged."""
    scanned_df, matches_col = _scan(docs, benchmark, window, text)
    return scanned_df.filter(F.size(f"{matches_col}.spans") == 0).drop(matches_col)


def mask_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    text: str = "text",
    marker: str = "[…]",
) -> DataFrame:
    """Replace each matched span with ``marker``, leaving clean and null texts unchanged.

    The default marker counts as a word, so the text on either side cannot join into a new match.
    """
    scanned_df, matches_col = _scan(docs, benchmark, window, text)
    spans = F.col(f"{matches_col}.spans")
    full_text = text_or_empty(text)
    clean_segments = F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast("long")),
        F.array_append(spans["start"], F.length(full_text).cast("long")),
        lambda start, end: full_text.substr(start + 1, end - start),
    )
    masked = F.when(F.size(spans) > 0, F.array_join(clean_segments, marker)).otherwise(
        F.col(text)
    )
    return scanned_df.withColumn(text, masked).drop(matches_col)


@dataclass(frozen=True)
class _NgramIndex:
    """Benchmark n-grams sorted by hash. ``occupied`` prefilters lookups by a hash's top bits."""

    item_ids: list[str | None]
    folded: bytes
    sizes: list[int]
    occupied: np.ndarray
    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _NgramIndex:
        """Build the index. Each row of ``places`` is (item index, start byte, end byte)."""
        texts = items["text"].combine_chunks()
        normalized = bytearray()
        sizes = set()
        hashes = [np.zeros(0, np.uint64)]
        locations = [np.zeros((0, 3), np.uint32)]
        for chunk in slice_by_bytes(texts):
            words = split_words(texts[chunk])
            for item_idx, (first, end) in enumerate(
                pairwise(words.bounds.tolist()), chunk.start
            ):
                if size := min(window, end - first):
                    sizes.add(size)
                    hashes.append(hash_ngrams(words.hashes[first:end], size))
                    starts = words.starts[first : end - size + 1] + len(normalized)
                    ends = words.ends[first + size - 1 : end] + len(normalized)
                    locations.append(
                        np.array(
                            [np.full(len(ends), item_idx), starts, ends], np.uint32
                        ).T
                    )
            normalized += words.folded
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes)
        prefix_bits = max(len(hashes).bit_length() + 3, 18)
        occupied = np.zeros(1 << prefix_bits, bool)
        occupied[hashes >> (64 - prefix_bits)] = True
        ids = items["item_id"].to_pylist()
        locations = np.concatenate(locations)[order]
        return cls(
            ids, bytes(normalized), sorted(sizes), occupied, hashes[order], locations
        )

    def scan(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the word count, matching item ids and matched spans for each text."""
        words = split_words(texts)
        matches = [(set(), []) for _ in range(len(texts))]
        for row, first, end, item_sets in self._occurrences(words):
            matches[row][0].add(item_sets)
            matches[row][1].append((first, end))
        for row, (item_sets, ranges) in enumerate(matches):
            ids = sorted(
                {self.item_ids[idx] for indices in item_sets for idx in indices}
                - {None}
            )
            spans = (
                _merge_spans(words, row, texts[row].as_py(), ranges) if ranges else []
            )
            yield words.bounds[row + 1] - words.bounds[row], ids, spans

    def _occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, frozenset[int]]]:
        shift = 65 - len(self.occupied).bit_length()
        items_by_ngram: dict[tuple[bytes, ...], frozenset[int]] = {}
        for size in self.sizes:
            hashes = hash_ngrams(words.hashes, size)
            candidates = np.flatnonzero(
                self.occupied.take((hashes >> shift).view(np.int64))
            )
            lows, highs = (
                self.hashes.searchsorted(hashes[candidates], s)
                for s in ("left", "right")
            )
            rows = words.bounds.searchsorted(candidates, "right") - 1
            is_hit = (lows < highs) & (candidates + size <= words.bounds[rows + 1])
            for row, first, low, high in (
                np.array([rows, candidates, lows, highs]).T[is_hit].tolist()
            ):
                end = first + size
                ngram = tuple(
                    words.folded[words.starts[first] : words.ends[end - 1]].split()
                )
                if ngram not in items_by_ngram:
                    items_by_ngram[ngram] = frozenset(
                        item_idx
                        for item_idx, start, stop in self.places[low:high].tolist()
                        if tuple(self.folded[start:stop].split()) == ngram
                    )
                if items_by_ngram[ngram]:
                    yield row, first, end, items_by_ngram[ngram]


def _merge_spans(
    words: TokenizedTexts, row: int, text: str, ranges: list[tuple[int, int]]
) -> list[tuple]:
    """Merge overlapping or adjacent word ranges and convert them to offsets within ``text``."""
    merged: list[list[int]] = []
    for first, end in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    starts, ends = np.array(merged).T
    byte_offsets = (
        np.array([words.starts[starts], words.ends[ends - 1]]) - words.origins[row]
    )
    continuation_offsets = np.flatnonzero(
        np.frombuffer(text.encode(), np.uint8) >> 6 == 2
    )
    char_offsets = byte_offsets - continuation_offsets.searchsorted(byte_offsets)
    word_offsets = np.array([starts, ends]) - words.bounds[row]
    return list(zip(*word_offsets.tolist(), *char_offsets.tolist(), strict=True))


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, text: str
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct column of the matches from all passes, and its column name."""
    matches_col = unique_column_name(docs, "hits")
    pass_col = unique_column_name(docs, "latest")
    shards = _split_benchmark(benchmark)
    scanned_df = docs.withColumn(matches_col, _find_matches(next(shards), window, text))
    for shard_df in shards:
        scanned_df = materialize(scanned_df).withColumn(
            pass_col, _find_matches(shard_df, window, text)
        )
        scanned_df = scanned_df.withColumn(
            matches_col, _merge_matches(F.col(matches_col), F.col(pass_col))
        ).drop(pass_col)
    return scanned_df, matches_col


def _split_benchmark(benchmark: DataFrame) -> Iterator[DataFrame]:
    """Hash-partition distinct items into shards exceeding the pass limit by at most one item."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_passes = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes))
        sizes_df = items_df.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        max_shard_bytes = sizes_df.agg(F.max("load")).first()[0] or 0
        if max_shard_bytes <= BENCHMARK_BYTES_PER_PASS:
            return (items_df.filter(shard_id == i) for i in range(n_passes))
        n_passes = n_passes * max_shard_bytes // BENCHMARK_BYTES_PER_PASS + 1


def _find_matches(items_df: DataFrame, window: int, text: str) -> Column:
    sc = items_df.sparkSession.sparkContext
    broadcast_index = sc.broadcast(vars(_NgramIndex.of(items_df.toArrow(), window)))
    return apply_text_udf(
        lambda texts: _NgramIndex(**broadcast_index.value).scan(texts),
        _MATCHES_TYPE,
        text_or_empty(text),
    )


def _merge_matches(matches: Column, other: Column) -> Column:
    """Merge the match structs from two passes."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last
        for field in ("end_word", "end"):
            extended = extended.withField(field, F.greatest(last[field], span[field]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        is_contiguous = span["first_word"] <= last["end_word"]
        return F.when(is_contiguous, merged).otherwise(F.array_append(acc, span))

    all_spans = F.sort_array(F.concat(matches["spans"], other["spans"]))
    item_ids = F.sort_array(F.array_union(matches["item_ids"], other["item_ids"]))
    spans = F.aggregate(all_spans, F.slice(all_spans, 1, 0), merge_span)
    return matches.withField("item_ids", item_ids).withField("spans", spans)
