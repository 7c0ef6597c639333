"""Pack tokenized documents into fixed-length sequences with little padding.

Implements shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The plan is computed only from the histogram of chunk lengths, whose
size does not depend on the corpus. Each chunk is then assigned a slot by its rank among chunks of
the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from musterline.llm.batches import slice_by_bytes
from musterline.llm.frames import text_or_empty
from musterline.llm.tokens import (
    TOKEN_ID_DTYPE,
    Encoder,
    get_merge_ranks,
    read_vocabulary,
)
from musterline.schemas import build_schema
from musterline.sources.scratch import dataframe_from_rows, materialize

DEFAULT_SEQUENCE_LENGTH = 1024

# Chunks are ranked in at most this many shards, plus one per distinct length.
MAX_SHARDS = 100_000
_MIN_SHARD_ROWS = 64
_TOKENIZE_BATCH_BYTES = 1024 * 1024

_CHUNK_TYPE = build_schema(
    start=LongType(), length=LongType(), doc_tokens=LongType(), ids=BinaryType()
)
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)

# A sequence's chunk lengths in order, run-length encoded as (length, repeats) pairs.
PackingPattern = tuple[tuple[int, int], ...]


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    vocabulary_path: str | None = None,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the ids only where they exceed ``capacity``.

    Each chunk has ``key``, start (its token offset in the document), length, doc_tokens and ids
    (little-endian uint32). A null or empty text yields the single token ``end_id``. Keys may be
    null or duplicated; other columns are ignored. ``vocabulary_path`` points to a ``tokenizers``
    file, which only needs to exist on the driver.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, get_merge_ranks(vocabulary))
    )
    end_bytes = end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
    id_size = TOKEN_ID_DTYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(*encoder_broadcast.value)
            keys, texts = batch.columns
            for part in slice_by_bytes(texts, _TOKENIZE_BATCH_BYTES):
                chunks = []
                for row_index, encoded in enumerate(
                    encoder.encode(texts[part]), part.start
                ):
                    ids = encoded + end_bytes
                    n_tokens = len(encoded) // id_size + 1
                    for start in range(0, n_tokens, capacity):
                        chunk = ids[start * id_size : (start + capacity) * id_size]
                        chunks.append(
                            (row_index, start, len(chunk) // id_size, n_tokens, chunk)
                        )
                row_indices, *columns = map(pa.array, zip(*chunks, strict=True))
                yield pa.record_batch(
                    [keys.take(row_indices), *columns], [key, *_CHUNK_TYPE.names]
                )
        # Python workers are reused, so the Arrow pool would otherwise hold this task's peak memory.
        del encoder
        pa.default_memory_pool().release_unused()

    texts = docs.select(key, text_or_empty(text).alias(text))
    return texts.mapInArrow(
        tokenize_partition, StructType([texts.schema[0], *_CHUNK_TYPE])
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each chunk a sequence_id (consecutive from 0) and an offset within that sequence.

    Only the length column is required, with values from 1 to ``capacity``. Other columns are passed
    through and break ties, so the result does not depend on row order or partitioning. Duplicate
    rows each get their own slot.
    """
    input_df = chunks.drop("sequence_id", "offset")
    materialized_df = materialize(input_df).select(
        F.struct("*").alias("piece"), "length"
    )
    histogram = dict(
        materialized_df.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    # There are at most two patterns per length, each with fewer than sqrt(2 * capacity) runs.
    slots = dataframe_from_rows(
        chunks.sparkSession,
        _generate_slots(plan_packing_patterns(histogram, capacity)),
        build_schema(**dict.fromkeys(_SLOT_FIELDS, LongType())),
    )
    return (
        _rank_within_length(materialized_df, histogram)
        .join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def assemble_sequences(
    packed_chunks: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    pad_id: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Return one row per sequence_id with ids padded to ``capacity``, n_tokens and chunk positions."""
    padding = F.lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))

    def collect_by_offset(*fields: str) -> Column:
        return F.sort_array(F.collect_list(F.struct("offset", *fields)))

    ids = F.aggregate(
        collect_by_offset("ids")["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return packed_chunks.groupBy("sequence_id").agg(
        F.rpad(ids, capacity * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        F.sum("length").alias("n_tokens"),
        collect_by_offset("length", key, "start").alias("pieces"),
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> dict[PackingPattern, int]:
    """Return the number of sequences to build per pattern, given the chunk count per length.

    Chunks are placed longest first, each into the least-filled sequences that have room. Sequences
    with the same pattern are updated together. Chunks that do not fit start new sequences, each
    holding as many of them as possible.
    """
    packs: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            used, pattern, count = heapq.heappop(packs)
            n_assigned = min(count, remaining)
            if n_assigned < count:
                heapq.heappush(packs, (used, pattern, count - n_assigned))
            runs = dict(pattern)
            runs[length] = runs.get(length, 0) + 1
            heapq.heappush(packs, (used + length, tuple(runs.items()), n_assigned))
            remaining -= n_assigned
        n_full, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, n_full), (remainder, 1)):
            if repeats and count:
                heapq.heappush(packs, (repeats * length, ((length, repeats),), count))
    return {pattern: count for _, pattern, count in sorted(packs, reverse=True)}


def _generate_slots(
    patterns: Mapping[PackingPattern, int],
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_FIELDS`` row for each run of each pattern, with the rank range that fills it."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, count in patterns.items():
        offset = 0
        for length, repeats in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * count, repeats, sequence_id, offset
            next_rank[length] += repeats * count
            offset += repeats * length
        sequence_id += count


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the chunks of each length from 0, sharding frequent lengths to avoid a skewed sort."""
    rows_per_shard = max(sum(histogram.values()) // MAX_SHARDS + 1, _MIN_SHARD_ROWS)
    shard_counts = dataframe_from_rows(
        chunks.sparkSession,
        [(length, count // rows_per_shard + 1) for length, count in histogram.items()],
        build_schema(length=LongType(), n_shards=LongType()),
    )
    sharded = chunks.join(F.broadcast(shard_counts), "length").withColumn(
        "shard", F.pmod(F.xxhash64("piece"), F.col("n_shards"))
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard").count().withColumn("earlier", preceding_rows)
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("piece")
    )
    return sharded.join(
        F.broadcast(materialize(shard_offsets)), ["length", "shard"]
    ).select("piece", "length", (F.col("earlier") + rank_in_shard - 1).alias("rank"))
