"""A two-level index of web captures, sorted by reversed-host URL.

Spark range-partitions the entries into sorted shards. A shard is a file of compressed blocks of
lines, followed by a sparse index with the last key of each block. A lookup is routed to the shards
whose key range may contain it, binary-searches their block indexes, and range-reads only the
blocks that may match.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.llm.blobs import StorageFolder, GzipMemberWriter
from musterline.sources import files

LINES_PER_BLOCK = 1000
LINES_PER_SHARD = 2_000_000

# Together these cap the shard metadata, which is broadcast to every lookup task, at about 30 MB.
MAX_SHARDS = 50_000
_BOUND_CHARS = 256

_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)
_ROWS_PER_BATCH = 2000
_SHARD_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together: ``org,example)/a?x=1&y=2``.

    Scheme, user info, ``www.``, default port, fragment, case and query parameter order are ignored.
    Any string produces a key, and null is treated as an empty URL.
    """
    normalized = F.regexp_replace(
        F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def write_index(entries_df: DataFrame, folder: str) -> None:
    """Index (key, entry) rows in a new folder. Values must be non-null, without tabs or newlines."""
    spark = entries_df.sparkSession
    uri = files.ensure_folder(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, block_index = None, []
        for block in batched(_iter_rows(batches), LINES_PER_BLOCK):
            if writer is None:
                writer = GzipMemberWriter(StorageFolder(uri), ".cdx.gz")
                first_key = block[0][0]
            lines = "".join(f"{key}\t{entry}\n" for key, entry in block)
            block_index.append((block[-1][0], *writer.add(lines.encode())))
        if writer is not None:
            index_location = writer.add(json.dumps(block_index).encode())
            key_bounds = first_key[:_BOUND_CHARS], block_index[-1][0][:_BOUND_CHARS]
            yield _batch(
                [(*key_bounds, writer.finish(), *index_location)], _SHARD_SCHEMA
            )

    n_shards = max(
        entries_df.count() // LINES_PER_SHARD + 1, spark.sparkContext.defaultParallelism
    )
    (
        entries_df.select("key", "entry")
        .repartitionByRange(min(n_shards, MAX_SHARDS), "key", "entry")
        .sortWithinPartitions("key", "entry")
        .mapInArrow(write_shard, _SHARD_SCHEMA)
        .write.parquet(f"{folder}/shards")
    )


def lookup_prefixes(prefixes_df: DataFrame, folder: str) -> DataFrame:
    """For each distinct non-null ``prefix``, return one row per entry whose key starts with it."""
    spark = prefixes_df.sparkSession
    uri = files.resolve_uri(spark, folder)
    shard_metadata = _read_shard_metadata(spark, folder)
    shards_bc = spark.sparkContext.broadcast(shard_metadata)
    route_schema = "shard long, prefix string"
    result_schema = "prefix string, entry string"

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = (
            (shard_id, prefix)
            for (prefix,) in _iter_rows(batches)
            for shard_id in _find_shards_for_prefix(
                prefix[:_BOUND_CHARS], shards_bc.value
            )
        )
        return (
            _batch(rows, route_schema) for rows in batched(lookups, _ROWS_PER_BATCH)
        )

    def iter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
        for shard_id, lookups in groupby(_iter_rows(batches), itemgetter(0)):
            reader = _ShardReader(StorageFolder(uri), *shards_bc.value[shard_id][2:])
            yield from (
                (prefix, entry)
                for _, prefix in lookups
                for entry in reader.entries(prefix)
            )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _batch(rows, result_schema)
            for rows in batched(iter_matches(batches), _ROWS_PER_BATCH)
        )

    return (
        prefixes_df.select("prefix")
        .dropna()
        .distinct()
        .mapInArrow(route_to_shards, route_schema)
        .repartitionById(max(len(shard_metadata), 1), F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "prefix")
        .mapInArrow(search_shards, result_schema)
    )


class _ShardReader:
    """Reads one shard file, caching its block index and the most recently read block."""

    def __init__(
        self, folder: StorageFolder, file: str, offset: int, length: int
    ) -> None:
        self._folder, self._file = folder, file
        self._directory = json.loads(folder.read(file, offset, length))
        self._number, self._lines = None, []

    def entries(self, prefix: str) -> Iterator[str]:
        """Yield the entries whose keys start with ``prefix``."""
        first_block = bisect_left(self._directory, prefix, key=itemgetter(0))
        for block_id in range(first_block, len(self._directory)):
            lines = self._block(block_id)
            for line_idx in range(
                bisect_left(lines, prefix, key=itemgetter(0)), len(lines)
            ):
                key, entry = lines[line_idx]
                if not key.startswith(prefix):
                    return
                yield entry

    def _block(self, block_id: int) -> list[list[str]]:
        if block_id != self._number:
            lines = (
                self._folder.read(self._file, *self._directory[block_id][1:])
                .decode()
                .split("\n")
            )
            self._number, self._lines = block_id, [
                line.split("\t") for line in lines[:-1]
            ]
        return self._lines


def _read_shard_metadata(spark: SparkSession, folder: str) -> list[tuple]:
    return sorted(
        map(
            tuple,
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect(),
        )
    )


def _find_shards_for_prefix(prefix: str, shards: list[tuple]) -> Iterator[int]:
    for shard_id in range(bisect_left(shards, prefix, key=itemgetter(1)), len(shards)):
        if shards[shard_id][0][: len(prefix)] > prefix:
            return
        yield shard_id


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values(), strict=True)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    column_names = [field.split()[0] for field in schema.split(",")]
    return pa.record_batch(list(map(pa.array, zip(*rows, strict=True))), column_names)
