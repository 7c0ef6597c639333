"""Parquet tables that micro-batches write incrementally, without a full rewrite."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from musterline.functions.times import utc_date
from musterline.operators.rows import filter_by_keys
from musterline.sources import files
from musterline.sources.scratch import (
    dataframe_from_rows,
    materialize_lookup,
    write_and_reload,
)

MAX_PARTS = 16
NUM_BUCKETS = 4096

_COMMIT_MARKER_PREFIX = "/_HOLDS-"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key: a snapshot plus later upserts and deletes.

    ``columns`` is a DDL string. Reads return the latest version of each key. Once a read would
    span more than ``MAX_PARTS`` parts, they are compacted into a new snapshot. Later parts reuse
    the directories of superseded parts, which bounds the number of directories. Set ``bucketed``
    for tables read by key: rows are sorted by a hash of the key so that reads skip other buckets.
    """

    spark: SparkSession
    path: str
    columns: str
    key: list[str]
    bucketed: bool = False

    def upsert(
        self, df: DataFrame, batch_id: int, delete: Column | bool = False
    ) -> DataFrame:
        """Upsert ``df`` (one row per key), deleting instead the keys where ``delete`` is true.

        Returns the upserted rows as written.
        """
        column_names = StructType.fromDDL(self.columns).names
        versions = df.select(*column_names, F.lit(delete).alias("_deleted"))
        written_df = self._write(versions, batch_id, "changes")
        if len(self._parts()) > MAX_PARTS:
            self._write(
                self.read().withColumn("_deleted", F.lit(False)), batch_id, "snapshot"
            )
        return written_df.filter(~F.col("_deleted")).select(column_names)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` a batch id and filtered to ``keys``."""
        schema = StructType.fromDDL(self.columns)
        paths = self._parts(before)
        if not paths:
            return dataframe_from_rows(self.spark, [], schema)
        storage_ddl = f"{self.columns}, _deleted boolean, _batch bigint, _bucket int"
        versions = self.spark.read.schema(storage_ddl).parquet(*paths)
        if keys is not None:
            lookup_keys = materialize_lookup(keys.select(self.key).distinct())
            if self.bucketed:
                versions = filter_by_keys(
                    versions, lookup_keys.select(self._bucket()).distinct(), ["_bucket"]
                )
            versions = versions.join(lookup_keys, self.key, "left_semi")
        if len(paths) > 1:
            values = F.struct(
                [name for name in versions.columns if name not in self.key]
            )
            latest = versions.groupBy(self.key).agg(
                F.max_by(values, "_batch").alias("_latest")
            )
            versions = latest.select(*self.key, "_latest.*")
        return versions.filter(~F.col("_deleted")).select(schema.names)

    def _write(self, versions: DataFrame, batch_id: int, kind: str) -> DataFrame:
        part = f"{batch_id:012}-{kind}"
        folder = self._stored().get(part) or self._free_folder(batch_id)
        batch_col = F.lit(batch_id).cast("long").alias("_batch")
        output_df = versions.select("*", batch_col, self._bucket())
        if self.bucketed:
            output_df = output_df.repartition("_bucket").sortWithinPartitions("_bucket")
        written_df = write_and_reload(output_df, folder)
        files.mark(self.spark, f"{folder}{_COMMIT_MARKER_PREFIX}{part}")
        return written_df

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.key), F.lit(NUM_BUCKETS)).alias("_bucket")

    def _free_folder(self, batch_id: int) -> str:
        """Return a directory that is needed by neither the table nor a retry of this batch."""
        in_use = {*self._parts(), *self._parts(before=batch_id)}
        return next(
            folder for n in count() if (folder := f"{self.path}/part-{n}") not in in_use
        )

    def _stored(self) -> dict[str, str]:
        """Map each committed part to its directory, oldest part first."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/part-*{_COMMIT_MARKER_PREFIX}*"
        )
        parsed_markers = (
            marker.rpartition("/part-")[2].split(_COMMIT_MARKER_PREFIX)
            for marker in markers
        )
        return dict(
            sorted(
                (part, f"{self.path}/part-{number}") for number, part in parsed_markers
            )
        )

    def _parts(self, before: int | None = None) -> list[str]:
        part_paths = self._stored()
        parts = [
            part
            for part in part_paths
            if before is None or int(part.split("-")[0]) < before
        ]
        snapshot_indices = [
            index for index, part in enumerate(parts) if part.endswith("snapshot")
        ]
        return [part_paths[part] for part in parts[max(snapshot_indices, default=0) :]]


@dataclass(frozen=True)
class DeduplicatedEventLog:
    """Stores the first occurrence of each row in a stream, organized by the date of ``time``.

    Duplicates share the same timestamp, so deduplication reads only the days present in a batch.
    This removes arbitrarily late duplicates without keeping unbounded streaming state.
    """

    spark: SparkSession
    path: str
    columns: str
    key: list[str]
    time: str

    def days_of(self, df: DataFrame) -> set[date]:
        """Return the distinct UTC dates of the rows in ``df``."""
        return {day for (day,) in df.select(utc_date(self.time)).distinct().collect()}

    def admit(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, set[date]]:
        """Write the rows not seen in earlier batches; return them and the dates in ``df``."""
        df = df.select(StructType.fromDDL(self.columns).names)
        days = self.days_of(df)
        existing_df = self._scan(days).filter(F.col("batch") < batch_id)
        (
            df.distinct()
            .join(existing_df, self.key, "left_anti")
            .withColumn("day", utc_date(self.time))
            .withColumns({"month": F.trunc("day", "month"), "batch": F.lit(batch_id)})
            .sortWithinPartitions("month", "batch", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch")
            .parquet(self.path)
        )
        return (
            self._scan(days).filter(F.col("batch") == batch_id).select(df.columns),
            days,
        )

    def read(self, days: Collection[date]) -> DataFrame:
        """Return all rows for the given ``days``."""
        return self._scan(days).drop("day", "month", "batch")

    def _scan(self, days: Collection[date]) -> DataFrame:
        schema = StructType.fromDDL(
            f"{self.columns}, day date, month date, batch bigint"
        )
        requested_partitions = {f"month={day.replace(day=1)}" for day in days}
        partitions = requested_partitions.intersection(
            files.list_folder(self.spark, self.path)
        )
        if not partitions:
            return dataframe_from_rows(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{partition}" for partition in partitions))
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
        return df.filter(f"day IN ({date_literals})")
