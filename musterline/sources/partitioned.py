"""A partitioned Parquet table that supports overwriting individual partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from musterline.operators.rows import MAX_LISTED_KEYS
from musterline.session import bind_to_session, create_isolated_session
from musterline.sources import files
from musterline.sources.scratch import dataframe_from_rows, create_scratch_folder

# Opening a small file costs more than writing its rows, so spread even small writes over all cores.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


def rebalance_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rebalance ``df`` by the partition columns before a write, splitting skewed partitions."""
    session = create_isolated_session(df.sparkSession, _WRITE_SETTINGS)
    return bind_to_session(session, df).hint("rebalance", *partition_by)


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Hive-style partitioned Parquet table at ``path``, readable by any engine.

    ``rebalance`` shuffles rows before a write so that a small partition gets one file and a large
    one is split across tasks. Disable it for writes that touch only one or two partitions.

    Dynamic partition overwrite only replaces partitions that receive rows. To empty a partition,
    ``replace`` writes a placeholder row of nulls, which readers filter out on the ``never_null``
    column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: list[str]
    rebalance: bool = True
    never_null: str | None = None

    def exists(self) -> bool:
        """Return whether the initial write has completed."""
        return files.exists(self.spark, f"{self.path}/_CREATED")

    def read(self, of: DataFrame | None = None) -> DataFrame:
        """Read the current rows from ``folders(of)``, in schema column order."""
        if not (folders := self.folders(of)):
            return dataframe_from_rows(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*folders).select(self.schema.names)
        return df.filter(f"{self.never_null} IS NOT NULL") if self.never_null else df

    def folders(self, of: DataFrame | None = None) -> list[str]:
        """Return the paths of the top-level partitions in ``of`` if few, else the table root."""
        if not self.exists():
            return []
        if of is None:
            return [self.path]
        partition_column = self.partition_by[0]
        keys = of.select(partition_column).distinct().take(MAX_LISTED_KEYS + 1)
        if len(keys) > MAX_LISTED_KEYS:
            return [self.path]
        partition_paths = (
            f"{self.path}/{partition_column}={value}" for (value,) in sorted(keys)
        )
        return [
            folder for folder in partition_paths if files.exists(self.spark, folder)
        ]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "static")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving other partitions' files untouched."""
        self._write(df, "dynamic" if self.exists() else "static")

    def replace(self, df: DataFrame, partitions: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, emptying those that receive no rows."""
        if self.never_null is None:
            raise ValueError(
                "a table needs a never_null column for its partitions to be emptied"
            )
        empty_partitions = partitions.select(self.partition_by).subtract(
            df.select(self.partition_by).distinct()
        )
        with_placeholders = df.select(self.schema.names).unionByName(
            empty_partitions, allowMissingColumns=True
        )
        self.overwrite_partitions(with_placeholders if self.exists() else df)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        df = df.select(self.schema.names)
        if self.rebalance:
            df = rebalance_for_write(df, self.partition_by)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(*self.partition_by)
            .parquet(self.path)
        )
        files.mark(self.spark, f"{self.path}/_CREATED")


def materialize_partitioned(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Materialize ``df`` as a partitioned scratch table so that reads can prune partitions."""
    spark = df.sparkSession
    table = PartitionedTable(
        spark, f"{create_scratch_folder(spark)}/rows", df.schema, partition_by
    )
    table.overwrite(df)
    return table.read()
