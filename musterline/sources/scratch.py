"""Materialize intermediate results: write large ones to shared storage, broadcast small ones."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from musterline.sources import files

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_WORK_DIR_MARKER = "_MUSTERLINE"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="musterline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage for this application's temporary files."""
    return files.make_temporary_folder(spark, f"{get_shared_folder(spark)}/musterline")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, for a job that was not given a work folder."""
    return f"{get_shared_folder(spark)}/musterline/work-{uuid4().hex}"


def claim_work_dir(spark: SparkSession, work_dir: str) -> str:
    """Mark ``work_dir`` as a work folder if it is not one already.

    Jobs overwrite their earlier results there, so a non-empty folder with no marker is rejected.
    """
    entries = files.list_folder(spark, work_dir)
    if entries and _WORK_DIR_MARKER not in entries:
        raise ValueError(f"{work_dir} is neither empty nor a work folder")
    files.mark(spark, f"{work_dir}/{_WORK_DIR_MARKER}")
    return work_dir


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch files, which survive executor loss and provide size statistics."""
    return write_and_reload(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table that is expected to be small, such as one row per segment.

    If it is within the row and byte limits it is broadcast, which avoids shuffling the large side
    of a join on a skewed key. Otherwise it is written to files and joined like any other table.
    """
    head = _blank_oversized_values(rows.limit(MAX_BROADCAST_ROWS + 1)).toArrow()
    is_oversized = head.num_rows > 0 and head["_bulky"][0].as_py()
    if (
        is_oversized
        or head.num_rows > MAX_BROADCAST_ROWS
        or head.nbytes > MAX_BROADCAST_BYTES
    ):
        return materialize(rows)
    return F.broadcast(
        rows.sparkSession.createDataFrame(head.drop_columns("_bulky"), rows.schema)
    )


def _blank_oversized_values(df: DataFrame) -> DataFrame:
    """Null out variable-length columns and set ``_bulky`` in partitions over the byte limit."""
    size_exprs = {
        name: (
            f"octet_length(to_json(`{name}`))"
            if "<" in dtype
            else f"octet_length(`{name}`)"
        )
        for name, dtype in df.dtypes
        if "<" in dtype or dtype in ("string", "binary")
    }
    if not size_exprs:
        return df.withColumn("_bulky", F.lit(False))
    row_size = " + ".join(f"coalesce({size}, 0L)" for size in size_exprs.values())
    partition_size = f"sum({row_size}) OVER (PARTITION BY spark_partition_id())"
    select_exprs = (
        f"if(_bulky, NULL, `{c}`) AS `{c}`" if c in size_exprs else f"`{c}`"
        for c in df.columns
    )
    flagged_df = df.selectExpr(
        "*", f"{partition_size} > {MAX_BROADCAST_BYTES} AS _bulky"
    )
    return flagged_df.selectExpr(*select_exprs, "_bulky")


def dataframe_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
