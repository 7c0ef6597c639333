"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.sources import scratch

_HASH_BUCKETS = 1 << 40


def text_or_empty(name: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random value in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "found")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in fields}).drop(
        temp_col
    )


def broadcast_if_small(df: DataFrame, row_bytes: int = 64) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it fits within the broadcast limits.

    ``row_bytes`` is an upper bound on the row size. A larger table remains a plain scan, so
    adaptive query execution can still split skewed join keys.
    """
    materialized_df = scratch.materialize(df)
    max_rows = min(scratch.MAX_BROADCAST_ROWS, scratch.MAX_BROADCAST_BYTES // row_bytes)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )
