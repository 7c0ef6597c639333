"""Generic DataFrame operations shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LISTED_KEYS = 1000
COPIES_PER_PIECE = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, preserving duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def filter_by_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Return the rows whose ``on`` columns match a row in ``keys``, which should be cheap to read.

    A small key set is also pushed down as an IN predicate, so the scan prunes the partitions and
    row groups of other tenants and segments instead of reading them only for the join to discard.
    """
    keys = keys.select(on)
    key_rows = keys.take(MAX_LISTED_KEYS + 1)
    if len(key_rows) <= MAX_LISTED_KEYS:
        for name in on:
            df = df.filter(F.col(name).isin(sorted({key[name] for key in key_rows})))
        if len(on) == 1:
            return df
    return df.join(keys, on, "left_semi").select(df.columns)


def except_distinct(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``other``.

    Unlike an anti join, an aggregation collapses duplicates on both sides before the shuffle.
    """
    combined = df.withColumn("_other", F.lit(False)).unionByName(
        other.select(*df.columns, F.lit(True).alias("_other"))
    )
    flagged = combined.groupBy(df.columns).agg(F.bool_or("_other").alias("_other"))
    return flagged.filter(~F.col("_other")).drop("_other")


def apply_updates(df: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Update rows matched on ``key`` with the non-key columns of ``updates``, including nulls."""
    update_cols = [name for name in updates.columns if name not in key]
    joined = df.join(
        updates.select(*key, F.struct(*update_cols).alias("_new")), key, "left"
    )
    is_matched = F.col("_new").isNotNull()
    assignments = {
        name: F.when(is_matched, F.col("_new")[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return joined.withColumns(assignments).select(df.columns)


def upsert_rows(df: DataFrame, new_rows: DataFrame, key: list[str]) -> DataFrame:
    """Upsert ``new_rows`` into ``df``, replacing existing rows with the same ``key``."""
    return df.join(new_rows, key, "left_anti").unionByName(new_rows).select(df.columns)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are first split into chunks and repartitioned across the cluster, so no single
    task has to generate all copies of a row.
    """
    count = F.col(count_col)
    chunks = (
        df.filter(count > COPIES_PER_PIECE)
        .withColumn(
            "_done", F.explode(F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_PIECE)))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_done"
        )
        .withColumn(count_col, F.least(count - F.col("_done"), F.lit(COPIES_PER_PIECE)))
        .drop("_done")
    )
    return (
        df.filter(count.between(1, COPIES_PER_PIECE))
        .unionByName(chunks)
        .withColumn(count_col, F.explode(F.sequence(F.lit(1), count)))
        .drop(count_col)
    )
