"""Skew-resistant window functions that stay parallel when one group holds many of the rows.

A standard window sorts each group in a single task. These functions use sampling to detect hot
groups that are too large for that. Hot groups are range-partitioned into slices that are processed
independently, and a one-row summary per slice carries the result of earlier slices forward.
Sampling only determines which code path a group takes; both paths give exact results.

Group columns must not be null, and ``order_by`` must uniquely identify the rows within a group.
The input is read more than once, so materialize it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from musterline.sources.scratch import materialize_lookup, materialize

MIN_HOT_GROUP_ROWS = 50_000
_SAMPLES_PER_HOT_GROUP = 200


def split_hot(rows: DataFrame, group: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular and hot groups. The second result is None if none are hot.

    A group is hot if it exceeds both ``MIN_HOT_GROUP_ROWS`` and the average shuffle partition
    size, so the number of hot groups is roughly bounded by the number of shuffle partitions.
    """
    row_count = rows.count()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = max(MIN_HOT_GROUP_ROWS, row_count // num_partitions)
    return (rows, None) if row_count <= limit else split_above(rows, group, limit)


def split_above(
    rows: DataFrame, group: list[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of up to about ``limit`` rows and larger ones (None if absent)."""
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / limit)
    sample_counts = rows.select(group).sample(fraction, seed=0).groupBy(group).count()
    hot_keys = materialize_lookup(
        sample_counts.filter(F.col("count") > limit * fraction).select(group)
    )
    if hot_keys.isEmpty():
        return rows, None
    return rows.join(hot_keys, group, "left_anti"), rows.join(
        hot_keys, group, "left_semi"
    )


def with_row_number(
    rows: DataFrame, group: list[str], order_by: list[str], name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group."""
    regular_rows, hot_rows = split_hot(rows, group)
    row_number = F.row_number().over(Window.partitionBy(group).orderBy(order_by))
    numbered = regular_rows.withColumn(name, row_number.cast("long"))
    if hot_rows is None:
        return numbered
    sliced = _slices(hot_rows, group, order_by)
    slice_stats = sliced.groupBy(*group, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first")
    )
    preceding_count = F.coalesce(
        F.sum("_rows").over(_preceding_rows_window(group, ["_slice"])), F.lit(0)
    )
    offsets = slice_stats.select(
        *group, "_slice", (preceding_count - F.col("_first") + 1).alias("_shift")
    )
    return numbered.unionByName(
        sliced.join(materialize_lookup(offsets), [*group, "_slice"]).select(
            *rows.columns, (F.col("_row") + F.col("_shift")).alias(name)
        )
    )


def with_preceding_sum(
    rows: DataFrame, group: list[str], order_by: list[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the group's preceding rows, 0 if none."""

    def sum_over(column: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    return _scan(rows, group, order_by, value, name, sum_over, F.sum(value), add)


def with_preceding_value(
    rows: DataFrame, group: list[str], order_by: list[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` among the group's preceding rows."""

    def last_non_null(column: str, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(window)

    last_in_slice = F.max_by(
        value, F.when(F.col(value).isNotNull(), F.struct(*order_by))
    )
    return _scan(
        rows, group, order_by, value, name, last_non_null, last_in_slice, F.coalesce
    )


def _scan(
    rows: DataFrame,
    group: list[str],
    order_by: list[str],
    value: str,
    name: str,
    accumulate: Callable[[str, WindowSpec], Column],
    slice_summary: Column,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute an exclusive prefix scan of ``value`` within each group.

    ``combine`` merges the result within a slice with the carry from preceding slices.
    """
    regular_rows, hot_rows = split_hot(rows, group)
    scanned = regular_rows.withColumn(
        name, accumulate(value, _preceding_rows_window(group, order_by))
    )
    if hot_rows is None:
        return scanned
    sliced = _slices(hot_rows, group, order_by)
    slice_key = [*group, "_slice"]
    carries = (
        sliced.groupBy(slice_key)
        .agg(slice_summary.alias("_summary"))
        .select(
            *slice_key,
            accumulate("_summary", _preceding_rows_window(group, ["_slice"])).alias(
                "_carry"
            ),
        )
    )
    return scanned.unionByName(
        sliced.withColumn(
            "_own", accumulate(value, _preceding_rows_window(slice_key, order_by))
        )
        .join(materialize_lookup(carries), slice_key)
        .select(*rows.columns, combine(F.col("_own"), F.col("_carry")).alias(name))
    )


def _preceding_rows_window(group: list[str], order_by: list[str]) -> WindowSpec:
    return (
        Window.partitionBy(group)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _slices(rows: DataFrame, group: list[str], order_by: list[str]) -> DataFrame:
    """Range-partition and sort ``rows``, adding a ``_slice`` id and a per-slice ``_row`` counter.

    Range bounds are sampled, so the result is materialized to give all readers the same slices.
    """
    return materialize(
        rows.repartitionByRange(*group, *order_by)
        .sortWithinPartitions(*group, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
