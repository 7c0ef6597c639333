"""Split ids into numbered batches and build each batch's request URL and payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.functions.payloads import batch_size_for, payload_for, url_for
from musterline.functions.times import floor_div
from musterline.operators.ordered import with_row_number
from musterline.schemas import SEGMENT_KEY


def batch_ids(
    ids: DataFrame, group_cols: list[str], batch_size: int | Column
) -> DataFrame:
    """Split each group's ids, which must be distinct, into ascending batches of ``batch_size``.

    Returns ``batch_idx`` (1-based), ``batch_size`` and ``supporter_ids``. Batching is deterministic.
    Large groups are numbered across multiple tasks, and no array holds more than one batch.
    """
    if isinstance(batch_size, int) and batch_size < 1:
        raise ValueError(f"the batch size must be positive, not {batch_size}")
    numbered = with_row_number(
        ids.select(*group_cols, "supporter_id"),
        group_cols,
        ["supporter_id"],
        "position",
    )
    batch_idx = (floor_div(F.col("position") - 1, batch_size) + 1).cast("int")
    return numbered.groupBy(*group_cols, batch_idx.alias("batch_idx")).agg(
        F.count("*").cast("int").alias("batch_size"),
        F.sort_array(F.collect_list("supporter_id")).alias("supporter_ids"),
    )


def with_url_and_payload(batches: DataFrame, cache_host: str) -> DataFrame:
    """Replace each batch's ids with the ``url`` and ``payload`` for its ``operation``."""
    operation = F.col("operation")
    return batches.withColumns(
        {"url": url_for(operation, cache_host), "payload": payload_for(operation)}
    ).drop("supporter_ids")


def build_outgoing_batches(ids: DataFrame, cache_host: str) -> DataFrame:
    """Build ready-to-send batches from distinct rows of segment, ``operation`` and supporter."""
    batches = batch_ids(
        ids, [*SEGMENT_KEY, "operation"], batch_size_for(F.col("operation"))
    )
    return with_url_and_payload(batches, cache_host)
