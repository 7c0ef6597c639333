"""Helpers for running NumPy code on a text column with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from musterline.session import bind_to_session, create_isolated_session

# Intermediate arrays are tens of times larger than the text and should fit in the CPU cache.
SLICE_BYTES = 256 * 1024
BATCH_BYTES = 4 * 1024 * 1024


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a session with a smaller Arrow batch limit than Spark's default of 64 MB.

    Both the JVM and the Python worker buffer each batch off-heap and retain that memory afterwards.
    """
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    return bind_to_session(create_isolated_session(df.sparkSession, arrow_conf), df)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices, each at most ``target_bytes`` plus one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def apply_text_udf(
    func: Callable[[pa.Array], Iterable], return_type: pa.DataType, texts: Column
) -> Column:
    """Apply ``func`` to slices of non-null ``texts`` in an Arrow UDF, one result per text."""

    def process_batch(batch: pa.Array) -> pa.Array:
        results = [
            pa.array(list(func(batch[text_slice])), return_type)
            for text_slice in slice_by_bytes(batch)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic, or Spark inlines it into filters on its result and runs it twice.
    return F.arrow_udf(
        process_batch, from_arrow_type(return_type)
    ).asNondeterministic()(texts)
