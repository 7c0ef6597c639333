"""Send batches from the executors and track their delivery.

Delivery is at-least-once, because a task that fails midway is rerun. Every request carries an
idempotency key, so the receiving service can deduplicate retries.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructType

from musterline.schemas import SEGMENT_KEY, TENANT_KEY, build_schema
from musterline.sources.senders import BatchDispatcher, DeliveryPolicy, Sender

SEGMENT_BATCH_KEY = [*SEGMENT_KEY, "operation", "batch_idx"]

_RECEIPT_TYPE = build_schema(
    attempts=IntegerType(),
    ok=BooleanType(),
    wait_seconds=IntegerType(),
    status_code=IntegerType(),
    error=StringType(),
)


def send_batches(
    batches: DataFrame,
    key_cols: list[str],
    scope: str,
    sender: Sender,
    policy: DeliveryPolicy,
) -> DataFrame:
    """Return each batch with its delivery receipt.

    Evaluating the result sends the batches, so write it once and read it back.

    ``key_cols`` identify a batch within ``scope``, such as a run. Batches are partitioned by batch
    key rather than by segment, and sent in key order within each partition.
    """
    receipt_schema = to_arrow_schema(_RECEIPT_TYPE)

    def send_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dispatcher = BatchDispatcher(sender, policy)
        for chunk in chunks:
            receipt_rows = [
                vars(receipt) for receipt in dispatcher.send_all(chunk.to_pylist())
            ]
            receipts = pa.RecordBatch.from_pylist(receipt_rows, receipt_schema)
            yield pa.RecordBatch.from_arrays(
                chunk.columns + receipts.columns,
                chunk.schema.names + receipts.schema.names,
            )

    num_partitions = (
        policy.parallelism or batches.sparkSession.sparkContext.defaultParallelism
    )
    keyed = batches.withColumn("batch_key", F.concat_ws("/", F.lit(scope), *key_cols))
    return (
        keyed.repartition(num_partitions, "batch_key")
        .sortWithinPartitions(key_cols)
        .mapInArrow(
            send_partition, StructType(keyed.schema.fields + _RECEIPT_TYPE.fields)
        )
    )


def failed_batches(receipts: DataFrame) -> DataFrame:
    """Return the failed batches without their receipt columns, ready to be retried."""
    return receipts.where(~F.col("ok")).drop("batch_key", *_RECEIPT_TYPE.names)


def delivered_ids(receipts: DataFrame) -> DataFrame:
    """Return segment, supporter and operation for each id in the payload of a delivered batch."""
    payload_ids = F.from_json("payload", "supporterIds array<string>")["supporterIds"]
    ids = receipts.where("ok").select(
        *SEGMENT_KEY, F.explode(payload_ids).alias("supporter_id"), "operation"
    )
    id_type = receipts.schema["segment_id"].dataType
    return ids.withColumn("supporter_id", F.col("supporter_id").cast(id_type))


def summarize_receipts(receipts: DataFrame) -> DataFrame:
    """Count the delivered and failed batches and ids per tenant and operation."""
    ok = F.col("ok")
    return receipts.groupBy(*TENANT_KEY, "operation").agg(
        F.count_if(ok).alias("batches_delivered"),
        F.sum(F.when(ok, F.col("batch_size")).otherwise(0)).alias("ids_delivered"),
        F.count_if(~ok).alias("batches_failed"),
        F.sum(F.when(~ok, F.col("batch_size")).otherwise(0)).alias("ids_failed"),
    )
