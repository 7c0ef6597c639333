"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from musterline.session import bind_to_session, create_isolated_session
from musterline.sources.files import short_lived_folders
from musterline.sources.tables import TableCatalog

# State has one entry per member and never expires, so keep it in RocksDB rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that reads ``data_dir`` and writes its tables and checkpoint to ``folder``.

    An interrupted micro-batch is retried with the same batch id, so ``process`` must be idempotent
    for a given id. Its scratch tables are cleaned up when it returns.
    """

    name: str

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.tables = TableCatalog(spark, data_dir, work_dir)
        self.folder = f"{self.tables.folder}/streams/{self.name}"

    @abstractmethod
    def source(self, session: SparkSession) -> DataFrame:
        """Return the streaming DataFrame to consume, read with ``session``."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query. ``trigger`` is passed to Spark and defaults to once a minute."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_folders():
                self.process(bind_to_session(self.spark, batch_df), batch_id)

        return (
            self.source(create_isolated_session(self.spark, _STATE_STORE_SETTINGS))
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
