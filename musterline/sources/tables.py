"""Access to a job's input tables and the work folder that holds its output."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from musterline.schemas import (
    DEFINITIONS_TABLE,
    ID_TYPE,
    MEMBERSHIP_TABLES,
    SEGMENT_KEY,
    TENANT_KEY,
    get_table_schema,
)
from musterline.sources import files
from musterline.sources.definitions import (
    get_latest_definitions,
    get_status_schema,
    with_stored_statuses,
)
from musterline.sources.partitioned import PartitionedTable
from musterline.sources.scratch import claim_work_dir, new_work_dir, write_and_reload

# Process a backlog in micro-batches of this size so that progress is checkpointed incrementally.
MAX_BATCH_BYTES = 256 * 1024**3


class TableCatalog:
    """The tables exported to ``data_dir``, each a Parquet file or folder ``<table>.parquet``.

    ``data_dir`` is read-only. Once a job has modified a table, it is read from its working copy in
    ``work_dir`` instead, so jobs that share that folder see each other's changes. ``work_dir``
    defaults to a new folder under ``spark.checkpoint.dir``. A new export of the definitions
    invalidates their working copy, but their stored statuses are preserved.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        id_type: DataType = ID_TYPE,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.id_type = id_type
        self._work_dir = work_dir or new_work_dir(spark)

    @cached_property
    def folder(self) -> str:
        """The work folder, created on first access."""
        return claim_work_dir(self.spark, self._work_dir)

    def read(self, table: str, of: DataFrame | None = None) -> DataFrame:
        """Read the current rows of ``table``. Tenants that are not in ``of`` may be pruned."""
        if table == DEFINITIONS_TABLE:
            definitions = self._definitions()
            statuses = self._statuses_in(self._work_dir)
            return (
                with_stored_statuses(definitions, statuses.read())
                if statuses.exists()
                else definitions
            )
        working_copy = self._copy_in(self._work_dir, table)
        return working_copy.read(of) if working_copy.exists() else self.exported(table)

    def read_by_tenant(self, table: str) -> DataFrame:
        """Read an exported table partitioned by tenant, so a tenant's query scans only its rows.

        If the export is not already partitioned that way, a partitioned copy is written to the work
        folder once per file fingerprint. Copies are immutable, so concurrent runs cannot conflict.
        """
        df = self.exported(table)
        export_path = self._export_path(table)
        if files.glob_paths(self.spark, f"{export_path}/nonprofit_id=*"):
            return df
        folder = f"{self.folder}/layouts/{table}/{files.compute_fingerprint(self.spark, export_path)}"
        *existing_layouts, new_layout = (
            PartitionedTable(self.spark, f"{folder}/{name}", df.schema, TENANT_KEY)
            for name in [*files.list_folder(self.spark, folder), uuid4().hex]
        )
        layout = next(filter(PartitionedTable.exists, existing_layouts), new_layout)
        if layout is new_layout:
            new_layout.overwrite(df)
        return layout.read()

    def exported(self, table: str) -> DataFrame:
        """Read ``table`` from ``data_dir``, ignoring any working copy."""
        reader = self.spark.read.schema(get_table_schema(table, self.id_type))
        return reader.parquet(self._export_path(table))

    def stream(self, table: str, session: SparkSession) -> DataFrame:
        """Read the exported files of ``table`` as a stream in ``session``, with its declared schema.

        The file source accepts a folder or a glob; a glob handles both single files and folders.
        Files are processed regardless of age because data can arrive arbitrarily late.
        """
        return (
            session.readStream.schema(get_table_schema(table, self.id_type))
            .options(maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge="36500d")
            .parquet(f"{self.data_dir}/{{{table}.parquet}}")
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the result ``name`` in the work folder with ``df`` and read it back."""
        return write_and_reload(df, f"{self.folder}/{name}")

    def _definitions(self) -> DataFrame:
        """Read definitions without stored statuses. Multi-file exports may hold several versions."""
        working_copy = self._copy_in(self._work_dir, DEFINITIONS_TABLE)
        if working_copy.exists() and files.exists(
            self.spark, self._sign_of_export(working_copy)
        ):
            return working_copy.read()
        df = self.exported(DEFINITIONS_TABLE)
        return get_latest_definitions(df) if len(df.inputFiles()) > 1 else df

    def _sign_of_export(self, working_copy: PartitionedTable) -> str:
        """Return the marker path indicating that a definitions copy is up to date with the export."""
        return f"{working_copy.path}/_AFTER-{files.compute_fingerprint(self.spark, self._export_path(DEFINITIONS_TABLE))}"

    def _export_path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def _copy_in(self, folder: str, table: str) -> PartitionedTable:
        path = f"{folder}/tables/{table}.parquet"
        schema = get_table_schema(table, self.id_type)
        if table in MEMBERSHIP_TABLES:
            return PartitionedTable(
                self.spark, path, schema, SEGMENT_KEY, never_null="supporter_id"
            )
        return PartitionedTable(self.spark, path, schema, TENANT_KEY)

    def _statuses_in(self, folder: str) -> PartitionedTable:
        path = f"{folder}/tables/segment_statuses.parquet"
        return PartitionedTable(
            self.spark, path, get_status_schema(self.id_type), TENANT_KEY
        )
