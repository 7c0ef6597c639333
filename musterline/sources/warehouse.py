"""Read and write access to the tables used by a run."""

from __future__ import annotations

from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from musterline.operators.rows import apply_updates, upsert_rows, filter_by_keys
from musterline.schemas import DEFINITIONS_TABLE, PRIMARY_KEYS, SEGMENT_KEY, TENANT_KEY
from musterline.sources import files
from musterline.sources.definitions import to_stored_statuses
from musterline.sources.partitioned import PartitionedTable
from musterline.sources.scratch import materialize
from musterline.sources.tables import TableCatalog


class Warehouse(Protocol):
    """The storage interface that a run depends on. All writes are idempotent."""

    spark: SparkSession
    folder: str

    def read(self, table: str, of: DataFrame | None = None) -> DataFrame:
        """Return the current rows of ``table``. Tenants not in ``of`` may be pruned."""

    def read_by_tenant(self, table: str) -> DataFrame:
        """Return a table used by stored SQL, laid out for efficient per-tenant queries."""

    def version(self, table: str, of: DataFrame) -> str | None:
        """Return a fingerprint of the rows of the tenants in ``of``, or None if unavailable."""

    def replace_segments(self, table: str, df: DataFrame, segments: DataFrame) -> None:
        """Delete all rows of ``segments`` from a membership table and insert ``df``."""

    def update(self, table: str, updates: DataFrame) -> None:
        """Apply ``updates`` from ``operators.status`` to rows with matching keys; never insert."""


class SchemaMismatchError(ValueError):
    """An exported table is missing a declared column or stores it with a different type."""


class ParquetWarehouse(TableCatalog):
    """Mutable tables stored as partitioned Parquet in the work directory.

    Tables are copy-on-write: the first change copies the table and applies the change in a single
    write. Later changes rewrite only the affected tenants or segments.
    """

    @cached_property
    def _checked(self) -> set[str]:
        return set()

    def exported(self, table: str) -> DataFrame:
        """Return the exported rows after validating them against the declared schema.

        A missing column would read as nulls, which could clear or fail every segment.
        """
        df = super().exported(table)
        if table not in self._checked:
            raw_df = self.spark.read.parquet(self._export_path(table))
            actual_types = {name.lower(): dtype for name, dtype in raw_df.dtypes}
            mismatches = [
                f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
                for name, dtype in df.dtypes
                if actual_types.get(name) != dtype
            ]
            if mismatches:
                raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
            self._checked.add(table)
        return df

    def import_table(self, table: str) -> DataFrame:
        """Overwrite the working copy of ``table`` with the export and read it back."""
        df = self.exported(table)
        if table != DEFINITIONS_TABLE:
            self._copy(table).overwrite(df)
        else:
            self.take_in_definitions(df)
            if (status_table := self._statuses_in(self.folder)).exists():
                status_table.overwrite(
                    self.spark.createDataFrame([], status_table.schema)
                )
        return self.read(table)

    def take_in_definitions(self, definitions: DataFrame) -> None:
        """Use ``definitions`` until the next export arrives. Stored statuses still apply."""
        working_copy = self._copy(DEFINITIONS_TABLE)
        export_marker = self._sign_of_export(working_copy)
        working_copy.overwrite(materialize(definitions))
        files.mark(self.spark, export_marker)

    def save_definitions(self, definitions: DataFrame) -> None:
        """Upsert complete ``definitions`` rows, including their statuses."""
        updates = materialize(definitions)
        self.take_in_definitions(
            upsert_rows(self._definitions(), updates, PRIMARY_KEYS[DEFINITIONS_TABLE])
        )
        self.update(DEFINITIONS_TABLE, updates)

    def version(self, table: str, of: DataFrame) -> str:
        """Return a fingerprint that changes with the stored rows of the tenants in ``of``."""
        return files.compute_fingerprint(self.spark, *self._copy(table).folders(of))

    def replace_segments(self, table: str, df: DataFrame, segments: DataFrame) -> None:
        """Delete all rows of ``segments`` from a membership table and insert ``df``."""
        working_copy = self._copy(table)
        if working_copy.exists():
            working_copy.replace(df, segments)
        else:
            unchanged_df = self.exported(table).join(
                segments.select(SEGMENT_KEY), SEGMENT_KEY, "left_anti"
            )
            working_copy.overwrite(
                unchanged_df.unionByName(df.select(unchanged_df.columns))
            )

    def update(self, table: str, updates: DataFrame) -> None:
        """Apply ``updates`` from ``operators.status`` to rows with matching keys; never insert."""
        if table == DEFINITIONS_TABLE:
            target = self._statuses_in(self.folder)
            df = to_stored_statuses(updates, self._definitions())
            if target.exists():
                df = upsert_rows(
                    filter_by_keys(target.read(), updates, TENANT_KEY),
                    df,
                    PRIMARY_KEYS[table],
                )
        else:
            target, df = self._copy(table), self.read(table)
            affected_df = (
                filter_by_keys(df, updates, TENANT_KEY) if target.exists() else df
            )
            df = apply_updates(affected_df, updates, PRIMARY_KEYS[table])
        target.overwrite_partitions(df)

    def _copy(self, table: str) -> PartitionedTable:
        return self._copy_in(self.folder, table)
