"""Run preparation and ad hoc query jobs that do not modify membership."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from musterline.operators.catalog import (
    to_work_items,
    eligible_segments,
    select_active_tenants,
)
from musterline.operators.filters import evaluate_filters, create_sql_session
from musterline.operators.rows import union_all
from musterline.plans.run import read_filter_tables
from musterline.schemas import (
    CONTROL_TABLE,
    DEFINITIONS_TABLE,
    MEMBERSHIP_TABLES,
    SEGMENT_KEY,
    TABLES,
    TENANT_KEY,
    TENANTS_TABLE,
)
from musterline.session import run_concurrently, bind_to_session
from musterline.sources import files
from musterline.sources.tables import TableCatalog
from musterline.sources.warehouse import ParquetWarehouse

WAREHOUSE_TABLES = (TENANTS_TABLE, CONTROL_TABLE, DEFINITIONS_TABLE, *MEMBERSHIP_TABLES)

LAPSED_GIVERS_SQL = """
SELECT nonprofit_id,
       supporter_id,
       count(*) AS gifts,
       coalesce(sum(amount_cents), 0) AS total_cents,
       max(donated_at) AS last_gift_at
FROM (
    SELECT DISTINCT donation_id, nonprofit_id, supporter_id, amount_cents, donated_at
    FROM donations
    WHERE status = :status AND supporter_id IS NOT NULL
)
GROUP BY nonprofit_id, supporter_id
HAVING max(donated_at) < :cutoff
"""
LAPSED_GIVERS_PARAMS = {
    "status": "paid",
    "cutoff": datetime(2023, 8, 1, tzinfo=timezone.utc),
}


def active_tenants(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    allow_list: Collection[int] | None = None,
) -> DataFrame:
    """Return the active tenants in ``allow_list`` (default: all tenants with a control row)."""
    tables = TableCatalog(spark, data_dir, work_dir)
    tenants = tables.read(TENANTS_TABLE)
    if allow_list is None:
        return select_active_tenants(tenants, tables.read(CONTROL_TABLE))
    return select_active_tenants(
        tenants.filter(F.col("nonprofit_id").isin(*allow_list))
    )


def plan_segment_work(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the segments a run would process, with their mode and position within the tenant."""
    tables = TableCatalog(spark, data_dir, work_dir)
    work = eligible_segments(tables.read(DEFINITIONS_TABLE))
    return work.select(*SEGMENT_KEY, "segment_name", "prior_status", "mode", "position")


def run_adhoc_select(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    query: str = LAPSED_GIVERS_SQL,
    params: Mapping[str, object] = LAPSED_GIVERS_PARAMS,
) -> DataFrame:
    """Run ``query`` against the tables in ``data_dir`` to preview an audience before saving it.

    ``params`` are bound to the ``:name`` parameter markers, never interpolated into the SQL. The
    default query finds donors whose last paid donation is older than a cutoff.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    file_names = files.list_folder(spark, data_dir)
    inputs = {
        name: tables.read(name) for name in TABLES if f"{name}.parquet" in file_names
    }
    return bind_to_session(
        spark, create_sql_session(spark, inputs).sql(query, args=dict(params))
    )


def evaluate_stored_filters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the rows of every stored filter, eligible or not; save errors to ``failed_filters``."""
    tables = TableCatalog(spark, data_dir, work_dir)
    definitions = tables.read(DEFINITIONS_TABLE)
    work = to_work_items(definitions.filter(F.col("filter_generated_sql").isNotNull()))
    candidates = evaluate_filters(
        create_sql_session(spark, read_filter_tables(tables)), work
    )
    tables.save("failed_filters", candidates.failures.coalesce(1))
    return candidates.rows


def import_warehouse_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy the five warehouse tables to ``work_dir`` and return per-tenant stats for the copies.

    All sources are validated against their declared schemas before any copy is overwritten.
    """
    warehouse = ParquetWarehouse(spark, data_dir, work_dir)
    run_concurrently(
        spark, [partial(warehouse.exported, name) for name in WAREHOUSE_TABLES]
    )
    imported_dfs = run_concurrently(
        spark, [partial(warehouse.import_table, name) for name in WAREHOUSE_TABLES]
    )
    return union_all(map(_profile_table_by_tenant, WAREHOUSE_TABLES, imported_dfs))


def _profile_table_by_tenant(table: str, rows: DataFrame) -> DataFrame:
    null_cells = sum(F.isnull(name).cast("long") for name in rows.columns)
    timestamp_cols = [
        field.name for field in rows.schema if field.dataType == TimestampType()
    ]
    latest_timestamp = F.array_max(F.array(*timestamp_cols).cast("array<timestamp>"))
    return rows.groupBy(F.lit(table).alias("table_name"), *TENANT_KEY).agg(
        F.count("*").alias("row_count"),
        F.sum(null_cells).alias("null_cells"),
        F.max(latest_timestamp).alias("latest_at"),
    )
