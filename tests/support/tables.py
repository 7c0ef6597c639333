"""Helpers for writing Parquet test tables and comparing results as Python rows."""

from collections import Counter
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from musterline.schemas import ID_TYPE, TABLES, get_table_schema


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)


def add_file(data_dir, table, rows, id_type=ID_TYPE):
    """Append ``rows`` to a table as a new Parquet file. Omitted columns are null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(get_table_schema(table, id_type))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{uuid4().hex}.parquet"
    )


def write_tables(data_dir, id_type=ID_TYPE, **tables):
    """Write the given tables, create all others empty, and return the directory path."""
    for table in TABLES:
        add_file(data_dir, table, tables.get(table, []), id_type)
    return str(data_dir)


def load_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
    return connection


def records(df: DataFrame):
    return df.toArrow().to_pylist()


def to_multiset(rows):
    """Convert a DataFrame, or a list of dicts or tuples, to a multiset of comparable tuples."""
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(tuple(map(_to_comparable, row)) for row in values)


def _to_comparable(value):
    if isinstance(value, float):
        return f"{value:.9g}"
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert (
        actual == expected
    ), f"surplus {extra.most_common(5)}, missing {missing.most_common(5)}"


def assert_matches_sql(df, sql_file, data_dir):
    expected = connect_duckdb(data_dir).sql(sql_file.read_text(encoding="utf-8"))
    assert df.columns == expected.columns
    assert_same_rows(df, expected.fetchall())


def find_sql_files():
    """Return the paths of the reference SQL files, keyed by job name."""
    package_dir = Path(__file__).parents[2] / "musterline"
    return {file.stem: file for file in sorted(package_dir.glob("*/sql/*.sql"))}


def make_filter_sql(*ids):
    """Build filter SQL that returns exactly ``ids``."""
    if not ids:
        return "SELECT 0 AS supporter_id WHERE 1 = 0"
    values = ", ".join(f"({'NULL' if value is None else value})" for value in ids)
    return f"SELECT supporter_id FROM (VALUES {values}) AS listed (supporter_id)"


def definition(segment, sql, status="updated", tenant=1, **overrides):
    return {
        "nonprofit_id": tenant,
        "segments_id": segment,
        "filter_generated_sql": sql,
        "list": "[1]",
        "status": status,
        **overrides,
    }


def member(segment, supporter, deleted=False, tenant=1, **overrides):
    return {
        "nonprofit_id": tenant,
        "segment_id": segment,
        "supporter_id": supporter,
        "deleted": deleted,
        **overrides,
    }


def get_member_ids(membership_df, segment, tenant=1):
    """Return a segment's sorted supporter IDs, including duplicates and soft-deleted rows."""
    segment_df = membership_df.where(
        f"nonprofit_id = {tenant} AND segment_id = {segment}"
    )
    return sorted(row.supporter_id for row in segment_df.collect())
