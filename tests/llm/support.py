"""Synthetic text and tables for the text operator tests."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.tables import records

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po ve da".split(),
    "bb": "sch ung ber ei tz ach pf ö keit ü".split(),
    "cc": "ция ло ва ни ст ко про ы ен же".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "x",
    "\x00  🙂﻿",
    "y" * 300_000,
    "go on " * 50_000,
]

_ID, _TEXT = pa.int64(), pa.string()
_SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "labels": {"doc_id": _ID, "quality": pa.int32()},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
}


def words(count, seed, language="aa"):
    rng = Random(f"{language}/{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(count, seed, language="aa"):
    tokens = words(count, seed, language)
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )


def table(name, rows):
    """Build an Arrow table with the named schema. Omitted trailing columns are null."""
    fields = _SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(table(name, rows)).coalesce(2)


def write_corpus(folder, **tables):
    for name in _SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), f"{folder}/{name}.parquet")
    return str(folder)


def by_sql(sql, folder):
    connection = duckdb.connect()
    for name in _SCHEMAS:
        connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
    return connection.sql(sql).fetchall()


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with those operators use, plus one with a dotted name."""
    return df.withColumns(
        dict.fromkeys([*column_names, "found", "count", "a.b"], F.lit("extra"))
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in records(df)}
