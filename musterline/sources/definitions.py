"""Segment definitions and their run statuses, which are stored separately.

Definitions are owned by the application that edits segments, so every run reads the current
export, and writing a status never modifies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampType

from musterline.functions.predicates import null_as_false
from musterline.schemas import (
    DEFINITIONS_TABLE,
    PRIMARY_KEYS,
    STATUS_COLUMNS,
    get_table_schema,
)

_DEFINITION_KEY = PRIMARY_KEYS[DEFINITIONS_TABLE]


def get_status_schema(id_type: DataType) -> StructType:
    """Return the schema of a stored status, which overrides exported ones up to ``outranks``."""
    definition_schema = get_table_schema(DEFINITIONS_TABLE, id_type)
    fields = [definition_schema[name] for name in _DEFINITION_KEY + STATUS_COLUMNS]
    return StructType(fields).add("outranks", TimestampType())


def to_stored_statuses(updates: DataFrame, definitions: DataFrame) -> DataFrame:
    """Convert ``updates`` of defined segments to stored statuses that override ``definitions``."""
    exported_timestamps = definitions.select(
        *_DEFINITION_KEY, F.col("status_at").alias("outranks")
    )
    return updates.join(exported_timestamps, _DEFINITION_KEY).select(
        *_DEFINITION_KEY,
        *STATUS_COLUMNS,
        F.greatest("outranks", "status_at").alias("outranks"),
    )


def with_stored_statuses(definitions: DataFrame, statuses: DataFrame) -> DataFrame:
    """Apply the stored ``statuses`` to ``definitions``, except where a definition's is newer."""
    stored_statuses = statuses.select(
        *_DEFINITION_KEY, F.struct(*STATUS_COLUMNS, "outranks").alias("stored")
    )
    use_stored = F.isnotnull("stored") & ~null_as_false(
        F.col("status_at") > F.col("stored.outranks")
    )
    merged_columns = {
        c: F.when(use_stored, F.col("stored")[c]).otherwise(F.col(c))
        for c in STATUS_COLUMNS
    }
    return (
        definitions.join(stored_statuses, _DEFINITION_KEY, "left")
        .withColumns(merged_columns)
        .select(definitions.columns)
    )


def get_latest_definitions(definitions: DataFrame) -> DataFrame:
    """Return the most recently updated definition of each segment."""
    latest = F.max_by(F.struct("*"), F.struct("updated_at")).alias("definition")
    return definitions.groupBy(_DEFINITION_KEY).agg(latest).select("definition.*")
