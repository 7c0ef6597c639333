"""Jobs that export membership to downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.predicates import is_contactable, is_not_deleted
from musterline.functions.text import normalize_email
from musterline.operators.membership import collect_segments_by_supporter
from musterline.operators.rows import filter_by_keys
from musterline.schemas import (
    DEFINITIONS_TABLE,
    MEMBER_KEY,
    READ_MEMBERSHIP_TABLE,
    SEGMENT_KEY,
    SUPPORTER_KEY,
    SUPPORTERS_TABLE,
)
from musterline.sources.partitioned import rebalance_for_write
from musterline.sources.scratch import materialize_lookup
from musterline.sources.tables import TableCatalog

# RFC 4180 quoting. Spark's defaults would escape with backslashes and trim the values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so cap the file size.
ROWS_PER_FILE = 1_000_000


def export_segment_audiences(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each segment's contactable members as CSV under ``audiences`` and read them back.

    The output is partitioned by tenant and segment. Each export fully overwrites the previous one,
    so supporters who have since opted out are removed.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    contacts = (
        tables.read(SUPPORTERS_TABLE)
        .filter(is_contactable())
        .select(*SUPPORTER_KEY, normalize_email().alias("email"), "full_name")
        .filter(F.col("email") != "")
    )
    audiences = (
        collect_segments_by_supporter(tables.read(READ_MEMBERSHIP_TABLE))
        .join(contacts, SUPPORTER_KEY)
        .withColumn("segment_id", F.explode("segment_ids"))
        .select(*MEMBER_KEY, "email", "full_name")
    )
    path = f"{tables.folder}/audiences"
    (
        rebalance_for_write(audiences, SEGMENT_KEY)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE)
        .option("partitionOverwriteMode", "static")
        .partitionBy(*SEGMENT_KEY)
        .csv(path)
    )
    exported = (
        spark.read.schema(audiences.schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(path)
    )
    return exported.select(audiences.columns).fillna({"full_name": ""})


def supporter_segment_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write ``supporter_segment_index``, listing each supporter's live segments in their tenant."""
    tables = TableCatalog(spark, data_dir, work_dir)
    definitions = tables.read(DEFINITIONS_TABLE).filter(is_not_deleted())
    live_segments = materialize_lookup(
        definitions.select("nonprofit_id", F.col("segments_id").alias("segment_id"))
    )
    memberships = collect_segments_by_supporter(
        filter_by_keys(tables.read(READ_MEMBERSHIP_TABLE), live_segments, SEGMENT_KEY)
    )
    index = (
        tables.read(SUPPORTERS_TABLE)
        .join(memberships, SUPPORTER_KEY, "left")
        .withColumn("segment_ids", F.coalesce("segment_ids", F.array()))
        .withColumn("segment_count", F.array_size("segment_ids"))
        .select("supporter_id", "nonprofit_id", "segment_ids", "segment_count")
    )
    return tables.save("supporter_segment_index", index)
