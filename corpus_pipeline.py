"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves its input columns,
regardless of their names. All stages accept empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.llm.batches import with_small_arrow_batches
from musterline.llm.decontamination import drop_contaminated
from musterline.llm.near_duplicates import drop_near_duplicates
from musterline.llm.packing import tokenize_and_chunk, pack_chunks
from musterline.llm.pii import fit_detector, redact_pii
from musterline.llm.pii_examples import generate_synthetic_examples
from musterline.llm.quality_rules import drop_outliers
from musterline.llm.queries import read_table
from musterline.session import build_session
from musterline.sources.files import short_lived_folders
from musterline.sources.scratch import create_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source."""
    return drop_outliers(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, plus all rows with a null id."""
    return drop_near_duplicates(with_small_arrow_batches(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Null texts are kept."""
    return drop_contaminated(
        with_small_arrow_batches(docs), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute n_chars. Null texts stay null."""
    redacted_df = redact_pii(
        with_small_arrow_batches(docs), fit_detector(generate_synthetic_examples(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token id chunks with checksum and position. A null text yields only the EOS token."""
    chunks_df = tokenize_and_chunk(with_small_arrow_batches(docs))
    return pack_chunks(chunks_df).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each result to the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with short_lived_folders():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Clean, deduplicate, redact and pack a corpus.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
