"""Queries that run each operator with default parameters on a full table in a data directory.

Results are compact enough to compare between runs: texts, token ids and payloads are summarised as
counts and digests. Tables are stored as ``<name>.parquet``: documents (doc_id, text, lang, source),
labels (doc_id, quality), benchmark (item_id, text) and pages (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.llm import chat
from musterline.llm.decontamination import find_contamination
from musterline.llm.html_text import extract_main_text
from musterline.llm.language import fit_language_model, identify_language
from musterline.llm.near_duplicates import find_duplicate_clusters
from musterline.llm.packing import tokenize_and_chunk, pack_chunks
from musterline.llm.pii import find_pii, fit_detector
from musterline.llm.pii_candidates import STRICT_PII_TYPES
from musterline.llm.pii_examples import generate_synthetic_examples
from musterline.llm.quality_model import document_statistics, fit_quality_model
from musterline.llm.quality_rules import evaluate_documents
from musterline.llm.warc import read_captures, write_archive
from musterline.sources.scratch import materialize, create_scratch_folder

MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def audit_chat_format(events: DataFrame) -> DataFrame:
    """Format an event log as conversations, materialize them, and summarise each one as read back.

    turns_sha256 hashes each turn's role and text, each followed by a newline. loss_sha256 hashes
    the text selected by the loss mask. Only multi-part conversations are shuffled to compute them.
    """
    formatted_df = materialize(chat.format_conversations(events))
    formatted = F.col("formatted")
    newline = F.lit("\n")
    turn_texts = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    parts_df = formatted_df.withColumn("turns", chat.parse_turns(formatted)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(turn_texts, "").alias("said"),
        chat.extract_loss_text(formatted, F.col("loss_spans")).alias("learned"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "part",
        ((F.col("part") == 0) & (formatted_df["n_turns"] < chat.TURNS_PER_PART)).alias(
            "is_whole"
        ),
    )

    def concat_parts(col_name: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", col_name)))[
            col_name
        ]
        return F.array_join(sorted_parts, "").alias(col_name)

    multipart_df = (
        parts_df.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns"),
            concat_parts("said"),
            concat_parts("learned"),
            F.sum("formatted_chars"),
        )
    )
    conversations = (
        parts_df.filter("is_whole").drop("part", "is_whole").union(multipart_df)
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_holdout(4, 2)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).drop("text", "lang")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a fifth of the labels."""
    statistics_df = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", _is_holdout(5, 0), document_statistics().alias("statistics")
        )
    )
    labels = (
        read_table(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    )
    statistics = F.col("statistics")
    model = fit_quality_model(
        statistics_df.filter("NOT held_out").join(labels, "doc_id"), statistics
    )
    scored_df = statistics_df.select(
        "doc_id", "held_out", model.score(statistics).alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    chunks = tokenize_and_chunk(read_table(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and with which items."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read each back via the index, and summarise its record."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = create_scratch_folder(spark)
    write_archive(pages, archive_dir)
    return read_captures(pages, archive_dir).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's strict PII matches, and list all spans as kind:start:end."""
    docs = read_table(spark, data_dir, "documents")
    pii_df = find_pii(docs, fit_detector(generate_synthetic_examples(docs)))
    strict_spans = F.filter("spans", lambda span: span["certain"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return pii_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in STRICT_PII_TYPES),
        F.sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def _is_holdout(num_buckets: int, holdout_bucket: int) -> Column:
    """Return whether doc_id hashes to ``holdout_bucket``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_buckets)
        .eqNullSafe(holdout_bucket)
        .alias("held_out")
    )
