"""Filter out documents that are statistical outliers for their language and source.

Two fixed rules reject documents that are too short or too repetitive to evaluate. The rest are
scored by Mahalanobis distance under a robust estimate of their cohort's distribution, so that
outliers cannot skew the estimate. Only built-in Spark functions are used, and scoring relies solely
on per-document counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.llm.frames import broadcast_if_small, unique_column_name, text_or_empty
from musterline.llm.robust_covariance import (
    chi_squared_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from musterline.sources.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each feature expression to the standard deviation expected even in a homogeneous cohort.
_FEATURE_MIN_STDDEVS = {
    "ln((word_chars + 1) / (n_words + 1))": 0.08,
    "sqrt(n_symbols / (word_chars + 1))": 0.03,
    "sqrt(n_uncommon / (word_chars + 1))": 0.08,
    "sqrt(n_dup_lines / (n_lines + 5))": 0.15,
    "sqrt(n_repeat_words / (n_words + 1))": 0.15,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept.

    A document below ``min_words`` or above ``max_repeat_percent`` is rejected outright. Otherwise
    it is compared with the documents that match it on all ``cohort`` columns. Trailing columns are
    dropped until the cohort has at least ``min_cohort`` documents. A normal distribution is fitted
    to the most central ``support`` fraction of the cohort, and the document must lie within the
    ellipsoid that holds the ``coverage`` fraction of that distribution.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    cohort: tuple[str, ...] = ("lang", "source")
    min_cohort: int = 50
    support: float = 0.6
    coverage: float = 0.9999


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``key_col``, ``COUNT_COLUMNS``, base_failed, kept and the robust distance for each row.

    Words are delimited by ASCII whitespace. n_symbols counts ``#*$%&|<>``, n_dup_lines counts
    non-blank lines that duplicate an earlier line, and n_repeat_words counts words in any trigram
    that occurs more than once. A null text has no words. A null language or source is a regular
    cohort value, and keys may be null or duplicated. Texts are deduplicated before fitting, so
    copies cannot dominate a cohort. The distance is null for rows that fail a fixed rule.
    """
    evaluated_df = _apply_rules(docs, rules, text_col, F.col(key_col).alias("key"))
    return evaluated_df.select(
        F.col("key").alias(key_col), *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_outliers(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, unchanged. No key column is required."""
    join_key = unique_column_name(docs, "listed")
    rejected_df = (
        _apply_rules(docs, rules, text_col)
        .filter("NOT kept")
        .select(F.col("content").alias(join_key))
    )
    return docs.join(
        broadcast_if_small(rejected_df.distinct()),
        _content_key(rules, text_col) == F.col(join_key),
        "anti",
    )


def _cohort_hashes(rules: QualityRules) -> list[Column]:
    """Return the hashes of a document's cohorts, from the most specific to the whole corpus."""
    values = [F.col(name).cast("string") for name in rules.cohort]
    depths = range(len(values), -1, -1)
    return [
        F.xxhash64(F.to_json(F.array(F.lit(""), *values[:depth]))) for depth in depths
    ]


def _content_key(rules: QualityRules, text_col: str) -> Column:
    """Return the key that determines a document's result: cohort hash, text hash and byte length."""
    text = text_or_empty(text_col)
    return F.struct(_cohort_hashes(rules)[0], F.xxhash64(text), F.octet_length(text))


def _apply_rules(
    docs: DataFrame, rules: QualityRules, text_col: str, *passthrough_cols: Column
) -> DataFrame:
    texts_df = docs.select(
        *passthrough_cols,
        _content_key(rules, text_col).alias("content"),
        F.array(*_cohort_hashes(rules)).alias("cohorts"),
        text_or_empty(text_col).alias("text"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    counts_df = materialize(_compute_text_counts(texts_df)).withColumns(
        {
            "base_failed": (F.col("n_words") < rules.min_words) | too_repetitive,
            "x": F.array(*map(F.expr, _FEATURE_MIN_STDDEVS)),
            "own_cohort": F.col("cohorts")[0],
        }
    )
    passes_base_rules = ~F.col("base_failed")
    deduplicated_df = (
        counts_df.filter(passes_base_rules).select("cohorts", "content", "x").distinct()
    )
    points = materialize(deduplicated_df.drop("content"))
    estimates = fit_robust_covariance(
        points.select(F.explode("cohorts").alias("cohort"), "x"),
        list(_FEATURE_MIN_STDDEVS.values()),
        rules.support,
    )
    num_features = len(_FEATURE_MIN_STDDEVS)
    reference_estimates = _select_reference_cohorts(points, rules).join(
        estimates, "cohort"
    )
    max_distance = chi_squared_quantile(rules.coverage, num_features) ** 0.5
    return (
        counts_df.join(
            broadcast_if_small(reference_estimates, 8 * (num_features + 2) ** 2),
            "own_cohort",
            "left",
        )
        .withColumn(
            "distance",
            F.when(
                passes_base_rules,
                F.round(F.sqrt(squared_mahalanobis_distance(num_features)), 6),
            ),
        )
        .withColumn("kept", passes_base_rules & (F.col("distance") <= max_distance))
    )


def _select_reference_cohorts(points: DataFrame, rules: QualityRules) -> DataFrame:
    """Map each own_cohort to the most specific enclosing cohort that is large enough."""
    group_counts = points.groupBy("cohorts").count()
    hierarchy_df = group_counts.select(
        F.col("cohorts")[0].alias("own_cohort"),
        "count",
        F.posexplode("cohorts").alias("widening", "cohort"),
    )
    cohort_sizes = hierarchy_df.groupBy("cohort").agg(F.sum("count").alias("size"))
    return (
        hierarchy_df.join(cohort_sizes, "cohort")
        .filter(
            (F.col("size") >= rules.min_cohort)
            | (F.col("widening") == len(rules.cohort))
        )
        .groupBy("own_cohort")
        .agg(F.min_by("cohort", "widening").alias("cohort"))
    )


def _compute_text_counts(df: DataFrame) -> DataFrame:
    """Replace the text column with its count columns.

    Each word trigram is packed into one integer (hash in the high bits, position in the low bits),
    because integers sort much faster than strings. Only trigrams with a repeated hash are then
    compared as strings. Each intermediate array is referenced more than once in the following step,
    which prevents Spark from inlining it there.
    """
    trigram_sql = "words[i], words[i + 1], words[i + 2]"
    position_sql = "int(code & 2147483647)"
    intermediate_exprs = {
        "parts": r"split(regexp_replace(text, '[\\t-\\r]', ' '), ' ')",
        "words": "array_remove(parts, '')",
        "lines": r"filter(split(text, '\n'), line -> line RLIKE '\\S')",
        "codes": f"""if(size(words) < 3, array(), sort_array(transform(
            sequence(0, size(words) - 3), i -> shiftleft(xxhash64({trigram_sql}), 31) | i)))""",
        "suspects": f"""transform(filter(codes, (code, k) ->
            shiftright(code ^ get(codes, k - 1), 31) = 0
            OR shiftright(code ^ get(codes, k + 1), 31) = 0), code -> {position_sql})""",
        "runs": f"""sort_array(transform(suspects, i ->
            struct(concat_ws(' ', {trigram_sql}) AS run, i AS i)))""",
        "repeated": """filter(runs, (one, k) ->
            one.run = get(runs, k - 1).run OR one.run = get(runs, k + 1).run).i""",
    }
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(text) - size(parts) + 1",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_uncommon": r"regexp_count(text, '[\\p{Lu}0-9!?]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": """size(array_distinct(flatten(
            transform(repeated, i -> array(i, i + 1, i + 2)))))""",
    }
    passthrough_cols = [name for name in df.columns if name != "text"]
    for name, expression in intermediate_exprs.items():
        df = df.withColumn(name, F.expr(expression))
    return df.selectExpr(
        *passthrough_cols,
        *(f"bigint({sql}) AS {name}" for name, sql in count_exprs.items()),
    )
