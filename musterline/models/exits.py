"""Predict segment churn: which members are about to exit a segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.models.classifier import train_and_score
from musterline.models.features import with_behaviour_features
from musterline.operators.extracts import build_extract_index, number_valid_extracts
from musterline.operators.rows import filter_by_keys
from musterline.schemas import (
    ACTIVITY_TABLE,
    DONATIONS_TABLE,
    EXTRACT_KEY,
    EXTRACTS_TABLE,
    MEMBER_KEY,
    SEGMENT_KEY,
)
from musterline.sources.scratch import materialize_lookup, materialize
from musterline.sources.tables import TableCatalog

# A recency bucket's exit rate is smoothed towards its segment's rate with this pseudo-count.
_SMOOTHING = 5
# Keeps rates away from 0 and 1, where the log odds are infinite.
_NUDGE = 0.01
_RECENCY_COLUMNS = ("days_since_gift", "days_since_action")


def predict_segment_exit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict the ``risk`` that each member of a segment's second-last extract is not in the last.

    The model trains on the previous transition, from the third-last extract to the second-last;
    the last extract only supplies the ``did_leave`` label. Members mostly exit when their latest
    gift or action ages out of the segment's time window, so the features are historical exit
    rates: per segment, and per weekly bucket of gift or action recency within the segment. The
    model and its quality metrics are saved in ``segment_exit``.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    examples = materialize(
        with_behaviour_features(
            _labelled_members(tables.read(EXTRACTS_TABLE)),
            tables.read(DONATIONS_TABLE),
            tables.read(ACTIVITY_TABLE),
        ).select(
            *MEMBER_KEY,
            "training",
            "label",
            *(_days_to_weeks(name).alias(name) for name in _RECENCY_COLUMNS),
        )
    )
    output_dir = f"{tables.folder}/segment_exit"
    scores = train_and_score(
        _with_exit_rates(examples), ["segment_odds", *_RECENCY_COLUMNS], output_dir
    )
    return scores.select(
        *MEMBER_KEY, F.col("label").alias("did_leave"), F.col("score").alias("risk")
    )


def _labelled_members(extracts: DataFrame) -> DataFrame:
    """Return members of the two extracts before the last, labelled true if absent from the next."""
    recent_extracts = materialize_lookup(
        number_valid_extracts(build_extract_index(extracts))
        .withColumn("back", F.col("steps") - F.col("step"))
        .filter((F.col("steps") >= 3) & (F.col("back") < 3))
    )
    presence_flags = F.array(*(F.bool_or(F.col("back") == lag) for lag in range(3)))
    return (
        filter_by_keys(extracts, recent_extracts, ["run_date"])
        .join(recent_extracts, EXTRACT_KEY)
        .groupBy(MEMBER_KEY)
        .agg(presence_flags.alias("seen"))
        .select("*", F.posexplode("seen").alias("back", "present"))
        .filter(F.col("present") & (F.col("back") > 0))
        .join(recent_extracts, [*SEGMENT_KEY, "back"])
        .select(
            *MEMBER_KEY,
            F.col("run_date").alias("as_of"),
            (F.col("back") == 2).alias("training"),
            (~F.get("seen", F.col("back") - 1)).alias("label"),
        )
    )


def _days_to_weeks(days_col: str) -> Column:
    return F.when(F.isnull(days_col), -1).otherwise(
        F.ceil(F.greatest(days_col, F.lit(0)) / 7)
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _with_exit_rates(examples: DataFrame) -> DataFrame:
    """Add ``segment_odds`` and target-encode each recency bucket as a log odds offset from it.

    Bucket rates are leave-one-out for training examples, to avoid leaking their labels.
    """
    training_df = examples.filter("training")
    count_exprs = (F.count("*").alias("members"), F.count_if("label").alias("leavers"))
    member_count = F.coalesce("members", F.lit(0))
    exit_count = F.coalesce("leavers", F.lit(0))
    segment_rate = F.col("rate")
    segment_rates = (
        training_df.groupBy(SEGMENT_KEY)
        .agg(*count_exprs)
        .select(
            *SEGMENT_KEY,
            ((exit_count + _NUDGE) / (member_count + 2 * _NUDGE)).alias("rate"),
        )
    )
    df = examples.join(materialize_lookup(segment_rates), SEGMENT_KEY).withColumn(
        "segment_odds", _log_odds(segment_rate)
    )
    own_count = F.col("training").cast("int")
    own_exit = (F.col("training") & F.col("label")).cast("int")
    bucket_rate = (exit_count - own_exit + _SMOOTHING * segment_rate) / (
        member_count - own_count + _SMOOTHING
    )
    for recency_col in _RECENCY_COLUMNS:
        bucket_key = [*SEGMENT_KEY, recency_col]
        df = (
            df.join(
                materialize_lookup(training_df.groupBy(bucket_key).agg(*count_exprs)),
                bucket_key,
                "left",
            )
            .withColumn(recency_col, _log_odds(bucket_rate) - F.col("segment_odds"))
            .drop("members", "leavers")
        )
    return df.drop("rate")
