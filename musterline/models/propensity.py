"""Score supporters by their propensity to donate in the near future."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.predicates import null_as_false
from musterline.functions.times import utc_date
from musterline.models.classifier import train_and_score
from musterline.models.features import with_behaviour_features
from musterline.operators.gifts import is_gift
from musterline.schemas import (
    ACTIVITY_TABLE,
    DONATIONS_TABLE,
    SUPPORTER_KEY,
    SUPPORTERS_TABLE,
)
from musterline.sources.scratch import materialize
from musterline.sources.tables import TableCatalog


def score_giving_propensity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date = date(2023, 12, 1),
    months: int = 2,
) -> DataFrame:
    """Predict each supporter's probability, as of ``cutoff``, of giving within the next ``months``.

    The model trains on the preceding period, using only data received before the cutoff. ``gave``
    is the observed outcome. The model and its quality metrics are saved in ``propensity``.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    donations = tables.read(DONATIONS_TABLE)
    training_cutoff = F.add_months(F.lit(cutoff), -months)
    gift_date = utc_date("donated_at")
    received_before_cutoff = utc_date("received_at") < cutoff
    outcomes = (
        donations.filter(is_gift() & (gift_date >= training_cutoff))
        .groupBy(SUPPORTER_KEY)
        .agg(
            F.bool_or(received_before_cutoff & (gift_date < cutoff)).alias(
                "gave_before"
            ),
            F.bool_or(gift_date >= cutoff).alias("gave_after"),
        )
    )
    is_training = F.col("training")
    population = (
        tables.read(SUPPORTERS_TABLE)
        .select(
            *SUPPORTER_KEY,
            "created_at",
            F.explode(F.lit([True, False])).alias("training"),
        )
        .withColumn("as_of", F.when(is_training, training_cutoff).otherwise(cutoff))
        .filter(~null_as_false(utc_date("created_at") >= F.col("as_of")))
    )
    features = {
        "log_gifts": F.log1p("gifts"),
        "log_gifts_last_year": F.log1p("gifts_last_year"),
        "log_gifts_last_quarter": F.log1p("gifts_last_quarter"),
        "log_actions_last_month": F.log1p("actions_last_month"),
        "log_days_known": F.coalesce(
            F.log(F.date_diff("as_of", utc_date("created_at"))), F.lit(0)
        ),
        "undated": F.isnull("created_at").cast("int"),
    }
    label = null_as_false(
        F.when(is_training, F.col("gave_before")).otherwise(F.col("gave_after"))
    )
    examples = materialize(
        with_behaviour_features(population, donations, tables.read(ACTIVITY_TABLE))
        .join(outcomes, SUPPORTER_KEY, "left")
        .withColumns(features)
        .select(*SUPPORTER_KEY, "gifts", *features, "training", label.alias("label"))
    )
    scores = train_and_score(examples, list(features), f"{tables.folder}/propensity")
    return scores.select(
        "supporter_id",
        "nonprofit_id",
        F.col("gifts").alias("prior_gifts"),
        F.col("label").alias("gave"),
        "score",
    )
