"""Train a binary classifier on an earlier period and evaluate it on a later one."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterline.sources.scratch import materialize, write_and_reload

_SCORE_BINS = 10_000


def train_and_score(
    examples: DataFrame, feature_cols: list[str], output_dir: str
) -> DataFrame:
    """Fit on the ``training`` examples and return the rest with the probability of a true ``label``.

    Identical examples are aggregated into weighted rows, so the regression iterates over far fewer
    rows. The model is saved in ``output_dir`` and reloaded for scoring. The scores and a one-row
    ``quality`` table are written there too. ``examples`` is read twice.
    """
    training_df = materialize(
        examples.filter("training")
        .unionByName(_prior_examples(examples, feature_cols), allowMissingColumns=True)
        .groupBy(*feature_cols, F.col("label").cast("double"))
        .count()
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(training_df).write().overwrite().save(
        f"{output_dir}/model"
    )

    predictions = PipelineModel.load(f"{output_dir}/model").transform(
        examples.filter(~F.col("training"))
    )
    score = vector_to_array(F.col("probability"))[1].alias("score")
    scores = write_and_reload(
        predictions.select(*examples.columns, score).drop(*feature_cols),
        f"{output_dir}/scores",
    )
    write_and_reload(quality(scores), f"{output_dir}/quality")
    return scores


def quality(scores: DataFrame) -> DataFrame:
    """Compute row count, positive rate, mean score and ROC AUC from a histogram of the scores."""
    bins = scores.groupBy(F.floor(F.col("score") * _SCORE_BINS).alias("bin")).agg(
        F.count_if("label").cast("double").alias("yes"),
        F.count_if(~F.col("label")).cast("double").alias("no"),
        F.sum("score").alias("score"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("bin")) - F.col("no") / 2
    positives, negatives = F.sum("yes"), F.sum("no")
    return bins.withColumn("wins", F.col("yes") * negatives_below).agg(
        F.coalesce(positives + negatives, F.lit(0)).cast("long").alias("rows"),
        F.try_divide(positives, positives + negatives).alias("share"),
        F.try_divide(F.sum("score"), positives + negatives).alias("mean_score"),
        F.try_divide(F.sum("wins"), positives * negatives).alias("area_under_roc"),
    )


def _prior_examples(examples: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Build one all-zero example per class, so training works even if the data lacks a class."""
    priors = examples.sparkSession.range(2, numPartitions=1)
    return priors.withColumns(
        {"label": F.col("id") == 1, **dict.fromkeys(feature_cols, F.lit(0))}
    )
