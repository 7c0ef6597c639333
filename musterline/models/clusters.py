"""Cluster supporters by behaviour to suggest new segments."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.models.features import with_totals
from musterline.schemas import ACTIVITY_TABLE, DONATIONS_TABLE, SUPPORTERS_TABLE
from musterline.session import run_concurrently
from musterline.sources.scratch import materialize
from musterline.sources.tables import TableCatalog

# k-means converges to a local optimum, so keep the best of several random initializations.
STARTS = 4
# Initial iteration limit. A fit that does not converge is rerun with four times the limit.
FIRST_ITERATIONS = 100

_TOTAL_COLUMNS = ["gifts", "total_cents", "actions"]


def discover_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, groups: int = 4
) -> DataFrame:
    """Return each supporter's giving and activity totals with their k-means ``cluster``.

    One model is fitted across all tenants. It trains on the distinct points, weighted by supporter
    count, as there are far fewer of them than supporters. The model is saved in
    ``behaviour_groups`` for use by ``assign_clusters``.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    totals = materialize(
        with_totals(
            tables.read(SUPPORTERS_TABLE),
            tables.read(DONATIONS_TABLE),
            tables.read(ACTIVITY_TABLE),
        ).select("supporter_id", "nonprofit_id", *_TOTAL_COLUMNS)
    )
    points = _with_feature_vector(materialize(totals.groupBy(_TOTAL_COLUMNS).count()))
    if points.count() < 2:
        return totals.withColumn("cluster", F.lit(0))
    fit_tasks = [
        partial(_fit_to_convergence, points, groups, seed) for seed in range(STARTS)
    ]
    models = run_concurrently(spark, fit_tasks)
    model_path = f"{tables.folder}/behaviour_groups"
    min(models, key=lambda model: model.summary.trainingCost).write().overwrite().save(
        model_path
    )
    return assign_clusters(totals, model_path)


def assign_clusters(totals: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's nearest ``cluster`` by ``gifts``, ``total_cents`` and ``actions``."""
    return (
        KMeansModel.load(model_path)
        .transform(_with_feature_vector(totals))
        .drop("features")
    )


def _fit_to_convergence(points: DataFrame, groups: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=groups, weightCol="count", predictionCol="cluster", tol=1e-3, seed=seed
    )
    max_iter = FIRST_ITERATIONS
    while (
        model := kmeans.setMaxIter(max_iter).fit(points)
    ).summary.numIter >= max_iter:
        max_iter *= 4
    return model


def _with_feature_vector(totals: DataFrame) -> DataFrame:
    features = F.array(
        F.log1p("gifts"), F.log1p(F.col("total_cents") / 100), F.log1p("actions")
    )
    return totals.withColumn("features", array_to_vector(features))
