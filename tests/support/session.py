"""SparkSession setup and job metrics helpers for tests."""

from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from musterline.session import build_session


def create_local_session(checkpoint_dir: str) -> SparkSession:
    """Create a local session with cluster-like task retries and a non-UTC time zone.

    Results must not depend on the session time zone.
    """
    spark = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.checkpoint.dir": checkpoint_dir,
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def count_shuffled_rows(spark, job_ids):
    """Return the total number of shuffle records written by the given jobs."""
    sc = spark.sparkContext
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    store = sc._jsc.sc().statusStore()
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


def count_shuffled_rows_by_task(spark, job_ids):
    """Yield the number of shuffle records written by each task of the given jobs."""
    sc = spark.sparkContext
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    store = sc._jsc.sc().statusStore()
    for stage in map(store.lastStageAttempt, stage_ids):
        tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
        for index in range(tasks.size()):
            yield tasks.apply(
                index
            ).taskMetrics().get().shuffleWriteMetrics().recordsWritten()
