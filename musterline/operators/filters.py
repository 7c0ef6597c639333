"""Execute the SQL filters stored in segment definitions.

Stored SQL is trusted code. Anything other than a single complete query is rejected, but this is
not a sandbox, and each filter is responsible for selecting only its own tenant's supporters.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial
from itertools import batched
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DataType, StringType

from musterline.operators.candidates import Candidates, CandidateSource
from musterline.operators.rows import union_all
from musterline.schemas import SEGMENT_KEY, build_schema
from musterline.session import (
    run_concurrently,
    bind_to_session,
    create_isolated_session,
)
from musterline.sources.scratch import dataframe_from_rows, create_scratch_folder

# Adaptive query execution replans the whole union after each stage, so a single union of all
# filters is slow, while one job per filter incurs commit overhead for every filter.
FILTERS_PER_JOB = 6

# Substrings of Spark error messages that indicate a cancelled job or lost executors.
_CLUSTER_FAULT_MARKERS = (
    "SPARK_JOB_CANCELLED",
    "SparkContext was shut down",
    "ExecutorLostFailure",
    "FetchFailedException",
    "TaskResultLost",
)
# SQLSTATE class for data exceptions (invalid values).
_DATA_ERROR_SQLSTATE_CLASS = "22"

# Pin these settings so that stored SQL behaves the same regardless of the caller's session.
_SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.caseSensitive": "false",
}

log = logging.getLogger(__name__)


def create_sql_session(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> SparkSession:
    """Create an isolated session in UTC and ANSI mode with ``tables`` registered as temp views.

    Register functions on the returned session to make them available to stored SQL.
    """
    session = create_isolated_session(spark, _SQL_SETTINGS)
    for name, df in tables.items():
        bind_to_session(session, df).createOrReplaceTempView(name)
    return session


def resolve_filter(
    session: SparkSession, text: str | None, columns: str = "*"
) -> DataFrame:
    """Select ``columns`` from the query in ``text``, raising if it is not a single valid query.

    Parsing the text on its own rejects bare table names and fragments that close the enclosing
    parentheses and continue after them. Resolving it as a subquery rejects commands, which Spark
    would execute eagerly. The newlines stop a trailing comment from hiding the closing parenthesis.
    """
    session._jsparkSession.sessionState().sqlParser().parsePlan(text or "")
    return session.sql(f"SELECT {columns} FROM (\n{text}\n)")


def make_sql_candidate_source(session: SparkSession) -> CandidateSource:
    """Return a candidate source that runs each segment's SQL in ``session``."""
    return lambda work, attempt: evaluate_filters(session, work)


def filters_in_order(work: DataFrame) -> list[Row]:
    """Collect each segment's key and SQL in submission order, each tenant's latest edit first."""
    filters = work.select(
        *SEGMENT_KEY, "position", "filter_generated_sql"
    ).toLocalIterator()
    return sorted(filters, key=lambda item: (item.position, item.nonprofit_id))


def evaluate_filters(session: SparkSession, work: DataFrame) -> Candidates:
    """Run each work item's SQL once and write the resulting ids with their tenant and segment.

    Duplicates and null ids are preserved. A filter that fails to parse, resolve or execute
    produces a failure record and no rows. Filters run as concurrent unions in processing order;
    if a union fails, its filters are retried individually to isolate the failure. Storage and
    executor faults are not attributed to a filter and are raised so the run can be restarted.
    """
    spark = work.sparkSession
    evaluation = _FilterEvaluation(
        session, work.schema["segment_id"].dataType, create_scratch_folder(spark)
    )
    evaluation.run(filters_in_order(work), FILTERS_PER_JOB)
    return evaluation.result(spark)


class _FilterEvaluation:
    """Run a list of filters, tracking their output paths and failures."""

    def __init__(self, session: SparkSession, id_type: DataType, folder: str) -> None:
        self.session = session
        self.id_type = id_type
        self.folder = folder
        self.written: list[str] = []
        self.failures: list[tuple] = []

    def run(self, filters: Iterable[Row], per_job: int) -> None:
        """Run ``filters`` and write their results, with up to ``per_job`` filters per Spark job."""
        jobs = [
            partial(self._run_together, batch) for batch in batched(filters, per_job)
        ]
        run_concurrently(self.session, jobs)

    def result(self, spark: SparkSession) -> Candidates:
        """Return the written rows and recorded failures as DataFrames bound to ``spark``."""
        key_fields = dict(nonprofit_id=self.id_type, segment_id=self.id_type)
        reader = spark.read.schema(
            build_schema(**key_fields, supporter_id=self.id_type)
        )
        failures = dataframe_from_rows(
            spark, self.failures, build_schema(**key_fields, error_details=StringType())
        )
        return Candidates(reader.parquet(*self.written), failures)

    def _run_together(self, batch: Iterable[Row]) -> None:
        resolved = {}
        for item in batch:
            try:
                resolved[item] = self._resolve(item)
            except (PySparkException, Py4JJavaError) as error:
                self._fail(item, error)
        if not resolved:
            return
        path = f"{self.folder}/{uuid4().hex}"
        try:
            union_all(resolved.values()).write.parquet(path)
            self.written.append(path)
        except (PySparkException, Py4JJavaError) as error:
            if _is_cluster_fault(self.session, error):
                raise
            if len(resolved) > 1:
                self.run(resolved, per_job=1)
            else:
                self._fail(next(iter(resolved)), error)

    def _resolve(self, item: Row) -> DataFrame:
        sql_type = self.id_type.simpleString()
        projection = (
            f"CAST({item.nonprofit_id} AS {sql_type}) AS nonprofit_id,"
            f" CAST({item.segment_id} AS {sql_type}) AS segment_id,"
            f" CAST(supporter_id AS {sql_type}) AS supporter_id"
        )
        return resolve_filter(self.session, item.filter_generated_sql, projection)

    def _fail(self, item: Row, error: Exception) -> None:
        message = _format_error(error)
        log.warning(
            "segment %s of tenant %s failed: %s",
            item.segment_id,
            item.nonprofit_id,
            message,
        )
        self.failures.append((item.nonprofit_id, item.segment_id, message))


def _is_cluster_fault(session: SparkSession, error: Exception) -> bool:
    """Return whether ``error`` is an infrastructure failure rather than a query or data error.

    Query and data errors are recognized by their Python exception class or SQLSTATE.
    """
    if not isinstance(error, Py4JJavaError):
        return False
    is_java_instance = partial(is_instance_of, session.sparkContext._gateway)
    cause = error.java_exception
    while cause is not None:
        sql_state = (
            is_java_instance(cause, "org.apache.spark.SparkThrowable")
            and cause.getSqlState()
        )
        if sql_state and sql_state.startswith(_DATA_ERROR_SQLSTATE_CLASS):
            return False
        if (
            is_java_instance(cause, "java.io.IOException")
            or sql_state
            and "READ_FILE" in cause.getCondition()
        ):
            return True
        cause = cause.getCause()
    return any(marker in _format_error(error) for marker in _CLUSTER_FAULT_MARKERS)


def _format_error(error: Exception) -> str:
    """Return the messages of the error and its causes, without JVM stack frames."""
    lines = (line for line in str(error).splitlines() if not line.startswith("\t"))
    return "\n".join(lines).strip() or type(error).__name__
