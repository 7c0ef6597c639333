"""Membership history derived from successive extracts. Extracts with a null id are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterline.operators.extracts import (
    build_extract_index,
    number_valid_extracts,
    get_member_observations,
    get_membership_intervals,
    get_membership_transitions,
)
from musterline.schemas import (
    EXTRACTS_TABLE,
    MEMBER_KEY,
    SEGMENT_KEY,
    SUPPORTER_KEY,
    TENANT_KEY,
)
from musterline.sources.scratch import materialize_lookup, materialize
from musterline.sources.tables import TableCatalog


def membership_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write ``membership_history`` with one row per continuous membership interval (SCD Type 2).

    ``valid_to`` is the date of the first extract without the supporter, or null for a current
    member.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    observations, extract_calendar = _read_member_observations(tables)
    history = (
        get_membership_intervals(observations)
        .join(
            _select_step_dates(extract_calendar, "start", "valid_from"),
            [*SEGMENT_KEY, "start"],
        )
        .join(
            _select_step_dates(extract_calendar, "end", "valid_to"),
            [*SEGMENT_KEY, "end"],
            "left",
        )
        .selectExpr(
            *MEMBER_KEY, "valid_from", "valid_to", "end - start AS extract_count"
        )
    )
    return tables.save("membership_history", history)


def segment_retention(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each segment's retention per extract date, with cohorts defined by first join date.

    Entries and exits are netted per cohort and date, then accumulated as a running total.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    observations, extract_calendar = _read_member_observations(tables)
    cohort_key = [*SEGMENT_KEY, "joined"]
    net_changes = materialize(
        get_membership_transitions(observations, extract_calendar)
        .groupBy(*cohort_key, "step")
        .agg(F.sum(F.when(F.col("entered"), 1).otherwise(-1)).alias("growth"))
    )
    running_total = F.sum("growth").over(Window.partitionBy(cohort_key).orderBy("step"))
    return (
        net_changes.filter("step = joined")
        .join(extract_calendar, [*SEGMENT_KEY, "step"])
        .selectExpr(
            *cohort_key,
            "run_date AS cohort_date",
            "growth AS cohort_size",
            "explode(sequence(step, steps)) AS step",
        )
        .join(net_changes, [*cohort_key, "step"], "left")
        .join(extract_calendar, [*SEGMENT_KEY, "step"])
        .select(
            *SEGMENT_KEY,
            "cohort_date",
            "run_date",
            "cohort_size",
            running_total.alias("retained"),
        )
        .withColumn("share", F.col("retained") / F.col("cohort_size"))
    )


def segment_moves(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count supporters who left one of a tenant's segments and entered another on the same date.

    Supporters with identical moves are pre-aggregated before exploding into segment pairs.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    observations, extract_calendar = _read_member_observations(tables)
    entered = F.col("entered")
    segment_id = F.col("segment_id")
    return (
        get_membership_transitions(observations, extract_calendar)
        .filter(F.col("step") > 1)
        .groupBy(*SUPPORTER_KEY, "run_date")
        .agg(
            F.sort_array(F.collect_list(F.when(~entered, segment_id))).alias("sources"),
            F.sort_array(F.collect_list(F.when(entered, segment_id))).alias("targets"),
        )
        .filter((F.array_size("sources") > 0) & (F.array_size("targets") > 0))
        .groupBy(*TENANT_KEY, "run_date", "sources", "targets")
        .count()
        .withColumn("from_segment_id", F.explode("sources"))
        .withColumn("to_segment_id", F.explode("targets"))
        .groupBy(*TENANT_KEY, "run_date", "from_segment_id", "to_segment_id")
        .agg(F.sum("count").alias("movers"))
    )


def _select_step_dates(
    extract_calendar: DataFrame, step_alias: str, date_alias: str
) -> DataFrame:
    return extract_calendar.select(
        *SEGMENT_KEY,
        F.col("step").alias(step_alias),
        F.col("run_date").alias(date_alias),
    )


def _read_member_observations(tables: TableCatalog) -> tuple[DataFrame, DataFrame]:
    extracts = tables.read(EXTRACTS_TABLE)
    extract_calendar = materialize_lookup(
        number_valid_extracts(build_extract_index(extracts))
    )
    return get_member_observations(extracts, extract_calendar), extract_calendar
