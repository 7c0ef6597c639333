"""Donation metrics per segment and per supporter.

Gifts are pre-aggregated per donor before the membership join, so high-frequency donors do not
cause join key skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.times import floor_div, utc_date
from musterline.operators.gifts import deduplicate_gifts, aggregate_giving_totals
from musterline.operators.membership import count_by_segment, get_live_members
from musterline.operators.ordered import with_preceding_sum
from musterline.schemas import (
    DONATIONS_TABLE,
    READ_MEMBERSHIP_TABLE,
    SEGMENT_KEY,
    SUPPORTER_KEY,
    TENANT_KEY,
)
from musterline.sources.scratch import materialize_lookup, materialize
from musterline.sources.tables import TableCatalog

TIERS = (1, 2, 3, 4, 5)
PERCENTILES = (50, 90, 99)


def segment_giving(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly giving by each segment's current members.

    Returns the donor count, gift count, total cents and cents per member.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    members = materialize(get_live_members(tables.read(READ_MEMBERSHIP_TABLE)))
    monthly_totals = (
        deduplicate_gifts(tables.read(DONATIONS_TABLE), "donated_at", "amount_cents")
        .groupBy(
            *SUPPORTER_KEY,
            F.trunc(utc_date("donated_at"), "month").alias("month_start"),
        )
        .agg(F.count("*").alias("gifts"), F.sum("amount_cents").alias("total_cents"))
    )
    return (
        members.join(monthly_totals, SUPPORTER_KEY)
        .groupBy(*SEGMENT_KEY, "month_start")
        .agg(
            F.count("*").alias("givers"),
            F.sum("gifts").alias("gifts"),
            F.sum("total_cents").alias("total_cents"),
        )
        .join(count_by_segment(members, "members"), SEGMENT_KEY)
        .withColumn("cents_per_member", F.col("total_cents") / F.col("members"))
        .drop("members")
    )


def giving_tiers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign each donor recency, frequency and amount (RFM) tiers from 1 to 5 within the tenant.

    To avoid sorting donors, each tier's lower bound is computed from a histogram, and the small
    per-tenant table of thresholds is joined back.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    donor_totals = materialize(aggregate_giving_totals(tables.read(DONATIONS_TABLE)))
    measures = {
        "recency_tier": F.unix_micros("last_gift_at"),
        "frequency_tier": F.col("gifts"),
        "amount_tier": F.col("total_cents"),
    }
    measure_cols = [value.alias(name) for name, value in measures.items()]
    histogram = (
        donor_totals.unpivot(TENANT_KEY, measure_cols, "measure", "value")
        .groupBy(*TENANT_KEY, "measure", "value")
        .agg(F.count("*").alias("weight"))
    )
    quintile = floor_div(F.col("below") * len(TIERS), F.col("total")) + 1
    tier_thresholds = (
        _with_cumulative_weights(histogram, [*TENANT_KEY, "measure"])
        .withColumn("tier", F.concat_ws("_", "measure", quintile))
        .groupBy(TENANT_KEY)
        .pivot("tier", [f"{name}_{tier}" for name in measures for tier in TIERS])
        .min("value")
    )

    def assign_tier(name: str) -> Column:
        qualifying_tiers = (
            F.when(measures[name] >= F.col(f"{name}_{tier}"), tier) for tier in TIERS
        )
        return F.greatest(*qualifying_tiers).alias(name)

    tier_cols = [assign_tier(name) for name in measures]
    return donor_totals.join(materialize_lookup(tier_thresholds), TENANT_KEY).select(
        *donor_totals.columns, *tier_cols
    )


def estimate_gift_quantiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the median, 90th and 99th percentile gift amount for each segment's members.

    Amounts have low cardinality, so a histogram is barely larger than a quantile sketch. It also
    has no rank error and, unlike a sketch of doubles, loses no precision.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    donor_amount_counts = (
        deduplicate_gifts(tables.read(DONATIONS_TABLE), "amount_cents")
        .groupBy(*SUPPORTER_KEY, F.col("amount_cents").alias("value"))
        .count()
    )
    histogram = (
        get_live_members(tables.read(READ_MEMBERSHIP_TABLE))
        .join(donor_amount_counts, SUPPORTER_KEY)
        .groupBy(*SEGMENT_KEY, "value")
        .agg(F.sum("count").alias("weight"))
    )

    def compute_percentile(percent: int) -> Column:
        within_percentile = F.col("below") * 100 < F.col("total") * percent
        return F.max(F.when(within_percentile, F.col("value"))).alias(
            f"p{percent}_cents"
        )

    return (
        _with_cumulative_weights(histogram, SEGMENT_KEY)
        .groupBy(SEGMENT_KEY)
        .agg(F.max("total").alias("gifts"), *map(compute_percentile, PERCENTILES))
    )


def _with_cumulative_weights(histogram: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add ``below``, the summed ``weight`` of smaller values in the group, and its ``total``."""
    histogram = materialize(histogram)
    totals = materialize_lookup(
        histogram.groupBy(group_cols).agg(F.sum("weight").alias("total"))
    )
    return with_preceding_sum(histogram, group_cols, ["value"], "weight", "below").join(
        totals, group_cols
    )
