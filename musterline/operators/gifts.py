"""Filter and deduplicate gifts and actions, and aggregate giving per supporter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterline.schemas import SUPPORTER_KEY

PAID_STATUS = "paid"


def is_gift() -> Column:
    """Return a predicate for paid donations with a positive amount and a non-null supporter id."""
    is_positive_payment = (F.col("status") == PAID_STATUS) & (F.col("amount_cents") > 0)
    return is_positive_payment & F.col("supporter_id").isNotNull()


def deduplicate_gifts(donations: DataFrame, *columns: str) -> DataFrame:
    """Return one row per gift with the supporter key, donation id and ``columns``.

    Rows with the same id are identical, so a hash aggregation over the selected columns is enough.
    """
    return (
        donations.filter(is_gift())
        .select(*SUPPORTER_KEY, "donation_id", *columns)
        .distinct()
    )


def deduplicate_actions(activity: DataFrame, *columns: str) -> DataFrame:
    """Return one row per action with a non-null supporter id, including its id and ``columns``."""
    attributed_actions = activity.filter(F.col("supporter_id").isNotNull())
    return attributed_actions.select(*SUPPORTER_KEY, "activity_id", *columns).distinct()


def aggregate_giving_totals(donations: DataFrame) -> DataFrame:
    """Compute ``last_gift_at``, ``gifts`` and ``total_cents`` for each donor."""
    return (
        deduplicate_gifts(donations, "donated_at", "amount_cents")
        .groupBy(SUPPORTER_KEY)
        .agg(
            F.max("donated_at").alias("last_gift_at"),
            F.count("*").alias("gifts"),
            F.sum("amount_cents").alias("total_cents"),
        )
    )
