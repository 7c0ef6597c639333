"""Lifetime totals and point-in-time features of supporter behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterline.functions.times import utc_date
from musterline.operators.gifts import deduplicate_actions, deduplicate_gifts
from musterline.schemas import SUPPORTER_KEY, TENANT_KEY
from musterline.sources.scratch import materialize_lookup


def with_totals(
    supporters: DataFrame, donations: DataFrame, activity: DataFrame
) -> DataFrame:
    """Add each supporter's lifetime ``gifts``, ``total_cents`` and ``actions``, defaulting to 0."""
    events = deduplicate_gifts(donations, "amount_cents").unionByName(
        deduplicate_actions(activity), allowMissingColumns=True
    )
    totals = events.groupBy(SUPPORTER_KEY).agg(
        F.count("donation_id").alias("gifts"),
        F.sum("amount_cents").alias("total_cents"),
        F.count("activity_id").alias("actions"),
    )
    return supporters.join(totals, SUPPORTER_KEY, "left").fillna(
        0, ["gifts", "total_cents", "actions"]
    )


def with_behaviour_features(
    df: DataFrame, donations: DataFrame, activity: DataFrame
) -> DataFrame:
    """Add features for each supporter and ``as_of`` date, from events received before that date.

    Filtering on arrival time rather than event time prevents leakage from late-arriving rows.
    Without matching events, counts are 0 and the ``days_since_*`` columns are null.
    """
    gifts = deduplicate_gifts(donations, "amount_cents", "donated_at", "received_at")
    actions = deduplicate_actions(activity, "occurred_at", "received_at")
    age_days = F.date_diff(
        "as_of", utc_date(F.coalesce("donated_at", "occurred_at", "received_at"))
    )
    is_gift = F.isnotnull("donation_id")
    count_exprs = {
        "gifts": F.count_if(is_gift),
        "gifts_last_year": F.count_if(is_gift & (age_days <= 365)),
        "gifts_last_quarter": F.count_if(is_gift & (age_days <= 91)),
        "actions_last_month": F.count_if(~is_gift & (age_days <= 30)),
    }
    features = (
        gifts.unionByName(actions, allowMissingColumns=True)
        .join(
            materialize_lookup(df.select(*TENANT_KEY, "as_of").distinct()), TENANT_KEY
        )
        .filter(utc_date("received_at") < F.col("as_of"))
        .groupBy(*SUPPORTER_KEY, "as_of")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min(F.when(is_gift, age_days)).alias("days_since_gift"),
            F.min(F.when(~is_gift, age_days)).alias("days_since_action"),
        )
    )
    return df.join(features, [*SUPPORTER_KEY, "as_of"], "left").fillna(
        0, list(count_exprs)
    )
