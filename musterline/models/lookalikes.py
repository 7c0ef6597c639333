"""Build lookalike audiences: non-members who resemble a segment's members.

Each segment gets a naive Bayes model over traits such as area, tags and giving level. Supporters
with the same traits share a *profile* and therefore a score. Each profile is scored against the
weight map of every segment in its tenant, and low scores are filtered out in the same stage, so
only matches are shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.models.features import with_totals
from musterline.operators.membership import get_live_members
from musterline.operators.ordered import with_row_number
from musterline.schemas import (
    ACTIVITY_TABLE,
    DONATIONS_TABLE,
    MEMBER_KEY,
    READ_MEMBERSHIP_TABLE,
    SEGMENT_KEY,
    SUPPORTER_KEY,
    SUPPORTERS_TABLE,
    TENANT_KEY,
)
from musterline.session import run_concurrently
from musterline.sources.scratch import materialize_lookup, materialize
from musterline.sources.tables import TableCatalog

_PROFILE_KEY = [*TENANT_KEY, "traits"]


def lookalike_audiences(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    size: int | None = None,
    min_likeness: float = 0.0,
) -> DataFrame:
    """Return each segment's similar non-members from the same tenant, with their ``rank``.

    ``likeness`` is the log-likelihood ratio of a supporter's traits among members versus
    non-members, and must exceed ``min_likeness``. Set ``size`` to keep only the top N per segment.
    The trait weights are saved in ``lookalike_weights``. Supporters who requested erasure are
    excluded from both training and results.
    """
    tables = TableCatalog(spark, data_dir, work_dir)
    supporters = tables.read(SUPPORTERS_TABLE).filter(F.isnull("erase_requested_at"))
    totals = with_totals(
        supporters, tables.read(DONATIONS_TABLE), tables.read(ACTIVITY_TABLE)
    )
    supporter_traits, members = run_concurrently(
        spark,
        [
            partial(
                materialize,
                totals.select(*SUPPORTER_KEY, _build_traits().alias("traits")),
            ),
            partial(materialize, get_live_members(tables.read(READ_MEMBERSHIP_TABLE))),
        ],
    )
    profiles, member_profiles = run_concurrently(
        spark,
        [
            partial(
                materialize,
                supporter_traits.groupBy(_PROFILE_KEY).agg(
                    F.count("*").alias("people")
                ),
            ),
            partial(
                materialize,
                members.join(supporter_traits, SUPPORTER_KEY)
                .groupBy(*SEGMENT_KEY, "traits")
                .agg(F.count("*").alias("members")),
            ),
        ],
    )
    weights = tables.save(
        "lookalike_weights", _compute_trait_weights(profiles, member_profiles)
    )
    similar_profiles = materialize(score_profiles(profiles, weights, min_likeness))
    non_members = materialize(
        supporter_traits.join(similar_profiles, _PROFILE_KEY)
        .join(members, MEMBER_KEY, "left_anti")
        .select(*MEMBER_KEY, "likeness", (-F.col("likeness")).alias("unlikeness"))
    )
    ranked = with_row_number(
        non_members, SEGMENT_KEY, ["unlikeness", "supporter_id"], "rank"
    )
    ranked = ranked.select(*MEMBER_KEY, "likeness", "rank")
    return ranked if size is None else ranked.filter(F.col("rank") <= size)


def score_profiles(
    profiles: DataFrame, weights: DataFrame, min_likeness: float
) -> DataFrame:
    """Return segment, traits and ``likeness`` for the profiles that score above ``min_likeness``."""
    weight_map = F.map_from_entries(F.collect_list(F.struct("trait", "weight"))).alias(
        "weights"
    )
    decimal_type = "decimal(18,6)"
    likeness = F.aggregate(
        "traits",
        F.lit(0).cast(decimal_type),
        lambda acc, trait: (acc + F.col("weights")[trait]).cast(decimal_type),
    )
    return (
        profiles.join(
            materialize_lookup(weights.groupBy(SEGMENT_KEY).agg(weight_map)), TENANT_KEY
        )
        .select(*SEGMENT_KEY, "traits", likeness.cast("double").alias("likeness"))
        .filter(F.col("likeness") > min_likeness)
    )


def _build_traits() -> Column:
    def format_trait(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("")))

    def log_bucket(value: Column, base: float) -> Column:
        return F.ceil(F.log(base, value + 1))

    scalar_traits = F.array(
        format_trait("area", F.col("area")),
        format_trait("source", F.col("source")),
        format_trait("opted_in", F.col("opted_in")),
        format_trait("gifts", log_bucket(F.col("gifts"), 3.0)),
        format_trait("giving", log_bucket(F.col("total_cents") / 100, 10.0)),
        format_trait("actions", log_bucket(F.col("actions"), 3.0)),
    )
    tag_traits = F.transform(
        F.coalesce("tags", F.array()), lambda tag: format_trait("tag", tag)
    )
    return F.sort_array(F.array_union(scalar_traits, tag_traits))


def _compute_trait_weights(
    profiles: DataFrame, member_profiles: DataFrame
) -> DataFrame:
    """Compute each trait's smoothed log ratio of member to non-member frequency, per segment.

    Weights are decimals so that their sums, and therefore the ranks, are deterministic.
    """

    def count_by_trait(
        df: DataFrame, group_cols: list[str], count_col: str
    ) -> DataFrame:
        exploded = df.withColumn("trait", F.explode("traits"))
        return exploded.groupBy(*group_cols, "trait").agg(
            F.sum(count_col).alias(f"{count_col}_with")
        )

    members_with_trait = F.coalesce("members_with", F.lit(0))
    member_rate = (members_with_trait + 0.5) / (F.col("members") + 1)
    non_member_rate = (F.col("people_with") - members_with_trait + 0.5) / (
        F.col("people") - F.col("members") + 1
    )
    weight = F.log(member_rate / non_member_rate).cast("decimal(12,6)")
    return (
        member_profiles.groupBy(SEGMENT_KEY)
        .agg(F.sum("members").alias("members"))
        .join(
            profiles.groupBy(TENANT_KEY).agg(F.sum("people").alias("people")),
            TENANT_KEY,
        )
        .join(count_by_trait(profiles, TENANT_KEY, "people"), TENANT_KEY)
        .join(
            count_by_trait(member_profiles, SEGMENT_KEY, "members"),
            [*SEGMENT_KEY, "trait"],
            "left",
        )
        .select(*SEGMENT_KEY, "trait", weight.alias("weight"))
    )
