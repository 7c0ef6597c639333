"""Compute membership directly from rule lists, without running one query per segment.

Each rule becomes a *predicate* on a supporter, and a predicate shared by several segments is
evaluated once. Each table is scanned once and joined to the predicates on tenant, kind and value,
giving the set of predicates that each supporter satisfies. A segment is then evaluated only for
supporters who satisfy its *anchor*, one of its required predicates, which avoids a cross join of
supporters and segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.functions.predicates import null_as_false
from musterline.functions.times import utc_date
from musterline.operators.gifts import PAID_STATUS
from musterline.schemas import MEMBER_KEY, SEGMENT_KEY, SUPPORTER_KEY, TENANT_KEY
from musterline.sources.scratch import materialize_lookup

# Supported rule kinds and the fields that each requires in addition to "negate".
RULE_FIELDS = {
    "area": ("values",),
    "source": ("values",),
    "tag": ("values",),
    "opted_in": (),
    "gave": ("since", "least", "cents"),
    "acted": ("values", "since", "least"),
}

# The predicate that every supporter satisfies; the anchor for segments with only negated rules.
_MATCH_ALL_PREDICATE_ID = 0
_PREDICATE_COLUMNS = ["kind", "values", "since", "least", "cents"]
_PREDICATE_JOIN_KEY = [*TENANT_KEY, "kind", "value"]


def match_rules(
    rules: DataFrame, supporters: DataFrame, donations: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return one row per segment and same-tenant supporter matching all its parsed ``rules``."""
    rules = materialize_lookup(_assign_predicate_ids(rules))
    predicates = materialize_lookup(_explode_predicate_values(rules))
    matches = (
        _match_attribute_predicates(supporters, predicates)
        .unionByName(_match_event_predicates(donations, activity, predicates))
        .groupBy(SUPPORTER_KEY)
        .agg(F.collect_set("test").alias("passed"))
        .filter(F.array_contains("passed", _MATCH_ALL_PREDICATE_ID))
    )
    matches_all_required = F.array_size(F.array_except("required", "passed")) == 0
    return (
        matches.withColumn("anchor", F.explode("passed"))
        .join(
            materialize_lookup(_aggregate_segment_requirements(rules)),
            [*TENANT_KEY, "anchor"],
        )
        .filter(matches_all_required & ~F.arrays_overlap("forbidden", "passed"))
        .select(MEMBER_KEY)
    )


def parse_rules(work: DataFrame) -> DataFrame:
    """Return one typed row per rule, skipping work items whose list isn't an array of valid rules."""
    # The parser stops after the first JSON value; the sentinel is lost if text follows the list.
    wrapped_json = F.try_parse_json(F.concat(F.lit("["), "list", F.lit(",0]")))
    parts = F.try_variant_get(wrapped_json, "$", "array<variant>")
    rule_array = F.when(
        F.array_size(parts) == 2, F.try_variant_get(parts[0], "$", "array<variant>")
    )
    since = _get_typed_field("since", "STRING", "string")
    fields = {
        "values": _get_typed_field("values", "ARRAY<(STRING|VOID)>", "array<string>"),
        "since": F.when(since.rlike(r"\A\d{4}-\d\d-\d\d\z"), since.try_cast("date")),
        "least": _get_typed_field("least", "BIGINT", "bigint"),
        "cents": _get_typed_field("cents", "BIGINT", "bigint"),
    }
    rules = (
        work.select(*SEGMENT_KEY, F.explode(rule_array).alias("rule"))
        .withColumn("kind", _get_typed_field("kind", "STRING", "string"))
        .select(
            *SEGMENT_KEY,
            "kind",
            _get_typed_field("negate", "BOOLEAN", "boolean").alias("negate"),
            *(
                F.when(_requires_field(name), value).alias(name)
                for name, value in fields.items()
            ),
        )
    )
    is_valid = F.col("kind").isin(*RULE_FIELDS) & F.col("negate").isNotNull()
    for name in fields:
        is_valid &= ~_requires_field(name) | F.col(name).isNotNull()
    all_valid = F.bool_and(null_as_false(is_valid)).over(
        Window.partitionBy(SEGMENT_KEY)
    )
    return rules.withColumn("valid", all_valid).filter("valid").drop("valid")


def _get_typed_field(name: str, json_type: str, spark_type: str) -> Column:
    """Extract a rule field if its JSON type matches; a cast alone would also accept "3" as 3."""
    value = F.try_variant_get("rule", f"$.{name}", "variant")
    return F.when(
        F.schema_of_variant(value).rlike(f"^{json_type}$"), value.try_cast(spark_type)
    )


def _requires_field(field: str) -> Column:
    return F.col("kind").isin(
        [kind for kind, fields in RULE_FIELDS.items() if field in fields]
    )


def _assign_predicate_ids(rules: DataFrame) -> DataFrame:
    """Assign one ID to a tenant's identical predicates. A minimum count <= 0 matches everyone."""
    predicate_id = F.dense_rank().over(
        Window.partitionBy(TENANT_KEY).orderBy(_PREDICATE_COLUMNS)
    )
    return rules.withColumn(
        "test",
        F.when(F.col("least") <= 0, _MATCH_ALL_PREDICATE_ID).otherwise(predicate_id),
    )


def _explode_predicate_values(rules: DataFrame) -> DataFrame:
    """Return one row per distinct predicate and value that it matches."""
    values = F.coalesce(F.col("values"), F.array(F.col("kind")))
    return (
        rules.filter(F.col("test") != _MATCH_ALL_PREDICATE_ID)
        .select(
            *TENANT_KEY,
            "test",
            "kind",
            F.explode(values).alias("value"),
            "since",
            "least",
            "cents",
        )
        .distinct()
    )


def _aggregate_segment_requirements(rules: DataFrame) -> DataFrame:
    required_id = F.when(~F.col("negate"), F.col("test"))
    return rules.groupBy(SEGMENT_KEY).agg(
        F.coalesce(F.max(required_id), F.lit(_MATCH_ALL_PREDICATE_ID)).alias("anchor"),
        F.collect_set(required_id).alias("required"),
        F.collect_set(F.when(F.col("negate"), F.col("test"))).alias("forbidden"),
    )


def _match_attribute_predicates(
    supporters: DataFrame, predicates: DataFrame
) -> DataFrame:
    def make_attribute(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    attributes = F.concat(
        F.array(
            make_attribute("everyone", F.lit("everyone")),
            make_attribute("area", F.col("area")),
            make_attribute("source", F.col("source")),
            make_attribute("opted_in", F.when(F.col("opted_in"), "opted_in")),
        ),
        F.transform(
            F.coalesce("tags", F.array()), lambda tag: make_attribute("tag", tag)
        ),
    )
    predicate_id = F.when(
        F.col("kind") == "everyone", _MATCH_ALL_PREDICATE_ID
    ).otherwise(F.col("test"))
    return (
        supporters.select(*SUPPORTER_KEY, F.inline(attributes))
        .join(predicates, _PREDICATE_JOIN_KEY, "left")
        .select(*SUPPORTER_KEY, predicate_id.alias("test"))
        .filter(F.col("test").isNotNull())
    )


def _match_event_predicates(
    donations: DataFrame, activity: DataFrame, predicates: DataFrame
) -> DataFrame:
    donation_events = donations.filter(F.col("status") == PAID_STATUS).select(
        *SUPPORTER_KEY,
        F.col("donation_id").alias("event_id"),
        F.lit("gave").alias("kind"),
        F.lit("gave").alias("value"),
        utc_date("donated_at").alias("day"),
        "amount_cents",
    )
    activity_events = activity.select(
        *SUPPORTER_KEY,
        F.col("activity_id").alias("event_id"),
        F.lit("acted").alias("kind"),
        F.col("kind").alias("value"),
        utc_date("occurred_at").alias("day"),
    )
    meets_min_amount = F.col("cents").isNull() | (
        F.col("amount_cents") >= F.col("cents")
    )
    # Filter out events that no predicate references before the deduplication shuffle.
    earliest_dates = materialize_lookup(
        predicates.groupBy(_PREDICATE_JOIN_KEY).agg(F.min("since").alias("earliest"))
    )
    return (
        donation_events.unionByName(activity_events, allowMissingColumns=True)
        .join(earliest_dates, _PREDICATE_JOIN_KEY)
        .filter(F.col("supporter_id").isNotNull() & (F.col("day") >= F.col("earliest")))
        .drop("earliest")
        .distinct()
        .join(predicates, _PREDICATE_JOIN_KEY)
        .filter((F.col("day") >= F.col("since")) & meets_min_amount)
        .groupBy(*SUPPORTER_KEY, "test", "least")
        .count()
        .filter(F.col("count") >= F.col("least"))
        .select(*SUPPORTER_KEY, "test")
    )
