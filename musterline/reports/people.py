"""Identity resolution: find a tenant's supporter records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterline.functions.text import normalize_email, normalize_phone
from musterline.operators.extracts import diff_latest_extracts
from musterline.operators.graph import connected_components
from musterline.schemas import (
    DEFINITIONS_TABLE,
    EXTRACTS_TABLE,
    MEMBER_KEY,
    READ_MEMBERSHIP_TABLE,
    SEGMENT_KEY,
    SUPPORTER_KEY,
    SUPPORTERS_TABLE,
    TENANT_KEY,
)
from musterline.sources.scratch import materialize
from musterline.sources.tables import TableCatalog


def link_duplicate_supporters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each supporter's ``person_id`` and the number of ``records`` for that person."""
    catalog = TableCatalog(spark, data_dir, work_dir)
    return resolve_supporter_identities(catalog.read(SUPPORTERS_TABLE))


def journeys_per_person(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the journeys the latest valid extracts would trigger, flagging duplicates per person.

    ``verdict`` is "start" for a person's new record with the lowest id in a segment and "duplicate"
    for the rest. It is "known" for all of them if the person was already a member through another
    record.
    """
    catalog = TableCatalog(spark, data_dir, work_dir)
    changes = materialize(
        diff_latest_extracts(
            *map(
                catalog.read, (EXTRACTS_TABLE, READ_MEMBERSHIP_TABLE, DEFINITIONS_TABLE)
            )
        )
    )
    duplicates = resolve_supporter_identities(catalog.read(SUPPORTERS_TABLE)).filter(
        F.col("records") > 1
    )
    linked_changes = materialize(changes.join(duplicates, SUPPORTER_KEY))
    person_key = [*SEGMENT_KEY, "person_id"]
    person_summary = materialize(
        linked_changes.groupBy(person_key).agg(
            F.bool_or(~F.col("is_new_supporter")).alias("was_member"),
            F.min("supporter_id").alias("starter"),
        )
    )
    verdict = (
        F.when(F.col("was_member"), "known")
        .when(F.col("supporter_id") != F.col("starter"), "duplicate")
        .otherwise("start")
    )
    linked_members = linked_changes.select(*MEMBER_KEY, "person_id").join(
        person_summary, person_key
    )
    return (
        changes.filter("journey_triggered")
        .join(linked_members, MEMBER_KEY, "left")
        .withColumn("person_id", F.coalesce("person_id", "supporter_id"))
        .select(*MEMBER_KEY, "person_id", verdict.alias("verdict"))
    )


def resolve_supporter_identities(supporters: DataFrame) -> DataFrame:
    """Group a tenant's records that are transitively connected by a shared email or phone.

    Records that share an address are each linked to the lowest id among them rather than pairwise,
    so even a widely shared address produces only one edge per record.
    """
    address_by_channel = F.create_map(
        F.lit("email"), normalize_email(), F.lit("phone"), normalize_phone()
    )
    address_key = [*TENANT_KEY, "channel", "address"]
    contacts = supporters.select(
        *TENANT_KEY,
        "supporter_id",
        F.explode(address_by_channel).alias("channel", "address"),
    ).filter(F.col("address") != "")
    shared_addresses = materialize(
        contacts.groupBy(address_key)
        .agg(F.min("supporter_id").alias("low"), F.count("*").alias("records"))
        .filter(F.col("records") > 1)
    )
    edges = (
        contacts.join(shared_addresses, address_key)
        .select(*TENANT_KEY, F.col("supporter_id").alias("high"), "low")
        .hint("rebalance", *TENANT_KEY)
    )
    components = connected_components(edges).toDF("supporter_id", "person_id")
    component_sizes = materialize(
        components.groupBy("person_id").agg((F.count("*") + 1).alias("records"))
    )
    return (
        supporters.join(components, "supporter_id", "left")
        .withColumn("person_id", F.coalesce("person_id", "supporter_id"))
        .join(component_sizes, "person_id", "left")
        .select("supporter_id", *TENANT_KEY, "person_id", "records")
        .fillna({"records": 1})
    )
