"""Pure-Python reference refresh that processes one segment at a time, running filters in DuckDB."""

import json
from dataclasses import dataclass, field
from datetime import date

import duckdb

from tests.support.tables import connect_duckdb, load_rows, utc

RUN_AT = utc(2024, 2, 1)
MEMBERSHIP_TABLES = ("segmented_supporter", "segmented_supporter_read")
RULE_FIELDS = {
    **dict.fromkeys(["area", "source", "tag"], {"values": list}),
    "opted_in": {},
    "gave": {"since": str, "least": int, "cents": int},
    "acted": {"values": list, "since": str, "least": int},
}


def key_of(row):
    return row["nonprofit_id"], row.get("segment_id", row.get("segments_id"))


def has_no_rules(definition):
    try:
        return definition["list"] is None or json.loads(definition["list"]) == []
    except ValueError:
        return False


def has_valid_rules(definition):
    def is_valid_rule(rule):
        fields = {"negate": bool, **RULE_FIELDS[rule["kind"]]}
        has_valid_date = "since" not in fields or date.fromisoformat(rule["since"])
        return has_valid_date and all(
            type(rule[name]) is type_ for name, type_ in fields.items()
        )

    try:
        rules = json.loads(definition["list"])
        return (
            isinstance(rules, list) and bool(rules) and all(map(is_valid_rule, rules))
        )
    except (KeyError, TypeError, ValueError):
        return False


def is_managed(definition):
    return not definition["deleted"] and definition["segment_added_by"] != "superAdmin"


def is_eligible(definition):
    return (
        is_managed(definition)
        and definition["status"] in ("pending", "pending_error", "error", "updated")
        and (definition["filter_generated_sql"] is not None or has_no_rules(definition))
    )


def get_live_member_sets(rows):
    """Return the set of non-deleted supporter IDs for each segment that has any."""
    member_sets = {}
    for row in rows:
        if not row["deleted"]:
            member_sets.setdefault(key_of(row), set()).add(row["supporter_id"])
    return member_sets


def load_extracts_by_segment(data_dir):
    """Return extracted supporter IDs grouped by segment, then by ascending run date."""
    extracts = {}
    for row in sorted(
        load_rows(data_dir, "filter_extracts"), key=lambda row: row["run_date"]
    ):
        extracts.setdefault(key_of(row), {}).setdefault(row["run_date"], []).append(
            row["supporter_id"]
        )
    return extracts


@dataclass
class Outcome:
    status: str
    members: list = field(default_factory=list)
    added: set = field(default_factory=set)
    removed: set = field(default_factory=set)
    journey: set = field(default_factory=set)


class ReferenceWarehouse:
    """In-memory copy of a data directory's tables, with reference refresh logic."""

    def __init__(self, data_dir):
        self.sql = connect_duckdb(data_dir)
        self.definitions = load_rows(data_dir, "supporter_segments")
        self.copies = {table: load_rows(data_dir, table) for table in MEMBERSHIP_TABLES}

    def evaluate(self, definition):
        """Run the definition's filter SQL and return its supporter IDs, or None if it fails."""
        try:
            result = self.sql.sql(definition["filter_generated_sql"] or "")
            if result is None:
                return None
            return [
                supporter for (supporter,) in result.select("supporter_id").fetchall()
            ]
        except duckdb.Error:
            return None

    def refresh(self, predicate=is_eligible):
        """Refresh or clear the segments matching ``predicate`` and return outcomes by segment."""
        return {
            key_of(row): self.apply(
                row, [] if has_no_rules(row) else self.evaluate(row), has_no_rules(row)
            )
            for row in self.definitions
            if predicate(row)
        }

    def apply(self, definition, ids, clear=False):
        """Overwrite a segment's members with ``ids``; fail it if ``ids`` is or contains None."""
        prior_status = definition["status"]
        key = key_of(definition)
        if ids is None or None in ids:
            status = "pending_error" if prior_status == "pending" else "error"
            definition.update(status=status, status_at=RUN_AT, error_details="failed")
            return Outcome(status)
        old_rows = [
            row for row in self.copies["segmented_supporter_read"] if key_of(row) == key
        ]
        baseline = {
            row["supporter_id"] for row in old_rows if clear or not row["deleted"]
        }
        new_rows = [
            {
                "segment_id": key[1],
                "nonprofit_id": key[0],
                "supporter_id": supporter,
                "created_at": RUN_AT,
                "created_by": "segment_refresh",
                "deleted": False,
            }
            for supporter in ids
        ]
        for table, rows in self.copies.items():
            self.copies[table] = [row for row in rows if key_of(row) != key] + new_rows
        definition.update(status="updated", status_at=RUN_AT, error_details=None)
        added = set(ids) - baseline
        journey = set() if prior_status in ("pending", "pending_error") else added
        return Outcome("updated", ids, added, baseline - set(ids), journey)


def to_feed_rows(outcomes):
    return [
        (feed, *key, supporter)
        for key, outcome in outcomes.items()
        for feed in ("added", "removed", "journey")
        for supporter in getattr(outcome, feed)
    ]


def to_summary_rows(outcomes):
    return [
        (
            *key,
            outcome.status,
            *map(
                len,
                (outcome.added, outcome.removed, outcome.journey, set(outcome.members)),
            ),
        )
        for key, outcome in outcomes.items()
    ]
