"""Row-level predicates. They never evaluate to null, so they are safe to negate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from musterline.constants import FIRST_BUILD_STATUSES, SNAPSHOT_CONFLICT
from musterline.functions.text import JSON_SPACE


def null_as_false(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false."""
    return F.coalesce(condition, F.lit(False))


def is_not_deleted(deleted_col: str = "deleted") -> Column:
    """True if the row is not soft-deleted. A null flag counts as not deleted."""
    return F.col(deleted_col).isNull() | ~F.col(deleted_col)


def is_empty_list(rules_col: str | Column = "list") -> Column:
    """True if the rule list is null or an empty JSON array. Wrap array columns in ``to_json``."""
    empty_array_pattern = rf"\A{JSON_SPACE}\[{JSON_SPACE}\]{JSON_SPACE}\z"
    return F.isnull(rules_col) | F.rlike(rules_col, F.lit(empty_array_pattern))


def is_first_build(status_col: str = "prior_status") -> Column:
    """True if the segment has never been built, so its members should not trigger journeys."""
    return null_as_false(F.col(status_col).isin(*FIRST_BUILD_STATUSES))


def is_snapshot_conflict(error_col: str = "error_details") -> Column:
    """True if the error is a transient conflict with a concurrent writer."""
    return null_as_false(F.col(error_col).contains(SNAPSHOT_CONFLICT))


def is_success(status_code_col: str = "status_code") -> Column:
    """True if the service responded with a 2xx status."""
    return null_as_false(F.col(status_code_col).between(200, 299))


def is_contactable() -> Column:
    """True if the supporter has opted in and has not requested erasure."""
    return F.col("opted_in").eqNullSafe(True) & F.col("erase_requested_at").isNull()
