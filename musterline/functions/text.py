"""Cleaning and parsing of text columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantifiers are possessive, so matching a list of any length needs no backtracking stack.
JSON_SPACE = r"[ \t\r\n]*+"
_INTEGER_PATTERN = rf"-?+(?:0|[1-9][0-9]*+){JSON_SPACE}"
_INTEGER_ARRAY_PATTERN = rf"\A{JSON_SPACE}\[{JSON_SPACE}(?:{_INTEGER_PATTERN}(?:,{JSON_SPACE}{_INTEGER_PATTERN})*+)?+\]{JSON_SPACE}\z"


def parse_id_list(json_col: str) -> Column:
    """Parse a JSON array of 64-bit integers into distinct ids, in order of first appearance.

    Returns null for any other input. The regex check is needed because ``from_json`` alone
    accepts null elements and trailing text.
    """
    ids = F.array_distinct(F.from_json(json_col, "array<bigint>"))
    return F.when(F.col(json_col).rlike(_INTEGER_ARRAY_PATTERN), ids)


def normalize_operation(operation_col: str = "operation") -> Column:
    """Lowercase the operation and trim surrounding Unicode whitespace."""
    return F.lower(
        F.regexp_replace(
            operation_col, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""
        )
    )


def normalize_email(email_col: str = "email") -> Column:
    """Trim surrounding spaces from the email address and lowercase ASCII letters only."""
    return F.translate(F.trim(email_col), ascii_uppercase, ascii_lowercase)


def normalize_phone(phone_col: str = "phone") -> Column:
    """Strip all non-digit characters from the phone number."""
    return F.regexp_replace(phone_col, "[^0-9]", "")
