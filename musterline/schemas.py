"""Schemas and keys of the tables that jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TENANTS_TABLE = "nonprofits"
CONTROL_TABLE = "nonprofit_control_segment"
DEFINITIONS_TABLE = "supporter_segments"
PRIMARY_MEMBERSHIP_TABLE = "segmented_supporter"
READ_MEMBERSHIP_TABLE = "segmented_supporter_read"
SUPPORTERS_TABLE = "supporters"
DONATIONS_TABLE = "donations"
ACTIVITY_TABLE = "supporter_activity"
EXTRACTS_TABLE = "filter_extracts"
WAREHOUSE_ERRORS_TABLE = "warehouse_errors"
REQUESTS_TABLE = "change_requests"
REPLIES_TABLE = "service_replies"
NESTED_DEFINITIONS_TABLE = "nested_segments"

MEMBERSHIP_TABLES = (PRIMARY_MEMBERSHIP_TABLE, READ_MEMBERSHIP_TABLE)
FILTER_TABLES = (SUPPORTERS_TABLE, DONATIONS_TABLE, ACTIVITY_TABLE)

TENANT_KEY = ["nonprofit_id"]
SEGMENT_KEY = ["nonprofit_id", "segment_id"]
MEMBER_KEY = ["nonprofit_id", "segment_id", "supporter_id"]
SUPPORTER_KEY = ["nonprofit_id", "supporter_id"]
EXTRACT_KEY = ["nonprofit_id", "segment_id", "run_date"]

# Primary keys of the tables that are updated in place. Only definitions use "segments_id".
PRIMARY_KEYS = {
    DEFINITIONS_TABLE: ["nonprofit_id", "segments_id"],
    CONTROL_TABLE: TENANT_KEY,
}

# Definition columns written by runs. All others are owned by the application that edits segments.
STATUS_COLUMNS = ["status", "status_at", "error_details"]

ID_TYPE = LongType()
WIDE_ID_TYPE = DecimalType(38, 0)
_ID_COLUMNS = {
    "nonprofit_id",
    "segment_id",
    "segments_id",
    "supporter_id",
    "referred_by",
}

_STRING = StringType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampType()
_INT = IntegerType()
_LONG = LongType()

_DEFINITION_COLUMNS = dict(
    nonprofit_id=ID_TYPE,
    segments_id=ID_TYPE,
    segment_name=_STRING,
    filter_generated_sql=_STRING,
    list=_STRING,
    status=_STRING,
    status_at=_TIMESTAMP,
    error_details=_STRING,
    deleted=_BOOLEAN,
    segment_added_by=_STRING,
    updated_at=_TIMESTAMP,
)

_MEMBERSHIP_COLUMNS = dict(
    segment_id=ID_TYPE,
    nonprofit_id=ID_TYPE,
    supporter_id=ID_TYPE,
    created_at=_TIMESTAMP,
    created_by=_STRING,
    deleted=_BOOLEAN,
)

_TABLE_COLUMNS: dict[str, dict[str, DataType]] = {
    TENANTS_TABLE: dict(nonprofit_id=ID_TYPE, is_active=_BOOLEAN),
    CONTROL_TABLE: dict(
        nonprofit_id=ID_TYPE, status=_STRING, last_running_at=_TIMESTAMP
    ),
    DEFINITIONS_TABLE: _DEFINITION_COLUMNS,
    NESTED_DEFINITIONS_TABLE: _DEFINITION_COLUMNS,
    PRIMARY_MEMBERSHIP_TABLE: _MEMBERSHIP_COLUMNS,
    READ_MEMBERSHIP_TABLE: _MEMBERSHIP_COLUMNS,
    SUPPORTERS_TABLE: dict(
        supporter_id=ID_TYPE,
        nonprofit_id=ID_TYPE,
        full_name=_STRING,
        email=_STRING,
        phone=_STRING,
        area=_STRING,
        source=_STRING,
        tags=ArrayType(_STRING),
        opted_in=_BOOLEAN,
        referred_by=ID_TYPE,
        created_at=_TIMESTAMP,
        erase_requested_at=_TIMESTAMP,
    ),
    DONATIONS_TABLE: dict(
        donation_id=_LONG,
        nonprofit_id=ID_TYPE,
        supporter_id=ID_TYPE,
        amount_cents=_LONG,
        status=_STRING,
        donated_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
    ),
    ACTIVITY_TABLE: dict(
        activity_id=_LONG,
        nonprofit_id=ID_TYPE,
        supporter_id=ID_TYPE,
        kind=_STRING,
        occurred_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
    ),
    EXTRACTS_TABLE: dict(
        segment_id=ID_TYPE,
        nonprofit_id=ID_TYPE,
        supporter_id=ID_TYPE,
        run_date=DateType(),
    ),
    WAREHOUSE_ERRORS_TABLE: dict(
        nonprofit_id=ID_TYPE, segment_id=ID_TYPE, attempt=_INT, error_text=_STRING
    ),
    REQUESTS_TABLE: dict(
        request_id=_LONG,
        nonprofit_id=ID_TYPE,
        segment_id=ID_TYPE,
        operation=_STRING,
        supporter_ids=_STRING,
        requested_at=_TIMESTAMP,
    ),
    REPLIES_TABLE: dict(
        request_id=_LONG,
        batch_idx=_INT,
        attempt=_INT,
        status_code=_INT,
        body=_STRING,
        latency_ms=_INT,
        replied_at=_TIMESTAMP,
    ),
}

TABLES = tuple(_TABLE_COLUMNS)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_table_schema(table: str, id_type: DataType = ID_TYPE) -> StructType:
    """Return the declared schema of ``table``. Pass ``WIDE_ID_TYPE`` for ids of up to 38 digits."""
    columns = _TABLE_COLUMNS[table].items()
    return build_schema(
        **{
            name: id_type if name in _ID_COLUMNS else data_type
            for name, data_type in columns
        }
    )
