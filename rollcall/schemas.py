"""Schemas for each stage of the pipeline, from the profile service to the users table."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOL = BooleanType()
BINARY = BinaryType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()

TOPIC_NAME = "users_created"

# Fields of a flattened user, used for both message payloads and snapshot records.
FLAT_FIELDS = (
    "id",
    "first_name",
    "last_name",
    "gender",
    "address",
    "post_code",
    "email",
    "username",
    "dob",
    "registered_date",
    "phone",
    "picture",
    "age",
)
DATE_FIELDS = ("dob", "registered_date")
CONTACT_FIELDS = FLAT_FIELDS[:7]

# Columns of the relational users table and their maximum lengths in code points.
TABLE_FIELDS = tuple(name for name in FLAT_FIELDS if name not in ("dob", "age"))
DETAIL_FIELDS = TABLE_FIELDS[1:]
LENGTH_LIMITS = {"id": 2250} | dict.fromkeys(DETAIL_FIELDS, 250)

# Required field paths in a profile from the service, in validation order.
PROFILE_PATHS = (
    "gender",
    "name.first",
    "name.last",
    "location.street.number",
    "location.street.name",
    "location.city",
    "location.state",
    "location.country",
    "location.postcode",
    "email",
    "login.uuid",
    "login.username",
    "dob.date",
    "dob.age",
    "registered.date",
    "phone",
    "picture.medium",
)

# Partition and offset uniquely identify a message; arrival order sorts messages across partitions.
POSITION_FIELDS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_ts", *POSITION_FIELDS)
# Sort order for requests from scheduled runs.
REQUEST_ORDER = ("scheduled_at", "run_id", "request_id")


def build_schema(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields from the given names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def extend_schema(schema: StructType, **field_types: DataType) -> StructType:
    """Return a copy of `schema` with the given fields added or their types overridden."""
    return build_schema(
        **({field.name: field.dataType for field in schema} | field_types)
    )


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every field is a string."""
    return build_schema(**dict.fromkeys(names, STRING))


FLAT_USER_SCHEMA = extend_schema(build_string_schema(FLAT_FIELDS), age=INT)
TYPED_USER_SCHEMA = extend_schema(
    FLAT_USER_SCHEMA, dob=TIMESTAMP, registered_date=TIMESTAMP
)
STORED_USER_SCHEMA = build_string_schema(TABLE_FIELDS)
CONTACT_SCHEMA = build_string_schema(CONTACT_FIELDS)

RESPONSE_SCHEMA = build_schema(
    request_id=LONG,
    run_id=LONG,
    poll_id=LONG,
    requested_at=TIMESTAMP,
    elapsed_ms=INT,
    http_status=INT,
    body=STRING,
    error_text=STRING,
)
MESSAGE_SCHEMA = build_schema(
    msg_offset=LONG,
    msg_partition=LONG,
    topic=STRING,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_ts=TIMESTAMP,
    msg_ts_type=INT,
)
RAW_MESSAGE_SCHEMA = build_schema(
    msg_ts=TIMESTAMP, msg_partition=LONG, msg_offset=LONG, msg_value=BINARY
)
SNAPSHOT_FILE_SCHEMA = build_schema(
    snapshot_id=LONG, run_id=LONG, written_at=TIMESTAMP, file_text=STRING
)
COMMIT_SCHEMA = build_schema(
    commit_id=LONG, msg_partition=LONG, last_offset=LONG, committed_at=TIMESTAMP
)
RUN_SCHEMA = build_schema(
    run_id=LONG,
    scheduled_at=TIMESTAMP,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    run_state=STRING,
)
