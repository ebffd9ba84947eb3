"""Serialize, parse and validate user messages. Everything except `get_first_user_messages` supports streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from rollcall.functions.json_text import (
    WRITE_OPTIONS,
    object_fields,
    int_or_null,
    parse_object,
)
from rollcall.operators.groups import first_per_key
from rollcall.operators.parsing import with_column_no_pushdown
from rollcall.operators.users import constraint_violation
from rollcall.schemas import ARRIVAL_ORDER, FLAT_FIELDS, STRING, build_schema


def serialize_user() -> Column:
    """Serialize a flattened user as a message value: UTF-8 JSON with all 13 fields, including nulls."""
    return F.to_json(F.struct(*FLAT_FIELDS), WRITE_OPTIONS).cast("binary")


def decode_message_value() -> Column:
    """Decode `msg_value` to a string, or null if it isn't valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def with_user_fields(
    messages: DataFrame, fields: Sequence[str] = FLAT_FIELDS
) -> DataFrame:
    """Add the parsed user `fields` and a `readable` flag that is true if the value is a single UTF-8 JSON object.

    Missing fields are null. Numbers in string fields become strings, so a postcode may have either type. Dates remain
    strings. Requesting fewer fields makes parsing cheaper.
    """
    schema = build_schema(
        **{name: VariantType() if name == "age" else STRING for name in fields}
    )
    parsed = with_column_no_pushdown(
        messages, "parsed", parse_object(decode_message_value(), schema)
    )
    parsed = with_column_no_pushdown(parsed, "parsed", object_fields(F.col("parsed")))
    user = F.col("parsed")
    user_columns = {
        name: int_or_null(user[name]) if name == "age" else user[name]
        for name in fields
    }
    return parsed.withColumns({"readable": user.isNotNull(), **user_columns}).drop(
        "parsed"
    )


def user_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the arrival-order columns, `id` and `fields` of each message with a user id, including redeliveries."""
    return (
        with_user_fields(messages, ["id", *fields])
        .filter(F.col("id").isNotNull())
        .select(*ARRIVAL_ORDER, "id", *fields)
    )


def get_first_user_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate messages by user id, keeping `fields` from each user's earliest message."""
    return first_per_key(user_messages(messages, *fields), ["id"], ARRIVAL_ORDER)


def validate_messages(
    messages: DataFrame, fields: Sequence[str] = FLAT_FIELDS
) -> DataFrame:
    """Add the user fields and a rejection `reason`, which is null if the message is valid for the users table."""
    parse_error = (
        F.when(F.coalesce(F.octet_length("msg_value"), F.lit(0)) == 0, "empty")
        .when(decode_message_value().isNull(), "bad_utf8")
        .otherwise("not_object")
    )
    reason = F.when(F.col("readable"), constraint_violation()).otherwise(parse_error)
    return (
        with_user_fields(messages, fields).withColumn("reason", reason).drop("readable")
    )


def valid_messages(
    messages: DataFrame, fields: Sequence[str] = FLAT_FIELDS
) -> DataFrame:
    """Return the messages that pass `validate_messages`, with their user fields."""
    return (
        validate_messages(messages, fields)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )
