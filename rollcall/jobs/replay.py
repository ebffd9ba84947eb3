"""Repair messages that were quarantined as invalid, and replay them into the users table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.admission import judge_claims, origin
from rollcall.operators.messages import decode_message_value, with_user_fields
from rollcall.operators.users import constraint_violation
from rollcall.schemas import (
    ARRIVAL_ORDER,
    FLAT_FIELDS,
    LENGTH_LIMITS,
    POSITION_FIELDS,
    TABLE_FIELDS,
)
from rollcall.sources.quarantine import MessageQuarantine
from rollcall.sources.tables import save_table
from rollcall.sources.users_table import UserStore
from rollcall.workspace import scratch_tables

_DUPLICATE_REASONS = ("already_stored", "repeated_id")
_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"


def repair_messages(messages: DataFrame) -> DataFrame:
    """Return each message's arrival columns and original `msg_value`, with the user fields parsed after repair.

    Invalid UTF-8 is decoded as Latin-1, single-element arrays are unwrapped, and fields over their length limit are
    set to null. If the result isn't an object with an id, all user fields are null.
    """
    text = F.coalesce(decode_message_value(), F.decode("msg_value", "ISO-8859-1"))
    # The text between the brackets parses as a single object only if that object was the array's only element.
    unwrapped = F.regexp_replace(text, _JSON_ARRAY_PATTERN, "$1").cast("binary")
    parsed = with_user_fields(
        messages.select(
            *ARRIVAL_ORDER,
            F.col("msg_value").alias("raw"),
            unwrapped.alias("msg_value")
        )
    )
    length_checked_cols = {
        name: F.when(F.length(name) <= limit, F.col(name))
        for name, limit in LENGTH_LIMITS.items()
    }
    fields = (
        F.when(F.col("id").isNotNull(), F.col(name)).alias(name) for name in FLAT_FIELDS
    )
    return parsed.withColumns(length_checked_cols).select(
        *ARRIVAL_ORDER, F.col("raw").alias("msg_value"), *fields
    )


def replay_quarantine(
    quarantine: MessageQuarantine, users: UserStore, outcomes_path: str
) -> DataFrame:
    """Append the earliest repaired message for each id not in `users`, and write every invalid message's outcome.

    The `outcome` is 'loaded', 'repeated_id' or 'invalid', and messages that weren't loaded keep their `msg_value`.
    Existing users never change. Replay is idempotent: a rerun or restart adds no duplicates and gives the same outcomes.
    """
    repaired = repair_messages(
        quarantine.read().filter(~F.col("reason").isin(*_DUPLICATE_REASONS))
    )
    candidates = repaired.withColumns(
        {"reason": constraint_violation(), "origin": origin("mended", *ARRIVAL_ORDER)}
    )
    is_loaded = F.col("reason").isNull()
    outcome = (
        F.when(is_loaded, "loaded")
        .when(F.col("id").isNull(), "invalid")
        .otherwise("repeated_id")
    )
    rejected_value = F.when(~is_loaded, F.col("msg_value")).alias("msg_value")
    with scratch_tables(repaired.sparkSession) as checkpoint:
        classified = judge_claims(
            candidates, users.holders, checkpoint, earlier_displaces=False
        )
        users.add(classified.filter("is_new"))
        outcomes = classified.select(
            *POSITION_FIELDS, outcome.alias("outcome"), *TABLE_FIELDS, rejected_value
        )
        return save_table(outcomes, outcomes_path)
