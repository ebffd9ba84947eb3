"""Validation rules and type conversions for flattened user records from any source."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import parse_timestamp
from rollcall.operators.parsing import with_column_no_pushdown
from rollcall.schemas import DATE_FIELDS, LENGTH_LIMITS


def constraint_violation(limits: Mapping[str, int] = LENGTH_LIMITS) -> Column:
    """Return which row-level constraint of the users table is violated: 'null_id', 'too_long', or null if none."""
    exceeds_limit = reduce(
        or_, (F.length(name) > limit for name, limit in limits.items())
    )
    return F.when(F.col("id").isNull(), "null_id").when(exceeds_limit, "too_long")


def with_typed_dates(users: DataFrame) -> DataFrame:
    """Parse `dob` and `registered_date` as timestamps if they are string columns. Unparseable values become null."""
    string_date_cols = [
        name
        for name, data_type in users.dtypes
        if name in DATE_FIELDS and data_type == "string"
    ]
    return users.withColumns(
        {name: parse_timestamp(F.col(name)) for name in string_date_cols}
    )


def registration_time(users: DataFrame) -> Column:
    """Return `registered_date` as a timestamp, parsing it if it is a string column."""
    registered_date = F.col("registered_date")
    return (
        parse_timestamp(registered_date)
        if dict(users.dtypes)["registered_date"] == "string"
        else registered_date
    )


def filter_valid_dates(users: DataFrame, *date_cols: str) -> DataFrame:
    """Parse dates as timestamps and keep the users whose `date_cols` are all non-null."""
    parsed = with_typed_dates(users)
    for name in date_cols:
        parsed = with_column_no_pushdown(parsed, name, F.col(name)).filter(
            F.col(name).isNotNull()
        )
    return parsed
