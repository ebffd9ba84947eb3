"""Parse, validate and flatten raw profile service responses into user records."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from rollcall.functions.addresses import format_address
from rollcall.functions.json_text import (
    extract,
    is_json,
    int_or_null,
    string_or_null,
    variant_to_text,
)
from rollcall.functions.text import user_id
from rollcall.operators.parsing import with_column_no_pushdown, with_parsed_json
from rollcall.schemas import CONTACT_FIELDS, PROFILE_PATHS, build_schema

CONTACT_PATHS = PROFILE_PATHS[:10]
_ADDRESS_PATHS = PROFILE_PATHS[3:8]


def _build_variant_schema(paths: Iterable[str]) -> StructType:
    """Build a nested schema with a variant at each dotted path. Variants distinguish JSON nulls from missing keys."""
    children: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        children.setdefault(name, []).append(subpath)
    return build_schema(
        **{
            name: _build_variant_schema(subpaths) if any(subpaths) else VariantType()
            for name, subpaths in children.items()
        }
    )


PROFILE_SCHEMA = _build_variant_schema(PROFILE_PATHS)


def with_profile(
    responses: DataFrame, schema: StructType = PROFILE_SCHEMA
) -> DataFrame:
    """Add `document` (the parsed body) and `profile` (its first result, if that is an object)."""
    parsed = with_parsed_json(responses, F.col("body"))
    return with_column_no_pushdown(
        parsed, "profile", extract(F.col("document"), ".results[0]", schema)
    )


def profile_value(path: str) -> Column:
    """Return the variant at `path` in `profile`, or null if the path is missing."""
    return F.col(f"profile.{path}")


def profile_text(path: str) -> Column:
    """Return the value at `path` in `profile` as a string. Non-null values of other types become their JSON text."""
    return variant_to_text(profile_value(path), F.col("body"), f".results[0].{path}")


def login_uuid() -> Column:
    """Return the login UUID from `profile`, or null if it is not a string."""
    return string_or_null(profile_value("login.uuid"))


def flat_user_columns() -> dict[str, Column]:
    """Return the 13 user columns flattened from `profile`. Dates remain strings; whitespace and case are preserved."""
    return {
        "id": user_id(profile_text("login.uuid")),
        "first_name": profile_text("name.first"),
        "last_name": profile_text("name.last"),
        "gender": profile_text("gender"),
        "address": format_address(*map(profile_text, _ADDRESS_PATHS)),
        "post_code": profile_text("location.postcode"),
        "email": profile_text("email"),
        "username": profile_text("login.username"),
        "dob": profile_text("dob.date"),
        "registered_date": profile_text("registered.date"),
        "phone": profile_text("phone"),
        "picture": profile_text("picture.medium"),
        "age": int_or_null(profile_value("dob.age")),
    }


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the flattened user fields, a rejection `reason` and the `first_missing` required path.

    The reason is null for a valid response. HTTP status is ignored because valid bodies also arrive with status 500.
    """
    has_profile = F.col("profile").isNotNull()
    reason = (
        F.when(F.col("body").isNull(), "no_answer")
        .when(~is_json(F.col("document")), "not_json")
        .when(~has_profile, "no_result")
        .when(F.col("first_missing").isNotNull(), "missing_path")
        .when(login_uuid().isNull(), "bad_uuid")
    )
    return (
        with_profile(responses)
        .withColumn(
            "first_missing", F.when(has_profile, _first_missing_path(PROFILE_PATHS))
        )
        .withColumns({**flat_user_columns(), "reason": reason})
        .drop("document", "profile")
    )


def extract_valid_users(responses: DataFrame) -> DataFrame:
    """Return the valid responses with their flattened user fields. Users are not deduplicated."""
    return (
        validate_responses(responses)
        .filter(F.col("reason").isNull())
        .drop("reason", "first_missing")
    )


def contacts(responses: DataFrame) -> DataFrame:
    """Build a contact with a new random id from each response that has names, gender, location and email."""
    fields = flat_user_columns() | {"id": F.uuid()}
    return (
        with_profile(responses, _build_variant_schema(CONTACT_PATHS))
        .filter(_first_missing_path(CONTACT_PATHS).isNull())
        .select("request_id", *(fields[name].alias(name) for name in CONTACT_FIELDS))
    )


def extract_profiles_with_uuid(responses: DataFrame, *paths: str) -> DataFrame:
    """Return `request_id`, `body`, `uuid` and a `profile` containing `paths` for each response with a login UUID."""
    return (
        with_profile(responses, _build_variant_schema(["login.uuid", *paths]))
        .select("request_id", "body", login_uuid().alias("uuid"), "profile")
        .filter(F.col("uuid").isNotNull())
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Classify each response body, adding `outcome` (no_answer, json or not_json), `n_results` and `has_profile`."""
    document = F.col("document")
    outcome = (
        F.when(F.col("body").isNull(), "no_answer")
        .when(is_json(document), "json")
        .otherwise("not_json")
    )
    return (
        with_parsed_json(responses, F.col("body"))
        .withColumn("outcome", outcome)
        .withColumn(
            "n_results",
            F.array_size(extract(document, ".results", ArrayType(VariantType()))),
        )
        .withColumn(
            "has_profile", extract(document, ".results[0]", build_schema()).isNotNull()
        )
        .drop("document")
    )


def request_failed() -> Column:
    """Return whether a request got no response or a status other than 200. Never null."""
    return ~F.col("http_status").eqNullSafe(200)


def _first_missing_path(paths: Iterable[str]) -> Column:
    return F.coalesce(*(F.when(profile_value(path).isNull(), path) for path in paths))
