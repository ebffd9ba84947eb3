"""Reports on duplicate users that the primary key constraint doesn't catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import comparable
from rollcall.operators.groups import skew_aware_join, prefilter_by_keys
from rollcall.operators.identity import explode_identifiers
from rollcall.operators.typos import find_similar_text_pairs
from rollcall.workspace import materialize

# Join keys for each contact matching rule, in priority order.
_MATCH_KEYS = {
    "email": ["email"],
    "name_address": ["address", "last_name", "first_name"],
}


def shared_identifiers(users: DataFrame) -> DataFrame:
    """Find emails, usernames and phone numbers shared by multiple users, with the user count and minimum id."""
    return (
        explode_identifiers(users, "email", "username", "phone")
        .groupBy("identifier", "kind")
        .agg(F.count("*").alias("n_users"), F.min("id").alias("least_id"))
        .filter(F.col("n_users") > 1)
        .select("kind", "identifier", "n_users", "least_id")
    )


def match_contacts_to_users(contacts: DataFrame, users: DataFrame) -> DataFrame:
    """Match each contact to users by email, falling back to name and address.

    Returns the candidate count, the minimum candidate id as `user_id`, and the matching rule as `matched_on`.
    """
    normalized_cols = {
        name: comparable(F.col(name))
        for names in _MATCH_KEYS.values()
        for name in names
    }
    normalized_users = users.withColumns(normalized_cols)
    matched = (
        contacts.withColumns(normalized_cols).select("id", *normalized_cols).distinct()
    )
    for rule, join_keys in _MATCH_KEYS.items():
        aggs = (
            F.min("id").alias("user_id"),
            F.lit(rule).alias("matched_on"),
            F.count("*").alias("n_candidates"),
        )
        matched = materialize(matched)
        candidates = (
            prefilter_by_keys(normalized_users, matched, join_keys)
            .groupBy(*join_keys)
            .agg(F.struct(*aggs).alias(f"by_{rule}"))
        )
        matched = skew_aware_join(matched, candidates, join_keys, spread_by=["id"])
    return (
        matched.select(
            F.col("id").alias("contact_id"),
            F.coalesce(*(f"by_{rule}" for rule in _MATCH_KEYS)).alias("best"),
        )
        .select("contact_id", "best.*")
        .fillna({"matched_on": "none", "n_candidates": 0})
    )


def similar_name_pairs(users: DataFrame) -> DataFrame:
    """Find all pairs of users with the same postcode whose lowercased full names are within edit distance 1."""
    eligible_users = users.filter(
        (F.col("first_name") != "")
        & (F.col("last_name") != "")
        & (F.col("post_code") != "")
    )
    full_name = F.lower(F.concat_ws(" ", "first_name", "last_name"))
    return find_similar_text_pairs(
        eligible_users.select("id", "post_code", full_name.alias("name")),
        "post_code",
        "name",
    )
