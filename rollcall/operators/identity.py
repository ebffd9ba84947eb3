"""Identity resolution: cluster the user ids that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import comparable, digits, is_blank
from rollcall.operators.components import connected_components
from rollcall.operators.groups import (
    skew_aware_join,
    with_key_aggregates,
    filter_duplicate_keys,
)
from rollcall.operators.users import with_typed_dates
from rollcall.workspace import materialize

PERSON_FIELDS = (
    "first_name",
    "last_name",
    "gender",
    "address",
    "post_code",
    "email",
    "phone",
)

_IDENTIFIER_NORMALIZERS = {"email": comparable, "phone": digits, "username": comparable}


def normalize_identifier(kind: str) -> Column:
    """Normalize a user's email, phone or username for matching. The result is null if the value is unusable."""
    return _IDENTIFIER_NORMALIZERS[kind](F.col(kind))


def explode_identifiers(users: DataFrame, *kinds: str) -> DataFrame:
    """Return one row (`id`, `kind`, `identifier`) per user and non-null identifier of the given kinds."""
    entries = (
        F.struct(
            F.lit(kind).alias("kind"), normalize_identifier(kind).alias("identifier")
        )
        for kind in kinds
    )
    return users.select("id", F.inline(F.array(*entries))).filter(
        F.col("identifier").isNotNull()
    )


def find_linked_users(users: DataFrame) -> DataFrame:
    """Return `id` and `cluster_id` for users who share an email or phone with another user.

    A cluster is a connected component of these links, identified by its minimum id. Each shared identifier is
    represented by its minimum user id (`anchor`). The graph then needs an edge only where one user has two different
    anchors, so an email shared by many users adds no edges by itself.
    """
    anchor = F.min("id").alias("anchor")
    shared = filter_duplicate_keys(
        explode_identifiers(users, "email", "phone"),
        ["identifier", "kind"],
        anchor,
        spread_by=["id"],
    )
    user_anchors = materialize(
        shared.groupBy("id").agg(F.min("anchor").alias("a"), F.max("anchor").alias("b"))
    )
    components = connected_components(user_anchors.select("a", "b")).withColumnRenamed(
        "node", "a"
    )
    clustered = skew_aware_join(user_anchors, components, ["a"], spread_by=["id"])
    return materialize(
        clustered.select("id", F.coalesce("component", "a").alias("cluster_id"))
    )


def assign_cluster_ids(users: DataFrame, linked_users: DataFrame) -> DataFrame:
    """Extend the output of `find_linked_users` to all users, giving each unlinked user a singleton cluster."""
    return (
        users.select("id")
        .join(linked_users, "id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "id"))
    )


def identity_clusters(users: DataFrame) -> DataFrame:
    """Return `id`, `cluster_id` and `cluster_size` for every user."""
    linked_users = find_linked_users(users)
    with_sizes = with_key_aggregates(
        linked_users,
        ["cluster_id"],
        F.count("*").alias("cluster_size"),
        spread_by=["id"],
    )
    return assign_cluster_ids(users, with_sizes).fillna(1, ["cluster_size"])


def build_person_records(users: DataFrame, linked_users: DataFrame) -> DataFrame:
    """Merge each cluster into one record with `person_id`, `n_users`, `first_registered` and the person fields.

    Each field comes from the most recently registered member with a non-null, non-blank value. Members without a
    registration date rank last, and ties go to the lowest id. Only linked users are aggregated; the rest pass through.
    """
    cleaned_fields = {
        name: F.when(~is_blank(F.col(name)), F.col(name)) for name in PERSON_FIELDS
    }
    members = with_typed_dates(
        users.select("id", "registered_date", *PERSON_FIELDS)
    ).withColumns(cleaned_fields)
    registered_date = F.col("registered_date")
    recency_key = F.struct(
        registered_date.isNull(), -F.unix_micros(registered_date), "id"
    )
    merged = (
        members.join(linked_users, "id")
        .groupBy(F.col("cluster_id").alias("person_id"))
        .agg(
            F.count("*").alias("n_users"),
            F.min(registered_date).alias("first_registered"),
            *(
                F.min_by(name, F.when(F.col(name).isNotNull(), recency_key)).alias(name)
                for name in PERSON_FIELDS
            ),
        )
    )
    singletons = members.join(linked_users, "id", "left_anti").select(
        "id", F.lit(1), registered_date, *PERSON_FIELDS
    )
    return merged.union(singletons)
