"""Reports on user addresses and locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.addresses import parse_address, is_complete
from rollcall.functions.text import comparable
from rollcall.operators.groups import first_per_key, with_key_aggregates
from rollcall.operators.responses import extract_profiles_with_uuid, profile_text
from rollcall.operators.users import registration_time
from rollcall.workspace import materialize

_LEVELS = ("country", "state", "city")


def split_addresses(users: DataFrame) -> DataFrame:
    """Parse each user's single-line address into house number, street, city, state and country, if it is `complete`."""
    address = F.col("address")
    components = (
        component.alias(name) for name, component in parse_address(address).items()
    )
    return users.select("id", is_complete(address).alias("complete"), *components)


def shared_addresses(users: DataFrame) -> DataFrame:
    """Find complete addresses shared by multiple users. Many last names suggest an address is not a household."""
    return (
        users.filter(is_complete(F.col("address")))
        .withColumn("registered", registration_time(users))
        .groupBy(comparable(F.col("address")).alias("address_key"))
        .agg(
            F.count("*").alias("n_users"),
            F.count_distinct(F.lower("last_name")).alias("n_last_names"),
            F.min("registered").alias("first_registered"),
            F.max("registered").alias("last_registered"),
        )
        .filter(F.col("n_users") > 1)
    )


def location_rollup(responses: DataFrame) -> DataFrame:
    """Roll up fetched user counts by country, state and city, with each location's share of its parent.

    The row with `depth` 0 is the grand total.
    """
    profiles = extract_profiles_with_uuid(
        responses, *(f"location.{level}" for level in _LEVELS)
    )
    location = F.array(*(profile_text(f"location.{level}") for level in _LEVELS)).alias(
        "place"
    )
    users = first_per_key(
        profiles.select("uuid", "request_id", location), ["uuid"], ["request_id"]
    )

    # Represent each location as an array of names. Unlike separate columns, array join keys match on null elements.
    rollup_keys = F.array(
        *(F.slice("place", 1, depth) for depth in range(len(_LEVELS) + 1))
    )
    zero_total_row = responses.sparkSession.range(1, numPartitions=1).select(
        F.array(), F.lit(0)
    )
    counts = materialize(
        users.groupBy("place")
        .agg(F.count("*").alias("n_users"))
        .withColumn("place", F.explode(rollup_keys))
        .union(zero_total_row)
        .groupBy("place")
        .agg(F.sum("n_users").alias("n_users"))
        .withColumn("depth", F.array_size("place"))
        .withColumn(
            "parent",
            F.when(F.col("depth") > 0, F.slice("place", 1, F.col("depth") - 1)),
        )
    )
    with_parent_totals = with_key_aggregates(
        counts, ["parent"], F.sum("n_users").alias("n_in_parent"), spread_by=["place"]
    )
    return with_parent_totals.select(
        "depth",
        *(F.get("place", index).alias(level) for index, level in enumerate(_LEVELS)),
        "n_users",
        (F.col("n_users") / F.col("n_in_parent")).alias("parent_share"),
    )
