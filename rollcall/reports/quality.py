"""Data quality audits for API responses, topic messages, snapshots and the users table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from rollcall.functions.dates import age_on, parse_timestamp, utc_day
from rollcall.functions.json_text import extract, json_type, int_or_null
from rollcall.functions.text import is_blank, user_id
from rollcall.operators.groups import first_per_key, last_per_key
from rollcall.operators.messages import (
    decode_message_value,
    user_messages,
    with_user_fields,
)
from rollcall.operators.parsing import with_parsed_json
from rollcall.operators.responses import (
    extract_profiles_with_uuid,
    profile_text,
    profile_value,
)
from rollcall.operators.snapshots import user_records
from rollcall.operators.users import filter_valid_dates
from rollcall.schemas import (
    ARRIVAL_ORDER,
    DETAIL_FIELDS,
    FLAT_FIELDS,
    LENGTH_LIMITS,
    POSITION_FIELDS,
    TABLE_FIELDS,
    STRING,
)


def length_limit_audit(messages: DataFrame, strict_limit: int = 50) -> DataFrame:
    """For each table column, count the topic values over its length limit and those over `strict_limit`."""
    lengths = (
        with_user_fields(messages, TABLE_FIELDS)
        .select(
            *POSITION_FIELDS, *(F.length(name).alias(name) for name in TABLE_FIELDS)
        )
        .distinct()
    )
    column_stats = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.count(name).alias("n_values"),
            F.max(name).alias("max_length"),
            F.count_if(F.col(name) > limit).alias("n_over_limit"),
            F.count_if(F.col(name) > strict_limit).alias(f"n_over_{strict_limit}"),
        )
        for name, limit in LENGTH_LIMITS.items()
    )
    return lengths.agg(F.array(*column_stats).alias("audits")).select(
        F.inline("audits")
    )


def reconcile_stores(
    messages: DataFrame, snapshot_files: DataFrame, users: DataFrame
) -> DataFrame:
    """Group ids by presence in the topic, snapshots and table, returning each group's count and minimum id."""
    stores = {
        "in_topic": user_messages(messages),
        "in_snapshot": user_records(snapshot_files),
        "in_table": users,
    }
    topic, snapshots, table = (
        df.select("id", F.lit(name).alias("store")) for name, df in stores.items()
    )
    return (
        topic.union(snapshots)
        .union(table)
        .groupBy("id")
        .agg(*(F.bool_or(F.col("store") == name).alias(name) for name in stores))
        .groupBy(*stores)
        .agg(F.count("*").alias("n_ids"), F.min("id").alias("least_id"))
    )


def stale_stored_fields(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Find stored values that differ from the user's latest message, ignoring timestamp format differences."""
    latest_messages = last_per_key(
        user_messages(messages, *DETAIL_FIELDS), ["id"], ARRIVAL_ORDER
    )
    value_pairs = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(f"stored.{name}").alias("stored_value"),
            F.col(f"sent.{name}").alias("topic_value"),
        )
        for name in DETAIL_FIELDS
    )
    stored_value = F.col("stored_value")
    topic_value = F.col("topic_value")
    is_same_timestamp = (F.col("field_name") == "registered_date") & parse_timestamp(
        stored_value
    ).eqNullSafe(parse_timestamp(topic_value))
    return (
        users.alias("stored")
        .join(latest_messages.alias("sent"), "id")
        .select("id", F.inline(F.array(*value_pairs)))
        .filter(~stored_value.eqNullSafe(topic_value) & ~is_same_timestamp)
    )


def duplicate_ids(messages: DataFrame) -> DataFrame:
    """Find ids delivered more than once. Multiple distinct profiles indicate conflicting data rather than a resend."""
    profile_hash = F.unhex(F.sha2(F.to_json(F.array(*DETAIL_FIELDS)), 256))
    return (
        user_messages(messages, *DETAIL_FIELDS)
        .groupBy(*ARRIVAL_ORDER, "id", profile_hash.alias("profile"))
        .agg(F.count("*").alias("n_deliveries"))
        .groupBy("id")
        .agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            F.count("*").alias("n_messages"),
            F.count_distinct("profile").alias("n_profiles"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
        .filter(F.col("n_deliveries") > 1)
    )


def id_collisions(responses: DataFrame) -> DataFrame:
    """Find ids that multiple login UUIDs map to, with the earliest UUID, which is the one kept for that key."""
    return (
        extract_profiles_with_uuid(responses)
        .groupBy("uuid")
        .agg(F.count("*").alias("n_responses"), F.min("request_id").alias("request_id"))
        .groupBy(user_id(F.col("uuid")).alias("id"))
        .agg(
            F.count("*").alias("n_uuids"),
            F.sum("n_responses").alias("n_responses"),
            F.min_by("uuid", "request_id").alias("kept_uuid"),
        )
        .filter(F.col("n_uuids") > 1)
    )


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages by day, top-level key and JSON type, flagging keys in the expected schema as `declared`."""
    fields = extract(F.col("document"), "", MapType(STRING, VariantType()))
    observed_schema = F.map_entries(
        F.transform_values(fields, lambda _, value: json_type(value))
    )
    # Nearly all messages share a few schemas, so aggregate by schema before exploding into fields.
    return (
        with_parsed_json(messages, decode_message_value())
        .select(
            *POSITION_FIELDS,
            utc_day(F.col("msg_ts")).alias("msg_day"),
            observed_schema.alias("layout"),
        )
        .distinct()
        .groupBy("msg_day", "layout")
        .agg(F.count("*").alias("n_messages"))
        .select(
            "msg_day", F.inline("layout").alias("field_name", "json_type"), "n_messages"
        )
        .groupBy("msg_day", "field_name", "json_type")
        .agg(F.sum("n_messages").alias("n_messages"))
        .withColumn("declared", F.col("field_name").isin(*FLAT_FIELDS))
    )


def post_code_type_loss(responses: DataFrame) -> DataFrame:
    """Count the postcodes per country that would become null if a consumer's schema declared them as integers."""
    profiles = extract_profiles_with_uuid(
        responses, "location.country", "location.postcode"
    ).select(
        "uuid",
        "request_id",
        profile_text("location.country").alias("country"),
        profile_text("location.postcode").isNotNull().alias("has_code"),
        int_or_null(profile_value("location.postcode")).isNotNull().alias("is_int"),
    )
    return (
        first_per_key(profiles, ["uuid"], ["request_id"])
        .groupBy("country")
        .agg(
            F.count("*").alias("n_users"),
            F.count_if("has_code").alias("n_with_code"),
            F.count_if(F.col("has_code") & ~F.col("is_int")).alias("n_lost"),
        )
        .withColumn("lost_share", F.try_divide("n_lost", "n_with_code"))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each string column: null, blank and distinct counts, min and max length, and most frequent value."""
    value, row_count = F.col("value"), F.col("n_rows")
    # Add a zero-count null row per column so that every column appears in the output, even for empty input.
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)), F.lit(None), F.lit(0)
    )
    non_null_count = F.when(value.isNotNull(), row_count).otherwise(0)
    return (
        df.unpivot([], df.columns, "field_name", "value")
        .groupBy("field_name", "value")
        .agg(F.count("*").alias("n_rows"))
        .union(placeholder_rows)
        .groupBy("field_name")
        .agg(
            F.sum(row_count - non_null_count).alias("n_null"),
            F.sum(F.when(is_blank(value), row_count).otherwise(0)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            F.min(F.struct(-non_null_count, value))["value"].alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )


def age_mismatches(messages: DataFrame) -> DataFrame:
    """Find messages whose stated age differs from the age computed from `dob` as of the message date."""
    expected_age = age_on(utc_day(F.col("msg_ts")), utc_day(F.col("dob")))
    return (
        filter_valid_dates(user_messages(messages, "dob", "age"), "dob")
        .select(
            *POSITION_FIELDS,
            "id",
            F.col("age").alias("stated_age"),
            expected_age.alias("true_age"),
        )
        .filter(F.col("stated_age") != F.col("true_age"))
        .distinct()
    )
