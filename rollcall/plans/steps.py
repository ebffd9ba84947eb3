"""Individual pipeline steps, from API to dashboard, that can be run and inspected in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_year
from rollcall.functions.json_text import json_type, int_or_null
from rollcall.functions.text import user_id
from rollcall.jobs import loading, producer
from rollcall.jobs.cycle import IngestCycle
from rollcall.operators import messages, responses
from rollcall.operators.groups import first_per_key
from rollcall.operators.snapshots import user_records
from rollcall.operators.users import registration_time, with_typed_dates
from rollcall.plans.targets import create_jdbc_table, create_typed_catalog_table
from rollcall.reports import dashboard, growth
from rollcall.schemas import (
    ARRIVAL_ORDER,
    DATE_FIELDS,
    FLAT_FIELDS,
    MESSAGE_SCHEMA,
    POSITION_FIELDS,
    RESPONSE_SCHEMA,
    STORED_USER_SCHEMA,
    TABLE_FIELDS,
    TYPED_USER_SCHEMA,
)
from rollcall.sources.database import DatabaseUsers
from rollcall.sources.dataset import Dataset
from rollcall.sources.quarantine import MessageQuarantine
from rollcall.sources.service import (
    CallPolicy,
    PollPlan,
    RecordedService,
    issue_requests,
)
from rollcall.sources.snapshots import read_snapshot, write_snapshot
from rollcall.sources.tables import conform_to_schema
from rollcall.sources.topics import FolderTopic
from rollcall.sources.users_table import UsersTable
from rollcall.streaming.batches import stream_to_parquet
from rollcall.streaming.consumer import Consumer
from rollcall.streaming.polling import PollStream
from rollcall.workspace import new_unique_path

# API requests and responses


def api_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue all requests on the executors, using recorded responses in place of the live API."""
    policy = CallPolicy(workers=spark.sparkContext.defaultParallelism)
    requests = Dataset(spark, data_dir).responses()
    return issue_requests(requests, RecordedService(requests), policy).select(
        *RESPONSE_SCHEMA.names
    )


def api_poll_stream(
    spark: SparkSession, data_dir: str, plan: PollPlan = PollPlan(max_calls=10)
) -> DataFrame:
    """Run a polling stream against recorded API responses and return the landed responses.

    By default, each poll is limited to ten calls or ten seconds.
    """
    dataset = Dataset(spark, data_dir)
    policy = CallPolicy(workers=spark.sparkContext.defaultParallelism)
    poller = PollStream(
        spark,
        new_unique_path(spark, "polling"),
        RecordedService(dataset.responses()),
        plan,
        policy,
    )
    return poller.run(dataset.stream("api_responses").select("poll_id")).drop(
        "n_attempts"
    )


def unwrap_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the login UUID and age from each response's first result, skipping responses with no result."""
    profiles = responses.with_profile(Dataset(spark, data_dir).responses()).filter(
        F.col("profile").isNotNull()
    )
    age = int_or_null(responses.profile_value("dob.age"))
    return profiles.select(
        "request_id", responses.login_uuid().alias("uuid"), age.alias("age")
    )


def skip_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by validation outcome: accepted, or the rejection reason."""
    validated = responses.validate_responses(Dataset(spark, data_dir).responses())
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    return validated.groupBy(outcome).agg(F.count("*").alias("n_responses"))


def flatten_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid response into a user record."""
    return _load_valid_users(spark, data_dir).select("request_id", *FLAT_FIELDS)


def flatten_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract contact details from the responses that contain them."""
    return responses.contacts(Dataset(spark, data_dir).responses()).drop("id")


def generate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random UUID for each response that contains a contact."""
    return responses.contacts(Dataset(spark, data_dir).responses()).select(
        "request_id", "id"
    )


def derive_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's login UUID and the shortened user id derived from it."""
    profiles = responses.extract_profiles_with_uuid(
        Dataset(spark, data_dir).responses()
    )
    return profiles.select("request_id", "uuid", user_id(F.col("uuid")).alias("id"))


def format_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-line address for each valid response."""
    return _load_valid_users(spark, data_dir).select("request_id", "address")


def post_code_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postcode as a string, and its original JSON type, for each response with a login UUID."""
    path = "location.postcode"
    return responses.extract_profiles_with_uuid(
        Dataset(spark, data_dir).responses(), path
    ).select(
        "request_id",
        json_type(responses.profile_value(path)).alias("json_type"),
        responses.profile_text(path).alias("post_code"),
    )


# Topic and snapshots


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the user in each valid response to a JSON message value."""
    return _load_valid_users(spark, data_dir).select(
        "request_id", messages.serialize_user().alias("msg_value")
    )


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid users to a topic and read the messages back."""
    topic = FolderTopic(spark, new_unique_path(spark, "topic"))
    topic.publish(_load_valid_users(spark, data_dir))
    return topic.read().select("topic", "msg_key", "msg_value")


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid users to a snapshot and read the records back."""
    path = new_unique_path(spark, "snapshot")
    write_snapshot(_load_valid_users(spark, data_dir), path)
    return read_snapshot(spark, path)


def publish_and_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and count topic messages and snapshot records per id. The counts should match."""
    base_dir = new_unique_path(spark, "producer")
    topic = FolderTopic(spark, f"{base_dir}/topic")
    quarantine = producer.response_quarantine(spark, f"{base_dir}/rejected")
    producer.produce(
        Dataset(spark, data_dir).responses(), topic, f"{base_dir}/snapshot", quarantine
    )
    topic_counts = (
        messages.user_messages(topic.read())
        .groupBy("id")
        .agg(F.count("*").alias("n_messages"))
    )
    snapshot_counts = (
        read_snapshot(spark, f"{base_dir}/snapshot")
        .groupBy("id")
        .agg(F.count("*").alias("n_records"))
    )
    return topic_counts.join(snapshot_counts, "id", "full").fillna(0)


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users from all readable snapshot files."""
    return user_records(
        Dataset(spark, data_dir).snapshot_files(), *FLAT_FIELDS[1:]
    ).select(*FLAT_FIELDS)


def topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offsets and return every delivery."""
    stream = Dataset(spark, data_dir).stream("topic_messages")
    return stream_to_parquet(
        stream.select(*MESSAGE_SCHEMA.names), new_unique_path(spark, "deliveries")
    )


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery's value as UTF-8, returning null if the bytes are invalid."""
    return (
        Dataset(spark, data_dir)
        .messages()
        .select(*POSITION_FIELDS, messages.decode_message_value().alias("text"))
    )


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the 13 raw user fields from each delivery, leaving dates as strings."""
    return messages.with_user_fields(Dataset(spark, data_dir).messages()).select(
        *POSITION_FIELDS, "readable", *FLAT_FIELDS
    )


def expand_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user fields from each parseable delivery, dropping the message columns."""
    return (
        messages.with_user_fields(Dataset(spark, data_dir).messages())
        .filter("readable")
        .select(*FLAT_FIELDS)
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the birth and registration dates in each delivered user message as timestamps."""
    user_messages = messages.user_messages(
        Dataset(spark, data_dir).messages(), *DATE_FIELDS
    )
    return with_typed_dates(user_messages).select(*POSITION_FIELDS, *DATE_FIELDS)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed user records from parseable deliveries to Parquet, without validating keys or lengths."""
    parsed = messages.with_user_fields(
        Dataset(spark, data_dir).stream("topic_messages")
    ).filter("readable")
    return stream_to_parquet(
        with_typed_dates(parsed.select(*FLAT_FIELDS)), new_unique_path(spark, "parsed")
    )


# Users table


def table_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid users onto the relational table's 11-column schema."""
    return conform_to_schema(_load_valid_users(spark, data_dir), STORED_USER_SCHEMA)


def length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages with a field that exceeds its column length limit."""
    validated = messages.validate_messages(
        Dataset(spark, data_dir).messages(), TABLE_FIELDS
    )
    return (
        validated.filter(F.col("reason") == "too_long")
        .select(*POSITION_FIELDS, "id")
        .distinct()
    )


def unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of the earliest valid message for each id not yet in the users table."""
    dataset = Dataset(spark, data_dir)
    valid_messages = messages.valid_messages(dataset.messages(), TABLE_FIELDS).select(
        "id", *ARRIVAL_ORDER
    )
    return (
        first_per_key(valid_messages, ["id"], ARRIVAL_ORDER)
        .join(dataset.users(), "id", "left_anti")
        .select("id", *POSITION_FIELDS)
    )


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a typed table and its catalog database, load the stored users and read them back."""
    table = create_typed_catalog_table(spark, new_unique_path(spark, "catalog"))
    table.add(Dataset(spark, data_dir).users())
    return table.read()


def micro_batch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty 11-column table, replay all messages and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    base_dir = new_unique_path(spark, "replay")
    consumer = Consumer(
        UsersTable(spark, f"{base_dir}/users"),
        MessageQuarantine(spark, f"{base_dir}/quarantine"),
    )
    consumer.consume(dataset.stream("topic_messages"), f"{base_dir}/checkpoint")
    consumer.load(dataset.messages())
    return consumer.users.read()


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one produce, consume and cleanup cycle on an empty typed table, and return the users with their `run_id`."""
    dataset = Dataset(spark, data_dir)
    base_dir = new_unique_path(spark, "cycle")
    users = UsersTable(spark, f"{base_dir}/users", TYPED_USER_SCHEMA)
    IngestCycle(spark, FolderTopic(spark, f"{base_dir}/topic"), users, base_dir).run(
        dataset.runs(), dataset.responses()
    )
    return users.read_with_lineage().select(*FLAT_FIELDS, "run_id")


def jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the earliest valid message per id to an empty JDBC table and read it back."""
    table = create_jdbc_table(spark, new_unique_path(spark, "append"))
    valid_messages = messages.valid_messages(
        Dataset(spark, data_dir).messages(), TABLE_FIELDS
    )
    table.append(
        first_per_key(
            valid_messages.select(*ARRIVAL_ORDER, *TABLE_FIELDS), ["id"], ARRIVAL_ORDER
        )
    )
    return table.read()


def snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshot files into an empty JDBC table and read it back."""
    base_dir = new_unique_path(spark, "load")
    users = DatabaseUsers(create_jdbc_table(spark, base_dir), f"{base_dir}/ledger")
    quarantine = loading.record_quarantine(spark, f"{base_dir}/quarantine")
    loading.load_snapshots(Dataset(spark, data_dir).snapshot_files(), users, quarantine)
    return users.read()


# Dashboard


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored users for the dashboard's detail view, with registration dates parsed as timestamps."""
    return with_typed_dates(Dataset(spark, data_dir).users())


def parse_stored_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored registration date string with its parsed timestamp."""
    users = Dataset(spark, data_dir).users()
    return users.select(
        "id", "registered_date", registration_time(users).alias("registered_at")
    )


def registration_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored user's registration year in UTC."""
    users = Dataset(spark, data_dir).users()
    return users.select("id", utc_year(registration_time(users)).alias("reg_year"))


def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stored users."""
    return dashboard.total_users(Dataset(spark, data_dir).users())


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored users by gender."""
    return dashboard.frequencies(Dataset(spark, data_dir).users(), "gender")


def gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gender's share of stored users, excluding missing values."""
    return dashboard.shares(Dataset(spark, data_dir).users(), "gender")


def post_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored users by postcode, regardless of country."""
    return dashboard.frequencies(Dataset(spark, data_dir).users(), "post_code")


def top_post_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent postcodes."""
    return dashboard.commonest(Dataset(spark, data_dir).users(), "post_code")


def registrations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored users by registration year."""
    return growth.registrations_by_year(Dataset(spark, data_dir).users())


def frequency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank registration years by descending user count."""
    return dashboard.ranked_frequencies(registration_year(spark, data_dir), "reg_year")


def _load_valid_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.extract_valid_users(Dataset(spark, data_dir).responses())
