"""Queries that fetch users from the profile service and write them to the topic and snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.jobs import fetching, producer
from rollcall.operators.messages import with_user_fields
from rollcall.operators.responses import contacts, validate_responses, with_outcome
from rollcall.schemas import DETAIL_FIELDS, FLAT_FIELDS, TABLE_FIELDS
from rollcall.sources.dataset import Dataset
from rollcall.sources.service import (
    CallPolicy,
    HttpTransport,
    LiveService,
    PollPlan,
    RecordedService,
    Transport,
)
from rollcall.sources.topics import FolderTopic
from rollcall.streaming.polling import ContinuousProducer
from rollcall.workspace import new_unique_path

SERVICE_URL_SETTING = "spark.rollcall.service.url"
LIVE_POLICY = CallPolicy(workers=8, requests_per_second=50, attempts=3)


def fetch_live_profiles(
    spark: SparkSession,
    data_dir: str,
    transport: Transport | None = None,
    plan: PollPlan = PollPlan(),
    policy: CallPolicy = LIVE_POLICY,
) -> DataFrame:
    """Poll the service with a shared rate limit and bounded retries, land each response once, and summarize per run.

    The latest run uses `transport`, which defaults to the service at `spark.rollcall.service.url`. If neither is set,
    the polls of all runs are replayed against the recorded responses, with the same rate limiting and retries.
    """
    dataset = Dataset(spark, data_dir)
    url = spark.conf.get(SERVICE_URL_SETTING, None)
    if transport or url:
        latest_run = (
            dataset.runs().orderBy(F.desc("scheduled_at"), F.desc("run_id")).limit(1)
        )
        service = LiveService(transport or HttpTransport(url))
        polls = fetching.generate_polls(latest_run, policy.workers)
    else:
        recorded_responses = producer.responses_of(dataset.runs(), dataset.responses())
        service = RecordedService(recorded_responses)
        polls = recorded_responses.select("poll_id").distinct()
    landing = fetching.landing_table(spark, new_unique_path(spark, "landing"))
    fetching.land_polls(polls, landing, service, plan, policy)
    return fetching.summarize_fetches(landing)


def continuous_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rate-limited polls, publish each micro-batch's users, and list every request with its user id, if any."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_unique_path(spark, "producer")
    service = RecordedService(dataset.responses())
    policy = CallPolicy(workers=spark.sparkContext.defaultParallelism)
    job = ContinuousProducer(
        spark,
        output_dir,
        service,
        PollPlan(),
        policy,
        FolderTopic(spark, f"{output_dir}/topic"),
    )
    validated = validate_responses(
        job.run(dataset.stream("api_responses").select("poll_id"))
    )
    valid_id = F.when(F.col("reason").isNull(), F.col("id")).alias("id")
    return validated.select("request_id", "poll_id", "call_no", "start_ms", valid_id)


def land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all recorded requests in parallel, land the raw responses, and classify each body."""
    landing = fetching.landing_table(spark, new_unique_path(spark, "landing"))
    requests = Dataset(spark, data_dir).responses()
    policy = CallPolicy(workers=spark.sparkContext.defaultParallelism)
    fetching.land_requests(requests, landing, RecordedService(requests), policy)
    classified = with_outcome(landing.read())
    return classified.select(
        "request_id", "http_status", "body", "error_text", "outcome", "n_results"
    )


def produce_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten responses into users, skip invalid ones, and write each user to both the topic and a snapshot."""
    output_dir = new_unique_path(spark, "producer")
    topic = FolderTopic(spark, f"{output_dir}/topic")
    quarantine = producer.response_quarantine(spark, f"{output_dir}/rejected")
    validated = producer.produce(
        Dataset(spark, data_dir).responses(),
        topic,
        f"{output_dir}/snapshot",
        quarantine,
    )
    return validated.filter(F.col("reason").isNull()).select("request_id", *FLAT_FIELDS)


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the responses that the producer rejects and return them with their rejection reasons."""
    quarantine = producer.response_quarantine(spark, new_unique_path(spark, "rejected"))
    producer.set_aside_rejected(
        validate_responses(Dataset(spark, data_dir).responses()), quarantine
    )
    return quarantine.read().drop("body")


def collect_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a seven-field contact with a new random id from each response that has the required fields."""
    return contacts(Dataset(spark, data_dir).responses())


def write_run_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON snapshot per run and return each snapshot's user and id counts."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_unique_path(spark, "snapshots")
    producer.snapshot_runs(dataset.runs(), dataset.responses(), output_dir)
    return producer.run_snapshot_sizes(dataset.runs(), output_dir)


def republish_unsent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message for each user who is in a snapshot but missing from the topic."""
    dataset = Dataset(spark, data_dir)
    topic = FolderTopic(spark, new_unique_path(spark, "topic"))
    return producer.republish_unsent_users(
        dataset.snapshot_files(), dataset.messages(), topic
    )


def backfill_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the entire users table for a new consumer and return the parsed messages read back from the topic."""
    topic = FolderTopic(spark, new_unique_path(spark, "topic"))
    producer.backfill_topic(Dataset(spark, data_dir).users(), topic)
    return with_user_fields(topic.read(), TABLE_FIELDS).select(
        "id", "topic", "msg_key", "msg_value", *DETAIL_FIELDS
    )
