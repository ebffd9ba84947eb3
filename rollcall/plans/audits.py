"""Data quality and ingestion health queries."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.reports import quality, service_health, topic_health
from rollcall.sources.dataset import Dataset


def length_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per table column, the incoming values that exceed its length limit and those that exceed a limit of 50."""
    return quality.length_limit_audit(Dataset(spark, data_dir).messages())


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic, snapshots and users table by id to find where records are lost."""
    dataset = Dataset(spark, data_dir)
    return quality.reconcile_stores(
        dataset.messages(), dataset.snapshot_files(), dataset.users()
    )


def stale_stored_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that differ from the user's latest message."""
    dataset = Dataset(spark, data_dir)
    return quality.stale_stored_fields(dataset.users(), dataset.messages())


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids sent more than once, with counts of their deliveries, messages and distinct profiles."""
    return quality.duplicate_ids(Dataset(spark, data_dir).messages())


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct people whose ids collide because the UUID prefix is dropped."""
    return quality.id_collisions(Dataset(spark, data_dir).responses())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in messages per day."""
    return quality.message_schema_drift(Dataset(spark, data_dir).messages())


def post_code_type_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per country, the postcodes that would be lost if the schema declared them as integers."""
    return quality.post_code_type_loss(Dataset(spark, data_dir).responses())


def users_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the users table: nulls, blanks, distinct values, lengths and most frequent value."""
    return quality.column_profile(Dataset(spark, data_dir).users())


def age_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages where the user's age is inconsistent with their date of birth."""
    return quality.age_mismatches(Dataset(spark, data_dir).messages())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranges of offsets that are missing from each partition of the topic."""
    return topic_health.offset_gaps(Dataset(spark, data_dir).messages())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per topic partition."""
    dataset = Dataset(spark, data_dir)
    return topic_health.consumer_lag(dataset.messages(), dataset.commits())


def message_commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's delay until the consumer first committed it."""
    dataset = Dataset(spark, data_dir)
    return topic_health.message_commit_delay(dataset.messages(), dataset.commits())


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order messages that reached the topic more than a minute behind newer ones."""
    return topic_health.late_messages(Dataset(spark, data_dir).messages())


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each hourly run: polls, requests, failures, latency, snapshots and the hours missed before it."""
    dataset = Dataset(spark, data_dir)
    return service_health.run_health(
        dataset.runs(), dataset.responses(), dataset.snapshot_files()
    )


def request_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive failed requests, where a polling loop didn't back off."""
    return service_health.failure_streaks(Dataset(spark, data_dir).responses())
