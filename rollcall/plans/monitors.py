"""Streaming jobs that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.dataset import Dataset
from rollcall.streaming.archive import TopicArchive
from rollcall.streaming.checks import DeliveryCheck, EmailConflicts
from rollcall.streaming.live_dashboard import LiveDashboard
from rollcall.streaming.service_monitors import FailureRate, PollYield
from rollcall.streaming.topic_monitors import HourlyTraffic, ResendBursts
from rollcall.workspace import new_unique_path


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated raw messages, partitioned by day, and return the archive manifest."""
    return TopicArchive(spark, new_unique_path(spark, "archive")).run(
        Dataset(spark, data_dir).stream("topic_messages")
    )


def poll_with_time_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yield of each polling loop within its 10-second time budget."""
    responses = Dataset(spark, data_dir).stream("api_responses")
    return PollYield(spark, new_unique_path(spark, "polls")).run(responses)


def stream_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the API failure rate and latency over a one-hour window that slides every 15 minutes."""
    return FailureRate(spark, new_unique_path(spark, "failures")).run(
        Dataset(spark, data_dir).stream("api_responses")
    )


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics directly from the topic, deduplicating users."""
    messages = Dataset(spark, data_dir).stream("topic_messages")
    return LiveDashboard(spark, new_unique_path(spark, "dashboard")).run(messages)


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's messages, malformed messages, users and new users per hour."""
    messages = Dataset(spark, data_dir).stream("topic_messages")
    return HourlyTraffic(spark, new_unique_path(spark, "traffic")).run(messages)


def stream_resend_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of messages with the same user id, using a five-minute session gap."""
    messages = Dataset(spark, data_dir).stream("topic_messages")
    return ResendBursts(spark, new_unique_path(spark, "bursts")).run(messages)


def stream_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming users whose email already belongs to a different stored user."""
    dataset = Dataset(spark, data_dir)
    check = EmailConflicts(spark, new_unique_path(spark, "conflicts"), dataset.users())
    return check.run(dataset.stream("topic_messages"))


def stream_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each snapshot file that were published in the minute before the file was written."""
    dataset = Dataset(spark, data_dir)
    check = DeliveryCheck(spark, new_unique_path(spark, "deliveries"))
    return check.run(dataset.stream("snapshot_files"), dataset.stream("topic_messages"))
