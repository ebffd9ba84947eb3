"""Test that streaming jobs produce the same results regardless of batch boundaries or crashes."""

import shutil
from pathlib import Path

import pytest

from rollcall.jobs.maintenance import compact_users_table
from rollcall.operators.messages import user_messages
from rollcall.sources.dataset import Dataset
from rollcall.streaming.archive import TopicArchive
from rollcall.streaming.checks import DeliveryCheck, EmailConflicts
from rollcall.streaming.live_dashboard import LiveDashboard
from rollcall.streaming.service_monitors import FailureRate, PollYield
from rollcall.streaming.topic_monitors import HourlyTraffic, ResendBursts
from tests.brute_force import EXPECTED, Tables, loads
from tests.comparing import assert_same_rows
from tests.crashing import crash_after
from tests.made_up import at, write_table

JOBS = {
    "archive_topic": (TopicArchive, ["topic_messages"]),
    "poll_with_time_budget": (PollYield, ["api_responses"]),
    "stream_failure_rate": (FailureRate, ["api_responses"]),
    "stream_dashboard": (LiveDashboard, ["topic_messages"]),
    "stream_hourly_traffic": (HourlyTraffic, ["topic_messages"]),
    "stream_resend_bursts": (ResendBursts, ["topic_messages"]),
    "stream_email_conflicts": (EmailConflicts, ["topic_messages"]),
    "stream_delivery_check": (DeliveryCheck, ["snapshot_files", "topic_messages"]),
}


class IncrementalDataset:
    """A dataset that receives the edge-case tables in three parts, out of timestamp and offset order."""

    def __init__(self, spark, source: str, target_dir: Path):
        self.whole = Dataset(spark, source)
        self.arrived = Dataset(spark, str(target_dir))
        self.tables = Tables(source)

    def deliver(self, part_index: int) -> None:
        for table in ("topic_messages", "api_responses", "snapshot_files"):
            table_dir = Path(self.arrived.folder, f"{table}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            shutil.copy(
                Path(
                    self.whole.folder, f"{table}.parquet", f"part-{part_index}.parquet"
                ),
                table_dir,
            )


@pytest.fixture
def feed(spark, datasets, tmp_path) -> IncrementalDataset:
    return IncrementalDataset(spark, datasets["awkward"], tmp_path / "feed")


@pytest.mark.parametrize("batches", ["small", "too_large_to_broadcast"])
@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_restarts_and_batch_replay(
    request, spark, feed, tmp_path, name, batches
):
    if batches != "small":
        request.getfixturevalue("without_broadcasts")
    job_cls, input_tables = JOBS[name]

    def run_job():
        job = job_cls(
            spark,
            str(tmp_path / "job"),
            *([feed.whole.users()] if job_cls is EmailConflicts else []),
        )
        return job.run(*map(feed.arrived.stream, input_tables))

    feed.deliver(0)
    run_job()
    feed.deliver(1)
    with crash_after(1, (job_cls, "update")):
        run_job()
    feed.deliver(2)
    assert_same_rows(run_job(), EXPECTED[name][1](feed.tables))
