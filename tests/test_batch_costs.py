"""Test that shuffle size per micro-batch does not grow with the stream's history."""

import pytest
from pyspark.sql import functions as F

from rollcall.operators import bloom
from rollcall.schemas import MESSAGE_SCHEMA, RESPONSE_SCHEMA, STORED_USER_SCHEMA
from rollcall.sources.tables import conform_to_schema
from rollcall.streaming.checks import EmailConflicts
from rollcall.streaming.live_dashboard import LiveDashboard
from rollcall.streaming.service_monitors import PollYield
from rollcall.streaming.topic_monitors import HourlyTraffic

BATCH_RANGE = (10**6, 10**6 + 2_000)


def messages(spark, start: int, stop: int):
    """Generate synthetic messages, one per second. Every tenth message reuses one of 500 user ids."""
    user_index = F.when(F.col("id") % 10 == 0, F.col("id") % 5_000).otherwise(
        F.col("id")
    )
    user_id = F.md5(user_index.cast("string"))
    user = F.struct(
        user_id.alias("id"),
        user_id.alias("post_code"),
        F.lit("shared@mail.example").alias("email"),
    )
    columns = {
        "msg_offset": F.col("id"),
        "msg_partition": F.lit(0),
        "msg_ts": F.timestamp_seconds("id"),
    }
    return conform_to_schema(
        spark.range(start, stop).withColumns(columns | {"msg_value": F.to_json(user)}),
        MESSAGE_SCHEMA,
    )


def responses(spark, start: int, stop: int):
    """Generate synthetic API responses, 20 per poll."""
    columns = {
        "request_id": F.col("id"),
        "poll_id": F.col("id") / 20,
        "requested_at": F.timestamp_seconds("id"),
    }
    return conform_to_schema(
        spark.range(start, stop).withColumns(columns), RESPONSE_SCHEMA
    )


def measure_shuffle_bytes(spark, job_group: str, action) -> int:
    sc = spark.sparkContext
    sc.setJobGroup(job_group, job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


@pytest.fixture(autouse=True)
def no_help_for_small_batches(without_broadcasts, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_KEYS", 0)


@pytest.mark.parametrize(
    "monitor", [LiveDashboard, HourlyTraffic, EmailConflicts, PollYield]
)
def test_monitor_shuffle_size_is_stable_with_10x_history(spark, tmp_path, monitor):
    owner_df = conform_to_schema(
        spark.sql("SELECT 'owner' AS id, 'shared@mail.example' AS email"),
        STORED_USER_SCHEMA,
    )
    job = monitor(
        spark, str(tmp_path), *([owner_df] if monitor is EmailConflicts else [])
    )
    make_batch = responses if monitor is PollYield else messages

    def measure_batch(batch_id: int, start: int, stop: int) -> int:
        batch_df = job.prepare(make_batch(spark, start, stop))
        return measure_shuffle_bytes(
            spark, f"{tmp_path}/{batch_id}", lambda: job.update(batch_df, batch_id)
        )

    bounds = [0, 10_000, 12_000, 50_000, 100_000, 102_000]
    shuffle_bytes = [
        measure_batch(batch_id, start, stop)
        for batch_id, (start, stop) in enumerate(zip(bounds, bounds[1:]))
    ]
    assert 0 < shuffle_bytes[4] <= 1.1 * shuffle_bytes[1]
