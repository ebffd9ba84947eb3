"""Streaming monitors for profile service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import MICROS_PER_SECOND
from rollcall.operators.groups import (
    skew_aware_join,
    get_column_bounds,
    with_key_aggregates,
)
from rollcall.operators.responses import request_failed, with_outcome
from rollcall.schemas import BOOL, DOUBLE, TIMESTAMP, LONG
from rollcall.sources.service import POLL_BUDGET_SECONDS
from rollcall.streaming.batches import StreamJob


class FailureRate(StreamJob):
    """Track request counts, failures and mean latency over sliding windows.

    State is one row per window regardless of request volume, so it is kept in Spark's state store.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        duration: str = "60 minutes",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, state_dir)
        self._length, self._slide = duration, slide
        self._windows = self.batch_log(
            "windows",
            window_start=TIMESTAMP,
            n_requests=LONG,
            n_failed=LONG,
            failure_rate=DOUBLE,
            mean_elapsed_ms=DOUBLE,
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        return (
            responses.groupBy(F.window("requested_at", self._length, self._slide))
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(request_failed()).alias("n_failed"),
                F.avg("elapsed_ms").alias("mean_elapsed_ms"),
            )
            .withColumn("window_start", F.col("window.start"))
            .withColumn("failure_rate", F.col("n_failed") / F.col("n_requests"))
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._windows.newest_per_key("window_start")


class PollYield(StreamJob):
    """Count requests and profiles within each poll's time budget, measured from its first request.

    A late-arriving request can move the start time earlier, so each batch recomputes the affected polls from their
    stored requests. Poll ids increase over time, so only files within the batch's poll id range are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        budget_seconds: float = POLL_BUDGET_SECONDS,
    ):
        super().__init__(spark, state_dir)
        self._budget_micros = budget_seconds * MICROS_PER_SECOND
        self._requests = self.batch_log(
            "requests",
            poll_id=LONG,
            request_id=LONG,
            requested_at=TIMESTAMP,
            has_profile=BOOL,
        )
        self._polls = self.batch_log(
            "polls",
            poll_id=LONG,
            started_at=TIMESTAMP,
            n_requests=LONG,
            n_over_budget=LONG,
            n_profiles=LONG,
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        return with_outcome(responses).select(*self._requests.schema.names)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._requests.write(batch_df, batch_id)
        history_df = self._requests.before(batch_id).filter(
            F.col("poll_id").between(*get_column_bounds(new_df, "poll_id"))
        )
        affected_poll_ids = new_df.select("poll_id").distinct()
        affected_df = new_df.unionByName(
            skew_aware_join(
                history_df,
                affected_poll_ids,
                ["poll_id"],
                spread_by=["request_id"],
                how="semi",
            )
        )
        started_at = F.min("requested_at").alias("started_at")
        in_budget = (
            F.unix_micros("requested_at") - F.unix_micros("started_at")
            <= self._budget_micros
        )
        poll_stats_df = (
            with_key_aggregates(
                affected_df, ["poll_id"], started_at, spread_by=["request_id"]
            )
            .groupBy("poll_id", "started_at")
            .agg(
                F.count_if(in_budget).alias("n_requests"),
                F.count_if(~in_budget).alias("n_over_budget"),
                F.count_if(in_budget & F.col("has_profile")).alias("n_profiles"),
            )
        )
        self._polls.write(poll_stats_df, batch_id)

    def result(self) -> DataFrame:
        return self._polls.newest_per_key("poll_id")
