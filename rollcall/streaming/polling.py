"""Poll the profile service continuously and publish users as they are fetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import floor_div
from rollcall.jobs.fetching import get_pending_polls
from rollcall.jobs.producer import produce, response_quarantine
from rollcall.sources.service import (
    CALL_RESULT_SCHEMA,
    CallPolicy,
    PollPlan,
    Service,
    run_polls,
)
from rollcall.sources.tables import BatchLog
from rollcall.sources.topics import Topic
from rollcall.streaming.batches import StreamJob
from rollcall.workspace import scratch_tables


def create_poll_stream(spark: SparkSession, polls_per_batch: int) -> DataFrame:
    """Create an unbounded stream of new polls. Each poll's `run_id` is its micro-batch id."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", polls_per_batch)
        .load()
    )
    return rate_stream.select(
        floor_div(F.col("value"), polls_per_batch).alias("run_id"),
        F.col("value").alias("poll_id"),
    )


class PollStream(StreamJob):
    """Runs each poll once on the executors, writing each batch's raw responses to a landing table before any use.

    Calls already in the landing table are not repeated after a restart. The result is the full landing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        service: Service,
        config: PollPlan,
        policy: CallPolicy,
    ):
        super().__init__(spark, folder)
        self._service = service
        self._plan = config
        self._policy = policy
        self.landing = BatchLog(spark, f"{folder}/landed", CALL_RESULT_SCHEMA)

    def prepare(self, polls: DataFrame) -> DataFrame:
        return polls

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.landing.has(batch_id):
            return
        with scratch_tables(self.spark) as stage:
            pending = stage(
                get_pending_polls(
                    stage(batch_df.dropDuplicates(["poll_id"])),
                    self.landing.before(batch_id),
                )
            )
            self.landing.write(
                run_polls(pending, self._service, self._plan, self._policy), batch_id
            )

    def result(self) -> DataFrame:
        return self.landing.read()


class ContinuousProducer(PollStream):
    """A `PollStream` that also publishes each batch's accepted users to `topic` and to a per-batch snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        service: Service,
        config: PollPlan,
        policy: CallPolicy,
        topic: Topic,
    ):
        super().__init__(spark, folder, service, config, policy)
        self._topic = topic
        self.snapshots_path = f"{folder}/snapshots"
        self.rejected = response_quarantine(spark, f"{folder}/rejected_responses")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_replay = self.landing.has(batch_id)
        super().update(batch_df, batch_id)
        with scratch_tables(self.spark) as stage:
            snapshot_path = f"{self.snapshots_path}/batch={batch_id}"
            produce(
                self.landing.at(batch_id),
                self._topic,
                snapshot_path,
                self.rejected,
                skip_sent=is_replay,
                keep=stage,
            )
