"""Micro-batch processing helpers and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from rollcall.schemas import LONG, build_schema
from rollcall.sources.buckets import BucketedTable
from rollcall.sources.tables import BatchLog

BatchHandler = Callable[[DataFrame, int], None]


def run_micro_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call `handler` with each micro-batch and its id, saving progress to `checkpoint` after each batch.

    Returns once all available data is processed. If `every` sets a trigger interval, such as "1 minute", runs until
    stopped. The last batch is replayed after a crash, so `handler` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    query = writer.foreachBatch(handler).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_to_parquet(stream: DataFrame, folder: str) -> DataFrame:
    """Append a stream's new rows to Parquet files in `folder` exactly once, and return the full table."""
    writer = stream.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).trigger(availableNow=True)
    writer.start(f"{folder}/rows", format="parquet").awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{folder}/rows")


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint, state and output in one directory.

    Rows can arrive arbitrarily late, so a watermark could never evict state. Unbounded state is therefore stored as
    Parquet instead of in Spark's state store: partitioned by batch when a time or id range can prune files, and
    bucketed by key otherwise. In both cases a batch shuffles only the state it touches.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Process new data from the streams and return the result. See `run_micro_batches` for `every`."""
        checkpoint = f"{self.folder}/checkpoint"
        run_micro_batches(
            self.prepare(*streams),
            self.update,
            checkpoint,
            every=every,
            output_mode=self.output_mode,
        )
        return self.result()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `update`."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the state and result. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result. Other sessions may read it while the job runs."""

    def batch_log(self, name: str, **columns: DataType) -> BatchLog:
        """Return a batch-partitioned table in the job directory."""
        return BatchLog(self.spark, f"{self.folder}/{name}", build_schema(**columns))

    def keyed_log(self, name: str, key: str, **columns: DataType) -> BucketedTable:
        """Return a bucketed table with a `batch` column in the job directory. Replayed batches append duplicates."""
        return BucketedTable(
            self.spark,
            f"{self.folder}/{name}",
            build_schema(**columns, batch=LONG),
            key,
        )
