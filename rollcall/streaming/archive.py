"""A daily archive of raw messages, which `FolderTopic` can replay after the topic's retention period expires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from rollcall.functions.dates import utc_day
from rollcall.operators.groups import get_column_bounds
from rollcall.schemas import MESSAGE_SCHEMA, POSITION_FIELDS, extend_schema
from rollcall.sources.tables import ParquetTable
from rollcall.streaming.batches import StreamJob


class TopicArchive(StreamJob):
    """Archives each message once, unchanged, partitioned by the UTC date of its timestamp."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = ParquetTable(
            spark,
            f"{folder}/messages",
            extend_schema(MESSAGE_SCHEMA, msg_day=DateType()),
            ["msg_day"],
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(
            *MESSAGE_SCHEMA.names, utc_day(F.col("msg_ts")).alias("msg_day")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        # Redelivered messages keep their date, so deduplication only scans partitions in the batch's date range.
        archived = self.table.read().filter(
            F.col("msg_day").between(*get_column_bounds(batch_df, "msg_day"))
        )
        self.table.append(
            batch_df.dropDuplicates(list(POSITION_FIELDS)).join(
                archived, list(POSITION_FIELDS), "left_anti"
            )
        )

    def result(self) -> DataFrame:
        """Return the manifest: message count, byte count and offset range per day and topic partition."""
        return (
            self.table.read()
            .groupBy("msg_day", "msg_partition")
            .agg(
                F.count("*").alias("n_messages"),
                F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("n_bytes"),
                F.min("msg_offset").alias("min_offset"),
                F.max("msg_offset").alias("max_offset"),
            )
        )
