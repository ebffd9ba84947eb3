"""A directory of recorded ingestion tables, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollcall.schemas import (
    COMMIT_SCHEMA,
    CONTACT_SCHEMA,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    RUN_SCHEMA,
    SNAPSHOT_FILE_SCHEMA,
    STORED_USER_SCHEMA,
)
from rollcall.sources.tables import stream_parquet

TABLE_SCHEMAS = {
    "api_responses": RESPONSE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "snapshot_files": SNAPSHOT_FILE_SCHEMA,
    "stored_users": STORED_USER_SCHEMA,
    "contact_records": CONTACT_SCHEMA,
    "consumer_commits": COMMIT_SCHEMA,
    "ingest_runs": RUN_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables with their declared schemas. A table may be a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def responses(self) -> DataFrame:
        return self.read("api_responses")

    def messages(self) -> DataFrame:
        return self.read("topic_messages")

    def snapshot_files(self) -> DataFrame:
        return self.read("snapshot_files")

    def users(self) -> DataFrame:
        return self.read("stored_users")

    def contacts(self) -> DataFrame:
        return self.read("contact_records")

    def commits(self) -> DataFrame:
        return self.read("consumer_commits")

    def runs(self) -> DataFrame:
        return self.read("ingest_runs")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
