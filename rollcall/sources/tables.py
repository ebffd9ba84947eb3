"""Tables stored as directories of Parquet files. Each table assumes a single writer at a time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators.groups import last_per_key
from rollcall.schemas import LONG, extend_schema
from rollcall.workspace import check_safe_to_overwrite, list_dir, ensure_dir, exists

# Approximate micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30

# Override session defaults so an overwrite replaces the whole table and a completed write leaves a _SUCCESS marker.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with nulls."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_cols.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def location_clause(spark: SparkSession, folder: str) -> str:
    """Build a LOCATION clause with an absolute path, as the catalog resolves relative paths against its own."""
    escaped = ensure_dir(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet file, or the existing and new files in a directory, as a stream."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    # Spark only accepts a single file, or a directory that does not exist yet, as a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent}{slash}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **limit)
        .parquet(pattern)
    )


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet directory with a declared schema. Reads as empty before the first write."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table, making the call idempotent."""
        self.append(df.join(self.read(), list(keys), "left_anti"))

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Replace the table by `rows`, which must not be computed from it, and return them as read back."""
        self._write(df, "overwrite")
        return self.read()

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = conform_to_schema(df, self.schema).write.options(**_WRITE_OPTIONS)
        writer.parquet(
            self.path, mode=mode, partitionBy=list(self.partition_by) or None
        )


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    check_safe_to_overwrite(path, df)
    return ParquetTable(
        df.sparkSession, path, df.schema.toNullable(), partition_by
    ).overwrite(df)


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by batch id. A replayed batch overwrites only its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the partition for `batch_id` with `df` and read it back."""
        return self._part(batch_id).overwrite(df)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been fully written."""
        return exists(self.spark, f"{self._part(batch_id).path}/_SUCCESS")

    def at(self, batch_id: int) -> DataFrame:
        return self._part(batch_id).read()

    def before(self, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return empty_dataframe(self.spark, self.schema)
        return self._numbered().filter(F.col("batch") < batch_id).drop("batch")

    def read(self) -> DataFrame:
        """Return the rows of all completed batches."""
        return self.before(self.next_batch())

    def newest_per_key(self, *keys: str) -> DataFrame:
        """Return the latest row for each key across completed batches."""
        completed = self._numbered().filter(F.col("batch") < self.next_batch())
        return last_per_key(completed, keys, ["batch"]).drop("batch")

    def next_batch(self) -> int:
        """Return the last completed batch id plus one, or 0 if no batch has completed."""
        name_parts = (name.partition("=") for name in list_dir(self.spark, self.path))
        batch_ids = sorted(
            (int(value) for column, _, value in name_parts if column == "batch"),
            reverse=True,
        )
        return next((batch_id + 1 for batch_id in batch_ids if self.has(batch_id)), 0)

    def _part(self, batch_id: int) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/batch={batch_id}", self.schema)

    def _numbered(self) -> DataFrame:
        return ParquetTable(
            self.spark, self.path, extend_schema(self.schema, batch=LONG)
        ).read()
