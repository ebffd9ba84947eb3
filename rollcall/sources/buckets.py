"""An append-only bucketed Parquet table that supports key lookups without shuffling the table."""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.operators.sizing import get_shuffle_partitions
from rollcall.sources.tables import conform_to_schema, location_clause, empty_dataframe
from rollcall.workspace import list_dir, ensure_dir, exists

_FOLDER_PREFIX = "buckets-"


class BucketedTable:
    """A table at `path`, bucketed by `key`. Assumes a single writer and reads as empty before the first write.

    The first write fixes the bucket count at the session's shuffle partition count, so set that for the expected table
    size. Spark keeps bucketing metadata only in the catalog, so the table is registered under a path-derived name.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        self.spark.catalog.refreshTable(self._name)
        return self.spark.table(self._name)

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return rows whose key is in `batch_df`. Only the batch keys are shuffled, and the table needs no sort."""
        return self.read().join(
            batch_df.select(self.key).distinct().hint("shuffle_hash"),
            self.key,
            "left_semi",
        )

    def append(self, df: DataFrame) -> None:
        """Append one file per bucket. `df` should not be heavily skewed on the key."""
        conform_to_schema(df, self.schema).repartition(
            self._n_buckets, self.key
        ).write.insertInto(self._name)

    @cached_property
    def _n_buckets(self) -> int:
        folders = [
            name
            for name in list_dir(self.spark, self.path)
            if name.startswith(_FOLDER_PREFIX)
        ]
        return (
            int(folders[0].removeprefix(_FOLDER_PREFIX))
            if folders
            else get_shuffle_partitions(self.spark.range(0))
        )

    @cached_property
    def _name(self) -> str:
        folder = ensure_dir(
            self.spark, f"{self.path}/{_FOLDER_PREFIX}{self._n_buckets}"
        )
        name = f"rollcall_{hashlib.sha256(folder.encode()).hexdigest()[:24]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({self.key}) INTO {self._n_buckets} BUCKETS {location_clause(self.spark, folder)}"
        )
        return name
