"""Working directories on storage shared by all executors.

Intermediate results are materialized as Parquet so that they survive executor loss, downstream steps benefit from
column pruning, and Spark has accurate size statistics when choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

# Writes a DataFrame to storage and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set by `spark.checkpoint.dir`, falling back to the context's checkpoint directory.

    It may be unset only in local mode, in which case a temporary directory is created and deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="rollcall-")
    file_system, path = _resolve_hadoop_path(spark, f"file://{temp_dir}")
    file_system.deleteOnExit(path)
    sc.setCheckpointDir(path.toString())
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/rollcall-{label}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    scratch_dir = ensure_dir(spark, new_unique_path(spark, "scratch"))
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.deleteOnExit(path)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a temporary table and read it back. The table is deleted when the application exits."""
    return _materialize_to_parquet(df, f"{create_scratch_dir(df.sparkSession)}/rows")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    scratch_dir = new_unique_path(spark, "scratch")
    try:
        yield lambda df: _materialize_to_parquet(
            df, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        file_system, path = _resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def ensure_dir(spark: SparkSession, directory: str) -> str:
    """Create `directory` if it doesn't exist, and return its fully qualified path."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def check_safe_to_overwrite(output_dir: str, df: DataFrame) -> None:
    """Raise unless `folder` is unused or holds the output of an earlier write, and `rows` don't depend on it."""
    spark = df.sparkSession
    file_system, path = _resolve_hadoop_path(spark, output_dir)
    if not file_system.exists(path):
        return
    is_spark_output = exists(spark, f"{output_dir}/_SUCCESS") or exists(
        spark, f"{output_dir}/_temporary"
    )
    if not is_spark_output and file_system.listStatusIterator(path).hasNext():
        raise ValueError(
            f"Won't replace {output_dir}: it isn't the output of an earlier write."
        )
    prefix = file_system.makeQualified(path).toUri().getRawPath() + "/"
    if any(urlparse(file).path.startswith(prefix) for file in df.inputFiles()):
        raise ValueError(
            f"Won't replace {output_dir}: the new rows are computed from it."
        )


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in `directory`, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_text_lines(spark: SparkSession, location: str) -> list[str]:
    """Return the newline-terminated lines of a small text file, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode(errors="replace").split("\n")[:-1]


def write_text_lines(spark: SparkSession, location: str, lines: Iterable[str]) -> None:
    """Write a small text file. A crash may truncate it, so use this only for data that can be recomputed."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write("".join(f"{line}\n" for line in lines).encode())


def _materialize_to_parquet(df: DataFrame, output_dir: str) -> DataFrame:
    df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a local, HDFS or object store `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
