"""Consumer recovery after a shutdown or crash."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.offsets import (
    filter_pending_messages,
    get_committed_offsets,
    build_pending_predicate,
)
from rollcall.schemas import LONG, MESSAGE_SCHEMA, POSITION_FIELDS, build_schema
from rollcall.sources.quarantine import MessageQuarantine
from rollcall.sources.tables import (
    MAX_BYTES_PER_BATCH,
    BatchLog,
    ParquetTable,
    save_table,
    stream_parquet,
)
from rollcall.sources.users_table import UsersTable
from rollcall.streaming.batches import run_micro_batches
from rollcall.streaming.consumer import Consumer
from rollcall.workspace import materialize, get_size_bytes

_SIMULATED_CRASH_MESSAGE = "Planned stop of the recovery drill."


def resume_from_commits(
    consumer: Consumer,
    stream: DataFrame,
    commits: DataFrame,
    new_commits: ParquetTable,
    state_dir: str,
) -> None:
    """Load messages after the offsets in `commits` and `new_commits`, then commit the new offsets.

    Offsets are committed only after the last batch is written. Batches may arrive out of offset order, so committing
    earlier could skip unprocessed messages.
    """
    spark = stream.sparkSession
    all_commits = commits.unionByName(new_commits.read())
    committed_offsets = materialize(get_committed_offsets(all_commits))
    offset_log = BatchLog(
        spark, f"{state_dir}/reached", build_schema(msg_partition=LONG, msg_offset=LONG)
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        consumer.load(batch_df)
        offset_log.write(
            batch_df.groupBy("msg_partition").agg(
                F.max("msg_offset").alias("msg_offset")
            ),
            batch_id,
        )

    run_micro_batches(
        stream.filter(build_pending_predicate(committed_offsets)),
        load_batch,
        f"{state_dir}/checkpoint",
    )

    # New commits must sort after all existing commits, regardless of clock skew.
    max_commit_id = all_commits.agg(F.zeroifnull(F.max("commit_id"))).scalar()
    max_committed_at = all_commits.agg(F.max("committed_at")).scalar()
    new_offsets_by_partition = filter_pending_messages(
        offset_log.read(), committed_offsets
    ).groupBy("msg_partition")
    new_commits.append(
        new_offsets_by_partition.agg(F.max("msg_offset").alias("last_offset"))
        .withColumn("commit_id", max_commit_id + F.col("msg_partition") + 1)
        .withColumn(
            "committed_at",
            F.greatest(F.date_trunc("second", F.current_timestamp()), max_committed_at),
        )
    )


def simulate_crash_recovery(
    spark: SparkSession,
    consumer: Consumer,
    topic_path: str,
    work_dir: str,
    n_batches: int = 3,
    crash_batch_id: int = 1,
) -> None:
    """Consume a topic's files in batches, inject one crash, then restart from the checkpoint and finish.

    The crash occurs after batch `crash_batch_id` is written but before it is checkpointed, which is the worst case. A
    large topic is read in place, with the batch size capped at `MAX_BYTES_PER_BATCH`. Spark never splits a file across
    batches, so a topic with fewer than `n_batches` files is first copied into round-robin partitions, ignoring
    timestamp and offset order.
    """
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(topic_path)
    if len(messages.inputFiles()) < n_batches:
        topic_path = f"{work_dir}/topic"
        partition_id = F.pmod(F.monotonically_increasing_id(), F.lit(n_batches))
        save_table(
            messages.withColumn("share", partition_id),
            topic_path,
            partition_by=["share"],
        )
    bytes_per_batch = min(
        MAX_BYTES_PER_BATCH, get_size_bytes(spark, topic_path) // n_batches + 1
    )
    stream = stream_parquet(
        spark, topic_path, MESSAGE_SCHEMA, bytes_per_batch=bytes_per_batch
    )

    def load_and_crash(batch_df: DataFrame, batch_id: int) -> None:
        consumer.load(batch_df)
        if batch_id == crash_batch_id:
            raise RuntimeError(_SIMULATED_CRASH_MESSAGE)

    try:
        run_micro_batches(stream, load_and_crash, f"{work_dir}/checkpoint")
    except StreamingQueryException as exc:
        if _SIMULATED_CRASH_MESSAGE not in str(exc):
            raise
    consumer.consume(stream, f"{work_dir}/checkpoint")


def consumed_users(users: UsersTable) -> DataFrame:
    """Return the users loaded by the consumer, with the partition and offset of their source message."""
    position_columns = {
        "msg_partition": F.col("origin.part"),
        "msg_offset": F.col("origin.position"),
    }
    return (
        users.read_with_lineage()
        .filter(F.col("origin.kind") == "topic")
        .withColumns(position_columns)
    )


def message_outcomes(users: UsersTable, quarantine: MessageQuarantine) -> DataFrame:
    """Return the outcome of each consumed message: 'loaded', 'repeated_id', or 'invalid' (with a null id)."""
    loaded_df = consumed_users(users).select(*POSITION_FIELDS, "id", F.lit("loaded"))
    is_duplicate = F.col("reason").isin("repeated_id", "already_stored")
    rejected_df = quarantine.read().select(
        *POSITION_FIELDS,
        F.when(is_duplicate, F.col("id")).alias("id"),
        F.when(is_duplicate, "repeated_id").otherwise("invalid").alias("outcome"),
    )
    return rejected_df.union(loaded_df)
