"""Topic and consumer health metrics, computed only from offsets and timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import MICROS_PER_SECOND, millis_between
from rollcall.operators.offsets import get_committed_offsets, with_pending_flag
from rollcall.operators.ordered import with_counter_slices, with_preceding_aggregate
from rollcall.schemas import ARRIVAL_ORDER, POSITION_FIELDS

_BY_OFFSET = {"keys": ["msg_partition"], "order": ["msg_offset"]}


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets between consecutive messages in a partition."""
    offset = F.col("msg_offset")
    sliced = with_counter_slices(messages.select(*POSITION_FIELDS).distinct(), offset)
    return (
        with_preceding_aggregate(sliced, "previous", "max", offset, **_BY_OFFSET)
        .filter(offset - 1 > F.col("previous"))
        .select(
            "msg_partition",
            (F.col("previous") + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - 1 - F.col("previous")).alias("n_missing"),
        )
    )


def late_messages(messages: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Return messages over `tolerance_seconds` older than the latest timestamp at a lower offset in their partition."""
    msg_ts = F.col("msg_ts")
    max_prior_ts = F.col("newest_before")
    sliced = with_counter_slices(
        messages.select(*ARRIVAL_ORDER).distinct(), F.col("msg_offset")
    )
    return (
        with_preceding_aggregate(sliced, "newest_before", "max", msg_ts, **_BY_OFFSET)
        .filter(
            F.unix_micros(max_prior_ts) - F.unix_micros(msg_ts)
            > tolerance_seconds * MICROS_PER_SECOND
        )
        .select(
            *POSITION_FIELDS,
            msg_ts,
            max_prior_ts,
            millis_between(msg_ts, max_prior_ts).alias("late_ms")
        )
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each partition's committed offset, end offset, pending message count and oldest pending timestamp."""
    committed_offsets = get_committed_offsets(commits)
    is_pending = F.col("is_pending")
    backlog = (
        with_pending_flag(messages.select(*ARRIVAL_ORDER), committed_offsets)
        .groupBy("msg_partition")
        .agg(
            F.max("msg_offset").alias("end_offset"),
            F.count_distinct(F.when(is_pending, F.col("msg_offset"))).alias(
                "n_pending"
            ),
            F.min(F.when(is_pending, F.col("msg_ts"))).alias("oldest_pending"),
        )
    )
    return committed_offsets.join(backlog, "msg_partition", "full").fillna(
        0, ["n_pending"]
    )


def message_commit_delay(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the time of the first commit at or beyond each message's offset, and the delay until that commit.

    Unions messages with commits and takes a running minimum of commit timestamps in descending offset order.
    This avoids a range join of each message with every commit that covers it.
    """
    first_commits = commits.groupBy(
        "msg_partition", F.col("last_offset").alias("msg_offset")
    ).agg(F.min("committed_at").alias("commit_ts"))
    events = (
        messages.select(*ARRIVAL_ORDER)
        .distinct()
        .unionByName(first_commits, allowMissingColumns=True)
    )
    desc_order = [F.desc("msg_offset"), F.asc_nulls_first("msg_ts")]
    sliced = with_counter_slices(events, F.bitwise_not("msg_offset"))
    return (
        with_preceding_aggregate(
            sliced,
            "committed_at",
            "min",
            F.col("commit_ts"),
            keys=["msg_partition"],
            order=desc_order,
        )
        .filter(F.col("msg_ts").isNotNull())
        .select(
            *POSITION_FIELDS,
            "committed_at",
            millis_between(F.col("msg_ts"), F.col("committed_at")).alias("delay_ms")
        )
    )
