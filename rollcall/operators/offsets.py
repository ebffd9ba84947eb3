"""Look up the consumer's committed offsets and find the pending messages in each topic partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.groups import last_per_key, skew_aware_join


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each partition's `committed_offset` from its latest commit, even if that commit rewound the offset."""
    latest_commits = last_per_key(
        commits, ["msg_partition"], ["committed_at", "commit_id"]
    )
    return latest_commits.select(
        "msg_partition", F.col("last_offset").alias("committed_offset")
    )


def with_pending_flag(messages: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Add `is_pending`: true if a message is past its partition's committed offset, or the partition has no commit."""
    joined = skew_aware_join(
        messages, committed_offsets, ["msg_partition"], spread_by=["msg_offset"]
    )
    is_pending = F.coalesce(
        F.col("msg_offset") > F.col("committed_offset"), F.lit(True)
    )
    return joined.select(*messages.columns, is_pending.alias("is_pending"))


def filter_pending_messages(
    messages: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Return the messages not yet consumed as of `committed_offsets`."""
    return (
        with_pending_flag(messages, committed_offsets)
        .filter("is_pending")
        .drop("is_pending")
    )


def build_pending_predicate(committed_offsets: DataFrame) -> Column:
    """Build the `is_pending` predicate from literals, so it can be pushed down to skip consumed messages in a scan.

    Collects one offset per topic partition to the driver. The predicate finds a message's partition by binary search.
    """

    def build_search_tree(offsets: Sequence[tuple[int, int]]) -> Column:
        partition = F.col("msg_partition")
        mid = len(offsets) // 2
        pivot, offset = offsets[mid]
        if len(offsets) == 1:
            return (partition != pivot) | (F.col("msg_offset") > offset)
        return (partition < pivot) & build_search_tree(offsets[:mid]) | (
            partition >= pivot
        ) & build_search_tree(offsets[mid:])

    sorted_offsets = sorted(committed_offsets.collect())
    return build_search_tree(sorted_offsets) if sorted_offsets else F.lit(True)
