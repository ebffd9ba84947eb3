"""Dashboard counts that are updated incrementally, without recounting the users table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.groups import anti_join_large_table, first_per_key
from rollcall.operators.messages import valid_messages
from rollcall.reports.dashboard import COUNTED_FIELDS, count_labels
from rollcall.schemas import (
    ARRIVAL_ORDER,
    LONG,
    TABLE_FIELDS,
    STRING,
    build_schema,
    build_string_schema,
)
from rollcall.sources.tables import BatchLog
from rollcall.workspace import scratch_tables


class VersionedCountStore:
    """Counts per section and label, stored as versioned deltas."""

    def __init__(self, spark: SparkSession, path: str):
        self._changes = BatchLog(
            spark, path, build_schema(section=STRING, label=STRING, n_users=LONG)
        )

    def next_version(self) -> int:
        return self._changes.next_batch()

    def read(self) -> DataFrame:
        """Return `n_users` per section and label as of the latest committed version."""
        totals = (
            self._changes.read()
            .groupBy("section", "label")
            .agg(F.sum("n_users").alias("n_users"))
        )
        return totals.filter(F.col("n_users") != 0)

    def apply(self, deltas: DataFrame, version: int) -> DataFrame:
        """Write the non-zero `deltas` as `version` and return the written rows. Idempotent."""
        return self._changes.write(deltas.filter(F.col("n_users") != 0), version)


def get_first_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the arrival columns and counted fields of the earliest valid message per id."""
    valid = valid_messages(messages, TABLE_FIELDS).select(
        "id", *ARRIVAL_ORDER, *COUNTED_FIELDS
    )
    return first_per_key(valid, ["id"], ARRIVAL_ORDER)


def refresh_counts(users: DataFrame, messages: DataFrame, state_dir: str) -> DataFrame:
    """Add the new users in `messages` to the counts in `state_dir`, and return the counts that changed.

    The first call counts `users`; later calls read only their ids. Each user added since is logged with the version
    that counted them, which prevents double counting. Call this before the messages are loaded into `users`.
    """
    spark = users.sparkSession
    count_store = VersionedCountStore(spark, f"{state_dir}/counts")
    added_users_log = BatchLog(
        spark, f"{state_dir}/added_users", build_string_schema(["id", *COUNTED_FIELDS])
    )
    if count_store.next_version() == 0:
        count_store.apply(count_labels(users), 0)

    version = count_store.next_version()
    counted_ids = users.select("id").union(added_users_log.before(version).select("id"))
    with scratch_tables(spark) as checkpoint:
        new_users = added_users_log.write(
            anti_join_large_table(
                checkpoint(get_first_valid_messages(messages)), counted_ids, ["id"]
            ),
            version,
        )
    deltas = count_store.apply(count_labels(new_users), version).withColumnRenamed(
        "n_users", "n_added"
    )
    changed_counts = count_store.read().join(deltas, ["section", "label"])
    n_before = F.col("n_users") - F.col("n_added")
    return changed_counts.select(
        "section",
        "label",
        n_before.alias("n_before"),
        "n_added",
        F.col("n_users").alias("n_after"),
    )
