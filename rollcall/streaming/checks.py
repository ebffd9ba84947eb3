"""Streaming checks of the topic against the users table and against the snapshots."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import MICROS_PER_SECOND, floor_div
from rollcall.functions.text import comparable
from rollcall.operators.groups import skew_aware_join, get_column_bounds
from rollcall.operators.messages import user_messages
from rollcall.operators.snapshots import user_records
from rollcall.schemas import LONG, POSITION_FIELDS, STRING
from rollcall.sources.buckets import BucketedTable
from rollcall.streaming.batches import StreamJob
from rollcall.workspace import materialize, create_scratch_dir, scratch_tables


class EmailConflicts(StreamJob):
    """Emits one alert for each message whose email belongs to a stored user with a different id.

    `users` is aggregated by email once into a bucketed table, so each message joins one row even for shared emails.
    """

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder)
        msg_fields = {"msg_partition": LONG, "msg_offset": LONG, "micros": LONG}
        self._alerts = self.batch_log(
            "alerts",
            **msg_fields,
            id=STRING,
            email=STRING,
            n_others=LONG,
            other_id=STRING
        )
        self._owners = users.select("id", comparable(F.col("email")).alias("email"))

    def prepare(self, messages: DataFrame) -> DataFrame:
        normalized = user_messages(messages, "email").withColumn(
            "email", comparable(F.col("email"))
        )
        return normalized.select(
            *POSITION_FIELDS, F.unix_micros("msg_ts").alias("micros"), "id", "email"
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark) as stage:
            messages = stage(batch_df.distinct())
            matched = skew_aware_join(
                messages,
                self._emails.matching(messages),
                ["email"],
                spread_by=POSITION_FIELDS,
                how="inner",
            )
            conflicts = stage(
                matched.filter(
                    (F.col("n_owners") > 1) | (F.col("id") != F.col("least"))
                )
            )
            alerts = (
                skew_aware_join(
                    conflicts,
                    self._co_owners.matching(conflicts),
                    ["id", "email"],
                    spread_by=POSITION_FIELDS,
                )
                .withColumn(
                    "n_others",
                    F.col("n_owners") - F.col("least_other").isNotNull().cast("long"),
                )
                .withColumn("other_id", F.coalesce("least_other", "least"))
            )
            # Redelivered messages keep their timestamp, so only deduplicate against alerts in the batch's time range.
            existing = self._alerts.before(batch_id).filter(
                F.col("micros").between(*get_column_bounds(conflicts, "micros"))
            )
            self._alerts.write(
                alerts.join(existing, list(POSITION_FIELDS), "left_anti"), batch_id
            )

    def result(self) -> DataFrame:
        return self._alerts.read().drop("micros")

    @cached_property
    def _emails(self) -> BucketedTable:
        """Lookup table of the owner count and minimum owner id for each stored email."""
        per_email = self._owners.groupBy("email")
        return self._bucketed(
            per_email.agg(F.count("*").alias("n_owners"), F.min("id").alias("least")),
            "email",
        )

    @cached_property
    def _co_owners(self) -> BucketedTable:
        """Lookup table from each owner (`id`, `email`) of a shared email to its minimum co-owner id, `least_other`."""
        shared_emails = self._emails.read().filter(F.col("n_owners") > 1)
        owners = skew_aware_join(
            self._owners,
            materialize(shared_emails),
            ["email"],
            spread_by=["id"],
            how="inner",
        )
        non_min_owners = materialize(
            owners.filter(F.col("id") != F.col("least")).select("id", "email", "least")
        )
        co_owners = non_min_owners.union(
            non_min_owners.groupBy("least", "email").agg(F.min("id"))
        )
        return self._bucketed(co_owners.withColumnRenamed("least", "least_other"), "id")

    def _bucketed(self, df: DataFrame, key: str) -> BucketedTable:
        table = BucketedTable(
            self.spark, create_scratch_dir(self.spark), df.schema.toNullable(), key
        )
        table.append(df)
        return table


class DeliveryCheck(StreamJob):
    """Counts each snapshot file's records whose id appears in a message in the `window_seconds` up to its write time.

    Both streams are written to one event log, and each batch rechecks the files whose window it may overlap.
    """

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int = 60):
        super().__init__(spark, folder)
        self._window = window_seconds * MICROS_PER_SECOND
        self._events = self.batch_log(
            "events", id=STRING, micros=LONG, snapshot_id=LONG
        )
        self._files = self.batch_log(
            "files",
            snapshot_id=LONG,
            n_records=LONG,
            n_confirmed=LONG,
            n_unconfirmed=LONG,
        )

    def prepare(self, files: DataFrame, messages: DataFrame) -> DataFrame:
        records = user_records(files).select(
            "id", F.unix_micros("written_at").alias("micros"), "snapshot_id"
        )
        return records.union(
            user_messages(messages).select("id", F.unix_micros("msg_ts"), F.lit(None))
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self._events.write(batch_df, batch_id)
        events = new_events.union(self._events.before(batch_id))
        min_micros, max_micros = get_column_bounds(new_events, "micros")
        is_record = F.col("snapshot_id").isNotNull()
        micros = F.col("micros")
        records = events.filter(
            is_record & micros.between(min_micros, max_micros + self._window)
        )
        messages = events.filter(
            ~is_record
            & micros.between(min_micros - self._window, max_micros + self._window)
        )
        self._files.write(self._check(records, messages), batch_id)

    def result(self) -> DataFrame:
        return self._files.newest_per_key("snapshot_id")

    def _check(self, records: DataFrame, messages: DataFrame) -> DataFrame:
        """Count confirmed and unconfirmed records per snapshot by joining on id and a window-sized time slot.

        A record's window overlaps its own slot and the previous one. Only the id's first message in that slot and its
        last message in the previous slot matter, so each record joins at most one row.
        """
        micros = F.col("micros")
        event_slot = floor_div(F.col("micros"), self._window)
        message_bounds = (
            messages.select(
                "id",
                "micros",
                F.explode(F.array(event_slot, event_slot + 1)).alias("slot"),
            )
            .groupBy("id", "slot")
            .agg(
                F.min(F.when(event_slot == F.col("slot"), micros)).alias(
                    "first_within"
                ),
                F.max(F.when(event_slot < F.col("slot"), micros)).alias("last_before"),
            )
        )
        is_confirmed = (F.col("first_within") <= micros) | (
            F.col("last_before") >= micros - self._window
        )
        return (
            skew_aware_join(
                records.withColumn("slot", event_slot),
                message_bounds,
                ["id", "slot"],
                spread_by=["snapshot_id"],
            )
            .groupBy("snapshot_id")
            .agg(
                F.count("*").alias("n_records"),
                F.count_if(is_confirmed).alias("n_confirmed"),
            )
            .withColumn("n_unconfirmed", F.col("n_records") - F.col("n_confirmed"))
        )
