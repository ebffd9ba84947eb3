"""Streaming monitors for topic messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import MICROS_PER_SECOND, floor_div, utc_hour
from rollcall.operators.groups import (
    anti_join_large_table,
    prefilter_by_keys,
    get_column_bounds,
)
from rollcall.operators.messages import with_user_fields
from rollcall.schemas import TIMESTAMP, LONG, POSITION_FIELDS, STRING
from rollcall.streaming.batches import StreamJob
from rollcall.workspace import scratch_tables


class _MessageMonitor(StreamJob):
    """Base monitor that logs each message's partition, offset, timestamp and user id to detect redeliveries."""

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self.seen = self.batch_log(
            "seen", msg_partition=LONG, msg_offset=LONG, micros=LONG, id=STRING
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return with_user_fields(messages, ["id"]).select(
            *POSITION_FIELDS, F.unix_micros("msg_ts").alias("micros"), "id"
        )

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate and log the batch, then return the messages not seen in earlier batches."""
        delivered_df = self.seen.write(batch_df.distinct(), batch_id)
        if batch_id == 0:
            return delivered_df
        history_df = self.seen.before(batch_id).filter(
            F.col("micros").between(*get_column_bounds(delivered_df, "micros"))
        )
        return anti_join_large_table(delivered_df, history_df, POSITION_FIELDS)


class HourlyTraffic(_MessageMonitor):
    """Count messages, malformed messages, distinct users and new users per UTC hour.

    Each batch writes deltas to these counts. A late-arriving message can move a user's first-seen hour earlier, which
    decrements the new user count of the previous first-seen hour.
    """

    _COUNTS = ("n_messages", "n_damaged", "n_users", "n_new_users")

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self._changes = self.batch_log(
            "changes", hour_start=TIMESTAMP, **dict.fromkeys(self._COUNTS, LONG)
        )
        self._visits = self.keyed_log("visits", "id", id=STRING, hour_start=TIMESTAMP)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(self.spark) as materialize_temp:
            visits_df = materialize_temp(
                self._with_earlier_visits(
                    self.first_deliveries(batch_df, batch_id), batch_id
                )
            )
            new_visits_df = visits_df.filter(
                F.col("id").isNotNull() & ~F.col("was_known")
            )
            self._visits.append(new_visits_df.withColumn("batch", F.lit(batch_id)))
            self._changes.write(self._count(visits_df), batch_id)

    def result(self) -> DataFrame:
        return (
            self._changes.read()
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in self._COUNTS))
        )

    def _with_earlier_visits(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        """Combine new messages with stored visits into one row per id and hour.

        For each id in the batch, include its earliest stored hour and any stored hours in the batch's time range.
        """
        delivered_df = self.seen.at(batch_id)
        hour = F.col("hour_start")
        event_hour = utc_hour(F.timestamp_micros("micros")).alias("hour_start")
        in_batch_range = hour.between(
            *get_column_bounds(delivered_df.select(event_hour), "hour_start")
        )
        history_df = (
            self._visits.matching(delivered_df)
            .filter(F.col("batch") < batch_id)
            .withColumn("first_hour", F.min(hour).over(Window.partitionBy("id")))
            .filter(in_batch_range | (hour == F.col("first_hour")))
        )
        return (
            new_df.select("id", event_hour, F.lit(True).alias("is_fresh"))
            .union(history_df.select("id", hour, F.lit(False)))
            .groupBy("id", "hour_start")
            .agg(
                F.count_if("is_fresh").alias("n_messages"),
                F.bool_or(~F.col("is_fresh")).alias("was_known"),
            )
        )

    @staticmethod
    def _count(visits_df: DataFrame) -> DataFrame:
        # Skew is bounded: even a hot key from a stuck producer has only one row per hour in this window.
        user_window = Window.partitionBy("id")
        hour = F.col("hour_start")
        has_id = F.col("id").isNotNull()
        return (
            visits_df.withColumn(
                "is_first", has_id & (hour == F.min(hour).over(user_window))
            )
            .withColumn(
                "was_first",
                has_id
                & (hour == F.min(F.when(F.col("was_known"), hour)).over(user_window)),
            )
            .groupBy("hour_start")
            .agg(
                F.sum("n_messages").alias("n_messages"),
                F.sum(F.when(has_id, 0).otherwise(F.col("n_messages"))).alias(
                    "n_damaged"
                ),
                F.count_if(has_id & ~F.col("was_known")).alias("n_users"),
                (F.count_if("is_first") - F.count_if("was_first")).alias("n_new_users"),
            )
        )


class ResendBursts(_MessageMonitor):
    """Detect bursts of messages with the same user id, which indicate a stuck producer.

    Consecutive messages in a burst are at most `gap_seconds` apart. Each batch merges its messages with nearby bursts
    for the same ids. It writes the merged bursts with weight 1 and retracts the bursts they replace with weight -1, so
    a late-arriving message can merge two bursts into one.
    """

    def __init__(self, spark: SparkSession, state_dir: str, gap_seconds: int = 300):
        super().__init__(spark, state_dir)
        self._gap = gap_seconds * MICROS_PER_SECOND
        self._bursts = self.batch_log(
            "bursts", id=STRING, start=LONG, end=LONG, n_messages=LONG, weight=LONG
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.first_deliveries(batch_df, batch_id).filter(
            F.col("id").isNotNull()
        )
        delivered_df = self.seen.at(batch_id)
        min_micros, max_micros = get_column_bounds(delivered_df, "micros")
        within_gap = (F.col("end") >= min_micros - self._gap) & (
            F.col("start") <= max_micros + self._gap
        )
        candidates_df = _get_current_bursts(
            prefilter_by_keys(
                self._bursts.before(batch_id).filter(within_gap), delivered_df, ["id"]
            )
        )
        merged_df = merge_intervals(
            candidates_df.union(new_df.select("id", "micros", "micros", F.lit(1))),
            self._gap,
        )
        deltas_df = merged_df.withColumn("weight", F.lit(1)).union(
            candidates_df.withColumn("weight", F.lit(-1))
        )
        self._bursts.write(
            _sum_burst_deltas(deltas_df) if batch_id else deltas_df, batch_id
        )

    def result(self) -> DataFrame:
        return _get_current_bursts(
            self._bursts.read().filter(F.col("n_messages") > 1)
        ).select(
            "id",
            F.timestamp_micros("start").alias("burst_start"),
            F.timestamp_micros("end").alias("burst_end"),
            "n_messages",
        )


def merge_intervals(intervals: DataFrame, max_gap: int) -> DataFrame:
    """Merge each id's intervals (`id`, `start`, `end`, `n_messages`) that are at most `max_gap` apart.

    Intervals that start in the same time bucket of width `max_gap` always merge, so they are pre-aggregated. This
    limits the window input to one row per id and bucket, regardless of how many messages an id has.
    """
    aggregates = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("n_messages").alias("n_messages"),
    )
    id_window = Window.partitionBy("id").orderBy("start")
    merge_cutoff = (
        F.max("end").over(id_window.rowsBetween(Window.unboundedPreceding, -1))
        + max_gap
    )
    return (
        intervals.groupBy("id", floor_div(F.col("start"), max_gap))
        .agg(*aggregates)
        .withColumn("is_apart", F.col("start") > merge_cutoff)
        .withColumn("burst_no", F.count_if("is_apart").over(id_window))
        .groupBy("id", "burst_no")
        .agg(*aggregates)
        .drop("burst_no")
    )


def _sum_burst_deltas(deltas_df: DataFrame) -> DataFrame:
    net_deltas_df = deltas_df.groupBy("id", "start", "end", "n_messages").agg(
        F.sum("weight").alias("weight")
    )
    return net_deltas_df.filter(F.col("weight") != 0)


def _get_current_bursts(deltas_df: DataFrame) -> DataFrame:
    return _sum_burst_deltas(deltas_df).drop("weight")
