"""Sketch-based approximations for queries whose exact results would require a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_day
from rollcall.operators.bloom import build_bloom_filter, probe_bloom_filter
from rollcall.operators.messages import user_messages
from rollcall.operators.users import registration_time
from rollcall.sources.tables import save_table

_DISTINCT_SKETCH_BITS = 15
_MAX_TRACKED_ITEMS = 10_000
_MERGE_GROUPS = 64
_PERCENTILE_ACCURACY = 10_000


def daily_user_sketches(messages: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of user ids per `msg_day`. Each is at most 33 KB, with a standard error of 0.6%."""
    # Hash ids first because the sketch ignores the empty string, which is a valid id.
    return (
        user_messages(messages)
        .groupBy(utc_day(F.col("msg_ts")).alias("msg_day"))
        .agg(F.hll_sketch_agg(F.xxhash64("id"), _DISTINCT_SKETCH_BITS).alias("sketch"))
    )


def daily_and_weekly_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users for each day with one or more sketches."""
    is_same_day = F.col("sketched_day") == F.col("msg_day")
    return (
        sketches.withColumnRenamed("msg_day", "sketched_day")
        .withColumn(
            "msg_day",
            F.explode(
                F.array(*(F.date_add("sketched_day", days) for days in range(7)))
            ),
        )
        .groupBy("msg_day")
        .agg(
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_same_day, F.col("sketch")))
            ).alias("day_users"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_users"),
        )
        .filter(F.col("day_users") > 0)
    )


def frequent_post_codes(users: DataFrame) -> DataFrame:
    """Find frequent postcodes and their estimated user counts, `est_users`.

    Among users with a postcode, every postcode above 0.2% is included and every postcode below 0.1% is excluded.
    Each task keeps a fixed-size frequent-items sketch with a count error below 0.03% of the users. The sketches are
    merged in two stages so that no single task has to read them all.
    """
    merged_sketch = (
        users.filter(F.col("post_code").isNotNull())
        .select(
            "post_code", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("post_code"), F.lit(_MAX_TRACKED_ITEMS)
            ).alias("sketch"),
            F.count("*").alias("n_users"),
        )
        # Spark can't combine sketches over empty input, so group by a constant to produce no rows in that case.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), F.lit(_MAX_TRACKED_ITEMS)
            ).alias("sketch"),
            F.sum("n_users").alias("n_users"),
        )
    )
    # At most 1,000 values can each account for 0.1% of the users.
    candidates = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(1_000))
    return (
        merged_sketch.select(
            F.inline(candidates).alias("post_code", "est_users"), "n_users"
        )
        .filter(F.col("est_users") >= 0.0015 * F.col("n_users"))
        .drop("n_users")
    )


def registration_percentiles(users: DataFrame) -> DataFrame:
    """Estimate registration time percentiles for `pct` 1 to 99, with a rank error of at most 0.01%."""
    quantiles = [pct / 100 for pct in range(1, 100)]
    return (
        users.select(F.unix_micros(registration_time(users)).alias("micros"))
        .agg(
            F.percentile_approx("micros", quantiles, _PERCENTILE_ACCURACY).alias(
                "micros"
            )
        )
        .select(F.posexplode("micros").alias("index", "micros"))
        .select(
            (F.col("index") + 1).alias("pct"),
            F.timestamp_micros("micros").alias("registered_at"),
        )
    )


def save_id_bloom_filter(users: DataFrame, path: str) -> DataFrame:
    """Write a Bloom filter of the stored ids, using 3 bytes per id, and read it back."""
    return save_table(build_bloom_filter(users, "id"), path)


def probe_id_bloom_filter(messages: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Check each distinct id on the topic against the Bloom filter. Only `maybe_stored` ids need a table lookup."""
    return probe_bloom_filter(
        user_messages(messages).select("id").distinct(),
        "id",
        bloom_filter,
        "maybe_stored",
    )
