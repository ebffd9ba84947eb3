"""Health metrics for scheduled runs and their requests to the profile service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import MICROS_PER_SECOND, SECONDS_PER_HOUR, floor_div
from rollcall.operators.ordered import collapse_runs
from rollcall.operators.responses import request_failed


def run_health(runs: DataFrame, responses: DataFrame, files: DataFrame) -> DataFrame:
    """Return each run's poll, request, failure and snapshot counts, p50/p95 latency, and hours missed before it."""
    request_counts = responses.groupBy("run_id").agg(
        F.count_distinct("poll_id").alias("n_polls"),
        F.count("*").alias("n_requests"),
        F.count_if(request_failed()).alias("n_failed"),
    )
    snapshot_counts = files.groupBy("run_id").agg(F.count("*").alias("n_snapshots"))
    # The unpartitioned window stays small because there is only one run per hour.
    scheduled_micros = F.unix_micros("scheduled_at")
    gap_micros = scheduled_micros - F.lag(scheduled_micros).over(
        Window.orderBy("scheduled_at", "run_id")
    )
    hours_missed = F.greatest(
        floor_div(F.col("pause"), SECONDS_PER_HOUR * MICROS_PER_SECOND) - 1, F.lit(0)
    )
    return (
        runs.select("run_id", "run_state", gap_micros.alias("pause"))
        .join(request_counts, "run_id", "left")
        .join(_latency_percentiles(responses, 50, 95), "run_id", "left")
        .join(snapshot_counts, "run_id", "left")
        .fillna(0, ["n_polls", "n_requests", "n_failed", "n_snapshots"])
        .withColumn("hours_missed", hours_missed)
        .drop("pause")
    )


def failure_streaks(responses: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of at least `min_length` consecutive failed requests in a poll, and flag whether it recovered."""
    streaks = collapse_runs(
        responses, "poll_id", ["requested_at", "request_id"], request_failed()
    )
    return streaks.filter(F.col("value") & (F.col("n_rows") >= min_length)).select(
        F.col("first.request_id").alias("first_request_id"),
        "poll_id",
        F.col("n_rows").alias("n_failed"),
        F.col("first.requested_at").alias("started_at"),
        F.col("last.requested_at").alias("ended_at"),
        F.col("next").isNotNull().alias("recovered"),
    )


def _latency_percentiles(responses: DataFrame, *percentiles: int) -> DataFrame:
    """Compute exact nearest-rank percentiles per run, windowing over a latency histogram instead of every request."""
    histogram = (
        responses.filter(F.col("elapsed_ms").isNotNull())
        .groupBy("run_id", "elapsed_ms")
        .count()
    )
    run_window = Window.partitionBy("run_id")
    ranked = histogram.withColumns(
        {
            "n_up_to": F.sum("count").over(run_window.orderBy("elapsed_ms")),
            "n_timed": F.sum("count").over(run_window),
        }
    )
    return ranked.groupBy("run_id").agg(
        *(
            F.min(
                F.when(
                    F.col("n_up_to") * 100 >= F.col("n_timed") * p, F.col("elapsed_ms")
                )
            ).alias(f"p{p}_ms")
            for p in percentiles
        )
    )
