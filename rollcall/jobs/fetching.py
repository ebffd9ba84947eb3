"""Fetch raw responses from the profile service and write them to the landing table before any processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.groups import get_column_bounds
from rollcall.operators.responses import request_failed
from rollcall.sources.service import (
    CALL_RESULT_SCHEMA,
    CallPolicy,
    PollPlan,
    Service,
    issue_requests,
    run_polls,
)
from rollcall.sources.tables import ParquetTable
from rollcall.workspace import materialize

MAX_POLLS_PER_RUN = 1_000_000


def landing_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the landing table, which stores one response per request."""
    return ParquetTable(spark, path, CALL_RESULT_SCHEMA)


def land_requests(
    requests: DataFrame,
    landing: ParquetTable,
    service: Service,
    policy: CallPolicy,
    n_batches: int = 4,
) -> None:
    """Issue the requests that aren't in the landing table yet and append their responses.

    Spark commits each write as a whole, so a crash loses the in-flight batch. A higher `n_batches` limits the loss.
    """
    for batch_index in range(n_batches):
        batch_requests = requests.filter(
            F.pmod(F.xxhash64("request_id"), F.lit(n_batches)) == batch_index
        )
        pending_requests = batch_requests.join(
            landing.read(), "request_id", "left_anti"
        )
        landing.append(issue_requests(pending_requests, service, policy))


def generate_polls(runs: DataFrame, polls_per_run: int) -> DataFrame:
    """Generate one (`run_id`, `poll_id`) row per poll. Poll ids derive from the run id and are stable across reruns."""
    if not 1 <= polls_per_run <= MAX_POLLS_PER_RUN:
        raise ValueError(f"A run has 1 to {MAX_POLLS_PER_RUN} polls.")
    first_poll_id = F.col("run_id").cast("long") * MAX_POLLS_PER_RUN
    return runs.select(
        "run_id",
        F.explode(F.sequence(first_poll_id, first_poll_id + polls_per_run - 1)).alias(
            "poll_id"
        ),
    )


def get_pending_polls(polls: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the `polls` with no row in `responses`. Poll ids increase over time, so the filter skips most files."""
    responses_in_range = responses.filter(
        F.col("poll_id").between(*get_column_bounds(polls, "poll_id"))
    )
    return polls.join(
        responses_in_range.select("poll_id").distinct(), "poll_id", "left_anti"
    )


def land_polls(
    polls: DataFrame,
    landing: ParquetTable,
    service: Service,
    config: PollPlan,
    policy: CallPolicy,
) -> None:
    """Run the pending polls and append their responses to the landing table. `polls` must be distinct."""
    landing.append(
        run_polls(
            materialize(get_pending_polls(polls, landing.read())),
            service,
            config,
            policy,
        )
    )


def summarize_fetches(landing: ParquetTable) -> DataFrame:
    """Count each run's landed requests, calls including retries, requests recovered by a retry, and failures."""
    return (
        landing.read()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.sum("n_attempts").alias("n_calls"),
            F.count_if((F.col("n_attempts") > 1) & ~request_failed()).alias(
                "n_recovered"
            ),
            F.count_if(request_failed()).alias("n_failed"),
        )
    )
