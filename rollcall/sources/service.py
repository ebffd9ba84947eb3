"""Client for calling the profile service from Spark executors.

The service returns a different user on every call, so these DataFrames are nondeterministic. Write them to storage
once, as `rollcall.jobs.fetching` does, before any downstream use.
"""

import sys
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import groupby, islice, repeat
from operator import itemgetter
from typing import Protocol
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rollcall.operators.groups import get_column_bounds
from rollcall.schemas import INT, LONG, RESPONSE_SCHEMA, extend_schema

# A call is identified by `poll_id` and `call_no`; `start_ms` is its start time relative to the poll's first call.
CALL_RESULT_SCHEMA = extend_schema(
    RESPONSE_SCHEMA, n_attempts=INT, call_no=LONG, start_ms=LONG
)
POLL_BUDGET_SECONDS = 10.0

# Takes a request row and returns `http_status` and `body`. Raises or returns `error_text` if there is no response.
Transport = Callable[[dict], dict]

_ROWS_PER_BATCH = 2_000
_TOO_MANY_REQUESTS = 429

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class HttpTransport:
    """Sends one HTTP GET to `url` per request."""

    url: str
    timeout_seconds: float = 5.0

    def __call__(self, request: dict) -> dict:
        try:
            response = urlopen(self.url, timeout=self.timeout_seconds)
        except HTTPError as error_response:
            response = error_response
        with response:
            return {
                "http_status": response.status,
                "body": response.read().decode("utf-8", errors="replace"),
            }


def recorded_transport(request: dict) -> dict:
    """Replay a response by returning `request` unchanged. `request` must be a recorded response row."""
    return request


class Clock:
    """A worker's monotonic clock, in milliseconds."""

    def now(self) -> float:
        return time.monotonic() * 1000

    def sleep(self, milliseconds: float) -> None:
        time.sleep(milliseconds / 1000)


class ReplayClock(Clock):
    """A simulated clock for replays. Time advances only through `sleep`, which returns immediately."""

    _now = 0

    def now(self) -> float:
        return self._now

    def sleep(self, milliseconds: float) -> None:
        self._now += milliseconds


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, rate limit and retry settings for service calls.

    `requests_per_second` includes retries and is split evenly across `workers`. A request is tried up to `attempts`
    times on no response, HTTP 429 or a server error, with exponential backoff that doubles from `backoff_seconds`.
    """

    workers: int = 8
    requests_per_second: float | None = None
    attempts: int = 1
    backoff_seconds: float = 0.5

    def __post_init__(self):
        if self.workers < 1 or self.attempts < 1:
            raise ValueError("There must be at least one worker and one attempt.")
        if self.requests_per_second is not None and self.requests_per_second <= 0:
            raise ValueError("The rate limit must be positive.")

    @property
    def spacing_ms(self) -> float:
        """Minimum interval between the start times of a worker's consecutive calls."""
        return (
            1000 * self.workers / self.requests_per_second
            if self.requests_per_second
            else 0
        )


@dataclass(frozen=True)
class PollPlan:
    """Polling settings: wait `pause_ms` after each response; stop at `max_calls` or once the time budget is spent."""

    budget_seconds: float = POLL_BUDGET_SECONDS
    pause_ms: float = 20
    max_calls: int | None = None

    def __post_init__(self):
        if min(self.budget_seconds, self.pause_ms, self.max_calls or 0) < 0:
            raise ValueError("Budget, pause and number of calls must not be negative.")


class Service(Protocol):
    """Interface for a pollable service: a transport, a per-worker clock factory, and the requests for each poll."""

    transport: Transport
    clock: Callable[[], Clock]

    def deal(self, polls: DataFrame, config: PollPlan, policy: CallPolicy) -> DataFrame:
        """Distribute rows into one partition per worker, keeping the rows of each `poll_id` contiguous."""

    @staticmethod
    def requests(rows: Iterator[dict]) -> Iterator[dict]:
        """Return the requests available to a poll, given its rows."""


@dataclass(frozen=True)
class LiveService:
    """A live service with unlimited responses. Every request in a poll reuses that poll's row."""

    transport: Transport
    clock: Callable[[], Clock] = Clock

    def deal(self, polls: DataFrame, config: PollPlan, policy: CallPolicy) -> DataFrame:
        return polls.repartitionByRange(policy.workers, "poll_id")

    @staticmethod
    def requests(rows: Iterator[dict]) -> Iterator[dict]:
        return repeat(next(rows))


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded `responses`. Each attempt, including retries, consumes the poll's next response."""

    responses: DataFrame
    transport: Transport = recorded_transport
    clock: Callable[[], Clock] = ReplayClock

    def deal(self, polls: DataFrame, config: PollPlan, policy: CallPolicy) -> DataFrame:
        order = ["requested_at", "request_id"]
        recorded = self.responses.select(*RESPONSE_SCHEMA.names).where(
            F.col("poll_id").between(*get_column_bounds(polls, "poll_id"))
        )
        if (
            gap_ms := max(
                policy.spacing_ms, min(config.pause_ms, 1000 * policy.backoff_seconds)
            )
        ) >= 1:
            # Past this limit, wait time alone exceeds the budget. Spark drops a long poll's extra rows pre-shuffle.
            max_rows = int(1000 * config.budget_seconds / gap_ms) + 1 + policy.attempts
            ranked = recorded.withColumn(
                "place",
                F.row_number().over(Window.partitionBy("poll_id").orderBy(*order)),
            )
            recorded = ranked.where(F.col("place") <= max_rows).drop("place")
        to_replay = recorded.join(polls, "poll_id", "left_semi")
        return to_replay.repartition(policy.workers, "poll_id").sortWithinPartitions(
            "poll_id", *order
        )

    @staticmethod
    def requests(rows: Iterator[dict]) -> Iterator[dict]:
        return rows


class RateLimitedClient:
    """A per-worker client with rate limiting and retries. Start times are staggered to avoid a burst of calls."""

    def __init__(
        self,
        transport: Transport,
        policy: CallPolicy,
        worker_id: int = 0,
        clock: Clock | None = None,
    ):
        self._transport = transport
        self._policy = policy
        self._clock = clock or Clock()
        self._next_call_at = (
            self._clock.now() + policy.spacing_ms * worker_id / policy.workers
        )

    def answer(self, requests: Iterator[dict]) -> dict | None:
        """Send a request with retries and return the last response row, or None if `requests` is empty.

        Each attempt consumes one item from `requests`. Failures are recorded in the response, never raised.
        """
        response = None
        for attempt, request in enumerate(islice(requests, self._policy.attempts)):
            if attempt:
                self._clock.sleep(
                    1000 * self._policy.backoff_seconds * 2 ** (attempt - 1)
                )
            ids = {
                name: request.get(name) for name in ("request_id", "run_id", "poll_id")
            }
            response = self._call(request) | ids | {"n_attempts": attempt + 1}
            status = response.get("http_status")
            if status and status != _TOO_MANY_REQUESTS and status < 500:
                break
        return response

    def poll(self, requests: Iterator[dict], config: PollPlan) -> Iterator[dict]:
        """Run one polling loop and yield its responses."""
        poll_start = call_start = max(self._clock.now(), self._next_call_at)
        call_no = 0
        while (
            call_no != config.max_calls
            and call_start - poll_start <= config.budget_seconds * 1000
        ):
            self._wait_until(call_start)
            if (response := self.answer(requests)) is None:
                return
            call_no += 1
            yield response | {
                "call_no": call_no,
                "start_ms": round(call_start - poll_start),
            }
            call_start = max(self._clock.now() + config.pause_ms, self._next_call_at)

    def _call(self, request: dict) -> dict:
        self._wait_until(self._next_call_at)
        requested_at = datetime.now(timezone.utc)
        call_start = self._clock.now()
        self._next_call_at = call_start + self._policy.spacing_ms
        try:
            response = self._transport(request)
        except Exception as error:
            response = {"error_text": f"{type(error).__name__}: {error}"}
        response = {
            "requested_at": requested_at,
            "elapsed_ms": int(self._clock.now() - call_start),
        } | response
        # A recorded response returns immediately, so advance the clock by its original latency.
        self._wait_until(call_start + (response["elapsed_ms"] or 0))
        return response

    def _wait_until(self, target_ms: float) -> None:
        if (wait_ms := target_ms - self._clock.now()) > 0:
            self._clock.sleep(wait_ms)


def issue_requests(
    requests: DataFrame, service: Service, policy: CallPolicy
) -> DataFrame:
    """Return one response per row of `requests`, which must have a `request_id` column."""
    partitioned = requests.repartition(policy.workers)
    return _run_on_workers(
        partitioned,
        service,
        policy,
        lambda client, rows: (client.answer(repeat(row)) for row in rows),
    )


def run_polls(
    polls: DataFrame, service: Service, config: PollPlan, policy: CallPolicy
) -> DataFrame:
    """Run each poll and return its responses. `polls` needs a unique `poll_id`, plus `run_id` for a live service."""
    get_requests = service.requests

    def poll_all(client: RateLimitedClient, rows: Iterator[dict]) -> Iterator[dict]:
        for _, poll_rows in groupby(rows, itemgetter("poll_id")):
            yield from client.poll(get_requests(poll_rows), config)

    responses = _run_on_workers(
        service.deal(polls, config, policy), service, policy, poll_all
    )
    # Live request ids are a hash of the poll id plus the call number. The shift leaves headroom to avoid overflow.
    generated_id = F.shiftrightunsigned(F.xxhash64("poll_id"), 2) + F.col("call_no")
    return responses.withColumn("request_id", F.coalesce("request_id", generated_id))


def _run_on_workers(
    df: DataFrame,
    service: Service,
    policy: CallPolicy,
    handler: Callable[[RateLimitedClient, Iterator[dict]], Iterable[dict]],
) -> DataFrame:
    arrow_schema = to_arrow_schema(CALL_RESULT_SCHEMA)
    transport = service.transport
    clock_factory = service.clock

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(
            transport, policy, TaskContext.get().partitionId(), clock_factory()
        )
        responses = iter(
            handler(client, (row for batch in batches for row in batch.to_pylist()))
        )
        while chunk := list(islice(responses, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_partition, CALL_RESULT_SCHEMA)
