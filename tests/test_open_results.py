"""Test the invariants of queries whose results are random, approximate, model-based or not expressible in SQL."""

import json
import math
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from rollcall.plans.catalog import all_queries
from rollcall.reports import estimates
from rollcall.sources.dataset import Dataset
from tests.brute_force import EXPECTED, Tables
from tests.brute_force.loads import replayed_fetch
from tests.brute_force.steps import flatten_contacts
from tests.brute_force.tables import (
    DETAIL_FIELDS,
    FLAT_FIELDS,
    STORED_FIELDS,
    country,
    first_by_key,
    group_by_key,
    instant,
    values,
    year,
)
from tests.comparing import assert_same_rows, collect_rows

# Expected schema per query. Columns without an explicit type are strings.
COLUMNS = {
    "fetch_live_profiles": "run_id bigint, n_requests bigint, n_calls bigint, n_recovered bigint, n_failed bigint",
    "collect_contacts": f"request_id bigint, {', '.join(FLAT_FIELDS[:7])}",
    "generate_id": "request_id bigint, id",
    "encode_json": "request_id bigint, msg_value binary",
    "topic_sink": "topic, msg_key binary, msg_value binary",
    "backfill_topic": f"id, topic, msg_key binary, msg_value binary, {', '.join(DETAIL_FIELDS)}",
    "approx_daily_users": "msg_day date, day_users bigint, week_users bigint",
    "approx_frequent_post_codes": "post_code, est_users bigint",
    "approx_registration_percentiles": "pct int, registered_at timestamp",
    "approx_known_ids": "id, maybe_stored boolean",
    "sample_user_listing": f"id, reg_year int, group_size bigint, {', '.join(DETAIL_FIELDS)}",
    "predict_user_country": "id, known_country, predicted_country",
    "segment_users": "id, dob timestamp, registered_date timestamp, segment int",
    "learn_duplicate_scores": "id_a, id_b, first_name, last_name, address, email, phone, probability double",
    "score_unusual_profiles": "id, score double, oddest_trait, place bigint",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def t(request, datasets) -> Tables:
    return Tables(datasets[request.param])


@pytest.fixture
def result(request, spark, t) -> list[tuple]:
    """Run the query matching the test's name, validate its schema and return its rows."""
    query_name = request.function.__name__.removeprefix("test_")
    df = all_queries()[query_name](spark, t.folder)
    assert (
        ", ".join(" ".join(column).removesuffix(" string") for column in df.dtypes)
        == COLUMNS[query_name]
    )
    return collect_rows(df)


def as_flat_user(value: bytes) -> tuple:
    user = json.loads(value.decode())
    assert sorted(user) == sorted(FLAT_FIELDS)
    return values(user, FLAT_FIELDS)


def test_every_query_has_a_test():
    assert set(all_queries()) <= {
        *EXPECTED,
        *(name.removeprefix("test_") for name in globals()),
    }


def test_fetch_live_profiles(t, result):
    assert_same_rows(result, replayed_fetch(t))
    assert not t.responses or sum(n_recovered for *_, n_recovered, _ in result) > 0


def test_collect_contacts(t, result):
    assert_same_rows([(row[0], *row[2:]) for row in result], flatten_contacts(t))
    test_generate_id(t, [row[:2] for row in result])


def test_generate_id(t, result):
    assert len({i for _, i in result}) == len(result) == len(flatten_contacts(t))
    assert all(str(uuid.UUID(i)) == i and uuid.UUID(i).version == 4 for _, i in result)


def test_encode_json(t, result):
    decoded = [(request_id, *as_flat_user(value)) for request_id, value in result]
    assert_same_rows(
        decoded, [values(user, ["request_id", *FLAT_FIELDS]) for user in t.accepted]
    )


def test_topic_sink(t, result):
    decoded = [(topic, key, *as_flat_user(value)) for topic, key, value in result]
    assert_same_rows(
        decoded,
        [("users_created", None, *values(user, FLAT_FIELDS)) for user in t.accepted],
    )


def test_backfill_topic(t, result):
    def format_timestamp(ts):
        return ts and ts.isoformat(timespec="milliseconds").replace("+00:00", "Z")

    expected_users = [
        user | {"registered_date": format_timestamp(instant(user["registered_date"]))}
        for user in t.users
    ]
    assert_same_rows(
        [
            (topic, key, i, *details, *as_flat_user(value))
            for i, topic, key, value, *details in result
        ],
        [
            (
                "users_created",
                None,
                *values(user, STORED_FIELDS),
                *values(user, FLAT_FIELDS),
            )
            for user in expected_users
        ],
    )


def test_approx_daily_users(t, result):
    ids_by_day = {
        day: set(first_by_key(rows))
        for day, rows in group_by_key(
            t.user_messages, lambda m: m["msg_ts"].date()
        ).items()
    }
    assert sorted(day for day, _, _ in result) == sorted(ids_by_day)
    for day, *estimated in result:
        week_ids = set().union(
            *(ids_by_day.get(day - timedelta(days=n), ()) for n in range(7))
        )
        assert estimated == pytest.approx(
            [len(ids_by_day[day]), len(week_ids)], rel=0.05, abs=2
        )


def test_approx_frequent_post_codes(t, result):
    counts = Counter(
        user["post_code"] for user in t.users if user["post_code"] is not None
    )
    tolerance = 0.001 * counts.total()
    assert {code for code, n in counts.items() if n > 2 * tolerance} <= set(
        dict(result)
    )
    assert len(dict(result)) == len(result)
    assert all(
        counts[code] >= tolerance and abs(counts[code] - estimate) <= tolerance
        for code, estimate in result
    )


def test_approx_registration_percentiles(t, result):
    timestamps = sorted(
        instant(user["registered_date"]) for user in t.users if year(user)
    )
    result = sorted(result)
    assert [pct for pct, _ in result] == (list(range(1, 100)) if timestamps else [])
    assert [ts for _, ts in result] == sorted(ts for _, ts in result)
    for pct, ts in result:
        assert timestamps[0] <= ts <= timestamps[-1]
        assert bisect_right(timestamps, ts) >= (pct / 100 - 0.001) * len(timestamps) - 1
        assert bisect_left(timestamps, ts) <= (pct / 100 + 0.001) * len(timestamps) + 1


def test_approx_known_ids(t, result):
    assert sorted(i for i, _ in result) == sorted(first_by_key(t.user_messages))
    assert all(maybe_stored for i, maybe_stored in result if i in t.stored)
    is_false_positive = [
        maybe_stored for i, maybe_stored in result if i not in t.stored
    ]
    assert sum(is_false_positive) <= 0.01 * len(is_false_positive) + 3


def test_id_bloom_filter_size_is_bounded(spark, t, tmp_path):
    estimates.save_id_bloom_filter(
        Dataset(spark, t.folder).users(), str(tmp_path / "summary")
    )
    assert (
        sum(file.stat().st_size for file in Path(tmp_path / "summary").iterdir())
        <= 4 * len(t.users) + 4_000
    )


def test_sample_user_listing(t, result):
    sizes = Counter(map(year, t.users))
    assert Counter(row[1] for row in result) == {
        reg_year: math.ceil(n / 100) for reg_year, n in sizes.items()
    }
    sampled = [t.stored[i] for i in {row[0] for row in result}]
    assert_same_rows(
        result,
        [
            (user["id"], year(user), sizes[year(user)], *values(user, DETAIL_FIELDS))
            for user in sampled
        ],
    )


def test_predict_user_country(t, result, datasets):
    labels = {
        user["id"]: None if country(user) in ("", "None") else country(user)
        for user in t.users
    }
    assert_same_rows([row[:2] for row in result], labels.items())
    assert {predicted for _, _, predicted in result} <= set(labels.values()) - {None}
    if t.folder == datasets["sample"]:
        assert (
            np.mean([label == predicted for _, label, predicted in result if label])
            >= 0.7
        )


def test_segment_users(t, result, datasets):
    user_dates = [
        values(m, ["id", "dob", "registered_date"], typed=True)
        for m in first_by_key(t.user_messages).values()
    ]
    assert_same_rows(
        [row[:3] for row in result], [row for row in user_dates if row[1] and row[2]]
    )
    if not result:
        return
    points = np.array(
        [[dob.timestamp(), registered.timestamp()] for _, dob, registered, _ in result]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row[3] for row in result])
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((points - points[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(5)
        ]
    )
    assigned_distances = distances[segments, np.arange(len(points))]
    assert np.mean(assigned_distances <= distances.min(axis=0)) >= 0.95
    if t.folder == datasets["sample"]:
        assert assigned_distances.sum() <= 0.3 * (points**2).sum()


def test_learn_duplicate_scores(t, result):
    assert len({row[:2] for row in result}) == len(result)
    assert all(
        id_a < id_b and 0 <= probability <= 1 for id_a, id_b, *_, probability in result
    )
    assert bool(result) == bool(t.users)


def test_score_unusual_profiles(t, result):
    assert sorted(row[0] for row in result) == sorted(t.stored)
    sorted_rows = sorted(result, key=lambda row: (-row[1], row[0]))
    assert [rank for *_, rank in sorted_rows] == list(range(1, len(result) + 1))
    assert all(
        score >= 0 and (feature is None) == (score == 0)
        for _, score, feature, _ in result
    )
