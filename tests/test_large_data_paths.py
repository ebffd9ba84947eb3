"""Test that large-data optimizations (salting, slicing, Bloom filters) do not change results on the edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

from rollcall.operators import groups
from rollcall.plans.catalog import all_queries
from tests import made_up
from tests.brute_force import EXPECTED, Tables
from tests.comparing import assert_same_rows

QUERIES = [
    "write_run_snapshots",
    "export_users_by_year",
    "match_contacts_to_users",
    "refresh_dashboard_counts",
    "profile_history",
    "request_failure_streaks",
    "consumer_lag",
    "location_rollup",
    "similar_name_pairs",
    "identity_clusters",
    "poll_with_time_budget",
    "stream_email_conflicts",
    "stream_delivery_check",
]


def test_large_data_optimizations_preserve_results(
    spark, tmp_path, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(groups, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(groups, "MIN_HOT_KEY_ROWS", 2)
    monkeypatch.setattr(groups, "MIN_RATIO_TO_FILTER", 0)
    data_dir = made_up.write_dataset(tmp_path, made_up.make_edge_case_tables(seed=2))

    def check_query(name: str) -> None:
        assert_same_rows(
            all_queries()[name](spark, data_dir), EXPECTED[name][1](Tables(data_dir))
        )

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(check_query, name) for name in QUERIES}
    assert {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    } == {}
