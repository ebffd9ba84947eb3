"""Test the side outputs of batch jobs and that the jobs are safe to rerun."""

import json
from collections import Counter
from pathlib import Path

import pytest

from rollcall.jobs import maintenance
from rollcall.jobs.saved_counts import VersionedCountStore, refresh_counts
from rollcall.sources.dataset import Dataset
from rollcall.sources.tables import BatchLog
from tests.brute_force import Tables, loads, reports
from tests.brute_force.tables import (
    STORED_FIELDS,
    first_by_key,
    instant,
    position,
    values,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.crashing import crash_after


@pytest.fixture
def data(spark, datasets) -> Dataset:
    return Dataset(spark, datasets["awkward"])


@pytest.fixture(scope="module")
def t(datasets) -> Tables:
    return Tables(datasets["awkward"])


def test_job_refuses_to_overwrite_source(spark, data, t, tmp_path):
    data.users().write.parquet(f"{tmp_path}/users")
    with pytest.raises(ValueError, match="computed from"):
        maintenance.export_users_by_year(
            spark.read.parquet(f"{tmp_path}/users"), f"{tmp_path}/users/"
        )
    assert spark.read.parquet(f"{tmp_path}/users").count() == len(t.users)


def test_job_refuses_to_overwrite_unrelated_files(data, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="earlier write"):
        maintenance.export_users_by_year(data.users(), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_migration_quarantines_invalid_dates(spark, data, t, tmp_path):
    for _ in range(2):
        migrated_df = maintenance.migrate_users_table(
            data.users(), data.messages(), f"{tmp_path}/typed", f"{tmp_path}/bad"
        )
    assert_same_rows(migrated_df, loads.migrate_users_table(t))
    dates = [
        (user["id"], user["registered_date"])
        for user in t.users
        if user["registered_date"] is not None
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bad"),
        [(i, text) for i, text in dates if not instant(text)],
    )


def test_repair_updates_only_missing_post_codes(spark, data, t, tmp_path):
    repairs = {i: {"post_code": code} for i, code, _ in loads.repair_post_codes(t)}
    users_df = data.users()
    for target in (f"{tmp_path}/once", f"{tmp_path}/twice"):
        maintenance.repair_post_codes(
            users_df, data.messages(), data.snapshot_files(), target
        )
        users_df = spark.read.parquet(target)
        assert_same_rows(
            users_df,
            [
                values(user | repairs.get(user["id"], {}), STORED_FIELDS)
                for user in t.users
            ],
        )


def test_export_overwrites_previous_export(spark, data, t, tmp_path):
    maintenance.export_users_by_year(data.users(), str(tmp_path))
    users_2011_df = data.users().filter("registered_date LIKE '2011%'")
    maintenance.export_users_by_year(users_2011_df, str(tmp_path))
    assert [path.name for path in Path(tmp_path).iterdir() if path.is_dir()] == [
        "reg_year=2011"
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/reg_year=2011").count() == users_2011_df.count()
    )


def test_every_user_is_mapped_to_a_person(spark, data, t, tmp_path):
    maintenance.merge_duplicate_people(
        data.users(), f"{tmp_path}/people", f"{tmp_path}/map"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/map"),
        [row[:2] for row in reports.identity_clusters(t)],
    )


def test_refreshed_counts_match_full_recompute_after_crash_and_rerun(
    spark, data, t, tmp_path
):
    with crash_after(2, (BatchLog, "write")):
        refresh_counts(data.users(), data.messages(), str(tmp_path))
    assert_same_rows(
        refresh_counts(data.users(), data.messages(), str(tmp_path)),
        reports.refresh_dashboard_counts(t),
    )
    assert (
        collect_rows(refresh_counts(data.users(), data.messages(), str(tmp_path))) == []
    )

    section_counts: dict[str, Counter] = reports.count_by_section(
        first_by_key(t.users + t.valid_messages).values()
    )
    expected = [
        (section, *row)
        for section, counts in section_counts.items()
        for row in reports.rank_counts(counts)
    ]
    assert_same_rows(VersionedCountStore(spark, f"{tmp_path}/counts").read(), expected)
