"""Maintenance jobs that write corrected or derived copies of the users table."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs import maintenance
from rollcall.sources.dataset import Dataset
from rollcall.sources.quarantine import MessageQuarantine
from rollcall.workspace import new_unique_path


def upsert_latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest profile for each id from the topic into the users table."""
    dataset = Dataset(spark, data_dir)
    base_dir = new_unique_path(spark, "upsert")
    quarantine = MessageQuarantine(spark, f"{base_dir}/quarantine")
    return maintenance.upsert_latest_profiles(
        dataset.users(), dataset.messages(), f"{base_dir}/users", quarantine
    )


def migrate_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the all-string table to the typed 13-column schema, backfilling `dob` and `age` from the topic."""
    dataset = Dataset(spark, data_dir)
    base_dir = new_unique_path(spark, "migration")
    users = dataset.users()
    return maintenance.migrate_users_table(
        users, dataset.messages(), f"{base_dir}/users", f"{base_dir}/bad_dates"
    )


def repair_post_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill postcodes nulled by an integer schema, using the topic and falling back to the snapshots."""
    dataset = Dataset(spark, data_dir)
    output_path = new_unique_path(spark, "users")
    return maintenance.repair_post_codes(
        dataset.users(), dataset.messages(), dataset.snapshot_files(), output_path
    )


def export_users_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed copy of the users table partitioned by registration year, and return its manifest."""
    return maintenance.export_users_by_year(
        Dataset(spark, data_dir).users(), new_unique_path(spark, "export")
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every user's profile versions with their validity intervals."""
    return maintenance.write_profile_history(
        Dataset(spark, data_dir).messages(), new_unique_path(spark, "history")
    )
