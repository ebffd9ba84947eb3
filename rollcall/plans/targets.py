"""Factories for the target users tables that the built-in queries load into."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from rollcall.schemas import TYPED_USER_SCHEMA
from rollcall.sources.database import Database, DatabaseTable
from rollcall.sources.users_table import UsersTable

JDBC_URL_SETTING = "spark.rollcall.jdbc.url"


def create_seeded_table(users: DataFrame, base_dir: str) -> UsersTable:
    """Create a table of 11 string columns seeded with `users`, without modifying the source data."""
    return UsersTable(users.sparkSession, f"{base_dir}/users", base=users)


def create_typed_catalog_table(spark: SparkSession, base_dir: str) -> UsersTable:
    """Create an empty typed table and register it in a new catalog database."""
    table = UsersTable(spark, f"{base_dir}/database/users", TYPED_USER_SCHEMA)
    table.register(f"rollcall_{uuid.uuid4().hex[:12]}.users", f"{base_dir}/database")
    return table


def create_jdbc_table(spark: SparkSession, base_dir: str) -> DatabaseTable:
    """Create a table in the database at `spark.rollcall.jdbc.url`, falling back to an embedded database if unset."""
    url = spark.conf.get(JDBC_URL_SETTING, None)
    database = (
        Database(url) if url else Database.embedded(spark, f"{base_dir}/database")
    )
    table = DatabaseTable(spark, database, f"users_{uuid.uuid4().hex[:12]}")
    table.create_if_missing()
    return table
