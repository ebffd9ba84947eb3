"""Entity resolution queries for registrations and contacts."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs import maintenance
from rollcall.operators import identity
from rollcall.reports import duplicates, places
from rollcall.sources.dataset import Dataset
from rollcall.workspace import new_unique_path


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by multiple users, including both households and suspiciously large groups."""
    return places.shared_addresses(Dataset(spark, data_dir).users())


def shared_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails, phone numbers and usernames shared by multiple user ids."""
    return duplicates.shared_identifiers(Dataset(spark, data_dir).users())


def match_contacts_to_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each collected contact to a stored user."""
    dataset = Dataset(spark, data_dir)
    return duplicates.match_contacts_to_users(dataset.contacts(), dataset.users())


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations: users with the same postcode and full names within edit distance 1."""
    return duplicates.similar_name_pairs(Dataset(spark, data_dir).users())


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user ids into connected components linked by shared emails and phone numbers."""
    return identity.identity_clusters(Dataset(spark, data_dir).users())


def merge_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one record per person with the latest known details, and a mapping from user ids to people."""
    users = Dataset(spark, data_dir).users()
    base_dir = new_unique_path(spark, "people")
    return maintenance.merge_duplicate_people(
        users, f"{base_dir}/people", f"{base_dir}/map"
    )
