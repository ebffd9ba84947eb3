"""Queries that train and apply models on the dataset's users."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.models import country, forecast, linkage, outliers, segments
from rollcall.operators.messages import get_first_user_messages
from rollcall.schemas import DATE_FIELDS
from rollcall.sources.dataset import Dataset
from rollcall.sources.tables import save_table
from rollcall.workspace import new_unique_path


def predict_user_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a country model on phone, postcode and names, then predict each user's country.

    A user's own address is excluded from their prediction to avoid label leakage.
    """
    users = Dataset(spark, data_dir).users()
    model = save_table(
        country.train_country_model(users), new_unique_path(spark, "country-model")
    )
    return country.predict_countries(users, model, trained_on_users=True)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the topic's users into five segments by date of birth and registration time."""
    return segments.segment_users(
        get_first_user_messages(Dataset(spark, data_dir).messages(), *DATE_FIELDS)
    )


def forecast_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast registrations per country for the next twelve months using a linear trend."""
    return forecast.forecast_registrations(Dataset(spark, data_dir).users())


def learn_duplicate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a record linkage model and return the match probability for each pair of similar registrations."""
    return linkage.score_duplicate_pairs(Dataset(spark, data_dir).users())


def score_unusual_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored users by profile outlier score."""
    return outliers.score_profile_outliers(Dataset(spark, data_dir).users())
