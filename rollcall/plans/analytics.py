"""Dashboard and user analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.jobs.saved_counts import refresh_counts
from rollcall.reports import dashboard, estimates, growth, places
from rollcall.sources.dataset import Dataset
from rollcall.sources.tables import save_table
from rollcall.workspace import new_unique_path


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total users, gender counts and shares, the top ten postcodes, and registrations per year."""
    return dashboard.dashboard_report(Dataset(spark, data_dir).users())


def refresh_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the dashboard counts, update them incrementally with the topic's new users, and report which changed."""
    dataset = Dataset(spark, data_dir)
    return refresh_counts(
        dataset.users(), dataset.messages(), new_unique_path(spark, "counts")
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users for every combination of gender, registration year and country."""
    return dashboard.dashboard_cube(Dataset(spark, data_dir).users())


def page_user_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all users with row numbers, newest registration first, in pages of 100."""
    return dashboard.paged_listing(Dataset(spark, data_dir).users())


def sample_user_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of users, stratified by registration year."""
    return dashboard.sampled_listing(Dataset(spark, data_dir).users())


def post_code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every postcode with its user count and rank by descending frequency."""
    return dashboard.ranked_frequencies(Dataset(spark, data_dir).users(), "post_code")


def top_post_codes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent postcodes in each country."""
    return dashboard.top_post_codes_by_country(Dataset(spark, data_dir).users())


def monthly_registration_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled monthly registration counts with a running total and year-over-year growth."""
    return growth.monthly_growth(Dataset(spark, data_dir).users())


def age_gender_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's users per ten-year age bucket, pivoted by gender."""
    return growth.age_gender_pyramid(Dataset(spark, data_dir).messages())


def signup_age_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact quartiles of age at registration per year for the topic's users."""
    return growth.signup_age_by_year(Dataset(spark, data_dir).messages())


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched users by country, state and city, with subtotals."""
    return places.location_rollup(Dataset(spark, data_dir).responses())


def split_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stored address into house number, street, city, state and country."""
    return places.split_addresses(Dataset(spark, data_dir).users())


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily sketches of the topic's users and use them to estimate distinct users per day and trailing week."""
    sketches = estimates.daily_user_sketches(Dataset(spark, data_dir).messages())
    return estimates.daily_and_weekly_users(
        save_table(sketches, new_unique_path(spark, "sketches"))
    )


def approx_frequent_post_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent postcodes (heavy hitters) in bounded memory."""
    return estimates.frequent_post_codes(Dataset(spark, data_dir).users())


def approx_registration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st to 99th percentiles of registration time."""
    return estimates.registration_percentiles(Dataset(spark, data_dir).users())


def approx_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the stored ids and probe it with the topic's ids."""
    dataset = Dataset(spark, data_dir)
    return estimates.probe_id_bloom_filter(
        dataset.messages(),
        estimates.save_id_bloom_filter(dataset.users(), new_unique_path(spark, "ids")),
    )
