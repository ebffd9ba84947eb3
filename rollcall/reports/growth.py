"""Reports on user growth and demographics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    month_start,
    utc_month_index,
    utc_year,
)
from rollcall.operators.messages import get_first_user_messages
from rollcall.operators.ordered import compute_exact_stats
from rollcall.operators.users import filter_valid_dates

_MICROS_PER_YEAR = 365.25 * SECONDS_PER_DAY * MICROS_PER_SECOND


def registrations_by_year(users: DataFrame) -> DataFrame:
    """Count users (`n_users`) by UTC registration year (`reg_year`), omitting years with no registrations."""
    return (
        filter_valid_dates(users, "registered_date")
        .groupBy(utc_year(F.col("registered_date")).alias("reg_year"))
        .agg(F.count("*").alias("n_users"))
    )


def monthly_growth(users: DataFrame) -> DataFrame:
    """Compute monthly registrations with a running total and year-over-year ratio, filling gaps with zero."""
    counts = (
        filter_valid_dates(users, "registered_date")
        .groupBy(utc_month_index(F.col("registered_date")).alias("busy_month"))
        .agg(F.count("*").alias("n_users"))
    )
    # The data is now one row per calendar month. Fill gaps by expanding each row over the empty months that follow it.
    last_covered = F.coalesce(
        F.lead("busy_month").over(Window.orderBy("busy_month")) - 1, "busy_month"
    )
    months = (
        counts.withColumn("last_covered", last_covered)
        .withColumn("month", F.explode(F.sequence("busy_month", "last_covered")))
        .withColumn(
            "n_users",
            F.when(F.col("month") == F.col("busy_month"), F.col("n_users")).otherwise(
                0
            ),
        )
    )
    month_window = Window.orderBy("month")
    return months.select(
        month_start(F.col("month")).alias("reg_month"),
        "n_users",
        F.sum("n_users").over(month_window).alias("total_users"),
        F.try_divide("n_users", F.lag("n_users", 12).over(month_window)).alias(
            "yearly_ratio"
        ),
    )


def age_gender_pyramid(messages: DataFrame) -> DataFrame:
    """Count the topic's users by gender and ten-year band of stated age. Missing or negative ages get a null band."""
    age, gender = F.col("age"), F.col("gender")
    return (
        get_first_user_messages(messages, "age", "gender")
        .groupBy(F.when(age >= 0, age - age % 10).alias("age_band"))
        .agg(
            F.count_if(gender == "female").alias("n_female"),
            F.count_if(gender == "male").alias("n_male"),
            F.count_if(gender.isNull() | ~gender.isin("female", "male")).alias(
                "n_other"
            ),
            F.count("*").alias("n_users"),
        )
    )


def signup_age_by_year(messages: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of age at signup for each registration year."""
    users = filter_valid_dates(
        get_first_user_messages(messages, "dob", "registered_date"),
        "dob",
        "registered_date",
    )
    age_micros = F.unix_micros("registered_date") - F.unix_micros("dob")
    ages = users.filter(age_micros >= 0).select(
        utc_year(F.col("registered_date")).alias("reg_year"),
        (age_micros / _MICROS_PER_YEAR).alias("age"),
    )
    summary = compute_exact_stats(
        ages, "reg_year", "age", {"p25_age": 0.25, "p50_age": 0.5, "p75_age": 0.75}
    )
    return summary.withColumnsRenamed({"n_rows": "n_users", "mean": "mean_age"})
