"""Forecast registrations with a linear trend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.addresses import extract_country
from rollcall.functions.dates import month_start, utc_month_index
from rollcall.operators.users import filter_valid_dates
from rollcall.workspace import materialize


def forecast_registrations(users: DataFrame, months_ahead: int = 12) -> DataFrame:
    """Extrapolate each country's least-squares trend of monthly registrations, clipping negative forecasts to 0.

    All countries are fitted over the same range, from the first to the last registration month overall. Months are
    evenly spaced and empty ones contribute nothing to the sums, so a country's fit depends only on its user count and
    mean registration month.
    """
    month = utc_month_index(F.col("registered_date"))
    country_stats = materialize(
        filter_valid_dates(users, "registered_date")
        .select(
            extract_country(F.col("address")).alias("country"), month.alias("month")
        )
        .groupBy("country")
        .agg(
            F.count("*").alias("n_users"),
            F.sum("month").alias("month_sum"),
            F.min("month").alias("first"),
            F.max("month").alias("last"),
        )
    ).filter(F.col("country").isNotNull())
    min_month, max_month = country_stats.agg(
        F.zeroifnull(F.min("first")), F.zeroifnull(F.max("last"))
    ).first()

    n_months = max_month - min_month + 1
    midpoint = (min_month + max_month) / 2
    sum_of_squares = n_months * (n_months**2 - 1) / 12
    slope = (
        (F.col("month_sum") - F.col("n_users") * midpoint) / sum_of_squares
        if n_months > 1
        else F.lit(0.0)
    )
    trend = F.col("n_users") / n_months + slope * (F.col("month") - midpoint)
    return country_stats.withColumn(
        "month",
        F.explode(F.sequence(F.lit(max_month + 1), F.lit(max_month + months_ahead))),
    ).select(
        "country",
        month_start(F.col("month")).alias("reg_month"),
        F.greatest(trend, F.lit(0.0)).alias("forecast"),
    )
