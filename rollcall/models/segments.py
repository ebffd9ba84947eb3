"""Cluster users by date of birth and registration date."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.users import filter_valid_dates
from rollcall.schemas import DATE_FIELDS
from rollcall.workspace import materialize


def segment_users(users: DataFrame, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return `id`, both dates and the k-means `segment` for each user with valid birth and registration dates.

    The dates are standardized first so that the wider range of birth dates doesn't dominate the distance metric.
    """
    valid_users = materialize(
        filter_valid_dates(users.select("id", *DATE_FIELDS), *DATE_FIELDS)
    )
    stats = valid_users.agg(
        *(
            F.array(F.mean(_micros(c)), F.stddev_pop(_micros(c))).alias(c)
            for c in DATE_FIELDS
        )
    ).first()
    if stats["dob"][0] is None:
        return valid_users.withColumn("segment", F.lit(0))

    scaled_dates = F.array(
        *(
            (_micros(name) - mean) / (stddev or 1.0)
            for name, (mean, stddev) in stats.asDict().items()
        )
    )
    features_df = valid_users.withColumn("features", array_to_vector(scaled_dates))
    # One initialization step per segment lets even nearly identical points be chosen as separate initial centroids.
    k_means = KMeans(
        k=n_segments,
        predictionCol="segment",
        initSteps=n_segments,
        tol=0.001,
        maxIter=50,
        seed=seed,
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def _micros(col_name: str) -> Column:
    return F.unix_micros(col_name).cast("double")
