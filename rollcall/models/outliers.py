"""Rank user profiles by outlier score to detect junk or fake registrations.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012), with the input table itself as the baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.addresses import NULL_PLACEHOLDER, extract_country, is_complete
from rollcall.functions.dates import utc_year
from rollcall.functions.text import is_blank, format_mask
from rollcall.operators.groups import skew_aware_join, with_key_aggregates
from rollcall.operators.ordered import with_row_number
from rollcall.operators.users import registration_time
from rollcall.schemas import DETAIL_FIELDS
from rollcall.workspace import materialize

# These features are scored within each country; the rest are scored across all users.
COUNTRY_SPECIFIC_FEATURES = ("phone_shape", "post_code_shape")


def score_profile_outliers(users: DataFrame) -> DataFrame:
    """Return each user's `score`, top contributing feature (`oddest_trait`) and rank by descending score (`place`).

    Each feature contributes log2(count of the most frequent value / count of the user's value), so a user with the
    most frequent value for every feature scores 0.
    """
    features = _extract_features(users)
    hashed = materialize(
        users.select(
            "id",
            F.xxhash64(extract_country(F.col("address"))).alias("country"),
            *(F.xxhash64(value).alias(name) for name, value in features.items()),
        )
    )
    feature_index = F.col("trait")
    is_country_specific = feature_index.isin(
        [list(features).index(name) for name in COUNTRY_SPECIFIC_FEATURES]
    )
    feature_values = hashed.select(
        "id", "country", F.posexplode(F.array(*features)).alias("trait", "value")
    ).withColumn(
        "peers",
        F.xxhash64(feature_index, F.when(is_country_specific, F.col("country"))),
    )

    histogram = materialize(feature_values.groupBy("value", "peers").count())
    value_scores = with_key_aggregates(
        histogram, ["peers"], F.max("count").alias("top_count"), spread_by=["value"]
    )
    # Integer millibits sum exactly, so the ranking doesn't depend on summation order.
    millibits = (1000 * F.log2(F.col("top_count") / F.col("count"))).cast("long")
    value_scores = materialize(
        value_scores.select("value", "peers", millibits.alias("millibits"))
    )

    # Pack the score and feature index into one integer so Spark can compute the argmax without sorting.
    top_feature = (
        F.max(F.col("millibits") * len(features) + feature_index) % len(features)
    ).cast("int")
    scores = (
        skew_aware_join(
            feature_values, value_scores, ["value", "peers"], spread_by=["id"]
        )
        .groupBy("id")
        .agg(
            (F.sum("millibits") / 1000).alias("score"),
            F.get(F.lit(list(features)), top_feature).alias("oddest_trait"),
        )
        .withColumn("oddest_trait", F.when(F.col("score") > 0, F.col("oddest_trait")))
    )
    return with_row_number(scores, "place", [F.desc("score"), "id"])


def _extract_features(users: DataFrame) -> dict[str, Column]:
    address, email = F.col("address"), F.col("email")
    return {
        "empty_fields": F.array(
            *(
                F.coalesce(is_blank(F.col(c).cast("string")), F.lit(True))
                for c in DETAIL_FIELDS
            )
        ),
        "id_form": _text_format_features("id"),
        "first_name_form": _text_format_features("first_name"),
        "last_name_form": _text_format_features("last_name"),
        "username_form": _text_format_features("username"),
        "gender": F.col("gender"),
        "address_form": F.struct(
            is_complete(address),
            address.contains(NULL_PLACEHOLDER),
            _length_bucket("address"),
        ),
        "email_domain": F.struct(
            F.regexp_extract(email, "@([^@]*)$", 1), _length_bucket("email")
        ),
        "picture_host": F.struct(
            F.substring_index("picture", "/", 3), _length_bucket("picture")
        ),
        "registration_year": utc_year(registration_time(users)),
        "phone_shape": format_mask(F.col("phone")),
        "post_code_shape": format_mask(F.col("post_code")),
    }


def _text_format_features(col_name: str) -> Column:
    """Return a struct of the length bucket and flags for digits, punctuation and consecutive uppercase letters."""
    text = F.col(col_name)
    return F.struct(
        _length_bucket(col_name),
        text.rlike("[0-9]"),
        text.rlike(r"[^\p{L}\p{M}0-9]"),
        text.rlike("[A-Z]{2}"),
    )


def _length_bucket(col_name: str) -> Column:
    """Bucket string length on a log scale: 0 below 32 code points, increasing by one with each doubling."""
    return F.floor(F.log2(F.greatest(F.length(col_name), F.lit(16)) / 16))
