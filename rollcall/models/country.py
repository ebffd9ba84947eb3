"""Predict a user's country from phone, postcode and names using naive Bayes.

The model is a sparse count table, so Spark trains it in a single aggregation for any number of countries. Subtracting
a user's own counts gives a leave-one-out prediction for every user in the training set.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.addresses import NULL_PLACEHOLDER, extract_country
from rollcall.functions.text import format_mask
from rollcall.schemas import build_string_schema

# Features that are partly redundant with another feature are weighted below 1.
FEATURE_WEIGHTS = {
    "phone_shape": 1.0,
    "phone_length": 0.3,
    "post_code_shape": 1.0,
    "first_name_ending": 0.5,
    "last_name_ending": 0.5,
    "special_letter": 0.5,
}

# Additive smoothing, so that a feature value unseen for a country doesn't give that country zero probability.
_SMOOTHING = 0.02
# Approximate number of (user, country) pairs that a task scores at once.
_MAX_SCORES_PER_BATCH = 1_000_000


def train_country_model(
    users: DataFrame, max_labelled_users: int = 500_000
) -> DataFrame:
    """Count `n_users` for each `country`, `feature` and hashed feature `value`.

    Trains on at most `max_labelled_users`, sampled by lowest `ticket` (a hash of the id). This caps the model, which
    every scoring task holds in memory, at six rows per sampled user. The maximum `last_ticket` is the hash cutoff that
    identifies the training sample.
    """
    labelled = _with_features(users).filter(F.col("known_country").isNotNull())
    # Hashes are uniform, so prefilter with a loose threshold to avoid every task contributing its own full top-k.
    fraction = min(1.0, 2 * (max_labelled_users + 100) / max(1, labelled.count()))
    sample = (
        labelled.filter(F.col("ticket") <= fraction * 2**63)
        .orderBy("ticket")
        .limit(max_labelled_users)
    )
    return (
        sample.select(
            "known_country", "ticket", F.posexplode("values").alias("feature", "value")
        )
        .groupBy(F.col("known_country").alias("country"), "feature", "value")
        .agg(F.count("*").alias("n_users"), F.max("ticket").alias("last_ticket"))
    )


def predict_countries(
    users: DataFrame, model: DataFrame, *, trained_on_users: bool
) -> DataFrame:
    """Return each user's `known_country` and `predicted_country`.

    If `trained_on_users` is set, each user's own counts are excluded from their prediction (leave-one-out). The
    prediction is null only if the model was trained on no other user.
    """
    model_table = model.toArrow()
    countries = sorted(model_table["country"].unique().to_pylist())
    hash_cutoff = pc.max(model_table["last_ticket"]).as_py()
    if not countries:
        return users.select(
            "id",
            _known_country(),
            F.lit(None).cast("string").alias("predicted_country"),
        )
    columns = (
        model_table["value"],
        pc.index_in(model_table["country"], pa.array(countries)),
        model_table["n_users"],
    )
    entries = np.column_stack([column.to_numpy() for column in columns])
    entries_by_feature = [
        entries[model_table["feature"].to_numpy() == feature].T
        for feature in range(len(FEATURE_WEIGHTS))
    ]
    broadcast_model = users.sparkSession.sparkContext.broadcast(
        (pa.array(countries), entries_by_feature)
    )

    def lookup_counts(values: np.ndarray, feature: int) -> np.ndarray:
        """Build a users x countries count matrix from only the model entries that match `values`."""
        labels, features = broadcast_model.value
        unique_values, inverse_indices = np.unique(values, return_inverse=True)
        entry_values, entry_countries, n_users = features[feature][
            :, np.isin(features[feature][0], unique_values)
        ]
        counts = np.zeros((len(unique_values), len(labels)))
        counts[np.searchsorted(unique_values, entry_values), entry_countries] = n_users
        return counts[inverse_indices]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, features = broadcast_model.value
        class_counts = np.bincount(features[0][1], features[0][2])
        batch_size = _MAX_SCORES_PER_BATCH // len(labels) + 1
        for batch in (
            source.slice(start, batch_size)
            for source in batches
            for start in range(0, len(source), batch_size)
        ):
            label_indices = (
                pc.index_in(batch["known_country"], labels).fill_null(-1).to_numpy()
            )
            in_training_set = (
                batch["ticket"].to_numpy() <= hash_cutoff
            ) & trained_on_users
            held_out = (
                label_indices[:, None] == np.arange(len(labels))
            ) & in_training_set[:, None]
            adjusted_counts = class_counts - held_out
            log_counts = np.log(adjusted_counts + _SMOOTHING)
            scores = np.where(adjusted_counts > 0, log_counts, -np.inf)
            values = (
                batch["values"].flatten().to_numpy().reshape(-1, len(FEATURE_WEIGHTS))
            )
            for feature, weight in enumerate(FEATURE_WEIGHTS.values()):
                scores += weight * (
                    np.log(
                        lookup_counts(values[:, feature], feature)
                        - held_out
                        + _SMOOTHING
                    )
                    - log_counts
                )
            predictions = pa.array(
                scores.argmax(axis=1), mask=~adjusted_counts.any(axis=1)
            )
            yield batch.select(["id", "known_country"]).append_column(
                "predicted_country", labels.take(predictions)
            )

    return _with_features(users).mapInArrow(
        predict, build_string_schema(["id", "known_country", "predicted_country"])
    )


def _known_country() -> Column:
    country = extract_country(F.col("address"))
    return F.when(~country.isin("", NULL_PLACEHOLDER), country).alias("known_country")


def _with_features(users: DataFrame) -> DataFrame:
    """Select `id`, `known_country`, the sampling hash `ticket`, and the array of hashed feature `values`."""
    features = {
        "phone_shape": format_mask(F.col("phone")),
        "phone_length": F.length("phone"),
        "post_code_shape": format_mask(F.col("post_code")),
        "first_name_ending": F.right("first_name", F.lit(2)),
        "last_name_ending": F.right("last_name", F.lit(2)),
        "special_letter": F.regexp_extract(
            F.concat_ws(" ", "first_name", "last_name"), r"\P{ASCII}", 0
        ),
    }
    sampling_hash = F.shiftrightunsigned(F.xxhash64("id"), 1).alias("ticket")
    hashed_features = F.array(
        *(F.xxhash64(features[name]) for name in FEATURE_WEIGHTS)
    ).alias("values")
    return users.select("id", _known_country(), sampling_hash, hashed_features)
