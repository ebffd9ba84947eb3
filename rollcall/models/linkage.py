"""Estimate the probability that two registrations are the same person, using unsupervised record linkage.

Implements the Fellegi-Sunter model with Winkler's three classes: match, same household and non-match. Without the
household class, relatives would be classified as matches. Non-match comparison probabilities (u-probabilities) are
estimated from random pairs, and the other two classes are fitted by expectation maximisation (EM).
"""

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import comparable, digits
from rollcall.operators.groups import filter_duplicate_keys
from rollcall.operators.sizing import get_shuffle_partitions
from rollcall.operators.typos import ROWS_PER_TILE
from rollcall.schemas import DOUBLE, STRING, build_schema
from rollcall.workspace import materialize

COMPARED_FIELDS = ("first_name", "last_name", "address", "email", "phone")
COMPARISON_LEVELS = ("equal", "close", "different", "missing")

# Two registrations form a candidate pair if they agree on every field of at least one blocking key.
BLOCKING_KEYS = (
    ("email",),
    ("phone",),
    ("first_name", "last_name", "post_code"),
    ("first_name", "address"),
    ("last_name", "address"),
)

# Initial EM estimates of each compared field's agreement probability, for the match and household classes.
_INITIAL_AGREEMENT_PROBS = ((0.8, 0.8, 0.6, 0.5, 0.5), (0.01, 0.8, 0.95, 0.05, 0.2))
_MAX_EDIT_DISTANCE = 2
_EM_ITERATIONS = 100


def score_duplicate_pairs(
    users: DataFrame, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Return the per-field comparison levels and match `probability` of each candidate pair `id_a` < `id_b`.

    Every pair of users sharing one of the `BLOCKING_KEYS` is scored once, so a block of n users yields n * (n - 1) / 2
    rows. Large blocks are split into tiles of about `rows_per_tile` users, which distributes their pairs across tasks
    without affecting results. Spark counts the comparison patterns, so the fit uses only those 2 x 4 ** 5 counts.
    """
    normalized_cols = {
        name: comparable(F.col(name)) for name in (*COMPARED_FIELDS, "post_code")
    }
    cleaned = materialize(
        users.withColumns(normalized_cols | {"phone": digits(F.col("phone"))}).select(
            "id", *normalized_cols
        )
    )
    n_users = cleaned.count()
    records = cleaned.select("id", F.struct("id", *COMPARED_FIELDS).alias("record"))

    candidates = materialize(
        _compare_pairs(_generate_candidate_pairs(cleaned, rows_per_tile))
    )
    patterns = candidates.groupBy(*COMPARED_FIELDS).count().toPandas()
    random_patterns = (
        _compare_pairs(_sample_random_pairs(records, n_users))
        .groupBy(*COMPARED_FIELDS)
        .count()
        .toPandas()
    )
    patterns["probability"] = fit_match_probabilities(
        patterns, random_patterns, n_users * (n_users - 1) / 2
    )

    schema = build_schema(**dict.fromkeys(COMPARED_FIELDS, STRING), probability=DOUBLE)
    scores = users.sparkSession.createDataFrame(
        pa.Table.from_pandas(patterns[schema.names]), schema
    )
    return candidates.join(F.broadcast(scores), list(COMPARED_FIELDS)).select(
        "id_a", "id_b", *schema.names
    )


def fit_match_probabilities(
    patterns: pd.DataFrame, random_patterns: pd.DataFrame, n_all_pairs: float
) -> np.ndarray:
    """Fit the model by EM and return the posterior match probability of each comparison pattern in `patterns`."""
    observed = _one_hot_encode(patterns)
    counts = patterns["count"].to_numpy(float)
    u_probs = _estimate_level_probabilities(
        _one_hot_encode(random_patterns), random_patterns["count"].to_numpy(float)
    )
    expected_non_matches = n_all_pairs * _likelihoods(observed, u_probs)

    level_probs = [
        np.array([[p, (1 - p) * p, (1 - p) ** 2] for p in probs])
        for probs in _INITIAL_AGREEMENT_PROBS
    ]
    class_sizes = np.full(2, counts.sum() / 2)
    for _ in range(_EM_ITERATIONS):
        expected = np.array(
            [
                size * _likelihoods(observed, probs)
                for size, probs in zip(class_sizes, level_probs)
            ]
        )
        posteriors = expected / (expected.sum(axis=0) + expected_non_matches)
        class_sizes = posteriors @ counts
        level_probs = [
            _estimate_level_probabilities(observed, weights * counts)
            for weights in posteriors
        ]
        # Relatives share a first name only by chance. Fixing this stops the household class from absorbing duplicates.
        level_probs[1][COMPARED_FIELDS.index("first_name")] = u_probs[
            COMPARED_FIELDS.index("first_name")
        ]
    return posteriors[0]


def _one_hot_encode(patterns: pd.DataFrame) -> np.ndarray:
    """Return a patterns x fields x levels indicator array. Missing fields have no level, so they add no evidence."""
    return patterns[list(COMPARED_FIELDS)].to_numpy(str)[:, :, None] == np.array(
        COMPARISON_LEVELS[:-1]
    )


def _estimate_level_probabilities(
    indicators: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    smoothed_counts = np.tensordot(weights, indicators, axes=1) + 0.5
    return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)


def _likelihoods(indicators: np.ndarray, level_probs: np.ndarray) -> np.ndarray:
    return np.exp((indicators * np.log(level_probs)).sum(axis=(1, 2)))


def _generate_candidate_pairs(cleaned: DataFrame, rows_per_tile: int) -> DataFrame:
    """Return all record pairs (`a`, `b`) that share a block, emitting each only for its first matching blocking key."""
    block_hashes = (
        F.when(F.concat(*fields).isNotNull(), F.xxhash64(*fields))
        for fields in BLOCKING_KEYS
    )
    blocked = cleaned.select(
        "id", F.posexplode(F.array(*block_hashes)).alias("kind", "block")
    ).dropna(subset="block")
    records = cleaned.select("id", F.struct(*cleaned.columns).alias("record"))
    members = materialize(
        filter_duplicate_keys(blocked, ["block", "kind"], spread_by=["id"]).join(
            records, "id"
        )
    )

    n_tiles = F.ceil(F.col("n_rows") / rows_per_tile)
    tile = F.pmod(F.xxhash64("id"), n_tiles)
    join_keys = ["block", "kind", "low_tile", "high_tile"]
    low = members.select(
        "block", "kind", tile, F.explode(F.sequence(tile, n_tiles - 1)), "record"
    ).toDF(*join_keys, "low")
    high = members.select(
        "block", "kind", F.explode(F.sequence(F.lit(0), tile)), tile, "record"
    ).toDF(*join_keys, "high")
    # The join expands few rows into many pairs, so set the partition count explicitly instead of basing it on input size.
    low, high = (
        side.repartition(get_shuffle_partitions(cleaned), *join_keys)
        for side in (low, high)
    )

    key_matches = (
        reduce(and_, (F.col(f"low.{name}") == F.col(f"high.{name}") for name in fields))
        for fields in BLOCKING_KEYS
    )
    return (
        low.join(high, join_keys)
        .where(
            (F.col("low_tile") < F.col("high_tile"))
            | (F.col("low.id") < F.col("high.id"))
        )
        .where(
            F.col("kind")
            == F.coalesce(
                *(
                    F.when(is_match, key_index)
                    for key_index, is_match in enumerate(key_matches)
                )
            )
        )
        .select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b"))
    )


def _sample_random_pairs(records: DataFrame, n_users: int) -> DataFrame:
    """Hash users into buckets of two on average, and sample one pair from each bucket with at least two users."""
    sampling_hash = F.xxhash64("id", F.lit("lottery"))
    return (
        records.groupBy(F.pmod(F.xxhash64("id"), F.lit(max(1, n_users // 2))))
        .agg(
            F.min_by("record", sampling_hash).alias("a"),
            F.max_by("record", sampling_hash).alias("b"),
        )
        .where(F.col("a.id") != F.col("b.id"))
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    levels = (
        _comparison_level(F.col(f"a.{name}"), F.col(f"b.{name}")).alias(name)
        for name in COMPARED_FIELDS
    )
    return pairs.select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), *levels
    )


def _comparison_level(a: Column, b: Column) -> Column:
    return (
        F.when(a.isNull() | b.isNull(), "missing")
        .when(a == b, "equal")
        .when(F.levenshtein(a, b, _MAX_EDIT_DISTANCE) >= 0, "close")
        .otherwise("different")
    )
