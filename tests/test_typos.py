"""Test that the fuzzy join shuffles little more than its input and is exact for any block size. All names are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rollcall.operators import groups
from rollcall.operators.typos import find_similar_text_pairs
from tests.brute_force.reports import capped_edit_distance
from tests.comparing import assert_same_rows
from tests.costs import sum_stage_metric

SCHEMA_DDL = "id string, block string, text string"


@pytest.fixture(params=["no_hot_block", "large_block_is_hot"])
def either_path(request, monkeypatch):
    if request.param == "large_block_is_hot":
        request.getfixturevalue("without_broadcasts")
        monkeypatch.setattr(groups, "HOT_KEY_SAMPLE", 1.0)
        monkeypatch.setattr(groups, "MIN_HOT_KEY_ROWS", 5)


def test_rows_are_not_shuffled_once_per_segment(spark, without_broadcasts):
    row_id = F.col("id")
    person_id = F.when(row_id % 100 == 1, row_id - 1).otherwise(row_id)
    name = F.left(F.sha1(person_id.cast("string")), F.lit(16))
    df = (
        spark.range(30_000)
        .select(F.md5(row_id.cast("string")), person_id % 499, name)
        .toDF("id", "block", "text")
    )

    def run_join() -> None:
        assert find_similar_text_pairs(df, "block", "text").count() == 300

    single_shuffle_bytes = sum_stage_metric(
        spark, "shuffleWriteBytes", df.repartition("block").toArrow
    )
    assert (
        sum_stage_metric(spark, "shuffleWriteBytes", run_join)
        < 2 * single_shuffle_bytes
    )


def test_finds_all_pairs_with_skewed_block_sizes(spark, either_path):
    rng = random.Random(1)
    blocks = ["large"] * 100 + [str(n % 40) for n in range(300)]
    rows = [
        (f"r{n}", block, "".join(rng.choices("ab𐐷", k=rng.randrange(7))))
        for n, block in enumerate(blocks)
    ]
    pairs = [
        (id_a, id_b, block_a, capped_edit_distance(text_a, text_b))
        for (id_a, block_a, text_a), (id_b, block_b, text_b) in combinations(
            sorted(rows), 2
        )
        if block_a == block_b
    ]
    actual_df = find_similar_text_pairs(
        spark.createDataFrame(rows, SCHEMA_DDL), "block", "text", rows_per_tile=4
    )
    assert_same_rows(actual_df, [pair for pair in pairs if pair[-1] < 2])


def test_handles_nulls_empty_strings_and_duplicate_ids(spark, either_path):
    duplicate_rows = [
        ("a", "k", "ana"),
        ("a", "k", "ana"),
        ("b", "k", "ana"),
        ("c", "k", "alone"),
        ("c", "k", "alone"),
    ]
    renamed_rows = [("d", "k", "miro"), ("d", "k", "mira")]
    empty_text_rows = [("e", "k", ""), ("f", "k", ""), ("g", "k", "x")]
    null_rows = [
        ("h", "k", None),
        ("i", "k", None),
        ("j", None, "ana"),
        ("l", None, "ana"),
    ]
    null_id_rows = [(None, "k", "teo"), ("m", "k", "teo"), ("n", "k", "theo")]
    df = spark.createDataFrame(
        duplicate_rows + renamed_rows + empty_text_rows + null_rows + null_id_rows,
        SCHEMA_DDL,
    )
    expected_distances = {"ab": 0, "dd": 1, "ef": 0, "eg": 1, "fg": 1, "mn": 1, "nn": 1}
    assert_same_rows(
        find_similar_text_pairs(df, "block", "text"),
        [(*ids, "k", distance) for ids, distance in expected_distances.items()],
    )


def test_empty_input_returns_no_pairs(spark):
    assert_same_rows(
        find_similar_text_pairs(spark.createDataFrame([], SCHEMA_DDL), "block", "text"),
        [],
    )
