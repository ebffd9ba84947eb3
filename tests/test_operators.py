"""Tests for the generic operators, using skewed data where one key holds a third of the rows."""

import random
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.operators import bloom, groups
from rollcall.operators.components import connected_components
from rollcall.operators.offsets import filter_pending_messages, build_pending_predicate
from rollcall.operators.ordered import (
    collapse_runs,
    with_counter_slices,
    with_row_number,
    compute_exact_stats,
    with_preceding_aggregate,
)
from rollcall.operators.sizing import is_broadcastable
from rollcall.operators.typos import find_similar_text_pairs
from rollcall.workspace import materialize
from tests.brute_force.reports import capped_edit_distance
from tests.brute_force.tables import group_by_key
from tests.comparing import assert_same_rows, collect_rows

NUM_ROWS = 45_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame of (n, key, value) where key 0 has every third row and other keys have a few rows each."""
    n = F.col("id")
    key = F.when(n % 3 == 0, 0).otherwise(F.pmod(F.xxhash64(n), F.lit(9_000)) + 1)
    value = F.when(n.between(10_000, 30_000), 7).otherwise(F.pmod(F.hash(n), F.lit(3)))
    return materialize(
        spark.range(NUM_ROWS).select(
            n.alias("n"), key.alias("key"), value.alias("value")
        )
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        partition for (partition,) in collect_rows(df.select(F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("without_broadcasts")
class TestHotKeys:
    def test_detects_only_the_hot_key(self, skewed):
        assert collect_rows(
            skewed.filter(groups.salts_per_key(skewed, ["key"]) > 1)
            .select("key")
            .distinct()
        ) == [(0,)]
        assert groups.salts_per_key(skewed.filter("key > 0"), ["key"]) is None

    @pytest.mark.parametrize("how", ["left", "inner", "semi"])
    def test_skew_aware_join_matches_plain_join(self, spark, skewed, how):
        lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS key", "id * 2 AS twice")
        joined_df = groups.skew_aware_join(
            skewed, lookup_df, ["key"], spread_by=["n"], how=how
        )
        assert_same_rows(joined_df, collect_rows(skewed.join(lookup_df, "key", how)))

    @pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
    def test_skew_aware_join_spreads_hot_or_null_key_across_partitions(
        self, spark, skewed, key
    ):
        df = skewed.withColumn("key", F.expr(key))
        lookup_df = spark.range(9_001).toDF("key")
        assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.33
        assert (
            largest_task_share(
                groups.skew_aware_join(df, lookup_df, ["key"], spread_by=["n"])
            )
            < 0.2
        )

    def test_salted_repartition_splits_only_the_hot_key(self, skewed):
        repartitioned_df = groups.repartition_with_salt(
            skewed, ["key"], spread_by=["n"]
        )
        assert largest_task_share(repartitioned_df) < 0.2
        partitions_per_key = Counter(
            key
            for key, _ in set(
                collect_rows(repartitioned_df.select("key", F.spark_partition_id()))
            )
        )
        assert {
            key
            for key, num_partitions in partitions_per_key.items()
            if num_partitions > 1
        } == {0}

    def test_per_key_aggregates_are_joined_to_every_row(self, skewed):
        rows = collect_rows(skewed)
        key_counts = Counter(key for _, key, _ in rows)
        counts_df = groups.with_key_aggregates(
            skewed, ["key"], F.count("*").alias("size"), spread_by=["n"]
        )
        assert_same_rows(
            counts_df.select("n", "size"), [(n, key_counts[key]) for n, key, _ in rows]
        )
        duplicates_df = groups.filter_duplicate_keys(skewed, ["key"], spread_by=["n"])
        assert_same_rows(
            duplicates_df.select("n", "n_rows"),
            [(n, key_counts[key]) for n, key, _ in rows if key_counts[key] > 1],
        )

    def test_collapse_runs_merges_across_slices(self, skewed):
        expected = []
        for key, rows in group_by_key(sorted(collect_rows(skewed)), 1).items():
            runs = [
                (value, [row[0] for row in run])
                for value, run in groupby(rows, lambda row: row[2])
            ]
            starts = [run[0] for _, run in runs] + [None]
            expected += [
                (key, i, v, len(run), run[0], run[-1], starts[i])
                for i, (v, run) in enumerate(runs, 1)
            ]
        with_duplicates_df = skewed.union(skewed.filter("n % 10 = 0"))
        runs = collapse_runs(with_duplicates_df, "key", ["n"], F.col("value"))
        flat_runs_df = runs.selectExpr(
            "key", "run_no", "value", "n_rows", "first.n a", "last.n b", "next.n c"
        )
        assert_same_rows(flat_runs_df, expected)


@pytest.mark.parametrize("max_keys, most_rows", [(1_000, 600), (10, NUM_ROWS)])
def test_prefilter_by_keys_handles_non_broadcastable_batch(
    skewed, without_broadcasts, monkeypatch, max_keys, most_rows
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_KEYS", max_keys)
    batch_df = materialize(skewed.filter("n % 90 = 0"))
    filtered_rows = collect_rows(
        groups.prefilter_by_keys(skewed, batch_df, ["n", "key"])
    )
    assert set(collect_rows(batch_df)) <= set(filtered_rows)
    assert 0.8 * most_rows < len(filtered_rows) <= most_rows


def test_is_broadcastable_respects_session_threshold(spark, skewed):
    try:
        for threshold, expected in {
            "-1": False,
            "1000": False,
            "2k": False,
            "10MB": True,
            "10485760b": True,
        }.items():
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            assert is_broadcastable(skewed) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("how", ["min", "max", "sum"])
def test_sliced_running_aggregate_matches_single_window(skewed, how):
    def compute_running_aggregate(df):
        return with_preceding_aggregate(
            df, "so_far", how, F.hash("n"), keys=["key"], order=["n"]
        ).select("n", "so_far")

    assert_same_rows(
        compute_running_aggregate(
            with_counter_slices(skewed, F.col("n"), width_bits=8)
        ),
        collect_rows(compute_running_aggregate(skewed)),
    )


def test_rows_are_numbered_across_slices(skewed, without_broadcasts):
    sorted_rows = sorted(collect_rows(skewed), key=lambda row: (-row[1], row[0]))
    numbered_df = with_row_number(skewed, "place", [F.desc("key"), "n"])
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)],
    )


def test_quantiles_are_exact_across_slices(skewed, without_broadcasts):
    df = skewed.select(
        (F.col("key") % 4).alias("key"), F.sqrt(F.col("n") * F.col("value")).alias("x")
    )
    values_by_key = {
        key: [x for _, x in key_rows]
        for key, key_rows in group_by_key(collect_rows(df), 0).items()
    }
    expected = [
        (k, len(xs), float(np.mean(xs)), *np.quantile(xs, [0, 0.3, 1]).tolist())
        for k, xs in values_by_key.items()
    ]
    assert_same_rows(
        compute_exact_stats(
            df, "key", "x", {"least": 0.0, "p30": 0.3, "greatest": 1.0}
        ),
        expected,
    )


def test_pending_predicate_covers_every_partition(spark):
    offsets_df = spark.range(0, 600, 2).selectExpr(
        "id AS msg_partition", "id % 5 AS committed_offset"
    )
    messages_df = spark.range(3_600).selectExpr(
        "id DIV 6 AS msg_partition", "id % 6 AS msg_offset"
    )
    assert_same_rows(
        messages_df.filter(build_pending_predicate(offsets_df)),
        collect_rows(filter_pending_messages(messages_df, offsets_df)),
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [
        (1_500, leaf) for leaf in range(1_000, 1_200)
    ]
    edges += [
        (2_000, 2_001),
        (2_001, 2_002),
        (2_002, 2_000),
        (2_001, 2_000),
        (3_000, 3_000),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    nodes = {node for a, b in edges if a != b for node in (a, b)}
    assert_same_rows(
        connected_components(edges_df),
        [(node, node // 1_000 * 1_000) for node in nodes],
    )


def test_fuzzy_join_finds_every_pair_once(spark):
    # Synthetic data: short strings over a small alphabet (many near matches) and long ones with an edit at each position.
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab𐐷", k=rng.randrange(6))) for _ in range(250)] + [
        "same"
    ] * 30
    for position in range(27):
        original = "".join(rng.choices("abcdeé𐐷", k=26))
        edited = rng.choice(
            [
                original[:position] + "x" + original[position:],
                original[:position] + "x" + original[position + 1 :],
            ]
        )
        texts += [original, edited] * 2
    rows = [(f"r{n}", str(n // 2 % 2), text) for n, text in enumerate(texts)]
    pairs = [
        (id_a, id_b, block_a, capped_edit_distance(text_a, text_b))
        for (id_a, block_a, text_a), (id_b, block_b, text_b) in combinations(
            sorted(rows), 2
        )
        if block_a == block_b
    ]
    expected = [pair for pair in pairs if pair[-1] < 2]
    df = spark.createDataFrame(pa.table(list(zip(*rows)), ["id", "block", "text"]))
    assert_same_rows(
        find_similar_text_pairs(df, "block", "text", rows_per_tile=4), expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", F.col("id").cast("string").alias("key"))
    bloom_filter = bloom.build_bloom_filter(keys_df.filter("id < 20000"), "key")
    matched_df = bloom.probe_bloom_filter(
        keys_df, "key", bloom_filter, "admitted"
    ).filter("admitted")
    assert matched_df.filter("id < 20000").count() == 20_000
    assert matched_df.filter("id >= 20000").count() < 30
