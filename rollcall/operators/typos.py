"""Exact similarity join for strings within edit distance 1, without an all-pairs comparison.

An edit inserts, deletes or replaces one code point, so matching strings share the prefix before it and the suffix after
it. The search narrows down the edit position: first by segment, using hashes, and then position by position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.groups import (
    skew_aware_join,
    salts_per_key,
    filter_duplicate_keys,
)
from rollcall.operators.sizing import get_shuffle_partitions
from rollcall.workspace import materialize

ROWS_PER_TILE = 500

# Candidates are filtered by splitting strings into thirds, then splitting each remaining third into quarters.
_SPLIT_FACTORS = (3, 4)


def find_similar_text_pairs(
    df: DataFrame, block_col: str, text_col: str, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Return the unique row pairs (`id_a` < `id_b`) that share a blocking key and have an edit `distance` of 0 or 1.

    Distinct strings are matched first and then joined back to their rows. Rows of a very frequent string are hashed
    into tiles to spread its pairs across many tasks.
    """
    candidates = materialize(
        _filter_candidates(
            df.select("id", block_col, text_col).toDF("id", "block", "text")
        )
    )
    text_counts = materialize(
        candidates.groupBy("text", "block").agg(F.count("*").alias("n_ids"))
    )
    exact_matches = text_counts.filter(F.col("n_ids") > 1).select(
        "block", "text", "n_ids", "text", "n_ids"
    )
    matches = materialize(
        _find_one_edit_pairs(_find_shared_segments(text_counts))
        .distinct()
        .union(exact_matches)
    )

    def n_tiles(side: str) -> Column:
        return F.ceil(F.col(f"n_{side}") / rows_per_tile)

    matched_texts = (
        matches.select("text_a", "block", "n_a")
        .union(matches.select("text_b", "block", "n_b"))
        .distinct()
    )
    candidates_a = candidates.withColumnRenamed("text", "text_a")
    tiled_ids = materialize(
        skew_aware_join(
            candidates_a,
            matched_texts,
            ["text_a", "block"],
            spread_by=["id"],
            how="inner",
        ).select(
            "text_a",
            "block",
            F.pmod(F.xxhash64("id"), n_tiles("a")).alias("tile_a"),
            F.col("id").alias("id_a"),
        )
    )
    join_keys_a = ["text_a", "block", "tile_a"]
    join_keys_b = ["text_b", "block", "tile_b"]
    return (
        matches.withColumn("tile_a", F.explode(F.sequence(F.lit(0), n_tiles("a") - 1)))
        .repartition(get_shuffle_partitions(df), *join_keys_a)
        .join(tiled_ids, join_keys_a)
        .withColumn("tile_b", F.explode(F.sequence(F.lit(0), n_tiles("b") - 1)))
        .join(tiled_ids.toDF(*join_keys_b, "id_b"), join_keys_b)
        .filter((F.col("text_a") != F.col("text_b")) | (F.col("id_a") < F.col("id_b")))
        .select(
            F.least("id_a", "id_b").alias("id_a"),
            F.greatest("id_a", "id_b").alias("id_b"),
            F.col("block").alias(block_col),
            (F.col("text_a") != F.col("text_b")).cast("int").alias("distance"),
        )
    )


def _filter_candidates(df: DataFrame) -> DataFrame:
    """Return the distinct rows that may have a match: those that share a segment hash, plus all rows in hot blocks.

    Rows are partitioned by block before being split into segments, so each is shuffled only once. A hot block is too
    large for one task, so it is salted and its rows pass through unfiltered.
    """
    # Each task sorts its block's segments, so measure skew by segment count rather than row count.
    segment_keys = df.select(
        "block", F.explode(F.sequence(F.lit(1), F.lit(2 * _SPLIT_FACTORS[0])))
    )
    salts_per_block = salts_per_key(segment_keys, ["block"])
    n_salts = F.lit(1) if salts_per_block is None else salts_per_block
    salted = df.withColumn("part", F.pmod(F.xxhash64("id"), n_salts))
    # An unsalted block can fill half a shuffle partition, so double the partition count for headroom.
    partitioned = salted.repartition(2 * get_shuffle_partitions(df), "block", "part")
    return (
        _split_segments(_build_initial_segments(partitioned), _SPLIT_FACTORS[0])
        .withColumn(
            "n_alike", F.count("*").over(Window.partitionBy("hash", "block", "part"))
        )
        .filter((F.col("n_alike") > 1) | (n_salts > 1))
        .select(*df.columns)
        .distinct()
    )


def _find_shared_segments(texts: DataFrame) -> DataFrame:
    """Return each distinct string's segments (`start`, `end`) whose prefix/suffix hash is shared within its block."""
    segments = _build_initial_segments(texts)
    for split_factor in _SPLIT_FACTORS:
        shared = filter_duplicate_keys(
            _split_segments(segments, split_factor), ["hash"], spread_by=["text"]
        )
        segments = materialize(shared.select(*segments.columns))
    return segments


def _build_initial_segments(df: DataFrame) -> DataFrame:
    """Build segments spanning a pair's `shorter` string. Each string is emitted as both the shorter and longer side."""
    length = F.length("text")
    shorter_len = F.col("shorter")
    exploded = df.withColumn("shorter", F.explode(F.array(length, length - 1))).filter(
        shorter_len >= 0
    )
    return exploded.withColumns({"start": F.lit(0), "end": shorter_len})


def _split_segments(segments: DataFrame, split_factor: int) -> DataFrame:
    """Split each segment evenly, giving each piece a `hash` of its block and the prefix and suffix around it."""
    text, shorter_len, start, end, piece = map(
        F.col, ("text", "shorter", "start", "end", "piece")
    )
    n_pieces = F.greatest(F.least(end - start, F.lit(split_factor)), F.lit(1))
    lower, upper = (
        start + ((end - start) * n / n_pieces).cast("int") for n in (piece, piece + 1)
    )
    return (
        segments.withColumn("piece", F.explode(F.sequence(F.lit(0), n_pieces - 1)))
        .withColumns({"start": lower, "end": upper})
        .withColumn(
            "hash",
            F.xxhash64(
                "block",
                shorter_len,
                start,
                F.left(text, start),
                F.right(text, shorter_len - end),
            ),
        )
    )


def _find_one_edit_pairs(segments: DataFrame) -> DataFrame:
    """Return the string pairs that differ by exactly one edit within these segments, with each string's id count.

    Deleting at most one code point from each string at the edit position leaves the same remainder. This allows an
    equi-join with no false positives, so no work is wasted at any block size. The result may contain duplicate pairs.
    """
    text, position, width = map(F.col, ("text", "place", "width"))
    join_keys = ["rest", "block", "place"]
    # Spark's size estimate ignores the rows added by explode, so hint a sort-merge join to prevent a broadcast.
    deletions = (
        segments.withColumn(
            "place", F.explode(F.sequence(F.col("start") + 1, F.col("end") + 1))
        )
        .withColumn(
            "width", F.explode(F.sequence(F.length(text) - F.col("shorter"), F.lit(1)))
        )
        .withColumn("rest", F.overlay(text, F.lit(""), position, width))
        .select(*join_keys, F.substr(text, position, width).alias("cut"), "n_ids")
        .hint("merge")
    )
    text_a, text_b = (
        F.overlay("rest", f"cut_{side}", position, F.lit(0)).alias(f"text_{side}")
        for side in "ab"
    )
    return (
        deletions.toDF(*join_keys, "cut_a", "n_a")
        .join(deletions.toDF(*join_keys, "cut_b", "n_b"), join_keys)
        .filter(F.col("cut_a") < F.col("cut_b"))
        .select("block", text_a, "n_a", text_b, "n_b")
    )
