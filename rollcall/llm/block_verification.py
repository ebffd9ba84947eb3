"""Run exact similarity checks on candidates in bounded-size tiles, returning connected components instead of pairs.

A block that is too large for one tile is partitioned, and its most central text (the hub) is replicated to every
partition. Texts connected to the hub within their partition form one component, so a dense cluster of any size is
resolved in one round. Only the remaining texts are then compared across partitions, unless their unique shingles rule
out any match. This prunes pages generated from one template, which are similar but below the threshold, without
comparing them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import slice_batches, lengths_to_offsets
from rollcall.llm.segment_index import Similarity
from rollcall.llm.shingles import hash_shingles, factorize_shingles
from rollcall.operators.groups import skew_aware_join, filter_duplicate_keys
from rollcall.workspace import materialize

# Minimum weight per text, so that the number of short texts in a tile is also bounded.
_MIN_WEIGHT = 500

_MEMBER_COLUMNS = (
    "block",
    "n_parts",
    "part",
    "doc_id",
    "n_shingles",
    "weight",
    "copies",
    "earlier_blocks",
)


def verify_blocks(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    count_links: bool,
    shingles_per_part: int,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full similarity graph.

    `candidates` contains each `doc_id` with its `blocks`, `centrality`, `n_shingles` and number of `copies`. If
    `count_links` is set, no comparison is skipped, and the `n_links` values for each `doc_id` sum to the total copies
    of all the texts it matches.
    """
    members = candidates.withColumn("block", F.explode("blocks")).withColumns(
        {
            "weight": F.greatest("n_shingles", F.lit(_MIN_WEIGHT)),
            "earlier_blocks": F.filter(
                "blocks", lambda block: F.lit(count_links) & (block < F.col("block"))
            ),
        }
    )
    n_parts = F.least(F.ceil(F.sum("weight") / shingles_per_part), F.count("*"))
    hub = F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("hub")

    def compare_tiles(tiles: DataFrame, *keys: str) -> DataFrame:
        def compare_tile(tile: pa.Table) -> pa.Table:
            return _compare_tile(tile, similarity, count_links)

        schema = tiles.withColumns(
            {name: F.lit(0).cast("long") for name in ("root", "n_links")}
        ).schema.toNullable()
        return materialize(
            tiles.join(texts, "doc_id")
            .groupBy(*keys)
            .applyInArrow(compare_tile, schema)
        )

    is_hub = (F.col("doc_id") == F.col("hub")) & F.lit(not count_links)
    parts = (
        filter_duplicate_keys(
            members, ["block"], n_parts.alias("n_parts"), hub, spread_by=["doc_id"]
        )
        .withColumn("part", _assign_parts("n_parts", to_all=is_hub))
        .select(
            *_MEMBER_COLUMNS,
            F.col("doc_id").alias("label"),
            is_hub.alias("with_hub"),
            F.lit("both").alias("side"),
        )
    )
    results = compare_tiles(parts, "block", "part")

    split_members = results.filter(F.col("n_parts") > 1).select(
        *_MEMBER_COLUMNS, F.col("root").alias("label"), "with_hub"
    )
    unresolved, neighbors = _find_unresolved_members(split_members, texts, similarity)
    if not unresolved.isEmpty():
        sides = unresolved.withColumn("side", F.lit("left")).union(
            neighbors.withColumn("side", F.lit("right"))
        )
        grid_sizes = unresolved.groupBy("block").agg(n_parts.alias("n_rows"))
        is_left = F.col("side") == "left"
        tiles = (
            skew_aware_join(
                sides, grid_sizes, ["block"], spread_by=["doc_id"], how="inner"
            )
            .withColumn("row", _assign_parts("n_rows", to_all=~is_left))
            .withColumn(
                "column", _assign_parts("n_parts", to_all=is_left, own=F.col("part"))
            )
        )
        results = results.unionByName(
            compare_tiles(tiles, "block", "row", "column").select(*results.columns)
        )
    return results.select(
        F.col("label").alias("a"), F.col("root").alias("b"), "doc_id", "n_links"
    )


def _find_unresolved_members(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the members outside the hub's component that may match within their block, and their possible matches.

    Shingles unique to either of two texts count toward their union but not their intersection. This gives an upper
    bound on similarity: the best possible match has all of a text's shared shingles and the lowest unique shingle
    count of any candidate. A text is pruned if even that bound is below the threshold.
    """

    def join_on_block(df: DataFrame, blocks: DataFrame) -> DataFrame:
        return skew_aware_join(
            df, materialize(blocks), ["block"], spread_by=["doc_id"], how="inner"
        )

    def filter_by_upper_bound(df: DataFrame, candidates: DataFrame) -> DataFrame:
        min_unique_counts = candidates.groupBy("block").agg(
            F.min("n_private").alias("fewest")
        )
        max_overlap = F.col("n_shingles") - F.col("n_private")
        min_union = F.col("n_shingles") + F.col("fewest")
        return (
            join_on_block(df, min_unique_counts)
            .filter(similarity.links(max_overlap, min_union))
            .drop("fewest")
        )

    is_unresolved = ~F.col("with_hub")
    if members.filter(is_unresolved).isEmpty():
        return members.limit(0), members.limit(0)
    block_members = join_on_block(
        members, members.filter(is_unresolved).select("block").distinct()
    )
    unique_counts = _count_unique_shingles(
        texts.join(block_members.select("doc_id").distinct(), "doc_id"),
        similarity.n_words,
    )
    block_members = materialize(
        block_members.join(unique_counts, "doc_id", "left").fillna(0, ["n_private"])
    )
    unresolved = materialize(
        filter_by_upper_bound(block_members.filter(is_unresolved), block_members)
    )
    return unresolved.select(*members.columns), filter_by_upper_bound(
        block_members, unresolved
    ).select(*members.columns)


def _count_unique_shingles(texts: DataFrame, n_words: int) -> DataFrame:
    """Count the shingles of each `doc_id` that occur in no other text, as `n_private`.

    Documents without unique shingles are omitted. Hash collisions can only lower the count.
    """

    def count_batch_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = hash_shingles(batch["text"], n_words)
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(),
                [len(shingle_set) for shingle_set in shingle_sets],
            )
            shingles, indices, counts = np.unique(
                np.concatenate(shingle_sets), return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "doc_id": doc_ids[indices],
                    "n_texts": counts,
                }
            )

    return (
        texts.mapInArrow(
            count_batch_shingles, "shingle long, doc_id long, n_texts long"
        )
        .groupBy("shingle")
        .agg(F.sum("n_texts").alias("n_texts"), F.min("doc_id").alias("doc_id"))
        .filter(F.col("n_texts") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
    )


def _assign_parts(
    n_parts_col: str, to_all: Column, own: Column | None = None
) -> Column:
    """Replicate a row to every partition where `to_all` is true, and otherwise assign it to partition `own`.

    `own` defaults to hash partitioning on `doc_id`.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col(n_parts_col)) if own is None else own
    return F.explode(
        F.when(to_all, F.sequence(F.lit(0), F.col(n_parts_col) - 1)).otherwise(
            F.array(own)
        )
    )


def _compare_tile(
    tile: pa.Table, similarity: Similarity, count_links: bool
) -> pa.Table:
    """Compare each left-side text with the subsequent right-side texts, and merge the labels of matching pairs.

    Adds `root`, the smallest label in the text's component, and `n_links`. A pair is counted only in the first block
    that both texts share.
    """
    tile = tile.sort_by([("with_hub", "ascending"), ("doc_id", "ascending")])
    shingle_sets = factorize_shingles(tile["text"].combine_chunks(), similarity.n_words)
    sizes = np.array([len(ids) for ids in shingle_sets])
    earlier_blocks = list(map(set, tile["earlier_blocks"].to_pylist()))
    side, part, copies, with_hub = (
        tile[name].to_numpy() for name in ("side", "part", "copies", "with_hub")
    )
    roots = tile["label"].to_numpy().copy()
    n_links = np.zeros(len(tile), np.int64)
    shingle_mask = np.zeros(max(ids[-1] for ids in shingle_sets) + 1, bool)
    is_pending = side != "left"

    # Process the hub first, since it eliminates the most comparisons.
    for i in sorted(
        range(len(tile)), key=lambda row: not (with_hub[row] and side[row] == "both")
    ):
        is_pending[i] = False
        if side[i] == "right":
            continue
        is_candidate = is_pending & similarity.links(
            np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
        )
        if side[i] == "left":
            is_candidate &= part != part[i]
        if not count_links:
            is_candidate &= roots != roots[i]
        if not len(candidates := np.flatnonzero(is_candidate)):
            continue
        shingle_mask[shingle_sets[i]] = True
        is_shared = shingle_mask[
            np.concatenate([shingle_sets[j] for j in candidates.tolist()])
        ]
        shingle_mask[shingle_sets[i]] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            similarity.links(overlaps, sizes[i] + sizes[candidates] - overlaps)
        ]
        if len(matches):
            roots_to_merge = roots[np.append(matches, i)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        if count_links:
            new_matches = [
                j
                for j in matches.tolist()
                if earlier_blocks[i].isdisjoint(earlier_blocks[j])
            ]
            n_links[i] += copies[new_matches].sum()
            n_links[new_matches] += copies[i]

    results = {
        "with_hub": np.isin(roots, roots[with_hub]),
        "root": roots,
        "n_links": n_links,
    }
    return pa.table(
        {name: tile[name] for name in tile.column_names if name != "text"} | results
    )
