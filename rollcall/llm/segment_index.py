"""Partition-based candidate generation for set similarity joins (Deng, Li, Wen and Feng, PVLDB 9, 2015).

Two similar sets differ in at most H elements. Hash all elements into segments, and allocate H + 1 probe units across
them, at most two each. By the pigeonhole principle, the sets are equal in some segment with one unit, or differ by at
most one element in a segment with two. An inverted index of every set's segments and their one-deletion neighbors
therefore finds all matches. Each set can allocate its units to the shortest posting lists and skip the segments that
are frequent because of boilerplate.

The number of segments depends on set size, bucketed into geometric bands. A pair is matched in its larger set's band.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from rollcall.llm.batches import concatenated_ranges, slice_batches, lengths_to_offsets
from rollcall.llm.corpus import join_narrow_table
from rollcall.llm.shingles import hash_shingles, splitmix64_mix
from rollcall.operators.groups import skew_aware_join, filter_duplicate_keys
from rollcall.workspace import materialize

_FIRST_BAND_UPPER_BOUND = 8

_SUMMARY_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "set_hash": pa.binary(),
        "even_distance": pa.int64(),
        "odd_distance": pa.int64(),
    }
)
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "band": pa.int16(),
        "spare": pa.int32(),
        "segment": pa.int32(),
        "signature": pa.int64(),
    }
)


class Band(NamedTuple):
    """A size band in which a set may have matches, and the maximum number of elements by which they can differ."""

    number: int
    n_segments: int
    max_distance: int


@dataclass(frozen=True)
class Similarity:
    """Match criterion: two texts' sets of `n_words`-word shingles have Jaccard similarity of at least `threshold`."""

    n_words: int = 5
    threshold: Fraction | float = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(1_000_000)
        )
        if self.n_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def links(
        self, overlap: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def bands(self, size: int) -> list[Band]:
        """Return a set's size band, plus the next if its largest possible match falls there. Empty sets have none."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        max_match_size = size * denominator // numerator

        def max_distance(combined_size: int) -> int:
            return (
                combined_size * (denominator - numerator) // (denominator + numerator)
            )

        bands = []
        band_id = 0
        lower = 0
        upper = _FIRST_BAND_UPPER_BOUND
        while lower < max_match_size:
            if size <= upper:
                # Using 25% more segments than required lets most sets avoid deletion probes.
                n_segments = (max_distance(2 * upper) + 1) * 5 // 4 + 1
                bands.append(
                    Band(
                        band_id,
                        n_segments,
                        max_distance(size + min(upper, max_match_size)),
                    )
                )
            band_id = band_id + 1
            lower = upper
            upper = max(upper * 3 // 2, upper * denominator // numerator)
        return bands


def summarize_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's key, `n_shingles`, 128-bit `set_hash`, and maximum distance in its even and odd bands."""

    def build_summary(key: dict, shingles: np.ndarray) -> dict:
        bands = similarity.bands(len(shingles))
        distances = {
            "odd_distance" if band.number % 2 else "even_distance": band.max_distance
            for band in bands
        }
        return (
            key
            | distances
            | {
                "n_shingles": len(shingles),
                "set_hash": xxh3_128_digest(shingles.tobytes()),
            }
        )

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            keys = batch.drop_columns("text").to_pylist()
            sets = hash_shingles(batch["text"], similarity.n_words)
            yield pa.RecordBatch.from_pylist(
                list(map(build_summary, keys, sets)), _SUMMARY_SCHEMA
            )

    return texts.mapInArrow(summarize_batches, from_arrow_schema(_SUMMARY_SCHEMA))


def prefilter_candidates(
    texts: DataFrame, summaries: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the key, `set_hash` and `n_shingles` of every id that may have a match.

    A set with more than H segments unique to it can allocate all its units to posting lists with no other set, so it
    has no match. This prunes most of the corpus in one aggregation, before any deletion is indexed.
    """
    is_odd = F.col("signature").bitwiseAND(1) == 1
    unique_segment_counts = (
        _build_index_entries(texts, similarity, deletions=False)
        .groupBy(
            F.shiftleft("signature", 1).bitwiseOR(F.col("band") % 2).alias("signature")
        )
        .agg(F.count("*").alias("n_sets"), F.min("doc_id").alias("doc_id"))
        .where(F.col("n_sets") == 1)
        .groupBy("doc_id")
        .agg(
            F.count_if(~is_odd).alias("even_private"),
            F.count_if(is_odd).alias("odd_private"),
        )
    )
    doc_summaries = (
        summaries.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(F.struct(*_SUMMARY_SCHEMA.names[1:])).alias("set"),
        )
    )
    even, odd = (
        F.zeroifnull(f"{parity}_private") <= F.col(f"set.{parity}_distance")
        for parity in ("even", "odd")
    )
    candidates = doc_summaries.join(unique_segment_counts, "doc_id", "left").where(
        even | odd | (F.col("n_rows") > 1)
    )
    return candidates.select(
        "doc_id", "set.text_hash", "set.set_hash", "set.n_shingles"
    )


def build_candidate_blocks(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each candidate's `doc_id`, `centrality` and `blocks`, such that any two similar texts share a block.

    Probed posting lists are never expanded into pairs. Near duplicates probe mostly the same lists, so each list is
    keyed by its leader, the smallest id that probes it. Its block is the smallest key among that leader's own lists.
    """
    exact = materialize(_build_index_entries(texts, similarity, deletions=False))
    deleted = _build_index_entries(texts, similarity, deletions=True)
    deleted = materialize(
        deleted.join(exact.select("signature").distinct(), "signature", "left_semi")
    )
    entries = exact.withColumn("is_deletion", F.lit(False)).unionByName(
        deleted.withColumn("is_deletion", F.lit(True))
    )

    probes = materialize(_allocate_probes(entries))
    probed_lists = probes.groupBy("signature").agg(
        F.max("unit").alias("unit"), F.min("doc_id").alias("leader")
    )
    postings = skew_aware_join(
        entries, probed_lists, ["signature"], spread_by=["doc_id"], how="inner"
    )
    is_hit = ~F.col("is_deletion") | (F.col("unit") == 2)
    hits = materialize(postings.where(is_hit).select("doc_id", "leader").distinct())

    blocks = (
        hits.groupBy("doc_id")
        .agg(F.min("leader").alias("block"))
        .withColumnRenamed("doc_id", "leader")
    )
    members = join_narrow_table(
        hits, materialize(blocks), ["leader"], spread_by=["doc_id"], how="inner"
    )
    # A set with no probes has no match. The set with the highest total probe cost is the most central in its group.
    centralities = probes.groupBy("doc_id").agg(F.sum("cost").alias("centrality"))
    return (
        members.groupBy("doc_id")
        .agg(F.collect_set("block").alias("blocks"))
        .join(centralities, "doc_id")
    )


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Return each `signature` a `doc_id` must probe, with its segment's `unit` (1 or 2) and that unit's `cost`.

    The first unit's cost is the number of other sets with an identical segment. The second also counts segments that
    differ by one element. Each set skips its `spare` most expensive units, and zero-cost units need no probe.
    """
    n_deletions = F.count_if("is_deletion").alias("n_deletions")
    hits = filter_duplicate_keys(
        entries, ["signature"], n_deletions, spread_by=["doc_id"]
    )
    n_exact = F.col("n_rows") - F.col("n_deletions")
    first_unit = F.struct(
        F.lit(1).alias("unit"),
        F.sum(F.when(~F.col("is_deletion"), n_exact - 1)).alias("cost"),
        F.collect_list(F.when(~F.col("is_deletion"), F.col("signature"))).alias(
            "signatures"
        ),
    )
    second_unit = F.struct(
        F.lit(2).alias("unit"),
        F.sum(
            F.when(F.col("is_deletion"), n_exact).otherwise(F.col("n_rows") - 1)
        ).alias("cost"),
        F.collect_list("signature").alias("signatures"),
    )
    cost_desc_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("cost"), F.desc("unit"), "segment"
    )
    return (
        hits.repartition("doc_id", "band")
        .groupBy("doc_id", "band", "segment", "spare")
        .agg(F.array(first_unit, second_unit).alias("units"))
        .select("doc_id", "band", "segment", "spare", F.inline("units"))
        .where(F.col("cost") > 0)
        .withColumn("rank", F.row_number().over(cost_desc_window))
        .where(F.col("rank") > F.col("spare"))
        .select("doc_id", "unit", "cost", F.explode("signatures").alias("signature"))
    )


def _build_index_entries(
    texts: DataFrame, similarity: Similarity, deletions: bool
) -> DataFrame:
    """Return one `signature` per set, band and segment, or with `deletions`, one per one-deletion neighbor."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = hash_shingles(batch["text"], similarity.n_words)
            if row_bands := [
                (i, *band)
                for i, shingles in enumerate(sets)
                for band in similarity.bands(len(shingles))
            ]:
                rows, band_ids, n_segments, distances = np.array(row_bands).T
                set_ids, segments, signatures = _compute_signatures(
                    [sets[i] for i in rows], band_ids, n_segments, deletions
                )
                spare = 2 * n_segments - (distances + 1)
                columns = [
                    batch["doc_id"].take(rows[set_ids]),
                    band_ids[set_ids],
                    spare[set_ids],
                    segments,
                    signatures,
                ]
                yield pa.record_batch(columns, schema=_INDEX_ENTRY_SCHEMA)

    return texts.select("doc_id", "text").mapInArrow(
        index_batches, from_arrow_schema(_INDEX_ENTRY_SCHEMA)
    )


def _compute_signatures(
    sets: list[np.ndarray], bands: np.ndarray, n_segments: np.ndarray, deletions: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each entry's set index, segment and signature. Signatures sum element hashes, so deletions subtract."""
    hashes = splitmix64_mix(np.concatenate(sets))
    sizes = [len(shingles) for shingles in sets]
    set_ids = np.repeat(np.arange(len(sets)), n_segments)
    segments = concatenated_ranges(np.zeros(len(sets), np.int64), n_segments)
    element_segments = (hashes >> np.uint64(32)).view(np.int64) * np.repeat(
        n_segments, sizes
    ) >> 32
    slots = np.repeat(lengths_to_offsets(n_segments)[:-1], sizes) + element_segments
    signatures = splitmix64_mix((bands[set_ids] << 32 | segments).view(np.uint64))
    np.add.at(signatures, slots, hashes)
    if deletions:
        return (
            set_ids[slots],
            segments[slots],
            (signatures[slots] - hashes).view(np.int64),
        )
    return set_ids, segments, signatures.view(np.int64)
