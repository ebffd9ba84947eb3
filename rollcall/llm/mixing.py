"""Mix the sources of a corpus to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target size divided by its actual size. Each document is emitted floor(rate) times, and
once more if a hash of its id falls below the rate's fractional part. The corpus needs a `source` column in addition to
`doc_id` and `text`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import (
    join_narrow_table,
    qualify_columns,
    unique_column_name,
    text_or_empty,
    word_count,
)
from rollcall.operators.ordered import with_row_number
from rollcall.workspace import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources, including the null source, get `default`."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative.")

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source") == name, float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to the sources, sorted in code point order with nulls last."""
    if not weights or min(weights) < 0:
        raise ValueError("There must be at least one weight, and none may be negative.")

    def assign_weights(sources: DataFrame) -> DataFrame:
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        numbered = with_row_number(sources, "place", [F.asc_nulls_last("source")])
        return numbered.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weights]), index)
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    `share` is the output size as a fraction of the corpus's word count, allocated to sources by `weighting`. Each
    source is capped at `max_repeats` copies, and any shortfall is redistributed to the other sources by weight.

    A few long documents can push a small source far from its target, so each source tries `draws` seeds, starting at
    `seed`, and uses the one closest to the target. With one draw, every document is sampled independently.
    """

    weighting: Weighting
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    draws: int = 32

    def __post_init__(self):
        if self.share < 0 or self.max_repeats < 1 or self.draws < 1:
            raise ValueError(
                "The share must not be negative, and there must be at least one repeat and one draw."
            )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words and `copies`, with its source's `source_size` and `target`.

    A null text has size 0, and a null source is treated as a separate source. A source with no words or zero weight has
    target 0 and gets no copies. Duplicate rows each count, and rows with the same id, including null, get the same
    random value. The result doesn't depend on row order or partitioning. Other columns are ignored, and an empty
    corpus gives an empty result.
    """
    doc_sizes = _compute_doc_sizes(docs)
    with_rates = join_narrow_table(
        doc_sizes,
        _compute_sampling_rates(doc_sizes, mixture),
        ["source_key"],
        spread_by=["doc_id"],
    )
    copies = _sample_copy_count(F.col("rate"), F.col("seed")).alias("copies")
    return with_rates.select(
        "doc_id", "source", "size", copies, "source_size", "target"
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample `docs` according to `plan_mix`, adding a 1-based `copy_no` that replaces any column of that name."""
    key_column = unique_column_name(docs, "source_key")
    sampling_column = unique_column_name(docs, "draw")
    rates = _compute_sampling_rates(_compute_doc_sizes(docs), mixture)
    rates = rates.select(
        F.col("source_key").alias(key_column),
        F.struct("rate", "seed").alias(sampling_column),
    )
    with_rates = join_narrow_table(
        docs.withColumn(key_column, _source_key()),
        rates,
        [key_column],
        spread_by=["doc_id"],
    )
    copies = _sample_copy_count(
        F.col(sampling_column)["rate"], F.col(sampling_column)["seed"]
    )
    copy_no = F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    return with_rates.select(
        *qualify_columns(docs.drop("copy_no")), copy_no.alias("copy_no")
    )


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )
    return doc_sizes.withColumn("source_key", _source_key())


def _sample_copy_count(rate: Column, seed: Column) -> Column:
    uniform = F.shiftrightunsigned(
        F.xxhash64(seed.cast("long"), F.col("doc_id").cast("long")), 11
    ) / float(2**53)
    return F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")


def _compute_sampling_rates(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """For each `source_key`, compute `source_size`, `target`, `rate` and the `seed` that gets closest to the target."""
    sources = materialize(
        doc_sizes.groupBy("source", "source_key").agg(
            F.sum("size").alias("source_size")
        )
    )
    sources = materialize(mixture.weighting(sources))
    max_size = (F.col("source_size") * mixture.max_repeats).cast("double")
    target = F.least(
        F.col("weight") * _words_per_weight(sources, max_size, mixture.share), max_size
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    rates = sources.select(
        "source_key", "source_size", target.alias("target"), rate.alias("rate")
    )

    seeds = F.sequence(F.lit(mixture.seed), F.lit(mixture.seed + mixture.draws - 1))
    return materialize(
        join_narrow_table(doc_sizes, rates, ["source_key"], spread_by=["doc_id"])
        .withColumn("seed", F.explode(seeds))
        .groupBy(*rates.columns, "seed")
        .agg(
            F.sum(
                F.col("size") * _sample_copy_count(F.col("rate"), F.col("seed"))
            ).alias("taken")
        )
        .groupBy(*rates.columns)
        .agg(
            F.min_by(
                "seed", F.struct(F.abs(F.col("taken") - F.col("target")), "seed")
            ).alias("seed")
        )
    )


def _words_per_weight(sources: DataFrame, max_size: Column, share: float) -> float:
    """Compute the target word count per unit of weight for sources that stay below `max_size`.

    Each iteration caps the sources that exceed `max_size` and redistributes the remaining words among the others
    (water-filling). The scale only increases, and converges when an iteration caps no additional source.
    """
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale > max_size
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_capped, max_size).otherwise(0.0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return scale
        scale = next_scale
