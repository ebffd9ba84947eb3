"""Count text units, such as words or byte n-grams, and sum their lookup table values for each text.

The lookup table grows with the corpus, and unit frequencies are heavily skewed. A bounded number of the most frequent
units is therefore broadcast for a map-side lookup. Only occurrences of the remaining units go through a shuffle join,
and none of those is frequent enough to be a hot key. The sums are exact regardless of the cutoff.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from rollcall.llm.batches import slice_batches, lengths_to_offsets
from rollcall.workspace import materialize

# Splits each text into a non-empty list of units.
UnitSplitter = Callable[[pa.Array], pa.ListArray]

_ENTRY_BYTES = 32
_LEVELS_PER_DOUBLING = 4


@dataclass(frozen=True)
class Lexicon:
    """A unit splitter (`cut`) and its lookup `table`.

    The table has one row for every `unit` the splitter produces, with its count `n_all` and the double columns named
    in `values`.
    """

    cut: UnitSplitter
    table: DataFrame
    values: Sequence[str]


def count_units(texts: DataFrame, splitter: UnitSplitter, unit_type: str) -> DataFrame:
    """Count the occurrences of each `unit` in all rows (`n_all`) and in rows that aren't `held_out` (`n_train`)."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            units = splitter(batch["text"])
            encoded = units.flatten().dictionary_encode()
            codes = encoded.indices.to_numpy()
            n_units = len(encoded.dictionary)
            held_out = np.repeat(
                batch["held_out"].to_numpy(zero_copy_only=False),
                units.value_lengths().to_numpy(),
            )
            n_all = np.bincount(codes, minlength=n_units)
            n_train = n_all - np.bincount(codes[held_out], minlength=n_units)
            yield pa.record_batch(
                {"unit": encoded.dictionary, "n_all": n_all, "n_train": n_train}
            )

    partial_counts = texts.select("text", "held_out").mapInArrow(
        count_per_batch, f"unit {unit_type}, n_all long, n_train long"
    )
    return partial_counts.groupBy("unit").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_train").alias("n_train")
    )


def sum_unit_values(
    texts: DataFrame, lexicons: Sequence[Lexicon], broadcast_bytes: int
) -> DataFrame:
    """Replace `text` with one column per lexicon value, summed over the text's units.

    At most `broadcast_bytes` of each lexicon are broadcast.
    """
    passthrough_schema = texts.drop("text").schema
    frequent_filters = [
        _most_frequent_filter(lexicon.table, broadcast_bytes) for lexicon in lexicons
    ]
    lookups = [
        lexicon.table.filter(is_frequent).select("unit", *lexicon.values).toArrow()
        for lexicon, is_frequent in zip(lexicons, frequent_filters)
    ]
    broadcast_lookups = texts.sparkSession.sparkContext.broadcast(
        [lookup.combine_chunks() for lookup in lookups]
    )
    splitters = [lexicon.cut for lexicon in lexicons]

    fields = list(passthrough_schema)
    for index, lexicon in enumerate(lexicons):
        fields += [StructField(name, DoubleType()) for name in lexicon.values]
        fields.append(
            StructField(
                f"rare_{index}", ArrayType(lexicon.table.schema["unit"].dataType)
            )
        )
    schema = StructType(fields)

    def sum_frequent_units(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            columns = batch.drop_columns("text").columns
            for splitter, lookup in zip(splitters, broadcast_lookups.value):
                columns += _sum_known_units(splitter(batch["text"]), lookup)
            yield pa.record_batch(columns, names=schema.names)

    partial_sums = materialize(
        texts.mapInArrow(sum_frequent_units, schema).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    result = partial_sums
    for index, (lexicon, is_frequent) in enumerate(zip(lexicons, frequent_filters)):
        rare_sums = (
            partial_sums.select("row_no", F.explode(f"rare_{index}").alias("unit"))
            .join(lexicon.table.filter(~is_frequent), "unit")
            .groupBy("row_no")
            .agg(
                F.struct(*(F.sum(name).alias(name) for name in lexicon.values)).alias(
                    "rest"
                )
            )
        )
        totals = {
            name: F.col(name) + F.zeroifnull(F.col("rest")[name])
            for name in lexicon.values
        }
        result = (
            result.join(rare_sums, "row_no", "left").withColumns(totals).drop("rest")
        )
    return result.select(
        *passthrough_schema.names,
        *(name for lexicon in lexicons for name in lexicon.values),
    )


def _most_frequent_filter(table: DataFrame, budget_bytes: int) -> Column:
    """Build a filter for the most frequent units that fit in `budget_bytes`, using a histogram of at most 256 rows."""
    bucket = F.floor(F.log2("n_all") * _LEVELS_PER_DOUBLING)
    histogram = table.groupBy(bucket).agg(
        F.sum(F.octet_length(F.col("unit").cast("string")) + _ENTRY_BYTES)
    )
    for bucket_id, bucket_bytes in sorted(histogram.collect(), reverse=True):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            return bucket > bucket_id
    return F.lit(True)


def _sum_known_units(units: pa.ListArray, lookup: pa.Table) -> list[pa.Array]:
    """For each list, return the sum of each value over the units found in `lookup`, followed by the unmatched units."""
    flat_units = units.flatten()
    starts = lengths_to_offsets(units.value_lengths().to_numpy())[:-1]
    encoded = flat_units.dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_codes = len(encoded.dictionary)
    # Build the hash table on the slice's distinct units, which are the smaller side, and probe it with the lookup table.
    lookup_codes = (
        pc.index_in(lookup["unit"], encoded.dictionary).fill_null(n_codes).to_numpy()
    )

    def map_to_units(values: np.ndarray) -> np.ndarray:
        values_by_code = np.zeros(n_codes + 1, values.dtype)
        values_by_code[lookup_codes] = values
        return values_by_code[codes]

    sums = [
        np.add.reduceat(map_to_units(column.to_numpy()), starts)
        for column in lookup.columns[1:]
    ]
    is_rare = ~map_to_units(np.ones(len(lookup), bool))
    rare_units = pa.ListArray.from_arrays(
        lengths_to_offsets(np.add.reduceat(is_rare, starts, dtype=np.int32)),
        flat_units.filter(is_rare),
    )
    return [*map(pa.array, sums), rare_units]
