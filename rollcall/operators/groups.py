"""Per-key operators that handle data skew.

A window or a plain shuffle join sends all rows of a hot key to a single task. These operators aggregate before
shuffling and salt hot keys in joins. List the most selective key first, as Spark sorts fastest that way.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.bloom import bloom_prefilter
from rollcall.operators.sizing import (
    estimate_size_bytes,
    is_broadcastable,
    get_shuffle_partitions,
)
from rollcall.workspace import materialize

# Fraction of rows sampled to detect hot keys, and the minimum row count for a key to be considered hot.
HOT_KEY_SAMPLE = 0.01
MIN_HOT_KEY_ROWS = 5_000

# A table is prefiltered by a batch's keys only if it is this many times larger than the batch.
MIN_RATIO_TO_FILTER = 5

_SALT_COL = "_salt"
_SALTS_PER_TASK = 8


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key in ascending `order`."""
    return _select_row_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key in ascending `order`."""
    return _select_row_per_key(df, keys, order, F.max_by)


def salts_per_key(
    df: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> Column | None:
    """Return the number of salt buckets per key as an expression on `keys`, or None if no key is hot.

    A key is hot if it would fill more than half a shuffle partition. This scans `df` to draw a sample, which affects
    only partitioning, never results. To skip the scan, pass `counts` with the `n_rows` of each duplicate key. Keys are
    then compared only against other large keys, which errs towards salting.
    """
    if counts is not None:
        return _salts_by_weight(
            counts.filter(F.col("n_rows") >= MIN_HOT_KEY_ROWS), keys
        )
    sample = df.sample(HOT_KEY_SAMPLE, seed=0)
    return _salts_by_weight(
        sample.withColumn("n_rows", F.lit(1 / HOT_KEY_SAMPLE)), keys
    )


def skew_aware_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup `table` of any size that has at most one row per key. Join key types must match.

    If either side is below the broadcast threshold, this is a plain join. Otherwise, rows with hot keys are salted by
    a hash of their `spread_by` columns, and the matching `table` row is replicated for each salt. For `counts`, see
    `salts_per_key`.
    """
    n_salts = (
        None
        if is_broadcastable(table) or is_broadcastable(df)
        else salts_per_key(df, keys, counts)
    )
    return _salted_join(df, table, keys, spread_by, how, n_salts)


def repartition_with_salt(
    df: DataFrame, keys: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Repartition by `keys` so that a partitioned write produces few files, salting hot keys to avoid skew."""
    n_salts = None if is_broadcastable(df) else salts_per_key(df, keys)
    salt_cols = [] if n_salts is None else [F.pmod(F.xxhash64(*spread_by), n_salts)]
    return df.repartition(get_shuffle_partitions(df), *keys, *salt_cols)


def with_key_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add per-key `aggregates` to every row, like a window partitioned by `keys`. Null keys get null aggregates."""
    return skew_aware_join(
        df, df.groupBy(*keys).agg(*aggregates), keys, spread_by=spread_by
    )


def filter_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Keep only rows whose key occurs more than once, adding the key's `n_rows` and `aggregates`."""
    duplicates = materialize(
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), *aggregates)
        .filter(F.col("n_rows") > 1)
    )
    n_salts = (
        None if is_broadcastable(duplicates) else _salts_by_weight(duplicates, keys)
    )
    return _salted_join(df, duplicates, keys, spread_by, "inner", n_salts)


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows in a large `table` whose key occurs in `batch`.

    A Bloom filter of the batch's keys drops most other rows during the scan, so a small batch doesn't trigger a full
    table shuffle. If the table is small, or not much larger than the batch, it is returned unfiltered.
    """
    table_keys = table.select(*keys)
    batch_keys = batch.select(*keys)
    if is_broadcastable(table_keys) or estimate_size_bytes(
        table_keys
    ) <= MIN_RATIO_TO_FILTER * estimate_size_bytes(batch_keys):
        return table
    return bloom_prefilter(table, batch_keys, F.xxhash64(*keys))


def anti_join_large_table(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key isn't in a large `table`. Neither side may have heavily duplicated keys."""
    return batch.join(
        prefilter_by_keys(table.select(*keys), batch, keys), list(keys), "left_anti"
    )


def get_column_bounds(batch: DataFrame, col_name: str) -> tuple[Column, Column]:
    """Return the min and max of `col_name` as literals, so Spark can skip files outside that range."""
    data_type = batch.schema[col_name].dataType
    min_value, max_value = batch.agg(F.min(col_name), F.max(col_name)).first()
    return F.lit(min_value).cast(data_type), F.lit(max_value).cast(data_type)


def _salts_by_weight(weighted_df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Compute `salts_per_key` from rows weighted by `n_rows`. Collects at most two keys per shuffle partition."""
    key_hash = F.xxhash64(*keys)
    n_partitions = get_shuffle_partitions(weighted_df)
    top_keys = (
        weighted_df.withColumn("key_hash", key_hash)
        .rollup("key_hash")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(F.col("n_rows") >= MIN_HOT_KEY_ROWS)
        .orderBy(F.desc("n_rows"))
    )
    row_counts = dict(top_keys.take(2 * n_partitions + 1))
    total_rows = row_counts.pop(None, 0)
    # Round salt counts up to a power of two so that keys share branches and the expression stays short.
    hashes_by_salt_count = defaultdict(list)
    for hash_value, n_rows in row_counts.items():
        if (partitions_filled := n_partitions * n_rows / total_rows) > 0.5:
            hashes_by_salt_count[
                2 ** math.ceil(math.log2(partitions_filled * _SALTS_PER_TASK))
            ].append(hash_value)
    if not hashes_by_salt_count:
        return None
    return F.coalesce(
        *(
            F.when(key_hash.isin(hashes), n)
            for n, hashes in hashes_by_salt_count.items()
        ),
        F.lit(1),
    )


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    n_salts: Column | None,
) -> DataFrame:
    if n_salts is None:
        return df.join(table, list(keys), how)
    salted = df.withColumn(
        _SALT_COL, F.pmod(F.xxhash64(*spread_by), n_salts).cast("int")
    )
    replicated = table.withColumn(
        _SALT_COL, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*keys, _SALT_COL], how).drop(_SALT_COL)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order)).alias("picked")
    )
    return selected.select(*keys, "picked.*").select(*df.columns)
