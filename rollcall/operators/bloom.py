"""A split-block Bloom filter stored as a DataFrame, so both building and probing are distributed.

Each key hashes to one block (one row) and sets one bit in each of the block's words. A row takes 72 bytes, so the
filter uses 3 bytes per key and has a false positive rate of about 3 in 10,000.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 24
# A filter with this many keys takes 90 MB.
MAX_BROADCAST_KEYS = 30_000_000

# Keeps per-file overhead small relative to the filter size when it is written.
_MIN_BLOCKS_PER_FILE = 5_000
_WORDS = tuple(f"word_{index}" for index in range(8))


def build_bloom_filter(df: DataFrame, key: Column | str) -> DataFrame:
    """Build a Bloom filter over the values of `key`, sized for one key per row."""
    n_blocks = _required_block_count(df.count())
    return _build_blocks(df, key, n_blocks).coalesce(
        math.ceil(n_blocks / _MIN_BLOCKS_PER_FILE)
    )


def probe_bloom_filter(
    df: DataFrame, key: Column | str, bloom_filter: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column `name` indicating whether the filter might contain each row's key.

    Expects distinct keys in `df`. There are no false negatives.
    """
    first_block = bloom_filter.select("n_blocks").first()
    return _probe_blocks(
        df, key, bloom_filter, first_block.n_blocks if first_block else 1, name
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: Column | str) -> DataFrame:
    """Drop nearly all rows of `df` whose key isn't in `keys_df`.

    The filter is broadcast to avoid shuffling `df`. If there are too many keys to broadcast, no rows are dropped.
    """
    n_keys = keys_df.count()
    if n_keys > MAX_BROADCAST_KEYS:
        return df
    bloom_filter = F.broadcast(
        _build_blocks(keys_df, key, _required_block_count(n_keys))
    )
    return (
        _probe_blocks(df, key, bloom_filter, _required_block_count(n_keys), "_admitted")
        .filter("_admitted")
        .drop("_admitted")
    )


def _required_block_count(n_keys: int) -> int:
    return max(1, math.ceil(n_keys / KEYS_PER_BLOCK))


def _build_blocks(df: DataFrame, key: Column | str, n_blocks: int) -> DataFrame:
    return (
        df.groupBy(_block_index(key, n_blocks).alias("block"))
        .agg(*(F.bit_or(_bit_mask(key, word)).alias(word) for word in _WORDS))
        .withColumn("n_blocks", F.lit(n_blocks).cast("long"))
    )


def _probe_blocks(
    df: DataFrame, key: Column | str, bloom_filter: DataFrame, n_blocks: int, name: str
) -> DataFrame:
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(_bit_mask(key, word)) != 0 for word in _WORDS)
    )
    return (
        df.withColumn("block", _block_index(key, n_blocks))
        .join(bloom_filter, "block", "left")
        .select(*df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(name))
    )


def _block_index(key: Column | str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_mask(key: Column | str, word: str) -> Column:
    bit_index = F.pmod(F.xxhash64(key, F.lit(word)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
