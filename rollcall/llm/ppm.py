"""Prediction by partial matching (Cleary and Witten, 1984; escape method C of Moffat, 1990), pretrained on a corpus.

Each byte is predicted from its longest preceding context. If the byte never followed that context in training, the
model applies an escape probability and backs off to the next shorter context, excluding the bytes seen in the longer
one. Below the empty context, it falls back to a uniform distribution over the remaining bytes.

The context trie is a DataFrame with one row per edge, so it can grow to any size. An edge of `order` k is a `gram` of
k context bytes plus the next byte, packed into an integer with the most recent byte least significant.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollcall.llm.batches import lengths_to_offsets
from rollcall.llm.corpus import join_narrow_table
from rollcall.workspace import materialize

MAX_ORDER = 6

# Neither byte occurs in UTF-8. END terminates every text; PADDING fills the initial context and is never predicted.
END, PADDING = 0xFE, 0xFF
N_SYMBOLS = 255


def extract_byte_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    """For each text, return the packed n-gram ending at every byte, including the end-of-text marker."""
    prefix = bytes([PADDING]) * 7
    suffix = bytes([END])
    data = b"".join(
        prefix + text + suffix for text in texts.cast(pa.large_binary()).to_pylist()
    )
    byte_windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    ngrams = byte_windows[np.frombuffer(data, np.uint8)[7:] != PADDING].astype(
        np.int64
    ) & (256 ** (order + 1) - 1)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1), ngrams
    )


def score_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's `score`, log10 P(last byte | context), from n-gram counts (`unit`, `n_all`, `n_train`).

    The model is static after training, so an n-gram contributes the same score to every text.
    """
    trie = materialize(_build_context_trie(counts, order))
    highest_order = trie.filter(F.col("order") == order).select(
        F.col("gram").alias("unit"),
        "n_all",
        "n",
        _log10_symbol_probability("n", "total", "distinct").alias("score"),
    )
    unseen = _explode_suffixes(highest_order.filter(F.col("n") == 0), order)
    unseen_scores = (
        join_narrow_table(
            unseen,
            materialize(_compute_backoff_scores(trie)),
            ["gram", "order"],
            spread_by=["unit"],
            how="inner",
        )
        .groupBy("unit", "n_all")
        .agg((F.first("score") + F.sum("fallback")).alias("score"))
    )
    return (
        highest_order.filter(F.col("n") > 0)
        .drop("n")
        .unionByName(materialize(unseen_scores))
    )


def _build_context_trie(counts: DataFrame, order: int) -> DataFrame:
    """Return each edge with its training count `n` (possibly 0) and its context's `total` and `distinct` byte counts."""
    edges = _explode_suffixes(counts, order).groupBy("gram", "order")
    return edges.agg(
        F.sum("n_train").alias("n"), F.sum("n_all").alias("n_all")
    ).withColumns(
        {
            "total": F.sum("n").over(_context_window()),
            "distinct": F.count_if(F.col("n") > 0).over(_context_window()),
        }
    )


def _compute_backoff_scores(trie: DataFrame) -> DataFrame:
    """For each edge unseen in training, compute the log10 probability of its byte or an escape at the next lower order.

    Any byte seen in a longer context was also seen in the shorter one, so excluding the bytes of the next longer
    context covers all higher orders.
    """
    lower_order = trie.select(
        (F.col("order") + 1).alias("order"),
        F.col("gram").alias("suffix"),
        F.struct("n", "total", "distinct").alias("shorter"),
    )
    joined = trie.withColumn("suffix", _last_bytes("gram", F.col("order"))).join(
        lower_order, ["suffix", "order"], "left"
    )
    n_excluded = F.sum(F.when(F.col("n") > 0, F.col("shorter.n")).otherwise(0)).over(
        _context_window()
    )
    total_left = F.col("shorter.total") - n_excluded
    distinct_left = F.col("shorter.distinct") - F.col("distinct")
    after_exclusion = joined.withColumns(
        {"total_left": total_left, "distinct_left": distinct_left}
    )
    uniform_score = -F.log10(N_SYMBOLS - F.col("distinct"))
    backoff_score = F.when(F.col("order") == 0, uniform_score).otherwise(
        _log10_symbol_probability("shorter.n", "total_left", "distinct_left")
    )
    return after_exclusion.filter(F.col("n") == 0).select(
        "gram", "order", backoff_score.alias("fallback")
    )


def _log10_symbol_probability(n: str, total: str, distinct: str) -> Column:
    """Return the log10 probability of a byte seen `n` times, or of the escape symbol if the byte is unseen.

    The escape count is the number of distinct bytes. A context with no observed bytes scores 0.
    """
    symbol_count = F.when(F.col(n) > 0, F.col(n)).otherwise(F.col(distinct))
    return F.when(
        F.col(distinct) > 0, F.log10(symbol_count / (F.col(total) + F.col(distinct)))
    ).otherwise(0.0)


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each row into one row per order from 0 to `order`, with the matching suffix of `unit` as `gram`."""
    exploded = ngrams.withColumn("order", F.explode(F.lit(list(range(order + 1)))))
    return exploded.withColumn("gram", _last_bytes("unit", F.col("order") + 1))


def _last_bytes(ngram_column: str, n_bytes: Column) -> Column:
    return F.col(ngram_column) % F.call_function(
        "shiftleft", F.lit(1).cast("long"), n_bytes * 8
    )


def _context_window() -> WindowSpec:
    """Return a window partitioned by context. Each partition has at most `N_SYMBOLS` edges."""
    return Window.partitionBy(F.shiftright("gram", 8), "order")
