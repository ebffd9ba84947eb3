"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row costs besides its text, so that slices of very short texts stay small too.
_ROW_BYTES = 256


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose `sizes`, their first aside, add up to less than `limit`."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return pairwise([0, *cuts.tolist(), len(sizes)] if len(sizes) else [])


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `n_bytes` of text, which bounds the arrays that a task makes from them."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, n_bytes
        ):
            yield batch.slice(start, stop - start)


def words_and_end(texts: pa.Array) -> pa.ListArray:
    """The words of each text, with A to Z in lower case, and after them one empty string that marks the end."""
    closed = pc.binary_join_element_wise(
        pc.ascii_lower(texts), pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(closed))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges with these starts and lengths, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
