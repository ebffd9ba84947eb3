"""Compute the word shingle set of each text in a batch, as a sorted integer array.

A text shorter than the shingle size yields a single shingle of all its words, and a text with no words yields none.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rollcall.llm.batches import concatenated_ranges, lengths_to_offsets, words_and_end


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def hash_shingles(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Encode shingles as 64-bit hashes that are stable across batches."""

    def hash_words(words: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, words.cast(pa.large_binary()).to_numpy(False)),
            np.uint64,
            len(words),
        )

    return _build_shingles(
        texts, n_words, hash_words, lambda acc, word: splitmix64_mix(acc) + word
    )


def factorize_shingles(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Encode shingles as collision-free, 0-based ids that are valid only within this batch."""

    def factorize_pairs(acc: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (
            pa.array(acc.astype(np.int64) << 32 | word)
            .dictionary_encode()
            .indices.to_numpy()
        )

    return _build_shingles(
        texts, n_words, lambda words: np.arange(len(words)), factorize_pairs
    )


def _build_shingles(
    texts: pa.Array,
    n_words: int,
    encode_words: Callable[[pa.Array], np.ndarray],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    tokens = words_and_end(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_codes = encode_words(encoded.dictionary)[encoded.indices.to_numpy()]
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    text_lengths = np.diff(offsets) - 1
    n_shingles = np.maximum(text_lengths - n_words + 1, text_lengths > 0)

    # Pad texts shorter than the shingle size with their end-of-text marker.
    starts = concatenated_ranges(offsets[:-1], n_shingles)
    ends = np.repeat(offsets[1:] - 1, n_shingles)
    shingles = word_codes[starts]
    for step in range(1, n_words):
        shingles = combine(shingles, word_codes[np.minimum(starts + step, ends)])
    return [
        _distinct(text_shingles)
        for text_shingles in np.split(shingles, lengths_to_offsets(n_shingles)[1:-1])
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
