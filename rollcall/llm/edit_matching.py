"""Approximate multi-pattern string matching with a maximum edit distance per pattern.

A pattern that allows k edits is split into k + 1 pieces, so any match must contain at least one piece unchanged. A
single pass finds all exact hits of all pieces. Each hit is then verified in two steps (Navarro and Baeza-Yates, "Very
fast and simple approximate string matching", 1999): first its group of neighboring pieces, vectorized over all hits,
and then the full pattern.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice

import ahocorasick
import numpy as np

from rollcall.llm.batches import concatenated_ranges, lengths_to_offsets, split_by_size

# A group of pieces occupies at most one machine word. Its characters are mapped to a small alphabet, which can add
# false positives to the prefilter but never false negatives.
_GROUP_BITS = 32
_FOLDED_ALPHABET_SIZE = 128
_HIT_BATCH_SIZE = 2**15

_POSTING_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in (
            "piece",
            "pattern",
            "end",
            "group",
            "group_start",
            "length",
            "edits",
        )
    ]
)


def myers_distances(match_masks: Iterable, pattern_length, last_bit) -> Iterator:
    """Yield, for each text position, the minimum edit distance between the pattern and a substring ending there.

    `match_masks` holds, for each text character, a bitmask of its positions in the pattern. This is Myers' bit-parallel
    algorithm (Journal of the ACM 46, 1999). It works on arbitrary-precision integers and on arrays of many patterns.
    """
    all_bits = last_bit | (last_bit - 1)
    vert_pos = all_bits
    vert_neg = 0
    distance = pattern_length
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos & last_bit != 0) - (horiz_neg & last_bit != 0)
        horiz_pos = horiz_pos << 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & all_bits
        vert_neg = horiz_pos & diag_zero & all_bits
        yield distance


def min_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`."""
    if pattern in text:
        return 0
    char_masks = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    distances = myers_distances(
        (char_masks[char] for char in text), len(pattern), 1 << len(pattern) - 1
    )
    return min(distances, default=len(pattern))


class EditMatcher:
    """An index of one or more `patterns`, each with an edit budget that must be less than its length."""

    def __init__(self, patterns: Sequence[str], budgets: Sequence[int]):
        self._patterns, self._budgets = patterns, budgets
        piece_ids, postings, groups = {}, [], []
        for pattern_idx, (pattern, budget) in enumerate(zip(patterns, budgets)):
            for bounds in _group_piece_boundaries(len(pattern), budget + 1):
                # At least one group must have fewer edits than pieces, or the pattern would exceed its edit budget.
                group = pattern[bounds[0] : bounds[-1]][:_GROUP_BITS]
                group_budget = len(bounds) - 2
                for start, end in zip(bounds, bounds[1:]):
                    piece = piece_ids.setdefault(pattern[start:end], len(piece_ids))
                    postings.append(
                        (
                            piece,
                            pattern_idx,
                            end,
                            len(groups),
                            bounds[0],
                            len(group),
                            group_budget,
                        )
                    )
                groups.append(group)
        self._places = np.array(sorted(postings), _POSTING_DTYPE)
        self._n_places = np.bincount(self._places["piece"])
        self._first_place = lengths_to_offsets(self._n_places)
        self._equal_bits = np.zeros((len(groups), _FOLDED_ALPHABET_SIZE), np.uint32)
        for masks, group in zip(self._equal_bits, groups):
            np.bitwise_or.at(
                masks,
                _fold_to_alphabet(group),
                np.uint32(1) << np.arange(len(group), dtype=np.uint32),
            )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, piece_id in piece_ids.items():
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def search(self, texts: Sequence[str]) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each (text index, pattern index) pair that matches within budget."""
        concatenated = "".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        matches = {}
        for hit_ends, postings in self._plausible_hits(concatenated):
            text_indices = np.searchsorted(offsets, hit_ends) - 1
            starts = hit_ends - postings["end"] - offsets[text_indices]
            for text_idx, pattern_idx, start in set(
                zip(
                    text_indices.tolist(), postings["pattern"].tolist(), starts.tolist()
                )
            ):
                pattern = self._patterns[pattern_idx]
                budget = self._budgets[pattern_idx]
                if (
                    best_distance := matches.get((text_idx, pattern_idx), budget + 1)
                ) > 0:
                    window = texts[text_idx][
                        max(0, start - budget) : start + len(pattern) + budget
                    ]
                    if (
                        distance := min_substring_distance(pattern, window)
                    ) < best_distance:
                        matches[text_idx, pattern_idx] = distance
        return matches

    def _plausible_hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded-size batches of end offsets and postings for the hits whose piece group also matches."""
        folded_text = _fold_to_alphabet(text)
        all_hits = self._automaton.iter(text)
        while len(
            hits := np.fromiter(
                chain.from_iterable(islice(all_hits, _HIT_BATCH_SIZE)), np.int64
            ).reshape(-1, 2)
        ):
            for start, end in split_by_size(
                self._n_places[hits[:, 1]], _HIT_BATCH_SIZE
            ):
                last_positions, piece_ids = hits[start:end].T
                postings = self._places[
                    concatenated_ranges(
                        self._first_place[piece_ids], self._n_places[piece_ids]
                    )
                ]
                hit_ends = np.repeat(last_positions + 1, self._n_places[piece_ids])
                within_budget = (
                    self._group_distances(folded_text, hit_ends, postings)
                    <= postings["edits"]
                )
                yield hit_ends[within_budget], postings[within_budget]

    def _group_distances(
        self, folded_text: np.ndarray, hit_ends: np.ndarray, postings: np.ndarray
    ) -> np.ndarray:
        starts = (
            hit_ends - postings["end"] + postings["group_start"] - postings["edits"]
        )
        row_offsets = postings["group"] * _FOLDED_ALPHABET_SIZE
        width = (postings["length"] + 2 * postings["edits"]).max()
        match_masks = (
            self._equal_bits.take(
                row_offsets + folded_text.take(starts + step, mode="clip")
            )
            for step in range(width)
        )
        last_bits = (1 << postings["length"] - 1).astype(np.uint32)
        return reduce(
            np.minimum,
            myers_distances(match_masks, postings["length"].astype(np.int8), last_bits),
        )


def _group_piece_boundaries(length: int, n_pieces: int) -> Iterator[list[int]]:
    """Split a pattern evenly into pieces, and yield the piece boundaries for each group of consecutive pieces.

    Groups are evenly sized and fit in a machine word where possible.
    """
    bounds = [piece * length // n_pieces for piece in range(n_pieces + 1)]
    n_groups = math.ceil(n_pieces / max(1, _GROUP_BITS // math.ceil(length / n_pieces)))
    for group in range(n_groups):
        yield bounds[
            group * n_pieces // n_groups : (group + 1) * n_pieces // n_groups + 1
        ]


def _fold_to_alphabet(text: str) -> np.ndarray:
    return (
        np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] % _FOLDED_ALPHABET_SIZE
    )
