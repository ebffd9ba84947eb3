"""A BPE tokenizer with end-of-word suffixes, expressed as the transitions of a token-counting transducer.

The tokenizer lowercases text, splits it into pre-tokens and merges the bytes of each pre-token. A single state machine
does all three, one character at a time. Its state is the type of the current pre-token, followed by the pending bytes
whose tokenization could still change with later input. Merging needs only bounded lookahead (Berglund and van der
Merwe, "Formalizing BPE tokenization", NCMA 2023), so the number of states is finite.
"""

import json
import math
import re
import unicodedata
from itertools import pairwise

from tokenizers import Regex, normalizers, pre_tokenizers

# Pre-token types: none in progress, letters, a single digit, other symbols, or an apostrophe that may start a contraction.
BETWEEN = " "
_LETTERS = "L"
_DIGIT = "N"
_SIGNS = "S"
_APOSTROPHE = "'"

# The tokenizer configuration that the transitions below implement.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_PRE_TOKEN_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Sentinel for a special token in the transducer input. Valid text never contains a lone surrogate.
_SPECIAL_TOKEN_MARKER = "\ud800"


def check_supported(definition: str) -> None:
    """Raise ValueError unless `WordBpe` can count tokens exactly for the JSON tokenizer `definition`."""
    config = json.loads(definition)
    model = config["model"]
    suffix = config["model"].get("end_of_word_suffix")
    is_supported = (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and model["type"] == "BPE"
        and suffix
        and all(
            {byte, byte + suffix} <= model["vocab"].keys()
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    )
    if not is_supported:
        raise ValueError(
            "Only lower-casing byte-level BPE tokenizers with word ends can be compiled."
        )


class WordBpe:
    """Input encoding and transition function for the transducer. Bytes use the vocabulary's byte-level alphabet."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        self._word_end = model["end_of_word_suffix"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        stems = (token.removesuffix(self._word_end) for token in model["vocab"])
        self._token_starts = {
            stem[:length] for stem in stems for length in range(1, len(stem) + 1)
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._readings: dict[int, list[tuple[str, str]]] = {}

    def encode(self, text: str) -> str:
        """Convert `text` to transducer input: NFC-normalized, with each special token replaced by a sentinel."""
        return _SPECIAL_TOKEN_MARKER.join(
            (
                part
                if unicodedata.is_normalized("NFC", part)
                else normalizers.NFC().normalize_str(part)
            )
            for part in self._specials.split(text)
        )

    def step(self, state: str, symbol: int) -> tuple[str, int]:
        """Consume one symbol and return the next state and the number of tokens finalized."""
        if symbol == ord(_SPECIAL_TOKEN_MARKER):
            return BETWEEN, self._read(state, BETWEEN, "")[1] + 1
        if symbol not in self._readings:
            self._readings[symbol] = [
                _classify_character(char)
                for char in normalizers.Lowercase().normalize_str(chr(symbol))
            ]
        total = 0
        for char_type, char_bytes in self._readings[symbol]:
            state, count = self._read(state, char_type, char_bytes)
            total += count
        return state, total

    def _read(self, state: str, char_type: str, char_bytes: str) -> tuple[str, int]:
        pre_token_type, pending = state[0], state[1:]
        if pre_token_type == _APOSTROPHE:
            return self._read_after_apostrophe(pending, char_type, char_bytes)
        if char_type == pre_token_type and char_type in (_LETTERS, _SIGNS):
            return self._settle(char_type, pending + char_bytes)
        n_finalized = self._count_final(pending)
        return (
            _APOSTROPHE if char_bytes == "'" else char_type
        ) + char_bytes, n_finalized

    def _read_after_apostrophe(
        self, pending: str, char_type: str, char_bytes: str
    ) -> tuple[str, int]:
        candidate = pending + char_bytes
        if candidate in _CONTRACTIONS:
            return BETWEEN, self._count_final(candidate)
        if char_bytes and any(
            contraction.startswith(candidate) for contraction in _CONTRACTIONS
        ):
            return _APOSTROPHE + candidate, 0
        if pending == "'":
            return self._read(_SIGNS + pending, char_type, char_bytes)
        state, count = self._read(_LETTERS + pending[1:], char_type, char_bytes)
        return state, self._count_final("'") + count

    def _settle(self, pre_token_type: str, pending: str) -> tuple[str, int]:
        """Emit the leading tokens that no continuation of the pre-token can change.

        The token covering the last byte must start at a split point where the remaining bytes are a token prefix, and
        the bytes before that point merge independently. If every split point yields the same first token, it is final.
        """
        count = 0
        while pending not in self._token_starts:
            split_points = (
                index
                for index in range(1, len(pending))
                if pending[index:] in self._token_starts
            )
            first_token = self._merge(list(pending[: next(split_points)]))[0]
            if any(
                self._merge(list(pending[:index]))[0] != first_token
                for index in split_points
            ):
                break
            pending, count = pending[len(first_token) :], count + 1
        return pre_token_type + pending, count

    def _count_final(self, pending: str) -> int:
        return (
            len(self._merge([*pending[:-1], pending[-1] + self._word_end]))
            if pending
            else 0
        )

    def _merge(self, tokens: list[str]) -> list[str]:
        get_rank = self._ranks.get
        ranks = [get_rank(pair, math.inf) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < math.inf:
            index = ranks.index(min_rank)
            tokens[index] += tokens.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = get_rank(
                    (tokens[index - 1], tokens[index]), math.inf
                )
            if index < len(ranks):
                ranks[index] = get_rank((tokens[index], tokens[index + 1]), math.inf)
        return tokens


def _classify_character(char: str) -> tuple[str, str]:
    """Return a character's type and byte-level encoding.

    Uses the `tokenizers` library because its Unicode tables differ from Python's.
    """

    def matches(pattern: str) -> bool:
        return not pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(
            char
        )

    if matches(r"\s"):
        return BETWEEN, ""
    ((char_bytes, _),) = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    ).pre_tokenize_str(char)
    return (
        _LETTERS if matches(r"\p{L}") else _DIGIT if matches(r"\p{N}") else _SIGNS
    ), char_bytes
