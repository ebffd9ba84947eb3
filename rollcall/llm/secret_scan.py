"""Detect credentials in text, using regex patterns for known formats and randomness tests for the rest.

The scan is a single column expression, so it needs no shuffle and also works on streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import bind, text_or_empty
from rollcall.llm.randomness import benjamini_hochberg, non_random_p_value
from rollcall.operators.parsing import with_column_no_pushdown


@dataclass(frozen=True)
class SecretPattern:
    """A `regex` whose capture `group` holds the secret.

    The group must end where the full match ends. Secrets shorter than `min_length` are dropped.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


# Known secret formats: a value assigned to a credential-like name, a cloud access key, and a long hexadecimal string.
KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

RANDOM_KIND = "random"

_MATCHES_TYPE = "array<struct<start:int,end:int,value:string,match_start:int>>"


def find_secrets(
    docs: DataFrame,
    *,
    patterns: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS,
    min_length: int = 16,
    min_effect: float = 0.9,
    false_discovery_rate: float = 0.05,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans` as (`kind`, `start`, `end`), sorted by start, then pattern order.

    Offsets are 0-based code points, and `end` is exclusive. Each pattern yields its leftmost non-overlapping matches;
    spans of different kinds may overlap. In addition, every run of at least `min_length` base64 or base64url characters
    not already reported by a pattern is tested with `rollcall.llm.randomness`. Runs that are significant at the
    per-document `false_discovery_rate` become spans of kind `random`.

    By default, a pattern's span covers only the secret. With `whole_matches` it covers the full match, so an
    assignment starts at its name. This option does not affect which secrets are found.

    Null and empty texts have no spans, and long texts are not truncated. Rows are scanned independently, so null ids
    and duplicate rows pass through. Other columns are ignored, and an empty corpus returns an empty result.
    """
    text = F.col("text")
    kinds = F.lit([pattern.kind for pattern in patterns] + [RANDOM_KIND])

    def to_ranked_spans(matches: Column, rank: int) -> Column:
        start_field = (
            "match_start" if whole_matches and rank < len(patterns) else "start"
        )
        return F.transform(
            matches,
            lambda m: F.struct(m[start_field].alias("start"), F.lit(rank), m["end"]),
        )

    def label_span(span: Column) -> Column:
        return F.struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    def score_token(token: Column) -> Column:
        p = non_random_p_value(token["value"], min_effect)
        return F.struct(
            p.alias("p"), token["start"].alias("start"), token["end"].alias("end")
        )

    def build_spans(known: Column) -> Column:
        tokens = _find_matches(
            text, SecretPattern(RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{min_length},}}")
        )
        random_matches = benjamini_hochberg(
            F.transform(_exclude_known_matches(tokens, F.flatten(known)), score_token),
            false_discovery_rate,
        )
        matches_by_rank = [
            *(known[rank] for rank in range(len(patterns))),
            random_matches,
        ]
        spans = F.concat(
            *(
                to_ranked_spans(matches, rank)
                for rank, matches in enumerate(matches_by_rank)
            )
        )
        return F.transform(
            F.sort_array(spans.cast("array<struct<start:int,rank:int,end:int>>")),
            label_span,
        )

    by_pattern = F.array(*(_find_matches(text, pattern) for pattern in patterns)).cast(
        f"array<{_MATCHES_TYPE}>"
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return with_column_no_pushdown(texts, "spans", bind(by_pattern, build_spans)).drop(
        "text"
    )


def _find_matches(text: Column, pattern: SecretPattern) -> Column:
    """Return the `start`, `end` and `value` of each secret matching `pattern`, and the full match's `match_start`.

    Spark does not return match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def compute_offsets(values: Column, full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern.regex), 1, F.size(values))
        ends = bind(
            F.zip_with(
                gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            _prefix_sums,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                end - F.length(values[i]),
                end,
                values[i],
                end - F.length(full_matches[i]),
            ),
        )

    def locate_matches(values: Column) -> Column:
        full_matches = (
            F.regexp_extract_all(text, F.lit(pattern.regex), 0)
            if pattern.group
            else values
        )
        located = bind(full_matches, lambda matched: compute_offsets(values, matched))
        return F.when(F.size(values) > 0, located.cast(_MATCHES_TYPE)).otherwise(
            F.array().cast(_MATCHES_TYPE)
        )

    matches = bind(
        F.regexp_extract_all(text, F.lit(pattern.regex), pattern.group), locate_matches
    )
    return F.filter(
        matches, lambda match: match["end"] - match["start"] >= pattern.min_length
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending to an array is quadratic in the number of matches."""

    def add_shifted(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    exponents = F.sequence(F.lit(0), F.log2(F.size(numbers)).cast("int"))
    return F.aggregate(
        F.transform(exponents, lambda n: F.pow(2, n).cast("int")), numbers, add_shifted
    )


def _exclude_known_matches(matches: Column, known: Column) -> Column:
    """Return the `matches` not in `known`. Sorts both together because `array_except` compares all pairs of structs."""

    def tag_matches(items: Column, is_new: bool) -> Column:
        secrets = F.transform(items, lambda match: match.dropFields("match_start"))
        return F.transform(
            secrets,
            lambda match: F.struct(match.alias("match"), F.lit(is_new).alias("is_new")),
        )

    def filter_new(merged: Column) -> Column:
        return F.filter(
            merged,
            lambda m, i: m["is_new"]
            & ~m["match"].eqNullSafe(F.get(merged, i - 1)["match"]),
        )

    return bind(
        F.sort_array(F.concat(tag_matches(known, False), tag_matches(matches, True))),
        filter_new,
    )["match"]
