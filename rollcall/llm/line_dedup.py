"""Deduplicate sequences of lines across a corpus.

Each sliding window of consecutive lines is hashed to 128 bits. Only the first occurrence of a window is kept, ordered
by `doc_id` and then by position. Later occurrences are merged into line ranges, which are then removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import (
    DOCUMENT_KEY,
    WHITESPACE,
    WORD_PATTERN,
    document_key,
    join_annotations,
    qualify_columns,
    unique_column_name,
    text_or_empty,
)
from rollcall.operators.groups import filter_duplicate_keys
from rollcall.operators.parsing import with_column_no_pushdown
from rollcall.workspace import materialize

_RANGES_TYPE = "array<struct<start:int,end:int>>"


def find_repeated_line_ranges(docs: DataFrame, window: int = 3) -> DataFrame:
    """Return the key of each document with duplicate lines, and the sorted, disjoint line `ranges` to remove from it.

    Lines are split on line feeds and indexed from 0; a range's `end` is exclusive. Lines are trimmed before comparison.
    Blank lines are skipped when building windows, but are removed along with a duplicate window that spans them.
    """
    if window < 1:
        raise ValueError("A window needs at least one line.")
    position = F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), *DOCUMENT_KEY, "start"
    )
    windows = materialize(_windows(docs, window))
    duplicates = filter_duplicate_keys(
        windows,
        ["high", "low"],
        F.min(position).alias("first"),
        spread_by=["text_hash", "start"],
    )
    return materialize(
        duplicates.filter(position != F.col("first"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("covered"))
        .select(*DOCUMENT_KEY, _merge_ranges(F.col("covered")).alias("ranges"))
    )


def report_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_lines`, `n_removed` and the removed `ranges`.

    Duplicate windows within a single text also count. Texts with fewer than `window` non-blank lines, including null
    and empty texts, are unchanged, and long texts are not truncated. Rows with the same id and text count as one
    occurrence and get the same result. Null ids sort last, and ties on id are broken by text hash.
    Other columns are ignored, and an empty corpus gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    annotated, ranges = _with_ranges(texts, window)
    ranges_or_empty = F.coalesce(ranges, F.array().cast(_RANGES_TYPE))
    n_lines = F.when(text_or_empty() == "", 0).otherwise(F.size(F.split("text", "\n")))
    n_removed = F.aggregate(
        ranges_or_empty,
        F.lit(0),
        lambda acc, line_range: acc + line_range["end"] - line_range["start"],
    )
    return annotated.select(
        texts["doc_id"],
        _remove_line_ranges(texts["text"], ranges).alias("text"),
        n_lines.cast("long").alias("n_lines"),
        n_removed.cast("long").alias("n_removed"),
        ranges_or_empty.alias("ranges"),
    )


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, length_column: str | None = None
) -> DataFrame:
    """Deduplicate lines as in `report_repeated_lines`, dropping documents that lose all their words as a result.

    If `docs` has `length_column`, it is set to the new length in code points for each shortened text.
    """
    annotated, ranges = _with_ranges(docs, window)
    temp_column = unique_column_name(annotated, "remaining")
    remaining_text = F.col(temp_column)
    replacements = {"text": remaining_text}
    if length_column in docs.columns:
        replacements[length_column] = F.when(
            ranges.isNull(), docs[length_column]
        ).otherwise(F.length(remaining_text))
    deduplicated = with_column_no_pushdown(
        annotated, temp_column, _remove_line_ranges(docs["text"], ranges)
    )
    return deduplicated.filter(
        ranges.isNull() | remaining_text.rlike(WORD_PATTERN)
    ).select(*qualify_columns(docs, **replacements))


def _with_ranges(docs: DataFrame, window: int) -> tuple[DataFrame, Column]:
    annotations = find_repeated_line_ranges(docs, window)
    return (
        join_annotations(docs, annotations, "left", weight=F.size("ranges")),
        annotations["ranges"],
    )


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window, with its document key, line range (`start`, `end`) and hash halves (`high`, `low`)."""

    def index_and_trim(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("number"), F.btrim(line, F.lit(WHITESPACE)).alias("content")
        )

    def hash_window(_: Column, start: Column) -> Column:
        lines = [F.col("lines")[start + offset] for offset in range(window)]
        contents = [line["content"] for line in lines]
        return F.struct(
            F.xxhash64(F.lit(0), *contents).alias("high"),
            F.xxhash64(F.lit(1), *contents).alias("low"),
            lines[0]["number"].alias("start"),
            (lines[-1]["number"] + 1).alias("end"),
        )

    non_blank_lines = F.filter(
        F.transform(F.split(text_or_empty(), "\n"), index_and_trim),
        lambda line: line["content"] != "",
    )
    window_starts = F.slice(
        "lines", 1, F.greatest(F.size("lines") - (window - 1), F.lit(0))
    )
    doc_lines = docs.select(*document_key(), non_blank_lines.alias("lines"))
    return doc_lines.select(
        *DOCUMENT_KEY, F.inline(F.transform(window_starts, hash_window))
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both their starts and their ends must be in ascending order."""
    starts = F.filter(
        ranges,
        lambda current, i: F.coalesce(
            F.get(ranges, i - 1)["end"] < current["start"], F.lit(True)
        ),
    )
    ends = F.filter(
        ranges,
        lambda current, i: F.coalesce(
            current["end"] < F.get(ranges, i + 1)["start"], F.lit(True)
        ),
    )
    return F.zip_with(
        starts,
        ends,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    """Remove the lines in `ranges` from `text`. If `ranges` is null, the text is unchanged."""

    def build_mask_segment(line_range: Column, i: Column) -> Column:
        n_kept = line_range["start"] - F.coalesce(F.get(ranges, i - 1)["end"], F.lit(0))
        return F.concat(
            F.array_repeat(F.lit(False), n_kept),
            F.array_repeat(F.lit(True), line_range["end"] - line_range["start"]),
        )

    removal_mask = F.flatten(F.transform(ranges, build_mask_segment))
    lines = F.zip_with(
        F.split(text, "\n"),
        removal_mask,
        lambda line, is_removed: F.when(~is_removed.eqNullSafe(True), line),
    )
    return F.when(ranges.isNull(), text).otherwise(F.array_join(lines, "\n"))
