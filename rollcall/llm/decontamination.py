"""Find documents that contain a benchmark item, either verbatim or with minor edits.

The benchmark is a DataFrame with an integer `item_id` and a `text` column. It is indexed in bounded-size blocks, and
each block is broadcast for one scan of the corpus, so the search never shuffles documents.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rollcall.llm.batches import slice_batches
from rollcall.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    join_annotations,
    sanitize_utf8,
)
from rollcall.llm.edit_matching import EditMatcher
from rollcall.operators.ordered import with_range_slices, with_preceding_aggregate
from rollcall.workspace import materialize

_LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, distance long"
_LEAKS_ARROW_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int64()}))


@dataclass(frozen=True)
class LeakRule:
    """Criteria for deciding whether a document contains a benchmark item.

    Both texts are lowercased and their whitespace is collapsed. Some substring of the document must then match the
    whole item with at most `error_rate` edits per item character. Items shorter than `min_item_chars` are ignored
    because they would match by chance. `block_chars` limits the item text per index and doesn't affect results.

    If `passage_chars` is set, matching a passage of that length is enough, which suits long items that may leak only
    in part. Passages overlap by 50%, so any excerpt 1.5 times their length contains a full passage. They make the
    index up to three times as large.
    """

    error_rate: float = 0.1
    min_item_chars: int = 20
    block_chars: int = 1_000_000
    passage_chars: int | None = None

    def __post_init__(self):
        if (
            not 0 <= self.error_rate < 1
            or self.min_item_chars < 1
            or self.block_chars < 1
        ):
            raise ValueError(
                "The error rate must be at least 0 and below 1, and the sizes must be positive."
            )
        if self.passage_chars is not None and self.passage_chars < self.min_item_chars:
            raise ValueError(
                "A passage must be at least as long as the shortest item that counts."
            )

    def patterns(self, item: str) -> list[str]:
        """Return the search patterns: the full item, plus its passages if it is longer than `passage_chars`."""
        length = self.passage_chars
        if length is None or len(item) <= length:
            return [item]
        starts = [*range(0, len(item) - length, (length + 1) // 2), len(item) - length]
        return [item, *(item[start : start + length] for start in starts)]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the document key, `item_id` and edit `distance` for each row of `docs` and each item it contains."""
    return _find_leaks_in_blocks(docs, _split_benchmark(benchmark, rule), rule)


def report_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, and `leaks`, a sorted array of (`item_id`, `distance`).

    Null and empty texts are never contaminated, and long texts are searched in full. Null, empty and short items match
    nothing, duplicate items count once, and a null `item_id` is reported as null. Duplicate rows and rows with null
    IDs each get a result. Other columns are ignored. An empty benchmark flags nothing, and an empty corpus returns an
    empty result.
    """
    leak_list = F.sort_array(F.collect_set(F.struct("item_id", "distance"))).alias(
        "leaks"
    )
    leaks_by_doc = materialize(
        find_leaks(docs, benchmark, rule).groupBy(*DOCUMENT_KEY).agg(leak_list)
    )
    keys = docs.select(*document_key())
    return join_annotations(keys, leaks_by_doc, "left", weight=F.size("leaks")).select(
        keys["doc_id"],
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows of `docs` that `report_leaks` flags as contaminated, preserving all columns.

    The first block is applied as a filter during the scan, so a single-block benchmark needs one scan and no join,
    regardless of how many documents are contaminated.
    """
    blocks = _split_benchmark(benchmark, rule)
    if not blocks:
        return docs
    with _leak_search_expr(blocks[0], rule) as leaks:
        filtered = docs.where(F.size(leaks) == 0)
    return (
        join_annotations(
            filtered, _find_leaks_in_blocks(docs, blocks[1:], rule), "left_anti"
        )
        if blocks[1:]
        else filtered
    )


def _split_benchmark(benchmark: DataFrame, rule: LeakRule) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_utf8().alias("text")
    ).distinct()
    order = ["item_id", "text"]
    with_offsets = with_preceding_aggregate(
        with_range_slices(items, order),
        "before",
        "sum",
        F.length("text"),
        keys=[],
        order=order,
    )
    blocked = materialize(
        with_offsets.select(
            *order, F.floor(F.zeroifnull("before") / rule.block_chars).alias("block")
        )
    )
    return [
        blocked.where(F.col("block") == block)
        for (block,) in sorted(blocked.select("block").distinct().collect())
    ]


def _find_leaks_in_blocks(
    docs: DataFrame, blocks: Sequence[DataFrame], rule: LeakRule
) -> DataFrame:
    matches = docs.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)
    for block in blocks:
        with _leak_search_expr(block, rule) as leaks:
            # Use the expression directly: with a named column, Spark would infer a filter that repeats the search.
            matches = matches.unionByName(
                materialize(docs.select(*document_key(), F.inline(leaks)))
            )
    return matches


def _normalize_text(text: str) -> str:
    return " ".join(text.lower().split())


@contextmanager
def _leak_search_expr(block: DataFrame, rule: LeakRule) -> Iterator[Column]:
    """Yield an expression that lists (`item_id`, `distance`) for each item of `block` found in a row's text."""
    normalized_items = (
        (row.item_id, _normalize_text(row.text)) for row in block.collect()
    )
    items = [
        (item_id, text)
        for item_id, text in normalized_items
        if len(text) >= rule.min_item_chars
    ]
    # Workers cache broadcast values across tasks, so each worker reuses its lazily built index.
    broadcast_index = block.sparkSession.sparkContext.broadcast(_ItemIndex(items, rule))

    @F.arrow_udf(from_arrow_type(_LEAKS_ARROW_TYPE))
    def search_leaks(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            [
                leaks
                for batch in batches
                for leaks in broadcast_index.value.leaks(batch["text"].to_pylist())
            ],
            _LEAKS_ARROW_TYPE,
        )

    try:
        yield (
            search_leaks(sanitize_utf8())
            if items
            else F.array().cast(from_arrow_type(_LEAKS_ARROW_TYPE))
        )
    finally:
        broadcast_index.unpersist()


class _ItemIndex:
    """Search index over the items of one block, built lazily on first use."""

    def __init__(self, items: Sequence[tuple[int | None, str]], rule: LeakRule):
        self._item_ids = [item_id for item_id, _ in items]
        self._error_rate = rule.error_rate
        self._patterns = [
            (item_idx, pattern)
            for item_idx, (_, text) in enumerate(items)
            for pattern in rule.patterns(text)
        ]

    def leaks(self, texts: Sequence[str]) -> list[list[tuple[int | None, int]]]:
        """Return, for each text, the ID of every matching item and the minimum edit distance over its patterns."""
        distances = [{} for _ in texts]
        for (text_idx, pattern_idx), distance in self._matcher.search(
            [_normalize_text(text) for text in texts]
        ).items():
            item_idx, _ = self._patterns[pattern_idx]
            distances[text_idx][item_idx] = min(
                distance, distances[text_idx].get(item_idx, distance)
            )
        return [
            [
                (self._item_ids[item_idx], distance)
                for item_idx, distance in matches.items()
            ]
            for matches in distances
        ]

    @cached_property
    def _matcher(self) -> EditMatcher:
        patterns = [pattern for _, pattern in self._patterns]
        return EditMatcher(
            patterns, [int(len(pattern) * self._error_rate) for pattern in patterns]
        )
