"""Extract the main text of web pages using a minimum graph cut.

A linear classifier scores each block with its log-odds of being content, which sets its capacity from the source or to
the sink. Edges between blocks that are consecutive or close in the element tree penalize labelling them differently.
The minimum cut is the lowest-cost labelling of the whole page (Greig, Porteous and Seheult, 1989), so a short or
link-heavy line inside an article is kept, while an isolated sentence among menus is dropped.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import sanitize_utf8
from rollcall.llm.html_blocks import Block, Page
from rollcall.llm.html_regions import Regions
from rollcall.llm.min_cut import find_source_side

_PROSE_TAGS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6".split())
_SENTENCE_ENDS = ".!?…。！？"
_LONG_BLOCK_CHARS = 500
# Capacities are scaled to integer hundredths to keep the flow computation exact.
_CAPACITY_SCALE = 100


@dataclass(frozen=True)
class BlockCosts:
    """Classifier weights, in log-odds of being content, and penalties for labelling two blocks differently.

    The penalty for consecutive blocks is `adjacency` if they are siblings, and decreases with their tree distance.
    The penalty for a block and its previous sibling with the same tag is `kinship`, whatever lies between them.
    """

    bias: float = -3.0
    length: float = 2.0
    prose_tag: float = 0.5
    ends_sentence: float = 0.5
    link_share: float = -5.0
    in_main: float = 4.5
    beside_named_main: float = -3.0
    in_furniture: float = -12.0
    adjacency: float = 1.2
    kinship: float = 0.6

    def log_odds(self, block: Block, regions: Regions) -> float:
        return (
            self.bias
            + self.length * math.sqrt(min(1.0, block.plain_length / _LONG_BLOCK_CHARS))
            + self.prose_tag * (block.element.tag in _PROSE_TAGS)
            + self.ends_sentence * (block.text[-1] in _SENTENCE_ENDS)
            + self.link_share * block.link_share
            + (
                self.in_main
                if block.element in regions.main
                else self.beside_named_main * regions.is_named
            )
            + self.in_furniture * (block.element in regions.furniture)
        )

    def edges(self, blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
        last_sibling_index = {}
        for index, block in enumerate(blocks):
            if index:
                tree_distance = block.element.steps_to(blocks[index - 1].element)
                yield index - 1, index, self.adjacency * 2 / max(2, tree_distance)
            sibling_key = block.element.parent, block.element.tag
            if sibling_key in last_sibling_index:
                yield last_sibling_index[sibling_key], index, self.kinship
            last_sibling_index[sibling_key] = index


def extract_content_blocks(markup: str, costs: BlockCosts = BlockCosts()) -> list[str]:
    """Return the text of each content block of a page, in document order."""
    page = Page(markup)
    regions = Regions(page)
    terminals = [
        round(_CAPACITY_SCALE * costs.log_odds(block, regions)) for block in page.blocks
    ]
    edges = (
        (a, b, round(_CAPACITY_SCALE * cost)) for a, b, cost in costs.edges(page.blocks)
    )
    return [
        block.text
        for block, is_content in zip(page.blocks, find_source_side(terminals, edges))
        if is_content
    ]


def extract_main_text(
    pages: DataFrame, *, separator: str = "\n", costs: BlockCosts = BlockCosts()
) -> DataFrame:
    """Replace the `html` column of `pages` with `text`, the main content blocks joined by `separator`.

    Removes menus, headers, footers, sidebars, notices, ads, forms, comments, scripts, styles and hidden elements.
    Character references are decoded, and whitespace within a block, including non-breaking spaces, is collapsed.

    Null and empty pages, and pages without main content, produce an empty string. Malformed markup is parsed on a
    best-effort basis, with no limit on page length or nesting depth. Rows are processed independently, so duplicates
    and nulls in other columns pass through. An existing `text` column is overwritten. Empty input gives empty output.
    """

    @F.arrow_udf("string")
    def extract_text(markups: pa.Array) -> pa.Array:
        return pa.array(
            (
                separator.join(extract_content_blocks(markup.as_py(), costs))
                for markup in markups
            ),
            markups.type,
        )

    return pages.withColumn("text", extract_text(sanitize_utf8("html"))).drop("html")
