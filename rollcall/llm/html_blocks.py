"""Parse possibly malformed HTML into blocks of visible text, each with its position in the element tree."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Tag categories: block-level (split the text), raw text (contain no markup), ignored (no prose) and void (no content).
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. In addition, any block-level tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE) for tag in _RAW_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An element that affects text extraction. Descendants inherit `is_link` and `is_silent` (text is discarded)."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    depth: int = 0
    is_link: bool = False
    is_silent: bool = False

    def steps_to(self, other: "Element") -> int:
        """Return the path length to another element in the same tree."""
        node, distance = self, 0
        while node is not other:
            node, other = (
                (node.parent, other)
                if node.depth > other.depth
                else (node, other.parent)
            )
            distance += 1
        return distance


@dataclass(slots=True)
class Block:
    """Decoded, whitespace-normalized text with its enclosing block element and its link density."""

    text: str
    element: Element
    link_share: float

    @property
    def plain_length(self) -> float:
        return len(self.text) * (1 - self.link_share)


class Page:
    """A parsed page, with its `blocks` in document order and its `elements` ordered parents first."""

    def __init__(self, markup: str):
        self.elements = [Element("html", {}, None)]
        self.blocks: list[Block] = []
        self._current, self._open_blocks, self._n_open = (
            self.elements[0],
            self.elements[:],
            Counter(),
        )
        self._texts, self._link_chars = [], 0

        pos = 0
        while match := _MARKUP_PATTERN.search(markup, pos):
            self._add_text(markup[pos : match.start()])
            pos, (closing_slash, name, attributes) = match.end(), match.groups()
            if not name:
                continue
            tag = name.lower()
            if tag == "br":
                self._add_text(" ")
            elif closing_slash:
                self._close(tag)
            elif tag not in _RAW_END_TAG_PATTERNS:
                self._open(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = _RAW_END_TAG_PATTERNS[tag].search(markup, pos)
                pos = end_match.end() if end_match else len(markup)
        self._add_text(markup[pos:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._current.is_silent:
            # Truncate numeric character references, since Python refuses to parse integers with thousands of digits.
            # Any eight-digit value is already outside the Unicode range.
            text = (
                html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._texts.append(text)
            if self._current.is_link:
                self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(
                        text,
                        self._open_blocks[-1],
                        min(1.0, self._link_chars / len(text)),
                    )
                )
            self._texts, self._link_chars = [], 0

    def _open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        elif tag == "a":
            self._close(tag)
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and raw_attributes.endswith("/")):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        is_link = tag == "a" and "href" in attributes
        is_ignored = tag in _IGNORED_TAGS or _is_hidden(attributes)
        # Other inline elements need no tracking, unless their end tag would otherwise close a tracked element.
        if is_block or is_link or is_ignored or self._n_open[tag]:
            parent = self._current
            self._current = Element(
                tag,
                attributes,
                parent,
                parent.depth + 1,
                is_link or parent.is_link,
                is_ignored or parent.is_silent,
            )
            self.elements.append(self._current)
            self._n_open[tag] += 1
            if is_block:
                self._open_blocks.append(self._current)

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            if self._current is self._open_blocks[-1]:
                self._end_block()
                self._open_blocks.pop()
            self._n_open[self._current.tag] -= 1
            self._current = self._current.parent


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
