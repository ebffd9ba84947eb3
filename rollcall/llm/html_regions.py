"""Classify the elements of an HTML page as boilerplate or main content based on the surrounding markup."""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import dropwhile, takewhile

from rollcall.llm.html_blocks import BLOCK_TAGS, Element, Page

# Tag names and class, id and role tokens that identify boilerplate, headers and article content.
_BOILERPLATE_KEYWORDS = frozenset("""
    nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar topbar masthead
    footer foot contentinfo copyright legal disclaimer
    aside sidebar side rail complementary widget widgets related recommended recommendations trending popular teaser
    notice notification alert cookie cookies consent gdpr popup modal overlay dialog
    ad ads advert adverts advertisement advertising adsense banner promo promotion sponsor sponsored
    form search login signup subscribe subscription newsletter share sharing social
    comment comments commentlist reply replies respond responses discussion feedback
    """.split())
_HEADER_KEYWORDS = frozenset(["header", "head"])
_ARTICLE_KEYWORDS = frozenset(["article", "post", "entry", "story"])
_MAIN_CONTENT_KEYWORDS = _ARTICLE_KEYWORDS | {"main", "content"}

# A class such as has-sidebar or tag-social describes the element's state or topic, not its role.
_STATE_CLASS_PATTERN = re.compile(
    r"\S*(?<![A-Za-z])(?:has|with|no|is|tag|category)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PAGE_TAGS = frozenset(["html", "body"])
_CONTAINER_TAGS = _PAGE_TAGS | {"main", "article", "div", "td", "center"}

# Text length counts fully toward its container's score, and with less weight toward the next two ancestors. The score
# is boosted if the container has a main content keyword, contains the title, or contains the lead (the first long
# block after the title).
_ANCESTOR_SHARES = (1.0, 0.5, 0.25)
_NAMED_FACTOR = 3
_TITLED_FACTOR = 3
_LEAD_FACTOR = 1.45
_MIN_LEAD_CHARS = 80
_MAX_STEPS_TO_TITLE = 3
_MIN_PARAGRAPHS = 3


class Regions:
    """The boilerplate (`furniture`) and main content (`main`) elements of a page.

    `is_named` is true if the main container's tag or attributes match a main content keyword.
    """

    def __init__(self, page: Page):
        self._page = page
        self._names = {element: _names(element) for element in page.elements}
        self._named = {
            element
            for element, tokens in self._names.items()
            if tokens & _MAIN_CONTENT_KEYWORDS
        }
        self._containers = _containers(page)
        self.furniture = self._furniture()
        self._titles = (
            _find_headings(page, "h1") - self.furniture
            or _find_headings(page, "h2") - self.furniture
        )
        self._prose = Counter()
        for block in page.blocks:
            if block.element not in self.furniture:
                self._prose[self._containers[block.element]] += block.plain_length
        container = self._main_container()
        self.is_named = container in self._named
        self.main = self._body_of(container)
        if container and self.main.isdisjoint(self._titles):
            self.main.update(self._title_before(container))

    def _furniture(self) -> set[Element]:
        """Return boilerplate elements and their descendants, excluding the article's own header and wrappers."""
        page, text_lengths = self._page, Counter()
        for block in page.blocks:
            text_lengths[block.element] += block.plain_length
        for element in reversed(page.elements):
            text_lengths[element.parent] += text_lengths[element]
        wrappers = _with_ancestors(
            page, {element for element in page.elements if element.tag == "main"}
        )
        for element in _with_ancestors(page, _find_headings(page, "h1")):
            if (
                element.tag == "article"
                or text_lengths[element] > text_lengths[None] / 2
            ):
                wrappers.add(element)
        in_article = _with_descendants(
            page, {element for element in self._named if element.tag == "article"}
        )

        def is_boilerplate(element: Element, tokens: set[str]) -> bool:
            if tokens & _HEADER_KEYWORDS and not (
                tokens & _ARTICLE_KEYWORDS
                or element in in_article
                or element.parent in self._named
            ):
                return True
            return bool(tokens & _BOILERPLATE_KEYWORDS) and element not in wrappers

        return _with_descendants(
            page,
            {
                element
                for element, tokens in self._names.items()
                if is_boilerplate(element, tokens)
            },
        )

    def _main_container(self) -> Element | None:
        """Return the container with the highest text score, expanded to its enclosing article.

        Without an enclosing article, it expands to the nearest main content element, unless it contains the title.
        """
        text_scores = Counter()
        for container, length in self._prose.items():
            for weight, ancestor in zip(
                _ANCESTOR_SHARES, _iter_self_and_ancestors(container)
            ):
                text_scores[ancestor] += weight * length
        in_content = _with_descendants(self._page, self._named)
        title_containers = {self._containers[title] for title in self._titles}
        title_containers.update(
            element for element in self._named if element.tag == "article"
        )
        after_title = dropwhile(
            lambda block: block.element not in self._titles, self._page.blocks
        )
        lead_candidates = (
            block.element
            for block in after_title
            if block.plain_length >= _MIN_LEAD_CHARS
        )
        lead = next(
            (
                element
                for element in lead_candidates
                if element not in self.furniture and element not in self._titles
            ),
            None,
        )

        def score_container(element: Element) -> float:
            boost = (
                _TITLED_FACTOR
                if element in title_containers
                else _LEAD_FACTOR ** (element is self._containers.get(lead))
            )
            return (
                text_scores[element] * _NAMED_FACTOR ** (element in in_content) * boost
            )

        best = max(text_scores, key=score_container, default=None)
        content_ancestors = [
            element
            for element in _iter_self_and_ancestors(best)
            if element in self._named
        ]
        fallback = (
            content_ancestors[0]
            if content_ancestors and best not in title_containers
            else best
        )
        return next(
            (element for element in content_ancestors if element.tag == "article"),
            fallback,
        )

    def _body_of(self, container: Element | None) -> set[Element]:
        """Return all elements in the container and its same-class siblings, since an article may be split across them.

        If the container has no main content keyword and has enough paragraphs of its own, nested div and section
        containers are treated as unrelated content and excluded.
        """
        roots = {container}
        if (
            container
            and container.tag != "article"
            and container.attributes.get("class")
        ):
            roots.update(
                element
                for element in self._prose
                if _sibling_group_key(element) == _sibling_group_key(container)
            )
        body = _with_descendants(self._page, roots)
        direct_blocks = (
            block
            for block in self._page.blocks
            if self._containers[block.element] is container
        )
        if (
            container in self._named
            or sum(block.element.tag == "p" for block in direct_blocks)
            < _MIN_PARAGRAPHS
        ):
            return body
        nested = {
            element
            for element in body - roots
            if self._containers[element] is element
            and element.tag in ("div", "section")
        }
        return body - _with_descendants(self._page, nested)

    def _title_before(self, container: Element) -> list[Element]:
        """Return the last title heading before the container, if it is nearby in the DOM tree."""
        preceding_blocks = takewhile(
            lambda block: block.element not in self.main, self._page.blocks
        )
        headings = [
            block.element for block in preceding_blocks if block.element in self._titles
        ]
        return [
            heading
            for heading in headings[-1:]
            if heading.steps_to(container) <= _MAX_STEPS_TO_TITLE
        ]


def _names(element: Element) -> set[str]:
    if not element.attributes or element.tag in _PAGE_TAGS:
        return {element.tag}
    attribute_values = " ".join(
        element.attributes.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    roles = (name for name in attribute_values if not _STATE_CLASS_PATTERN.match(name))
    return {
        element.tag,
        *(
            token.lower()
            for name in roles
            for token in _NAME_TOKEN_PATTERN.findall(name)
        ),
    }


def _sibling_group_key(element: Element) -> tuple:
    return element.parent, element.tag, element.attributes.get("class")


def _find_headings(page: Page, tag: str) -> set[Element]:
    return {block.element for block in page.blocks if block.element.tag == tag}


def _containers(page: Page) -> dict[Element, Element]:
    """Map each element to its nearest container, which may be itself.

    Text-only sibling divs of the same class are treated as paragraphs rather than containers.
    """
    parents = {element.parent for element in page.elements if element.tag in BLOCK_TAGS}
    leaf_divs = {
        block.element for block in page.blocks if block.element.tag == "div"
    } - parents
    sibling_counts = Counter(
        _sibling_group_key(leaf)
        for leaf in leaf_divs
        if leaf.parent.tag not in _PAGE_TAGS
    )
    containers = {}
    for element in page.elements:
        is_container = element.tag in _CONTAINER_TAGS or (
            element.tag == "section" and element.attributes
        )
        is_paragraph = (
            element in leaf_divs and sibling_counts[_sibling_group_key(element)] > 1
        )
        containers[element] = (
            element if is_container and not is_paragraph else containers[element.parent]
        )
    return containers


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    result = set()
    for element in page.elements:
        if element in elements or element.parent in result:
            result.add(element)
    return result


def _with_ancestors(page: Page, elements: set[Element]) -> set[Element]:
    result = set(elements)
    for element in reversed(page.elements):
        if element in result and element.parent:
            result.add(element.parent)
    return result
