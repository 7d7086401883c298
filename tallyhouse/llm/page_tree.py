"""Parse a web page into elements and text nodes, tolerating malformed tag nesting."""

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr"
        " legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
# Maps a start tag to the open blocks it implicitly closes (their end tags are optional). Any block closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
DOCUMENT_TAGS = frozenset(("html", "head", "body"))


@dataclass
class Element:
    """An HTML element, indexed in document order. Its descendants follow it, up to index ``stop`` (exclusive)."""

    tag: str
    attributes: dict[str, str | None]
    parent: int
    block: int
    stop: int = 0


class PageTree(HTMLParser):
    """A parsed page, with all ``elements`` under a single body root.

    ``texts`` holds (element index, line number, decoded text) tuples. Block boundaries and ``<br>`` start a new line.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body", {}, parent=0, block=0)]
        self.texts: list[tuple[int, int, str]] = []
        self._current = 0
        self._line = 0
        self._open = Counter()
        # Browsers treat a marked section as a comment, but some HTMLParser versions reject it.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        self._close_through(0)

    def numbers_of(self, *tags: str) -> list[int]:
        """Return the indices of the elements with any of the given tags, in document order."""
        return [
            index for index, element in enumerate(self.elements) if element.tag in tags
        ]

    def holds(self, index: int, sorted_indices: list[int]) -> bool:
        """Return whether the element at ``index`` is or contains any of the elements in ``sorted_indices``."""
        return bisect_left(sorted_indices, index) < bisect_left(
            sorted_indices, self.elements[index].stop
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS:
            while (
                open_tag := self.elements[
                    block := self.elements[self._current].block
                ].tag
            ) == "p" or (open_tag in IMPLIED_END_TAGS.get(tag, ())):
                self._close_through(block)
        self._line += tag in BLOCK_TAGS or tag == "br"
        index = len(self.elements)
        block = index if tag in BLOCK_TAGS else self.elements[self._current].block
        self.elements.append(
            Element(tag, dict(attrs), self._current, block, stop=index + 1)
        )
        if tag not in VOID_TAGS:
            self._current = index
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._line += tag in ("p", "br")
        if self._open[tag]:
            index = self._current
            while self.elements[index].tag != tag:
                index = self.elements[index].parent
            self._close_through(index)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        self.texts.append((self._current, self._line, data))

    def _close_through(self, index: int) -> None:
        """Close the open element at ``index`` and all of its open descendants."""
        while True:
            closed_index = self._current
            element = self.elements[self._current]
            element.stop, self._current = len(self.elements), element.parent
            self._open[element.tag] -= 1
            self._line += element.tag in BLOCK_TAGS
            if closed_index == index:
                return
