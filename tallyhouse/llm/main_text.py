"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Prose has many characters per tag and little link text. Each element gets a density score on that basis, and the
container with the highest sum of child densities is the core of the page. The minimum density on the path from the core
to the body is the threshold for including other regions. Boilerplate that can be identified from the markup is removed
before scoring, because cookie notices and user comments can be as dense as an article.
"""

import math
from bisect import bisect_left
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import map_text_slices
from tallyhouse.llm.page_roles import (
    HEADER_WORDS,
    is_boilerplate,
    is_landmark,
    get_name_tokens,
    find_article_starts,
    find_boilerplate_candidates,
)
from tallyhouse.llm.page_tree import CONTAINER_TAGS, HEADING_TAGS, PageTree

# An element inside the article is a menu or teaser if it reaches both this link count and this link-text ratio.
MIN_MENU_LINKS = {"div": 1, "section": 1, "p": 2, "td": 2, "ul": 2, "ol": 2}
MENU_LINK_RATIO = 0.8
# Minimum length, or size relative to the core, for prose to count as an article or part of one.
MIN_ARTICLE_CHARS = 200
MIN_PART_RATIO = 1 / 3


def extract_main_text(
    pages: DataFrame, *, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add or replace ``text_col`` with the article text of each full HTML page, one block per line.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only pages
    produce an empty string. Unclosed tags and arbitrarily deep nesting are supported. Density ties for the core go to
    an article or main element, then to the first region. All rows, including duplicates, and all other columns are
    preserved.
    """
    return pages.withColumn(
        text_col, map_text_slices(_extract_main_text_batch, "string", html_col)
    )


def _extract_main_text_batch(pages: list[bytes]) -> pa.Array:
    return pa.array(
        [
            TextDensities(PageTree(page.decode(errors="replace"))).main_text()
            for page in pages
        ],
        pa.string(),
    )


class TextDensities:
    """Subtree counts, text density and sum of child densities for each element of a page, excluding boilerplate."""

    def __init__(self, page: PageTree):
        self._page, self._elements = page, page.elements
        self._shown = [True] * len(page.elements)
        self._hide_furniture()
        self._hide_replies()
        self._with_text = [
            idx for idx, direct_chars in enumerate(self._loose) if direct_chars
        ]
        self.density = [self._composite(idx) for idx in range(len(page.elements))]
        self.density_sum, self._prose = [0.0] * len(page.elements), self._loose.copy()
        for idx, element in enumerate(page.elements[1:], 1):
            self.density_sum[element.parent] += self.density[idx]
            if element.tag not in CONTAINER_TAGS and element.tag not in (
                "h1",
                "ol",
                "table",
                "ul",
            ):
                self._prose[element.parent] += self._chars[idx] - self._link_chars[idx]
        for idx, direct_chars in enumerate(self._loose):
            if direct_chars and page.elements[idx].tag in CONTAINER_TAGS:
                self.density_sum[idx] += self._formula(direct_chars, 1, 0, 0)

    def main_text(self) -> str:
        best_containers = self._best_containers()
        core = self._core(best_containers[0])
        headline = self._headline_of(core)
        ancestors = self._frames(core, headline)
        selected = [False] * len(self._elements)
        for idx in self._regions(best_containers, core, headline) + self._short_parts(
            best_containers, core, headline, ancestors
        ):
            selected[idx] = True
        for idx, element in enumerate(self._elements):
            selected[idx] = (selected[idx] or selected[element.parent]) and self._shown[
                idx
            ]
            selected[idx] = selected[idx] and not self._is_menu(idx)
        for idx in ancestors.keys() - {0}:
            selected[idx] = True
        lines = groupby(
            (text for text in self._page.texts if selected[text[0]]),
            key=lambda text: text[1],
        )
        blocks = (
            " ".join("".join(text for _, _, text in line).split()) for _, line in lines
        )
        return "\n".join(filter(None, blocks))

    def _regions(
        self, best_containers: list[int | None], core: int, headline: list[int]
    ) -> list[int]:
        """Return the core, its headline and any other article parts reachable from the body via dense elements."""
        path = set(self._path(core))
        threshold = min(self.density[idx] for idx in path)

        regions, idx = [core, *headline], 0
        while idx < len(self._elements):
            if self.density[idx] < threshold or best_containers[idx] is None:
                idx = self._elements[idx].stop
                continue
            candidate = best_containers[idx]
            parent_on_path = self._elements[idx].parent in path
            if self._elements[candidate].stop > min(
                headline, default=0
            ) and self._continues(candidate, core, parent_on_path):
                regions.append(candidate)
            idx += 1
        return regions

    def _core(self, densest: int) -> int:
        """Return the main content container, normally the one with the highest density sum.

        If that container only wraps other containers, such as a comment list, prefer the prose under the headline,
        unless both are in the same article element.
        """
        headlines = self._headlines()
        nearest_headline = [i for i in headlines if i < self._elements[densest].stop][
            -1:
        ] or headlines[:1]
        articles = (
            i for i in self._path(densest) if self._elements[i].tag == "article"
        )
        if (
            not nearest_headline
            or self._is_prose(densest)
            or any(self._page.holds(i, nearest_headline) for i in articles)
        ):
            return densest
        candidate = next(
            i
            for i in self._path(nearest_headline[0])
            if self._elements[i].tag in CONTAINER_TAGS
        )
        is_substantial = self._prose[candidate] >= min(
            MIN_ARTICLE_CHARS, MIN_PART_RATIO * self._chars[densest]
        )
        return (
            candidate
            if is_substantial and self._prose[candidate] > self._prose[densest]
            else densest
        )

    def _continues(self, idx: int, core: int, parent_on_path: bool) -> bool:
        """Check if a dense container continues the article: same tag and class as the core, or substantial nearby prose."""
        element = self._elements[idx]
        core_element = self._elements[core]
        matches_core = self._are_alike(idx, core)
        if matches_core and element.attributes.get("class"):
            return True
        is_substantial = (
            self._is_prose(idx)
            and self.density_sum[idx] >= MIN_PART_RATIO * self.density_sum[core]
        )
        is_nearby = (matches_core and element.parent == core_element.parent) or (
            parent_on_path and self._prose[idx] >= MIN_ARTICLE_CHARS
        )
        return bool(idx) and is_substantial and is_nearby

    def _frames(self, core: int, headline: list[int]) -> dict[int, int]:
        """Map each ancestor of the core, up to the one containing the headline, to its child on the path to the core.

        If there is no headline, only the core's parent is included.
        """
        path_children = [
            idx for idx in self._path(core)[:-1] if not self._page.holds(idx, headline)
        ]
        return {
            self._elements[idx].parent: idx
            for idx in (path_children if headline else path_children[:1])
        }

    def _short_parts(
        self,
        best_containers: list[int | None],
        core: int,
        headline: list[int],
        ancestors: dict[int, int],
    ) -> list[int]:
        """Find intros, conclusions and short sections near the core, which score low because density grows with length."""
        parts = []
        child_on_path = {self._elements[core].parent: core} | ancestors
        for idx, element in enumerate(self._elements[1:], 1):
            if child_on_path.get(element.parent, idx) == idx or element.stop <= min(
                headline, default=0
            ):
                continue
            is_section = element.tag == "section" or element.attributes.get("class")
            if is_section and self._are_alike(idx, child_on_path[element.parent]):
                parts.append(idx)
            elif (
                element.parent in ancestors
                and (element.parent or idx < core)
                and element.tag != "article"
            ):
                if best_containers[idx] is None:
                    is_part = element.tag != "a" or self._loose[element.parent]
                else:
                    is_text_dense = self._chars_per_tag(
                        idx
                    ) >= MIN_PART_RATIO * self._chars_per_tag(core)
                    is_part = is_text_dense and self._is_prose(best_containers[idx])
                if is_part:
                    parts.append(idx)
        return parts

    def _are_alike(self, idx: int, other_idx: int) -> bool:
        element = self._elements[idx]
        other = self._elements[other_idx]
        return element.tag == other.tag and element.attributes.get(
            "class"
        ) == other.attributes.get("class")

    def _is_prose(self, idx: int) -> bool:
        return self._prose[idx] > MIN_PART_RATIO * self._chars[idx]

    def _chars_per_tag(self, idx: int) -> float:
        return (self._chars[idx] - self._link_chars[idx]) / max(self._tags[idx], 1)

    def _headline_of(self, core: int) -> list[int]:
        """Find the last h1 before the end of the core, falling back to a lower-level heading.

        Site titles next to a navigation menu are skipped. If the core is inside a landmark that starts with a heading,
        headings outside that landmark are ignored.
        """
        landmarks = (
            idx for idx in self._path(core) if is_landmark(self._elements[idx])
        )
        search_root = next((idx for idx in landmarks if self._opening_heading(idx)), 0)
        for idx in reversed(self._headlines()):
            parent = self._elements[idx].parent
            is_next_to_menu = (
                self._links[parent] > 2
                and 2 * self._link_chars[parent] > self._chars[parent]
            )
            if search_root <= idx < self._elements[core].stop and (
                self._page.holds(parent, [core]) or not is_next_to_menu
            ):
                return [idx]
        if search_root:
            return self._opening_heading(search_root)
        siblings = [
            i
            for i in range(1, core)
            if self._elements[i].parent == self._elements[core].parent
        ]
        return [
            i for i in siblings[-1:] if self._elements[i].tag in HEADING_TAGS
        ] or self._opening_heading(core)

    def _opening_heading(self, idx: int) -> list[int]:
        """Return the heading within an element that contains the element's first text, if there is one."""
        pos = bisect_left(self._with_text, idx)
        blocks = (self._elements[i].block for i in self._with_text[pos : pos + 1])
        return [
            i
            for i in blocks
            if self._elements[i].tag in HEADING_TAGS and self._page.holds(idx, [i])
        ]

    def _headlines(self) -> list[int]:
        return [
            i
            for i, element in enumerate(self._elements)
            if element.tag == "h1" and self.density[i]
        ]

    def _path(self, idx: int) -> list[int]:
        """Return the indices of an element and its ancestors, up to the body."""
        path = [idx]
        while path[-1]:
            path.append(self._elements[path[-1]].parent)
        return path

    def _best_containers(self) -> list[int | None]:
        """Return the container with the highest density sum in each element's subtree, preferring landmarks on ties."""
        landmark_flags = [is_landmark(element) for element in self._elements]
        best = [
            i if e.tag in CONTAINER_TAGS or landmark_flags[i] else None
            for i, e in enumerate(self._elements)
        ]
        for idx in range(len(best) - 1, 0, -1):
            if best[idx] is not None:
                candidates = {best[idx], best[parent := self._elements[idx].parent]} - {
                    None
                }
                best[parent] = max(
                    candidates,
                    key=lambda i: (self.density_sum[i], landmark_flags[i], -i),
                )
        return best

    def _count(self) -> None:
        size = len(self._elements)
        self._loose = [0] * size
        for idx, _, text in self._page.texts:
            if self._shown[idx]:
                self._loose[idx] += len(text.strip())
        self._chars, self._tags, self._link_chars, self._links = (
            self._loose.copy(),
            [0] * size,
            [0] * size,
            [0] * size,
        )
        for idx in range(size - 1, 0, -1):
            if self._shown[idx]:
                parent = self._elements[idx].parent
                is_link = self._elements[idx].tag == "a"
                if is_link:
                    self._link_chars[idx] = self._chars[idx]
                self._chars[parent] += self._chars[idx]
                self._tags[parent] += self._tags[idx] + 1
                self._link_chars[parent] += self._link_chars[idx]
                self._links[parent] += self._links[idx] + is_link

    def _hide_furniture(self) -> None:
        """Hide boilerplate, keeping candidates that contain an article start and most of the remaining text."""
        article_starts = find_article_starts(self._page)
        candidates = find_boilerplate_candidates(self._page)
        possible_wrappers = {
            idx for idx in candidates if self._page.holds(idx, article_starts)
        }
        self._hide(
            {i for i, element in enumerate(self._elements) if is_boilerplate(element)}
            | (candidates - possible_wrappers)
        )
        if non_wrappers := {
            idx for idx in possible_wrappers if not self._wraps_story(idx)
        }:
            self._hide(non_wrappers)

    def _hide_replies(self) -> None:
        """Hide untitled articles as comments if they follow a full-length sibling article with the page's only h1."""
        headlines = [idx for idx in self._page.numbers_of("h1") if self._chars[idx]]
        articles = self._page.numbers_of("article")
        titles = self._page.numbers_of("h1", "h2")
        full_articles = [
            i
            for i in articles
            if self._page.holds(i, headlines) and self._chars[i] >= MIN_ARTICLE_CHARS
        ]
        if len(headlines) == 1 and full_articles:
            main_article = self._elements[full_articles[-1]]
            next_siblings = (
                i
                for i in articles
                if i >= main_article.stop
                and self._elements[i].parent == main_article.parent
            )
            if replies := {
                idx for idx in next_siblings if not self._page.holds(idx, titles)
            }:
                self._hide(replies)

    def _wraps_story(self, idx: int) -> bool:
        """Check if an element contains most of the page's text.

        A header can dominate a page that has no article, so headers must also exceed ``MIN_ARTICLE_CHARS``.
        """
        min_chars = (
            MIN_ARTICLE_CHARS
            if get_name_tokens(self._elements[idx]) & HEADER_WORDS
            else 0
        )
        return self._chars[idx] > max(self._chars[0] / 2, min_chars)

    def _hide(self, indices: set[int]) -> None:
        for idx, element in enumerate(self._elements[1:], 1):
            self._shown[idx] &= self._shown[element.parent] and idx not in indices
        self._count()

    def _composite(self, idx: int) -> float:
        return self._formula(
            self._chars[idx], self._tags[idx], self._link_chars[idx], self._links[idx]
        )

    def _formula(self, chars: int, tags: int, link_chars: int, links: int) -> float:
        """Compute characters per tag, scaled by a log factor that penalises links. Zero denominators are treated as 1."""
        if not chars:
            return 0.0
        tags = max(tags, 1)
        page_link_ratio = max(self._link_chars[0], 1) / self._chars[0]
        base = math.log(
            chars / max(chars - link_chars, 1) * link_chars
            + page_link_ratio * chars
            + math.e
        )
        return (
            chars
            / tags
            * math.log(
                chars / max(link_chars, 1) * tags / max(links, 1), max(base, math.e)
            )
        )

    def _is_menu(self, idx: int) -> bool:
        has_enough_links = self._links[idx] >= MIN_MENU_LINKS.get(
            self._elements[idx].tag, math.inf
        )
        return (
            has_enough_links
            and self._link_chars[idx] >= MENU_LINK_RATIO * self._chars[idx]
        )
