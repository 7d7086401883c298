"""Markup-based heuristics for classifying page elements as article content or boilerplate."""

import re
from collections import defaultdict

from tallyhouse.llm.page_tree import HEADING_TAGS, Element, PageTree

# Tags, ARIA roles, class or id tokens, and section titles that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg template"
    " textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment"
    " commentlist comments consent cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related replies reply respond share sharing side sidebar"
    " signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
BOILERPLATE_TITLE_PATTERN = re.compile(
    r"(?:\d+ )?(?:reader )?comments?(?: \(\d+\))?|\d+ (?:responses?|repl(?:y|ies))|leave an? (?:comment|reply)"
    r"|related (?:articles|posts|stories)|advertisement",
    re.IGNORECASE,
)
HEADER_WORDS = frozenset("banner header masthead navbar topbar".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
# Modifier classes such as "has-sidebar" describe the page or post, not the element's role, so they are ignored.
MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def is_landmark(element: Element) -> bool:
    """Check if an element is marked up as an article or as the page's main content."""
    has_landmark_attr = (
        element.attributes.get("role") in ("main", "article")
        or element.attributes.get("itemprop") == "articleBody"
    )
    return has_landmark_attr or element.tag in ("article", "main")


def is_boilerplate(element: Element) -> bool:
    """Check if an element is definitely boilerplate, based on its tag, ARIA role or visibility."""
    attrs = element.attributes
    if (
        element.tag in BOILERPLATE_TAGS
        or "hidden" in attrs
        or attrs.get("role") in BOILERPLATE_ROLES
    ):
        return True
    return attrs.get("aria-hidden") == "true" or bool(
        attrs.get("style") and HIDDEN_STYLE_PATTERN.search(attrs["style"])
    )


def get_name_tokens(element: Element) -> set[str]:
    """Return an element's tag and the tokens in its class, id and itemprop attributes.

    Only the class attribute is used for headings, because their id just repeats the heading text.
    """
    if not element.attributes:
        return {element.tag}
    name_attrs = (
        ("class",) if element.tag in HEADING_TAGS else ("class", "id", "itemprop")
    )
    names = " ".join(
        element.attributes.get(attribute) or "" for attribute in name_attrs
    )
    return {
        element.tag,
        *(
            token.lower()
            for token in NAME_TOKEN_PATTERN.findall(
                MODIFIER_CLASS_PATTERN.sub("", names)
            )
        ),
    }


def find_article_starts(page: PageTree) -> list[int]:
    """Return possible article starts in document order: main and h1 elements, using articles with an h2 if no h1 exists."""
    subtitles = page.numbers_of("h2")
    titled_articles = [
        idx for idx in page.numbers_of("article") if page.holds(idx, subtitles)
    ]
    return sorted(page.numbers_of("main") + (page.numbers_of("h1") or titled_articles))


def find_boilerplate_candidates(page: PageTree) -> set[int]:
    """Find likely boilerplate: forms, page headers, and elements with boilerplate name tokens or titles.

    An untitled article nested after a paragraph of an enclosing article is treated as a user comment, following the
    HTML standard. An article's own header is not flagged, nor are elements in code blocks, whose class names describe
    the code.
    """
    candidates = _find_boilerplate_by_title(page)
    titles = page.numbers_of("h1", "h2")
    size = len(page.elements)
    in_landmark = [False] * size
    in_code = [False] * size
    outer_article = [0] * size
    last_paragraph = 0
    for idx, element in enumerate(page.elements[1:], 1):
        tag = element.tag
        parent = element.parent
        tokens = get_name_tokens(element)
        in_landmark[idx] = in_landmark[parent] or is_landmark(element)
        in_code[idx] = in_code[parent] or tag in ("code", "pre")
        outer_article[idx] = outer_article[parent] or (idx if tag == "article" else 0)
        last_paragraph = idx if tag == "p" else last_paragraph
        is_page_header = (
            "header" in tokens
            and not in_landmark[idx]
            and tokens.isdisjoint(ARTICLE_WORDS)
        )
        is_reply = (
            tag == "article"
            and 0 < outer_article[parent] < last_paragraph
            and not page.holds(idx, titles)
        )
        if not in_code[idx] and (
            tag == "form" or is_page_header or is_reply or tokens & BOILERPLATE_WORDS
        ):
            candidates.add(idx)
    return candidates


def _find_boilerplate_by_title(page: PageTree) -> set[int]:
    """Find descendants of the body that start with a boilerplate heading such as "12 comments"."""
    titles: dict[int, list[str]] = defaultdict(list)
    for idx, _, text in page.texts:
        block = page.elements[idx].block
        if (
            page.elements[block].tag in HEADING_TAGS
            and page.elements[block].parent == block - 1 > 0
        ):
            titles[block - 1].append(text)
    return {
        i
        for i, texts in titles.items()
        if BOILERPLATE_TITLE_PATTERN.fullmatch(" ".join("".join(texts).split()))
    }
