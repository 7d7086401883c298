"""Tests for main text extraction. All HTML pages are synthetic."""

import pytest

from tallyhouse.llm.main_text import TextDensities, extract_main_text
from tallyhouse.llm.page_tree import PageTree

FIRST_PARAGRAPH = "The harbour reopened on Monday after the longest closure in its history, and the first ferry left at dawn."
SECOND_PARAGRAPH = "Crews had worked through the winter to replace the gates, which a storm tore from their hinges last autumn."
READER_COMMENT = "I have lived here for forty years and never once seen anybody take such care over a pair of gates."
ARTICLE_HTML = (
    f"<h1>Harbour open</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
EXPECTED = f"Harbour open\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href=/{name}>{name}</a>"
        for name in ("Home", "World", "Sport", "Weather")
    )
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>a="</p>"</script></head>
        <body><header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><!-- note --><div class="ad">{READER_COMMENT}</div>
        <article>{ARTICLE_HTML}</article><aside>{READER_COMMENT}</aside><footer>&copy; Site</footer>""",
    "named": f"""<div id="siteHeader"><h1>Site</h1></div><div class="page has-sidebar"><div class="post">{ARTICLE_HTML}
        <div class="share-bar">Share this</div></div><div class="sidebar"><p>{READER_COMMENT}</div></div>
        <div class="cookie-notice">{READER_COMMENT}</div>""",
    "unnamed": f"""<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}<p>Read more</p></div></div>
        <div><a href="/a">Terms</a> | <a href="/b">Privacy</a> Copyright</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2><a href=/>Top</a></table>",
    "long comments": f'<main><article>{ARTICLE_HTML}</article><section id="comments">{f"<p>{READER_COMMENT}" * 30}</section></main>',
    "unnamed comments": f"<article>{ARTICLE_HTML}</article><div>{f'<div><p>{READER_COMMENT}</p></div>' * 30}</div>",
    "no names at all": f"""<div>{READER_COMMENT}</div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>Buy gates today.</div>
        <div>{f"<div><b>A reader</b><p>{READER_COMMENT}</p></div>" * 30}</div><div><p>All rights reserved.</p></div>""",
    "form around all": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}<button>Send</button></div></form>",
    "headline apart": f"<div>{NAV_LINKS_HTML}</div><div><h1>Harbour open</h1><div><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div></div>",
    "sections": f"""<article><header><h1>Harbour open</h1></header><section><p>{FIRST_PARAGRAPH}</p></section>{NAV_LINKS_HTML}
        <section><p>Yes.</p></section><form>Sign up<input></form><section><p>{SECOND_PARAGRAPH}</p></section></article>""",
    "split by an advert": f"""<div>{NAV_LINKS_HTML}</div><div><h1>Harbour open</h1><p>{FIRST_PARAGRAPH}<p>Yes.</div>
        <div><a href=/>Buy now</a></div><div><p>{SECOND_PARAGRAPH}</div>""",
    "breaks": f"<div>{NAV_LINKS_HTML}</div><div>Harbour open<br>{FIRST_PARAGRAPH}<br><br>Yes.<br/>{SECOND_PARAGRAPH}</div>",
    "comments as inner articles": f"<article>{ARTICLE_HTML}{f'<article><p>{READER_COMMENT}</article>' * 30}</article>",
    "one long comment": f"<main><article>{ARTICLE_HTML}</article><article>{f'<p>{READER_COMMENT}' * 8}</article></main>",
    "titled comments": f"<div>{ARTICLE_HTML}</div><div><h3>Comments</h3>{f'<p>{READER_COMMENT}' * 9}</div>",
    "titled inner comments": f"<article>{ARTICLE_HTML}<section><h2>4 responses</h2>{f'<p>{READER_COMMENT}' * 4}</section></article>",
    "comments under any title": f"<div>{ARTICLE_HTML}</div><div><h3>Avis</h3>{f'<div><b>A</b><p>{READER_COMMENT}</div>' * 9}</div>",
    "microdata": f"<article>{ARTICLE_HTML}<div itemprop=comment>{READER_COMMENT}</div><ol class=commentlist><li>No</ol></article>",
    "site name above its menu": f"<div><h1>Site</h1>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('h1', 'h2')}</div>",
    "post header": f"<header class=entry-header><h1>Harbour open</h1></header><div><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div>",
    "subtitle apart": f"<div>{NAV_LINKS_HTML}</div><div><h2>Harbour open</h2><div><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}</div></div>",
    "wrapper named after its sidebar": f"<div class=sidebar-wrap><article>{ARTICLE_HTML.replace('h1', 'h2')}</article></div>",
    "story open for comments": f"""<article class="post comments-open">{ARTICLE_HTML}</article>
        <div id=comments>{f"<p>{READER_COMMENT}" * 30}</div>""",
    "names from the text": f"""<article><h1 id=social-harbour>Harbour open</h1><p>{FIRST_PARAGRAPH}
        <pre><span class="token comment">Yes.</span></pre><p>{SECOND_PARAGRAPH}</article>""",
    "links to other stories": f"<article>{ARTICLE_HTML}<p><a href=a>Previous story</a> | <a href=b>Next story</a></article>",
    "hidden": f'<article>{ARTICLE_HTML}<p hidden>no</p><div style="display: none">no</div></article>',
}


def main_text(html: str) -> str:
    return TextDensities(PageTree(html)).main_text()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


@pytest.mark.parametrize(
    "title", ["", "<h1>Elsewhere</h1>", "<h2><a href=/next>Elsewhere</a></h2>"]
)
@pytest.mark.parametrize(
    "page",
    [
        "<div>{story}</div>{card}",
        "{card}<div>{story}</div>",
        "<div>{story}{card}</div>",
    ],
)
def test_prefers_denser_content_over_teaser_article(page, title):
    story = f"<h1>Harbour open</h1><div>{f'<p>{FIRST_PARAGRAPH}' * 20}</div>"
    card = f"<article>{title}<p>{READER_COMMENT}</article>"
    assert main_text(page.format(story=story, card=card)).split("\n") == [
        "Harbour open",
        *[FIRST_PARAGRAPH] * 20,
    ]


def test_keeps_text_above_density_threshold_outside_article():
    html = f"{NAV_LINKS_HTML}<article><h1>Harbour open</h1>{f'<p>{FIRST_PARAGRAPH}' * 20}</article><div>{f'<p>{SECOND_PARAGRAPH}' * 15}</div>"
    assert main_text(html).split("\n") == [
        "Harbour open",
        *[FIRST_PARAGRAPH] * 20,
        *[SECOND_PARAGRAPH] * 15,
    ]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_drops_low_density_blocks_regardless_of_parent_tag(tag):
    html = f"<{tag}><h1>Harbour open</h1><div>{f'<p>{FIRST_PARAGRAPH}' * 20}</div><div>{'<span>Vote</span>' * 9}</div></{tag}>"
    assert main_text(html).split("\n") == ["Harbour open", *[FIRST_PARAGRAPH] * 20]


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "part",
    ["{}", "<p>{}</p>", "<div class=brief><p>{}</div>", "<section><p>{}</section>"],
)
def test_keeps_first_and_last_paragraphs_of_long_article(tag, part):
    html = f"<{tag}><h1>Harbour open</h1>{part.format(SECOND_PARAGRAPH)}<section>{f'<p>{FIRST_PARAGRAPH}' * 20}</section>{part.format(SECOND_PARAGRAPH)}"
    assert main_text(html).split("\n") == [
        "Harbour open",
        SECOND_PARAGRAPH,
        *[FIRST_PARAGRAPH] * 20,
        SECOND_PARAGRAPH,
    ]


def test_normalizes_html_entities_whitespace_and_inline_markup():
    html = "<article><p><b>Fish &amp;\n\t chips<br>"
    html += "<p> caf&eacute; <a href=x>cr&#232;</a>me&nbsp;&#x1F600; 1 < 2 </article>"
    assert main_text(html) == "Fish & chips\ncafé crème 😀 1 < 2"


def test_links_reduce_text_density():
    densities = TextDensities(
        PageTree(
            f"<div><i>{FIRST_PARAGRAPH}</i></div><div><a>{FIRST_PARAGRAPH}</a></div>"
        )
    )
    assert densities.density[1] > densities.density[3] == 0
    assert densities.density_sum[0] == densities.density[1]


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        "no markup": "no markup",
        f"<nav>{NAV_LINKS_HTML}</nav>": "",
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav>": "",
        "</div></p><![odd[ x ]]><p>stray": "stray",
        "<div>" * 20_000 + "deep": "deep",
        "<article>"
        + f"<p>{FIRST_PARAGRAPH}" * 10_000: "\n".join([FIRST_PARAGRAPH] * 10_000),
    }
    pages = spark.createDataFrame(
        [(None, html, 1) for html in [*expected] * 2],
        "page_id long, html string, text int",
    )
    assert [
        row.text == expected[row.html] for row in extract_main_text(pages).collect()
    ] == [True] * 16
    assert extract_main_text(pages.limit(0)).count() == 0
