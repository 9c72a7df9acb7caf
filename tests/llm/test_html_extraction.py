"""Tests for HTML main text extraction. The pages defined here are synthetic."""

import html
import re
import time

import pytest

from quayline.llm.html_blocks import parse_page
from quayline.llm.html_extraction import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    BlockRules,
    extract_main_text,
    extract_page_text,
)
from quayline.llm.queries import page_main_text
from tests.llm.support import read_rows
from tests.support import make_df, values

SENTENCE = "The harbour was closed for a week, and the ships had to wait in the bay with all of their cargo."
FIRST, SECOND, COMMENT = (
    " ".join([opening, *[SENTENCE] * 3])
    for opening in ("First.", "Second.", "I think so.")
)
COOKIE_NOTICE = "We use cookies to improve the service that you get from us, and by using the site you agree to all of this."
KEYWORDS = "cheap freight, pallets, containers, shipping, cranes, customs, warehouse, logistics, trucks"
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name} page</a></li>'
        for name in ("Home", "News", "Sport")
    )
    + "</ul>"
)
STORY = f"<h1>Harbour shut</h1><p>{FIRST}</p><p>Nobody knew why.</p><h2>Later</h2><p>{SECOND}</p><p>The end.</p>"
STORY_BLOCKS = ["Harbour shut", FIRST, "Nobody knew why.", "Later", SECOND, "The end."]

LAYOUTS = {
    "semantic": f"""<header><h1>Port News</h1><nav>{LINKS}</nav></header><div role="dialog"><p>{COOKIE_NOTICE}</p></div>
        <main><article>{STORY}<footer>Filed under ports</footer></article>
        <section id="comments"><article><p>{COMMENT * 3}</p></article></section></main>
        <aside><p>{COMMENT}</p></aside><form><label>{COOKIE_NOTICE}</label></form><footer>&copy; Port News</footer>""",
    "class names": f"""<div id="topMenu">{LINKS}</div><div class="cookie-bar">{COOKIE_NOTICE}</div><div class="x">{STORY}</div>
        <div class="sidebar_2"><p>{COMMENT}</p></div><div class="comment-list"><p>{COMMENT}</p></div>""",
    "meaningless classes": f"""<div class="w"><div class="c1">{LINKS}</div><div class="c2">{COOKIE_NOTICE}</div>
        <div class="c3">{STORY}</div><div class="c4"><div><b>pat</b><p>{COMMENT}</p></div></div>
        <div class="c5">Imprint</div></div>""",
    "tables": f"<table><tr><td>{LINKS}<td>{STORY}<td>Buy now<tr><td>All rights reserved</table>",
    "flat": f"<body>{LINKS}{STORY}<div>&copy; Port News</div></body>",
    "wrapped in a form": f"""<body class="sidebar"><form><div class="sidebar-layout">{LINKS}<div>{STORY}</div></div>
        </form>""",
    "menu never closed": f'<nav>{LINKS}<article class="tag-social has-comments">{STORY}</article><div>{COOKIE_NOTICE}</div>',
    "comments by heading": f"{LINKS}<article>{STORY}<h3>2 Comments</h3><div><p>{COMMENT}</p></div></article>",
    "furniture inside": f"""<article><header><h1>Harbour shut</h1><p>By Pat Example</p></header><p>{FIRST}</p>
        <div class="ad">{COMMENT}</div><p>Nobody knew why.</p><aside>{COOKIE_NOTICE}</aside><h2>Later</h2>
        <p>{SECOND}<button>Share</button></p><p hidden>{COOKIE_NOTICE}</p><p style="display: none">x</p><p>The end.</p>
        <h3>More stories</h3>{LINKS}</article>""",
    "long unmarked comments": f"""<div><h1>Port News</h1></div>{LINKS * 3}<div><div>{STORY}</div>
        <div>{f'<div><b>pat</b><p>{COMMENT}</p></div>' * 9}</div></div>""",
    "comments among the paragraphs": f"<main>{STORY}<div><div><b>pat</b><p>{COMMENT}</p></div></div></main>",
    "comments as inner articles": f"<article>{STORY}<div>{f'<article><p>{COMMENT}</article>' * 3}</div></article>",
    "headline apart": f"""<div>{COOKIE_NOTICE}</div>{LINKS}<div><h1>Harbour shut</h1><span>Tuesday</span></div>
        <div>{STORY.partition("</h1>")[2]}</div><div>{COOKIE_NOTICE}</div>""",
    "header by class": f"""<div class="site-header"><h1>Port News</h1></div><div class="post">
        <div class="header"><h1>Harbour shut</h1>Tuesday</div>{STORY.partition("</h1>")[2]}</div>""",
    "line breaks": f"<table><tr><td>{LINKS}<td>{'<br><br>'.join(STORY_BLOCKS)}<td>{COOKIE_NOTICE}</table>",
    "only divisions": f"{LINKS}<div>{''.join(f'<div>{text}</div>' for text in STORY_BLOCKS)}</div><div>Top</div>",
    "in parts": f"""{LINKS}<div><h1>Harbour shut</h1><article class="part"><p>{FIRST}</p><p>Nobody knew why.</article>
        <div>Buy now</div><article class="part"><h2>Later</h2><p>{SECOND}</p><p>The end.</p></article></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n\n") == STORY_BLOCKS


def test_classifies_blocks_by_length_link_density_and_stop_words():
    keywords = "cheap freight pallets containers shipping cranes customs warehouse logistics trucks rates"
    page = f'<p>{FIRST}<p>{SENTENCE}<p>Yes.<p>{keywords}<p><a href="/">{FIRST}</a><p>See it all <a href="/">on</a> top'
    assert [BlockRules().classify(block) for block in parse_page(page)[0]] == [
        GOOD,
        NEAR_GOOD,
        SHORT,
        BAD,
        BAD,
        BAD,
    ]


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "line",
    [KEYWORDS, "© Port News", "Text and photos © 2020 Port News. All rights reserved."],
)
def test_drops_keyword_and_copyright_lines_inside_article(tag, line):
    assert extract_page_text(f"<{tag}><p>{FIRST}<p>{line}<p>{SECOND}</{tag}>").split(
        "\n\n"
    ) == [FIRST, SECOND]


@pytest.mark.parametrize(
    "opening, markup, text",
    [
        (FIRST, "<pre>", KEYWORDS),
        (FIRST, "<table><tr><td><p>", KEYWORDS),
        (
            FIRST,
            "<p>",
            "Heavy storms closed several northern ports yesterday, leaving forty ships stranded.",
        ),
        (FIRST, "<p>", "The sign © was missing from all of the charts."),
        (
            "Satama suljettiin.",
            "<p>",
            "Laivat odottivat lahdella koko viikon lastinsa kanssa myrskyn laantumista",
        ),
    ],
)
def test_keeps_ambiguous_bad_blocks_inside_article(opening, markup, text):
    assert extract_page_text(f"<article><p>{opening}</p>{markup}{text}").split(
        "\n\n"
    ) == [opening, text]


def test_short_blocks_inherit_label_from_classified_neighbours():
    link = '<a href="/">Home</a>'
    parts = [
        link,
        "among links",
        link,
        "before",
        FIRST,
        "between",
        SECOND,
        "beside",
        SENTENCE,
        "after",
        link,
    ]
    page = "".join(f"<div>{part}</div>" for part in parts)
    assert extract_page_text(page).split("\n\n") == [
        FIRST,
        "between",
        SECOND,
        "beside",
        SENTENCE,
    ]


@pytest.mark.parametrize(
    "body, expected",
    [
        (
            "<p> a\n\t b&nbsp;&amp;lt; &#x1F69A;&eacute; <b>c</b><i>d</i></p>",
            "a b &lt; 🚚é cd",
        ),
        ("<p>a<br>b<br> <br>c", "a b\n\nc"),
        (
            '<p title="1 > 0">a < b <!-- <p>x --></p><script>"</p><p>x"</SCRIPT><style>p{}</style>',
            "a < b",
        ),
        (
            "<ul><li>a<li>b</ul><pre>x  = 1</pre><table><tr><td>1<td>2</table>",
            "a\n\nb\n\nx = 1\n\n1\n\n2",
        ),
        ("<b><p>a</b> b</p><![odd]><svg><text>x</text></svg><p>c<", "a b\n\nc<"),
        (f"<p>a&#{'9' * 5000};&#{'0' * 5000}65;", "a\ufffdA"),
        (f'<p>{SENTENCE} <a href="/">{SENTENCE}</a>', f"{SENTENCE} {SENTENCE}"),
    ],
)
def test_strips_markup_and_preserves_text(body, expected):
    assert extract_page_text(f"<title>Title</title><article>{body}") == expected


def test_non_latin_text_does_not_require_stop_words():
    russian = " ".join(["Порт был закрыт на неделю, и корабли ждали в бухте."] * 5)
    assert extract_page_text(f"{LINKS}<div>{russian}</div>") == russian


@pytest.mark.parametrize(
    "broken",
    ["<a ", "<!--", "<div>x", "<b>", "</p>", '<a b="', "<h2>Comments</h2>", "<li><i>"],
)
def test_malformed_html_is_processed_in_linear_time(broken):
    start_time = time.process_time()
    extract_page_text(broken * 40_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_pages(spark):
    long_page = f"<article>{f'<p>{FIRST}' * 6000}"
    rows = [
        (1, "u", None),
        (2, None, ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
        (4, "u", long_page),
    ]
    rows += [(None, "u", "<article>é🚚")] * 2
    pages = make_df(spark, "page_id long, url string, html string", rows).selectExpr(
        "*", "1 AS text", "'x' AS n_chars"
    )
    extracted = extract_main_text(pages)
    assert extracted.columns == ["page_id", "url", "text", "n_chars"]
    expected_lengths = [
        (None, 2),
        (None, 2),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 6000 * (len(FIRST) + 2) - 2),
    ]
    assert values(extracted, "page_id", "n_chars") == expected_lengths
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_full_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        parts = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = sorted(
        (page_id, extract_article(page))
        for page_id, page in read_rows(sample_dir, "pages", "page_id", "html")
    )
    assert values(page_main_text(spark, sample_dir), "page_id", "text") == expected
