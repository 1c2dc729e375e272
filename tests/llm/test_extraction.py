"""Tests that the full article is extracted without boilerplate across synthetic page layouts."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from rolodisc.llm import jobs
from rolodisc.llm.extraction import extract_article_text
from tests.llm.corpus import generate_text
from tests.support import assert_rows

HEADLINE = "A headline of some length"
PARAGRAPHS = [
    generate_text(1, 60),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 40),
]
HTML_PARTS = {
    "head": f"<head><title>{HEADLINE} | Site</title><script>x='</p>'</script></head>",
    "h1": f"<h1>{HEADLINE}</h1>",
    "body": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "wrapped": "".join(f"<div class=w><p>{text}</p></div>" for text in PARAGRAPHS),
    "divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "lines": "<br><br>".join(PARAGRAPHS),
    "sections": "<section><p>{}<p>{}</section><section><p>{}<p>{}</section>".format(
        *PARAGRAPHS
    ),
    "menu": "<ul>" + "<li><a href=/x>Some link</a>" * 8 + "</ul>",
    "note": generate_text(4, 25),
    "teasers": "".join(
        f"<div><h3><a href=/y>More</a></h3><p>{generate_text(n, 20)}</div>"
        for n in (5, 6)
    ),
    "remarks": "".join(
        f"<div><h4>Reader {n}</h4><p>{generate_text(n, 45)}</div>" for n in range(9, 18)
    ),
    "plain_remarks": "".join(
        f"<div class=k><p>{generate_text(n, 45)}</p></div>" for n in range(9, 30)
    ),
}
LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>{h1}
        </header>{body}<aside>{note}</aside><section id=comments>{remarks}</section></article>
        </main><form><p>{note}</p></form><footer>{note}</footer>""",
    "named classes": """<div class=cookieBanner>{note}</div><div class="page has-sidebar">
        <div class=post>{h1}<div class=ad-slot>{note}</div>{body}</div>
        <div class=sidebar>{teasers}</div></div><div id=footer>{note}</div>""",
    "opaque classes": """<div class=a>{menu}</div><div class=b><p>{note}</div><div class=c>{h1}
        {body}<div class=d>{note}</div></div><div class=e>{remarks}</div>
        <div class=f>{note}</div>""",
    "own header": "<div id=header>{note}</div><div><div class=post-header>{h1}</div>{body}</div>",
    "misleading class": "<article class=has-comments>{h1}{body}</article><div>{remarks}</div>",
    "flat": "<p>{note}</p>{menu}{h1}{body}<div>{remarks}</div>",
    "no classes": """<div>{menu}</div><div><p>{note}</p></div><div>{h1}{body}</div>
        <div>{teasers}</div><div>{remarks}</div><div><p>{note}</p></div>""",
    "headline apart": """<div>{menu}</div><div class=m><div class=t>{h1}</div><div class=s>{body}
        </div><div class=r>{remarks}</div></div><div>{note}</div>""",
    "long discussion": "<div class=c>{h1}{body}</div><div class=e>{plain_remarks}</div>",
    "discussion inside": "<div>{h1}<div class=s>{body}</div><div>{plain_remarks}</div></div>",
    "captioned comments": "<article>{h1}{body}<div><h3>9 comments</h3>{remarks}</div></article>",
    "wrapped paragraphs": "<div>{note}</div><div>{h1}{wrapped}</div><div>{remarks}</div>",
    "text in divs": "<div>{menu}{note}</div><div>{h1}{divs}</div><div>{teasers}</div>",
    "sections": "<div>{note}</div><div>{h1}{sections}</div><div>{remarks}</div>",
    "table": """<table><tr><td colspan=3>{note}<tr><td>{menu}<td>{h1}{lines}<td>{teasers}
        <tr><td colspan=3>{note}</table>""",
    "form around all": "<form><div>{menu}</div><div>{h1}{body}</div><div>{note}</div></form>",
    "site name on top": """<div><h1><a href=/>Site</a></h1><p>{note}</div><div>{h1}{body}</div>
        <div hidden>{body}</div><div style="display: none">{body}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article(layout):
    page = ("<html>{head}<body>" + LAYOUTS[layout]).format(**HTML_PARTS)
    assert extract_article_text(page).split("\n") == [HEADLINE, *PARAGRAPHS]


@pytest.mark.parametrize(
    "layout", ["semantic", "opaque classes", "no classes", "table"]
)
def test_extracts_article_without_headline(layout):
    assert (
        extract_article_text(LAYOUTS[layout].format(**HTML_PARTS | {"h1": ""})).split(
            "\n"
        )
        == PARAGRAPHS
    )


def test_standfirst_next_to_headline_does_not_replace_body():
    body = generate_text(7, 3000)
    page = """<article><div class=top>{h1}<p>Standfirst.</p></div><div class=x>5 min read</div>
        <div class=text><p>{0}</p></div><div class=end><p>Short.</p></div></article><div>{note}"""
    expected = [HEADLINE, "Standfirst.", body, "Short."]
    assert extract_article_text(page.format(body, **HTML_PARTS)).split("\n") == expected


@pytest.mark.parametrize(
    "part", ["<section>{}</section>", "<div class=w><div>{}</div></div>"]
)
def test_extracts_all_sections_when_headline_is_in_first(part):
    first, *rest = (f"<p>{text}</p>" for text in PARAGRAPHS)
    sections = "".join(map(part.format, [HTML_PARTS["h1"] + first, *rest]))
    page = "<article>{0}<article><p>{note}</article></article><div>{remarks}</div>"
    assert extract_article_text(page.format(sections, **HTML_PARTS)).split("\n") == [
        HEADLINE,
        *PARAGRAPHS,
    ]


def test_extracts_body_outside_article_element():
    page = "<article>{h1}</article><div class=s>{body}</div><div>{note}</div>".format(
        **HTML_PARTS
    )
    assert extract_article_text(page).split("\n") == [HEADLINE, *PARAGRAPHS]


def test_extracts_body_before_headline():
    page = "<article><p>Kicker<div>{body}</div><div>{h1}<p>Standfirst.</div></article>"
    assert extract_article_text(page.format(**HTML_PARTS)).split("\n") == [
        *PARAGRAPHS,
        HEADLINE,
        "Standfirst.",
    ]


def test_keeps_short_article_followed_by_long_text():
    page = "<article>{h1}<p>Standfirst.</p></article><div>{body}</div>".format(
        **HTML_PARTS
    )
    assert extract_article_text(page).split("\n") == [
        HEADLINE,
        "Standfirst.",
        *PARAGRAPHS,
    ]


def test_keeps_short_blocks_inside_article():
    short_blocks = """<h2>Part</h2><ul><li>one<li>two</ul><blockquote><p>Said so</blockquote>
        <div class=scroll><table><tr><th>x<td>1</table></div><pre>a  =\n 1</pre>
        <p>See <a href=/z>this long and helpful text</a>.</p>"""
    page = "<div>{menu}{note}</div><div>{h1}{body}{0}</div>".format(
        short_blocks, **HTML_PARTS
    )
    block_lines = [
        "Part",
        "one",
        "two",
        "Said so",
        "x",
        "1",
        "a = 1",
        "See this long and helpful text.",
    ]
    assert extract_article_text(page).split("\n") == [
        HEADLINE,
        *PARAGRAPHS,
        *block_lines,
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p> a\n\t&amp;lt; <i>b</i>c &#x1F600;&nbsp;&eacute; </p>", "a &lt; bc 😀 é"),
        (
            "<p><b>one<br><p>two</b></div></p><!-- <p>no</p> --><p>1 < 2",
            "one\ntwo\n1 < 2",
        ),
        ("just text", "just text"),
        ("<nav>Home</nav><footer>Bye.</footer><style>p{}</style>", ""),
        ("<![if x]><![odd]><p>text", "text"),
        pytest.param("<div>" * 50_000 + "deep", "deep", id="deep nesting"),
        ('<p>cut <a href="/of', "cut"),
        ("<p>cut <!-- <b>off", "cut"),
        pytest.param(
            f"a&#{'9' * 5000};", "a\N{REPLACEMENT CHARACTER}", id="endless reference"
        ),
        ("", ""),
    ],
)
def test_parses_markup_leniently(page, text):
    assert extract_article_text(page) == text


TAGS = "p div a li td table h1 article title script svg nav body br".split()
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    *"<>&![ -",
    "word.",
    "&#99999999;",
]


@search(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_malformed_html_yields_normalized_lines(page):
    text = extract_article_text(page)
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_job_extracts_articles_from_generated_pages(spark, generated_dir):
    expected = []
    for page in pq.read_table(f"{generated_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(jobs.page_texts(spark, generated_dir), expected)
