"""Main text extraction tests. Inline pages are synthetic, some with deliberately malformed HTML."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import queries
from kerbline.llm.web.blocks import extract_leaf_blocks
from kerbline.llm.web.extraction import (
    default_extractor,
    extract_main_text,
    train_extractor,
)
from kerbline.llm.web.layouts import generate_synthetic_pages
from tests.helpers import values
from tests.llm.corpora import PAGES_SCHEMA, table

MAIN_TEXT = (
    "This sentence is long enough to pass for running text in any page that holds it."
)
BOILERPLATE_TEXT = (
    "This other sentence is just as long, but it is no part of what the author wrote."
)
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
ARTICLE = f"<h1>Title</h1><p>{MAIN_TEXT}</p><p>Yes.</p><ul><li>One</li></ul><p>{MAIN_TEXT}</p>"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE}
        <footer>{BOILERPLATE_TEXT}</footer></article><aside><article><p>{BOILERPLATE_TEXT}</p></article></aside></main>
        <form><label>Name</label><button>Send</button></form><footer><p>{BOILERPLATE_TEXT}</p></footer>""",
    "classes": f"""<div class="page has-sidebar"><div id=cookieNotice>{BOILERPLATE_TEXT}</div>
        <div class="top-menu">{LINKS}</div><div id=content><div class="post-body">{ARTICLE}
        <div class="ad-slot">{BOILERPLATE_TEXT}</div></div><div id=comments><h3>2 replies</h3>
        <div class=content><p>{BOILERPLATE_TEXT}</p></div></div></div>
        <div class=sidebar><p>{BOILERPLATE_TEXT}</p></div>""",
    "comments within": f"""<article>{ARTICLE}<section class=comments><article><p>{BOILERPLATE_TEXT}</p>
        </article><p>{BOILERPLATE_TEXT}</p></section></article><div><p>{BOILERPLATE_TEXT}</p></div>""",
    "headline in a header": "<article><header>"
    + ARTICLE.replace("</h1>", "</h1></header>"),
    "header beside the body": "<main><div class=ArticleHeader>"
    + ARTICLE.replace("</h1>", "</h1></div><div class=ArticleBody>"),
    "header before unnamed text": "<main><div class=post-header>"
    + ARTICLE.replace("</h1>", "</h1></div>"),
    "title before unnamed text": ARTICLE.replace("<h1>", "<h1 class=post-title>"),
    "unnamed": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{LINKS}</div><div>&copy; A Site</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td colspan=2>&copy; A Site</table>",
    "frame named after its sidebar": f"""<header><h1>Site</h1></header><div class=sidebar-right>
        <article>{ARTICLE}</article><div class=sidebar><p>{BOILERPLATE_TEXT}</p></div></div>""",
    "frame named after its menu": f"<div class=menu-closed><nav>{LINKS}</nav><main>{ARTICLE}",
    "article open to comments": f"""<article class="post comments-open">{ARTICLE}</article>
        <div id=comments><p>{BOILERPLATE_TEXT}</p></div>""",
    "all widgets": f"""<div class=widget><div class=post>{ARTICLE}</div></div>
        <div class=widget><h2>About</h2><p>{BOILERPLATE_TEXT}</p></div>""",
    "all in a form": f"<form><div id=nav>{LINKS}</div><div>{ARTICLE}</div><p id=footer>{BOILERPLATE_TEXT}",
    "comments with headlines": f"<div>{ARTICLE}</div><div class=comments>"
    + f"<article><h1>Re</h1><p>{BOILERPLATE_TEXT}</p></article>" * 40,
    "names run together": f"""<div id=mainmenu>{LINKS}</div><div id=maincontent>{ARTICLE}
        <ol class=commentlist><li>{BOILERPLATE_TEXT}</ol></div><div id=rightsidebar><p>{BOILERPLATE_TEXT}</p></div>""",
    "labels": f'<article>{ARTICLE}<section aria-label="Reader comments"><p>{BOILERPLATE_TEXT}</p></section>',
    "microdata": f"<div itemprop=articleBody>{ARTICLE}</div><div itemprop=comment>{BOILERPLATE_TEXT}</div>",
    "heading as link target": "<article>"
    + ARTICLE.replace("<h1>", "<h1 id=cookie-recipes>"),
    "coloured listing": "<article>"
    + ARTICLE.replace("<p>Yes.</p>", "<pre><span class=comment>Yes.</span></pre>"),
}


@pytest.fixture(scope="module")
def extractor():
    return default_extractor()


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> \n c<br>d<p>e</p>f", ["ab c d", "e", "f"]),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;AT&T", ["<p> &amp; é😀 AT&T"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        ("<div hidden><p>a</div><p style='display: none'>b<p title='1 > 0'>c", ["c"]),
        ("<p>a <span class=ad>b</span> c<p>1 < 2</i></div>", ["a", "b", "c", "1 < 2"]),
        ("\ufeff<![odd]>a<table><tr><td>b<td>c</table><a href='cut", ["a", "b", "c"]),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["\ufffd A"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("<div class=menu><main>" * 10_000 + "<h1>a</h1>b", ["a", "b"]),
    ],
    ids=range(9),
)
def test_extracts_leaf_blocks(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-[&#;'= x", "<p>", "</p>", "<a>", "</a>", "<li>", "<svg>"]
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    assert all(block.text.strip() for block in extract_leaf_blocks("".join(fragments)))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extractor, layout):
    assert extractor.main_texts([LAYOUTS[layout]]) == [
        f"Title {MAIN_TEXT} Yes. One {MAIN_TEXT}"
    ]


def test_exact_match_rate_on_unseen_layouts(extractor):
    pages = generate_synthetic_pages(300, seed=1)
    texts = extractor.main_texts([page for page, _ in pages])
    assert (
        np.mean(
            [
                text == " ".join(main_blocks)
                for text, (_, main_blocks) in zip(texts, pages)
            ]
        )
        > 0.93
    )


def test_returns_non_null_text_for_every_row(spark, extractor):
    long_page = "<article>" + f"<p>{MAIN_TEXT}" * 5000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, None, f"<nav>{LINKS}"),
        *[(3, "u", long_page)] * 2,
    ]
    actual = values(
        extract_main_text(table(spark, rows, PAGES_SCHEMA), extractor),
        "page_id",
        "text",
    )
    assert actual == [
        (None, ""),
        (1, ""),
        (2, ""),
        *[(3, " ".join([MAIN_TEXT] * 5000))] * 2,
    ]
    assert extract_main_text(table(spark, [], PAGES_SCHEMA), extractor).isEmpty()


def test_extractor_learns_main_text_from_labels(spark):
    page = f"<article>{BOILERPLATE_TEXT}</article><aside>{MAIN_TEXT}</aside>"
    rows = [(1, page, [MAIN_TEXT]), (None, None, []), (2, page, None)]
    labelled_df = spark.createDataFrame(
        rows, "page_id long, html string, main_blocks array<string>"
    )
    assert train_extractor(labelled_df).main_texts([page]) == [MAIN_TEXT]
    assert train_extractor(labelled_df.limit(0)).main_texts([page]) == [""]


def test_extracts_article_text_from_dataset_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = []
    for page_id, url, page in values(
        queries.read_corpus_table(spark, data_dir, "pages")
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert values(queries.page_main_text(spark, data_dir)) == expected
