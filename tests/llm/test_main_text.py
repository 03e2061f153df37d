"""Article text of small made-up pages that the tree was not learnt from, and of stored pages."""

import html
import os
import re

import pandas as pd
import pytest

from trackprep.llm import main_text

LONG = " ".join(f"word{n}" for n in range(60))
NAV = '<nav><ul><li><a href="/">Home</a><li><a href="/x">More</a></ul></nav>'
PAGES = {
    "a short link between paragraphs": (
        f"{NAV}<article><p>{LONG}</p><p><a href='/y'>four words of link</a></p><p>{LONG} end</p></article>",
        f"{LONG} four words of link {LONG} end",
    ),
    "sections whose names resemble others": (
        f'<article><div class="search-results-study"><p>{LONG}</p></div><section id="related-work"><h2>Related work</h2>'
        f"<p>{LONG}</p></section></article>",
        f"{LONG} Related work {LONG}",
    ),
    "a menu left open": (f'<nav><a href="/">Home</a><article><p>{LONG}</p></article>', LONG),
    "a page within a form": (f"<form action='/'><a href='/'>Home</a><main><p>{LONG}</p></main></form>", LONG),
    "an aside left open": (f"<aside>Buy now<article><p>{LONG}</p></article>", LONG),
    "opinions of readers": (f'{NAV}<h1>Title of it</h1><p>{LONG}</p><div class="reader-opinions">{LONG} no</div>', f"Title of it {LONG}"),
    "comments as articles": (
        f'<article><p>{LONG}</p></article><section id="comments"><article class="comment"><p>{LONG}</p></article></section>',
        LONG,
    ),
    "a closed notice before a paragraph": (f'<article><p class="notice">Old</p><p>{LONG}</p><p class="ad">Buy<p>End</article>', f"{LONG} End"),
    "a last paragraph after links, nothing marked": (f"<div><a href='/'>Home</a></div><p>{LONG}</p>", LONG),
    "names in camel case": (f'<div id="articleBody"><p>{LONG}</p></div><div class="siteFooter">{LONG}</div>', LONG),
}


@pytest.mark.parametrize("name", PAGES)
def test_page(name):
    page, expected = PAGES[name]
    assert main_text.article_text(page) == expected


def test_nothing_in_an_article_is_dropped_for_its_size():
    sizes = [(words, links) for words in (0, 1, 4, 20, 60, 900) for links in (0.0, 0.4, 1.0)]
    tree = main_text.grow_tree(main_text.labelled_blocks())
    assert all(main_text.classify(tree, (3, *a, *b, *c)) for a in sizes[3:] for b in sizes for c in sizes)
    assert not any(main_text.classify(tree, (0, *a, *b, *c)) for a in sizes[3:] for b in sizes for c in sizes)


def test_stored_pages(data_root):
    pages = pd.read_parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    for page in pages["html"].dropna():
        article = page.split("<article>")[1].split("</article>")[0]
        plain = " ".join(html.unescape(re.sub("<(p|/p|br|h1|/h1|/?li|/?ul)>", " ", re.sub("</?b>", "", article))).split())
        assert main_text.article_text(page) == plain


def test_deep_markup_takes_linear_time():
    page = "<div>" * 50_000 + "</section>" * 50_000 + "text " * 50
    assert main_text.article_text(page).startswith("text")
