"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks wherever a tag breaks the line.  Each block is described by its words,
the share of them in links, the same of both neighbours, and where it stands; a tree learnt from
``LABELLED`` tells article text from everything around it.  Names of classes count fully only when
they say nothing else: a section called ``related-work`` is judged by its words and links.

Character references are decoded, white space in a block becomes one space, and article blocks are
joined by one space in page order.  Null and empty pages, and pages without article text, give an
empty text.  Pages cut off in the middle keep the text up to there.  Repeated rows each give one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackprep.llm.corpus import read_corpus
from trackprep.session import ship_package

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+(?:>|\Z)
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""",
    re.S | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is no text of the page.
SILENT = {"script", "style", "title", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "object"}
#: Elements that stand within a line.
INLINE = {
    *("a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img"),
    *("ins", "kbd", "label", "mark", "nobr", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup"),
    *("time", "tt", "u", "var", "wbr"),
}
#: Elements that a start tag opens and nothing closes, and those that a later one of their kind ends.
VOID = {"area", "base", "br", "col", "embed", "hr", "input", "keygen", "link", "meta", "param", "source", "track"}
ITEMS = {"li", "dd", "dt", "td", "th", "tr", "option"}

#: Elements that hold what surrounds an article.  An article may still stand in the first ones, as pages
#: leave them open or wrap everything in a form.
AROUND = {"nav", "header", "menu", "form", "dialog"}
BESIDE = {"aside", "footer"}
#: Words in class names, ids and roles that tell the same.
ASIDE_WORDS = {
    *("ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments"),
    *("complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu"),
    *("modal", "nav", "navbar", "navigation", "newsletter", "notice", "opinions", "pagination", "popup", "promo"),
    *("promoted", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "social", "sponsor"),
    *("sponsored", "subscribe", "toolbar", "widget"),
}
ARTICLE_WORDS = {"main", "article", "post", "entry"}
#: Words that say nothing about what an element holds.
PLAIN_WORDS = {
    *("area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content", "form", "global"),
    *("inner", "item", "items", "left", "links", "list", "page", "posts", "reader", "readers", "results", "right"),
    *("section", "site", "slot", "text", "thread", "top", "unit", "user", "users", "wrap", "wrapper"),
}
#: How surely a block is beside the article: a name hints at it, an element that may hold the article
#: says so, or an element or name that can't hold it.
HINT, LOOSE, SURE = 1, 2, 3

#: Labelled blocks in the markup that pages have: ``+60`` stands for 60 words of article text, ``-2`` for two
#: words of something else.
LABELLED = (
    # the article is marked
    """<nav><ul><li><a>-1</a><li><a>-2</a></ul></nav><div class="ad">-9</div><article><header><h1>+7</h1></header>
    <p>+60<p><a>+4</a><p>+60<ul><li>+3<li>+12</ul><div class="ad">-40</div><p>+1</article><footer>-14</footer>""",
    """<header><a>-2</a></header><div>-30</div><main><h1>+3</h1><section class="related-work"><h2>+2</h2><p>+70
    <p>+35</section><div id="search-results-study"><p>+50<p>+9</div><ul class="share-this"><li><a>-2</a><li><a>-2</a>
    <li><a>-1</a></ul><div class="search-tips"><p>+30</div></main><div>-60</div><p>-8 <a>-2</a>""",
    """<article><p>+25<p><a>+25</a><table><tr><td>+1<td>+2<td><a>+1</a></table><aside>-45</aside><blockquote>+14
    </blockquote><div class="comments"><p>-50<p>-8</div></article><div><a>-6</a></div><div>-24</div>""",
    # nothing marks it
    """<div><a>-1</a></div><div><a>-2</a> <a>-2</a></div><h1>+8</h1><p>+48<p>+60 <a>+3</a><h2>+4</h2><p>+42<p>+20<p>+24
    <div>-3 <a>-3</a></div><div><a>-2</a></div><div>-7</div>""",
    """<td><a>-2</a><td><a>-3</a><td><h1>+3</h1><p>+24<p>+33<p>+6<p>+55<p>+90 <a>+9</a><div><a>-40</a></div><div><a>-20</a>
    </div><div>-3</div><div><a>-2</a></div>""",
    """<nav><a>-2</a></nav><div class="related-work"><p>+45<p>+50</div><div class="reader-opinions">-60</div><div>
    <a>-12</a> -3</div><p>+80<p>+22<footer>-40</footer>""",
    "<div><a>-2</a></div><p>+50",
    "<div><a>-2</a></div><p>+18",
    "<p>+30",
)
#: Questions that the tree asks at most before it decides.
DEPTH = 6


def grow_tree(rows: np.ndarray, depth: int = DEPTH) -> tuple | float:
    """A decision tree for rows whose last column is the label: (feature, limit, up to it, above),
    or the share of ones in a leaf.  Each split lowers the Gini impurity most."""
    labels = rows[:, -1]
    best = (labels.var() * len(rows) - 1e-9, None, None)
    for feature in range(rows.shape[1] - 1 if depth else 0):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = labels[low].var() * low.sum() + labels[~low].var() * (~low).sum()
            if impurity < best[0]:
                best = (impurity, feature, limit)
    _, feature, limit = best
    if feature is None:
        return float(labels.mean())
    low = rows[:, feature] <= limit
    return feature, limit, grow_tree(rows[low], depth - 1), grow_tree(rows[~low], depth - 1)


def classify(tree: tuple | float, row: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree >= 0.5


def labelled_blocks() -> np.ndarray:
    """The features of every block of ``LABELLED``, and whether it is article text."""
    rows = []
    for page in LABELLED:
        blocks = text_blocks(re.sub(r"([+-])(\d+)", lambda mark: f"{mark[1]} " * int(mark[2]), page))
        rows += [(*row, text[0] == "+") for row, (text, *_) in zip(features(blocks), blocks, strict=True)]
    return np.array(rows, float)


@lru_cache(1)
def _tree() -> tuple | float:
    return grow_tree(labelled_blocks())


def _named(attributes: str) -> tuple[bool, int]:
    """Whether an element's names mark the article, and how surely they mark something else."""
    article, aside = False, 0
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = {word.lower() for word in re.findall("[A-Z]*[a-z]+|[A-Z]+", name)}
            telling = words - PLAIN_WORDS
            if found := telling & ASIDE_WORDS:
                aside = max(aside, SURE if telling == found else HINT)
            elif telling and telling <= ARTICLE_WORDS:
                article = True
    return article, aside


def text_blocks(page: str) -> list[tuple[str, float, bool, int]]:
    """The page's blocks in order: text, share of words in links, inside the article, how surely beside it."""
    blocks: list[tuple[str, float, bool, int]] = []
    open_tags: list[tuple[str, bool, int]] = [("", False, 0)]
    still_open = Counter()
    parts: list[str] = []
    linked: list[str] = []
    in_link = False

    def close_block() -> None:
        words = "".join(parts).split()
        if words:
            _, article, aside = open_tags[-1]
            share = len("".join(linked).split()) / len(words)
            blocks.append((" ".join(words), min(share, 1.0), article, aside))
        parts.clear()
        linked.clear()

    @cache
    def last_end(name: str) -> int:
        return max((end.start() for end in re.finditer(f"</{name}", page, re.I)), default=-1)

    def surroundings(name: str, attributes: str) -> tuple[bool, int]:
        _, article, aside = open_tags[-1]
        marks, own = _named(attributes) if "=" in attributes else (False, 0)
        if name in ("article", "main"):
            marks, aside = True, 0 if aside == LOOSE else aside
        elif name in BESIDE:
            own = SURE if last_end(name) > at else LOOSE
        elif name in AROUND and not (name == "header" and article):
            own = max(own, LOOSE)
        return article or marks, max(aside, own)

    at = 0
    while at < len(page):
        tag = TAG.search(page, at)
        if text := html.unescape(page[at : tag.start() if tag else None]):
            parts.append(text)
            if in_link:
                linked.append(text + " ")
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in SILENT and not tag[1]:
            end = re.compile(rf"</{name}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif name == "a":
            in_link = not tag[1]
        elif name not in INLINE:
            close_block()
            if tag[1]:
                while still_open[name]:
                    last = open_tags.pop()[0]
                    still_open[last] -= 1
                    if last == name:
                        break
            elif name not in VOID:
                if open_tags[-1][0] == "p" or open_tags[-1][0] == name in ITEMS:
                    still_open[open_tags.pop()[0]] -= 1
                open_tags.append((name, *surroundings(name, tag[3])))
                still_open[name] += 1
    close_block()
    return blocks


def features(blocks: list[tuple[str, float, bool, int]]) -> Iterator[tuple]:
    """Per block where it stands (0 beside the article, 1 in a page that marks none, 2 in a part of the article
    whose name hints at something else, 3 in the article), and words and share of links: its own, the previous
    block's and the next one's."""
    marked = any(inside and aside < LOOSE for _, _, inside, aside in blocks)
    sizes = [(0, 0.0), *((text.count(" ") + 1, links) for text, links, _, _ in blocks), (0, 0.0)]
    for n, (_, _, inside, aside) in enumerate(blocks):
        place = 0 if aside >= LOOSE or marked > inside else 1 if not marked else 2 if aside else 3
        yield place, *sizes[n + 1], *sizes[n], *sizes[n + 2]


def article_text(page: str) -> str:
    """The text of the page's article."""
    blocks = text_blocks(page)
    return " ".join(text for row, (text, *_) in zip(features(blocks), blocks, strict=True) if classify(_tree(), row))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article ``text`` of every page (column ``html``)."""
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([article_text(page.as_py() or "") for page in batch["html"]], pa.string())
            yield pa.record_batch([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string"
    )


def extract_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page of ``pages``, with its length in code points."""
    articles = extract_articles(read_corpus(spark, tables_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))
