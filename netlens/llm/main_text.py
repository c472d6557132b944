"""Main text of web pages from a flat list of text blocks.

A page is read as one sequence of blocks.  A decision tree classifies each by
its number of words and share of linked words, those of its neighbours, and
whether the elements around it are marked as article or as page furniture.  The
tree is trained on the small labelled table below.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.text_arrays import as_texts

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<skip>script|style|noscript|template|svg|iframe|textarea|select|title|button)\b.*?(?:</(?P=skip)\s*>|\Z)
      | <(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
# Elements that don't end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without content, which are never closed.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
FURNITURE = set("nav footer aside dialog menu".split())
# Elements whose end tag may be missing, and the start tags that end them; any block ends a paragraph.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
# Words in class, id and role that mark page furniture.
FURNITURE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice pagination "
    "popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside them in one name: "site-footer" is furniture, "has-sidebar" and "entry-header" are not.
HOLDER_WORDS = set(
    "area bar block body bottom box button buttons container form global icons inner item left links list main modal "
    "overlay policy posts primary right secondary section site slot top unit widgets wrap wrapper".split()
)
# Words of the content itself: "article-comments" is furniture, but "article-header" holds the title.
CONTENT_WORDS = set("article articles author content entry news page post posts reader readers stories story user users visitor visitors".split())
HEADING_WORDS = set("header masthead banner notice".split())
# Furniture that often holds article elements of its own, such as comments and teasers.
TEASER_WORDS = set(
    "ad ads advert advertisement advertising comment comments complementary disqus promo promotion related replies "
    "sidebar sponsor sponsored".split()
)
NAME_WORDS = FURNITURE_WORDS | HOLDER_WORDS | CONTENT_WORDS
OUTSIDE, NEUTRAL, INSIDE = -1, 0, 1
# Outside as well: among teasers only a main element counts as article again, in closed elements nothing does.
TEASERS, CLOSED = -2, -3

# Labelled blocks of typical pages, one page a row and in page order.  Each block: where it
# stands (-1 in page furniture, 0 unmarked, 1 in an article), words, linked words, main text or not.
LABELLED_PAGES = (
    ((-1, 6, 6, 0), (-1, 9, 0, 0), (1, 8, 0, 1), (1, 70, 0, 1), (1, 2, 0, 1), (1, 45, 3, 1), (-1, 12, 0, 0)),
    ((-1, 1, 1, 0), (-1, 1, 1, 0), (-1, 30, 0, 0), (1, 3, 0, 1), (1, 1, 0, 1), (1, 9, 0, 1), (-1, 25, 2, 0)),
    ((0, 2, 2, 0), (0, 3, 3, 0), (0, 2, 2, 0), (0, 9, 0, 1), (0, 60, 2, 1), (0, 35, 0, 1), (0, 6, 6, 0), (0, 7, 3, 0)),
    ((0, 5, 5, 0), (0, 80, 4, 1), (0, 12, 0, 1), (0, 55, 0, 1), (0, 4, 0, 0), (0, 3, 3, 0), (0, 5, 5, 0)),
    ((-1, 40, 0, 0), (-1, 65, 1, 0), (1, 50, 50, 0), (1, 6, 6, 0), (1, 120, 10, 1), (1, 8, 8, 0), (1, 7, 7, 0)),
    ((1, 12, 0, 1), (1, 20, 9, 1), (1, 4, 0, 1), (1, 3, 0, 1), (1, 90, 0, 1), (-1, 50, 0, 0), (-1, 18, 0, 0)),
    ((0, 1, 1, 0), (0, 1, 1, 0), (0, 10, 0, 1), (0, 28, 0, 1), (0, 18, 1, 1), (0, 22, 0, 1), (0, 8, 0, 0), (0, 2, 2, 0)),
    ((-1, 3, 3, 0), (1, 1, 0, 1), (-1, 10, 0, 0), (-1, 4, 4, 0), (1, 15, 15, 0), (1, 33, 0, 1), (-1, 2, 1, 0)),
    ((0, 25, 0, 1), (0, 30, 0, 1), (-1, 5, 0, 0), (0, 40, 3, 1), (0, 14, 0, 1), (-1, 28, 0, 0), (0, 3, 3, 0)),
    ((0, 3, 0, 1), (0, 15, 0, 1), (0, 17, 0, 1), (0, 2, 0, 1), (0, 24, 1, 1), (0, 1, 1, 0), (0, 2, 2, 0)),
    ((0, 1, 1, 0), (0, 6, 0, 1), (0, 12, 0, 1), (0, 5, 0, 1), (0, 11, 0, 1), (0, 19, 0, 1), (0, 4, 4, 0)),
    ((-1, 2, 0, 0), (1, 6, 0, 1), (1, 2, 0, 1), (1, 3, 0, 1), (1, 5, 1, 1), (1, 2, 0, 1), (-1, 3, 0, 0)),
    ((0, 4, 4, 0), (0, 7, 0, 1), (0, 3, 0, 1), (0, 45, 5, 1), (0, 2, 0, 1), (0, 60, 0, 1), (0, 3, 0, 1)),
)


class Block(NamedTuple):
    text: str
    place: int
    words: int
    linked: int


def _place(tag: str, attributes: str, outer: int) -> int:
    """Where an element's content stands; an article in a wrapper marked as furniture is still one."""
    if outer == CLOSED or tag in FURNITURE:
        return CLOSED
    marks: set[str] = set()
    if attributes.strip() and tag not in ("html", "body"):
        for name, *values in ATTRIBUTE.findall(attributes):
            value, name = "".join(values).lower(), name.lower()
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return CLOSED
            if name == "style" and re.search(r"display\s*:\s*none", value):
                return CLOSED
            if name in ("class", "id", "role"):
                for words in (set(re.findall("[a-z]{2,}", v)) for v in value.split()):
                    named = words & FURNITURE_WORDS
                    if words <= FURNITURE_WORDS | HOLDER_WORDS or named and not named & HEADING_WORDS and words <= NAME_WORDS:
                        marks |= named
    if tag == "main" or tag == "article" and (outer > OUTSIDE or outer == OUTSIDE and not marks):
        return INSIDE
    if marks & TEASER_WORDS:
        return TEASERS
    if tag == "header" and outer != INSIDE or marks:
        return min(outer, OUTSIDE)
    return outer


def page_blocks(page: str) -> list[Block]:
    """The page's text blocks in order: character references decoded, white space evened out, none empty.

    A form is page furniture unless it holds more than half of the page's
    words: some sites put the whole page into one.
    """
    blocks: list[Block] = []
    forms: list[int] = []
    pieces: list[tuple[str, bool]] = []
    open_tags: list[tuple[str, int, int]] = []
    n_open: Counter[str] = Counter()
    place, form, n_forms, in_link, at = NEUTRAL, 0, 0, False, 0

    def end_block() -> None:
        text = " ".join("".join(p for p, _ in pieces).split())
        if text:
            linked = sum(len(p.split()) for p, is_link in pieces if is_link)
            words = text.count(" ") + 1
            blocks.append(Block(text, max(place, OUTSIDE), words, min(linked, words)))
            forms.append(form)
        pieces.clear()

    def close() -> str:
        nonlocal place, form
        name, place, form = open_tags.pop()
        n_open[name] -= 1
        return name

    for mark in MARKUP.finditer(page):
        if mark.start() > at:
            pieces.append((html.unescape(page[at : mark.start()]), in_link))
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "a":
            in_link = not mark["close"]
        elif tag == "br":
            pieces.append((" ", False))
        if not tag or tag in INLINE:
            continue
        end_block()
        in_link = False
        if mark["close"]:
            while n_open[tag] and close() != tag:
                pass
        elif tag not in VOID:
            while open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] in ENDED_BY.get(tag, ())):
                close()
            open_tags.append((tag, place, form))
            n_open[tag] += 1
            place = _place(tag, mark["attributes"], place)
            if tag == "form" and not form:
                n_forms += 1
                form = n_forms
    if at < len(page):
        pieces.append((html.unescape(page[at:]), in_link))
    end_block()
    if n_forms:
        size = np.bincount(forms, [b.words for b in blocks], n_forms + 1)
        small = {f for f in range(1, n_forms + 1) if 2 * size[f] <= size.sum()}
        blocks = [b._replace(place=OUTSIDE) if f in small else b for b, f in zip(blocks, forms, strict=True)]
    return blocks


def block_features(blocks: Sequence[tuple[int, int, int]]) -> np.ndarray:
    """Per block: place, then words and link density of the block, the one before and the one after."""
    table = np.array(blocks, float).reshape(-1, 3)
    own = np.column_stack([table[:, 1], table[:, 2] / np.maximum(table[:, 1], 1)])
    edge = np.zeros((1, 2))
    return np.column_stack([table[:, 0], own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


class Tree(NamedTuple):
    """A node asks whether ``feature`` is at most ``cut``; a leaf has no parts and gives ``share``."""

    share: float
    feature: int = 0
    cut: float = 0.0
    low: Tree | None = None
    high: Tree | None = None


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 3, least: int = 4) -> Tree:
    """A decision tree whose cuts lower the Gini impurity the most and leave at least ``least`` blocks on each side."""
    share = float(labels.mean())
    best = (share * (1 - share) * len(labels) - 1e-9, 0, 0.0)
    for k in range(features.shape[1]) if depth else ():
        values = np.unique(features[:, k])
        for cut in (values[1:] + values[:-1]) / 2:
            low = features[:, k] <= cut
            if min(low.sum(), (~low).sum()) < least:
                continue
            impurity = sum(labels[s].mean() * (1 - labels[s].mean()) * s.sum() for s in (low, ~low))
            best = min(best, (impurity, k, float(cut)))
    _, feature, cut = best
    low = features[:, feature] <= cut
    if not depth or best[0] >= share * (1 - share) * len(labels) - 1e-9 or low.all() or not low.any():
        return Tree(share)
    parts = (grow_tree(features[s], labels[s], depth - 1, least) for s in (low, ~low))
    return Tree(share, feature, cut, *parts)


def classify(tree: Tree, features: np.ndarray) -> np.ndarray:
    if tree.low is None or tree.high is None:
        return np.full(len(features), tree.share >= 0.5)
    low = features[:, tree.feature] <= tree.cut
    return np.where(low, classify(tree.low, features), classify(tree.high, features))


def block_tree() -> Tree:
    """The tree trained on ``LABELLED_PAGES``."""
    features = np.vstack([block_features([b[:3] for b in page]) for page in LABELLED_PAGES])
    return grow_tree(features, np.array([b[3] for page in LABELLED_PAGES for b in page], float))


def main_text(tree: Tree, page: str) -> str:
    blocks = page_blocks(page)
    if not blocks:
        return ""
    chosen = classify(tree, block_features([(b.place, b.words, b.linked) for b in blocks]))
    return "\n".join(b.text for b, main in zip(blocks, chosen, strict=True) if main)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` (code points) of every page.

    Blocks of the main text are joined by line feeds.  A null page counts as
    empty; a page without main text gives an empty text.  Pages cut off in the
    middle of a tag or comment lose that part only.  Repeated rows are read
    each; other columns are ignored.
    """
    tree = block_tree()

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(tree, page) for page in as_texts(batch["html"])]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = pages.schema[id_col].dataType.simpleString()
    read = rows.mapInPandas(run, f"id {kind}, url string, text string, n_chars bigint")
    return read.withColumnsRenamed({"id": id_col, "url": url_col})
