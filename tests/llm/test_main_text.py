"""Main text of pages with odd markup, and of labelled pages that the tree was not trained on."""

import time

import pytest

from netlens.llm import main_text

# Made-up prose.
LONG = "The river rose in the night and by the morning the lower road was under water"
LAST = "Nobody had seen it so high since the bridge was built"
PAGES = {
    "a page inside a form": (f"<form id=f><div><article><h1>Flood</h1><p>{LONG}</p></article></div></form>", ["Flood", LONG]),
    "a page inside a form, without an article": (
        f"<form><nav><a href=x>Home</a></nav><h1>The flood</h1><p>{LONG}</p><p>{LAST}</p></form>", ["The flood", LONG, LAST]),
    "a form inside an article": (f"<article><p>{LONG}</p><form><p>Get our letter</p></form><p>{LAST}</p></article>", [LONG, LAST]),
    "short paragraphs without an article": (f"<h1>The flood</h1><p>{LONG}</p><p>{LAST}</p><p>It rained.</p>", ["The flood", LONG, LAST, "It rained."]),
    "marked items and paragraphs": (
        f"<article><p>{LONG}</p><ul><li>first<li>second</ul></article><ul><li class=comment><p>{LAST}</p></ul><p class=advert>{LAST}</p><p hidden>{LAST}</p>",
        [LONG, "first", "second"]),
    "a marked item ends with the next one": (f"<main><ul><li class='ad'>Buy<li>{LONG}</ul><table><tr><td hidden>x<td>{LAST}</table></main>", [LONG, LAST]),
    "combined names": (
        f"<main><div class=article-header>Flood</div><p>{LONG}</p><div class=article-comments>{LAST}</div><p id=user-comments>{LAST}<p class='related-articles'>{LAST}</main>",
        ["Flood", LONG]),
    "words in other attributes": (f"<article><p title='hidden gem' data-hidden=1>{LONG}</p></article>", [LONG]),
    "links around unmarked text": (
        "<ul><li><a href=a>News</a><li><a href=b>Sport</a></ul><h1>A wet week ends</h1>" + f"<p>{LONG} {LAST}</p><p>{LAST}</p><p><a href=c>More news</a></p>",
        ["A wet week ends", f"{LONG} {LAST}", LAST]),
}


@pytest.mark.parametrize("name", PAGES)
def test_page(name):
    page, want = PAGES[name]
    assert main_text.main_text(main_text.block_tree(), page) == "\n".join(want)


def test_unclosed_elements_take_little_time():
    began = time.process_time()
    for page in ("<div><b></i></section>x " * 12_000, "<p><li><span></ul>x " * 15_000):
        main_text.main_text(main_text.block_tree(), page)
    assert time.process_time() - began < 5
