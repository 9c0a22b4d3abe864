"""Test main-text extraction on hand-written, held-out and stored pages."""

import re
from html import unescape
from itertools import product
from random import Random

import pytest

from flightlake.llm import main_text, queries
from flightlake.sources.workspace import create_local_df
from tests.llm.corpus import collect_by_id, with_conflicting_columns

LONG_TEXT = (
    "The harbour reopened on Monday after the storm, and the first ferries left at dawn. "
    * 3
)
LONG_TEXT = LONG_TEXT.strip()
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
PAGES = {
    f"""<!DOCTYPE html><head><title>Tab</title><script>a = "</p>"</script><style>p {{}}</style>
    <body class="has-sidebar"><header><h1>The Daily</h1><nav>{MENU}</nav></header>
    <div id="cookieBanner"><p>We use cookies. {LONG_TEXT}<button>OK</button></div>
    <main><article><h1>Fish &amp; chips&#33;</h1><p>One <b>bo</b>ld\n\t word.<!-- no -->
    <div class="ad">{LONG_TEXT}</div><p>{LONG_TEXT} <a href=x>A link</a>.<span hidden>no</span><h2>More</h2>
    <ul><li>First<li>Second</ul><form>Subscribe <input></form><p>&lt;p&gt; &amp;amp;
    <footer>Filed under news</footer></article>
    <section id="comments"><h3>Comments</h3>
    {f"<article><p>{LONG_TEXT}</p></article>" * 9}</section></main>
    <aside><p>{LONG_TEXT}</aside><footer>&copy; The Daily</footer>""": (
        f"Fish & chips!\nOne bold word.\n{LONG_TEXT} A link.\nMore\nFirst\nSecond\n<p> &amp;"
    ),
    f"""<div class="top-menu">{MENU}</div><div class="row"><div class="post"><h1>Title</h1>
    <div class="entry-content"><p>{LONG_TEXT}<blockquote>Said so.</blockquote>
    <div class="share-buttons">Share this</div><table><tr><td>a<td>b</table></div></div>
    <div class="comment-list"><p>{LONG_TEXT}<p>{LONG_TEXT}</div><div id="sidebar">{LONG_TEXT}</div></div>
    <div class="site-footer">{LONG_TEXT}</div>""": f"Title\n{LONG_TEXT}\nSaid so.\na\nb",
    f"<div>{MENU}</div><div><h1>Bare</h1><p>{LONG_TEXT}<p>Short.<p>{LONG_TEXT}</div><div>(c) Us</div>": (
        f"Bare\n{LONG_TEXT}\nShort.\n{LONG_TEXT}"
    ),
    f"<nav>{MENU}</nav><div class=ad>{LONG_TEXT}</div><article><h1>A</h1><p><b>A<br></article>": "A\nA",
    f"<article><header><h1>Own</h1></header><p>{LONG_TEXT}<![odd]></i></div>": f"Own\n{LONG_TEXT}",
    f"""<div class=mainnav>Home</div><article class="post tag-ads has-comments"><h1>Tagged</h1>
    <span class=advert>Buy</span><p>{LONG_TEXT}<p>Advertisement<p>Last.</article>""": (
        f"Tagged\n{LONG_TEXT}\nLast."
    ),
    f"<div><h1>Told</h1><p>{LONG_TEXT}</div><div><h3>2 Comments</h3><p>{LONG_TEXT}<p>{LONG_TEXT}</div>": (
        f"Told\n{LONG_TEXT}"
    ),
    f"<nav>{MENU}</nav><footer>{LONG_TEXT}</footer>": "",
    f"<p>{LONG_TEXT}</p>": LONG_TEXT,
    "Only text.": "Only text.",
    "<script>never closed": "",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def trees(spark):
    return main_text.train_extractor(main_text.generate_examples(spark))


def extract(spark, trees, pages) -> list[str]:
    rows = [(page_id, None, html) for page_id, html in enumerate(pages)]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )
    return [
        row.text
        for row in sorted(main_text.extract_main_text(pages_df, trees).collect())
    ]


def test_extracts_main_text_from_hand_written_pages(spark, trees):
    assert extract(spark, trees, PAGES) == list(PAGES.values())


def test_long_and_deeply_nested_pages_are_not_truncated(spark, trees):
    pages = [
        "<article>" + f"<p>{LONG_TEXT}" * 20_000,
        "<div>" * 20_000 + f"<article><p>{LONG_TEXT}",
    ]
    assert extract(spark, trees, pages) == ["\n".join([LONG_TEXT] * 20_000), LONG_TEXT]


def test_accuracy_on_held_out_layouts(spark, trees):
    examples = main_text.generate_examples(spark, 500, first_seed=10**6)
    pages_df = examples.selectExpr("bigint(NULL) AS page_id", "text AS url", "html")
    assert (
        main_text.extract_main_text(pages_df, trees).filter("text = url").count()
        >= 0.93 * 500
    )


def test_extracts_exact_article_text_from_stored_pages(spark, trees, large_data_dir):
    pages_df = queries.read_table(spark, large_data_dir, "pages")
    rows = collect_by_id(main_text.extract_main_text(pages_df, trees))
    for page in pages_df.collect():
        blocks = re.split(
            "<[^>]+>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (" ".join(unescape(block).split()) for block in blocks)
        assert rows[page.page_id].text == "\n".join(filter(None, lines))


def test_handles_duplicate_rows_and_empty_input(spark, trees):
    pages_df = create_local_df(
        spark, [(1, "u", "<p>Same.")] * 2, "page_id long, url string, html string"
    )
    extracted = main_text.extract_main_text(pages_df, trees).collect()
    assert [row.text for row in extracted] == ["Same."] * 2
    assert extract(spark, trees, []) == []


def test_select_best_subtree_matches_brute_force():
    rng = Random(0)
    for _ in range(100):
        parents = [0, *(rng.randrange(node) for node in range(1, 8))]
        scores = [rng.uniform(-3, 3) for _ in parents]
        masks = product([False, True], repeat=8)
        valid_masks = [
            mask
            for mask in masks
            if all(mask[parent] >= selected for selected, parent in zip(mask, parents))
        ]
        best_mask = max(
            valid_masks,
            key=lambda mask: sum(s for s, selected in zip(scores, mask) if selected),
        )
        assert main_text.select_best_subtree(scores, parents) == list(best_mask)
    assert main_text.select_best_subtree([0.0], [0]) == [False]
