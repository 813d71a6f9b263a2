import re
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from envcast.llm.html_text import LABELLED_BLOCKS, Split, block_tree, main_text, page_text

LONG = "Running text of the article goes on for many more words than any menu entry would ever need to have."


def test_tree_agrees_with_its_table():
    for *x, keep in LABELLED_BLOCKS:
        node = block_tree()
        while isinstance(node, Split):
            node = node.low if x[node.feature] <= node.cut else node.high
        assert node.keep == bool(keep)


def test_everything_beside_the_article_goes():
    page = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice"><p>{LONG}</p></div><article><header><h1>A &amp; B&nbsp;C</h1></header>
    <p title="a > b">One<b>two</b>\n three<br>four.</p><script>if (a < b) "</p>"</script><aside>{LONG}</aside><p>Short.</p><form><label>Name</label></form>
    <div class="ad">{LONG}</div><!-- <p>gone</p> --><p>5 < 6 &lt;ok&gt;</p></article><section id="comments"><p>{LONG}</p></section>
    <div class="sidebar-left"><p>{LONG}</p></div><footer>&copy; {LONG}</footer></body></html>"""
    assert page_text(page) == "A & B C\nOnetwo three four.\nShort.\n5 < 6 <ok>"


def test_pages_without_semantic_elements():
    page = f"<div><a href=1>Home</a></div><div><a href=2>News</a></div><div>A heading</div><div>{LONG}</div><div>{LONG}</div><div><a href=3>Next</a></div><div><a href=4>Top</a></div>"
    assert page_text(page) == f"A heading\n{LONG}\n{LONG}"


@pytest.mark.parametrize(
    "before",
    [
        '<form><input list="x"><datalist id="x"><option value="a"><option value="b">B</datalist></form>',
        '<select><option>A<option>B</select>',
        '<div><select><option>A<option>B</div>',
        '<svg class="icon" viewBox="0 0 1 1" />',
        '<svg><title/><style/><g><path d="M0 0"/></g><svg><text>A</text></svg><text>B</text></svg>',
        '<div><canvas></div>',
        '<div><svg><path d="M0 0"></div>',
        '<object><object>A</object>B</object>',
        '<title>A</title><script>"<option>"</script><textarea><svg></textarea>',
    ],
)
@pytest.mark.parametrize("after", ["", "<button>C</button><svg><path/></svg><select><option>D</option></select><canvas></canvas>"])
def test_text_after_elements_left_out_stays(before, after):
    assert page_text(f"<body>{before}<article><p>One</p><p>{LONG}</p></article>{after}</body>") == f"One\n{LONG}"


def test_a_button_without_end_tag_hides_no_article():
    assert page_text(f"<div><button>Menu</div><article><p>{LONG}</p></article><button>Share</button>").endswith(LONG)


def test_raw_text_without_end_tag_reaches_to_the_end():
    assert page_text(f"<article><p>{LONG}</p></article><script>var a = '<article><p>{LONG}</p></article>'") == LONG


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "plain words", "<p>" * 3000, "<script>", "<a href='x", "<b" + " '" * 2000]
    docs = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id long, html string")
    got = [r[0] for r in docs.select(main_text(F.col("html"))).collect()]
    assert len(got) == len(pages) and None not in got


def test_articles_of_the_pages_table(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    for row in pages.select("html", main_text(F.col("html")).alias("text")).collect():
        article = re.sub(r"</?b>", "", re.search(r"<article>(.*)</article>", row["html"], re.DOTALL)[1])
        lines = [" ".join(unescape(x).split()) for x in re.split(r"</?[a-z][^>]*>", article)]
        assert row["text"] == "\n".join(x for x in lines if x)


def test_article_inside_a_wrapper_with_a_layout_name():
    article = "<main><article><h1>Title</h1><p>Some words of the text.</p></article></main>"
    for name in ("header-fixed", "navbar-fixed-top", "menu-open", "sidebar-left", "search-results", "social-science"):
        page = f"<div class='{name}'><ul><li><a href='/'>Home</a></li></ul>{article}<div class='comments'><article>A reader's remark.</article></div></div>"
        assert page_text(page) == "Title\nSome words of the text."
    assert page_text(f"<div class='sidebar-left'><p>{'Words beside the text. ' * 20}</p></div>{article}") == "Title\nSome words of the text."


def test_unmatched_tags_take_linear_time():
    import time

    for broken in ("</section>" * 100_000, "<div>" * 100_000 + "</section>" * 100_000):
        start = time.process_time()
        assert page_text(f"<article><p>The text.</p>{broken}</article>") == "The text."
        assert time.process_time() - start < 5
