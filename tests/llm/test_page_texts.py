"""What belongs to an article and what does not, on made-up pages."""

import time

import pytest

from cleangate.llm.html_text import extract_main_text, main_text

ARTICLE = "<body><article><h1>Title</h1><p>Body.</p>{}</article></body>"


@pytest.mark.parametrize(
    "block",
    [
        '<section class="comments"><p>First!</p></section>',
        '<ol class="comment-list"><li>First!</li></ol>',
        '<div class="user-comments">First!</div>',
        '<article class="comment"><p>First!</p></article>',
        '<div class="cookie-banner">We use cookies</div>',
        '<div role="navigation">Home</div>',
        "<form>Search</form><script>x</script><style>y</style>",
    ],
)
def test_surroundings_go(block):
    assert main_text(ARTICLE.format(block)) == "Title\nBody."


@pytest.mark.parametrize(
    "block,text",
    [
        ('<p class="share">Each got a share.</p>', "Each got a share."),
        ('<h2 class="notice">Notice</h2>', "Notice"),
        ('<section class="related-work"><p>Others did this.</p></section>', "Others did this."),
        ('<div class="commentary">An opinion.</div>', "An opinion."),
        ("<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</p>", "So x=1."),
        ("<object>A drawing</object>", "A drawing"),
        ('<section id="comments-on-law"><p>Law &amp; order</p></section>', "Law & order"),
    ],
)
def test_article_parts_stay(block, text):
    assert main_text(ARTICLE.format(block)) == f"Title\nBody.\n{text}"


def test_sections_that_some_articles_share_stay(spark):
    same = "<section><h2>Side effects</h2><div>None known.</div></section>"
    rows = [(i, f"http://h/{i}", f"<article><p>Drug {i}</p>{same if i % 2 else ''}</article>") for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert texts == {i: f"Drug {i}" + ("\nSide effects\nNone known." if i % 2 else "") for i in range(6)}


@pytest.mark.parametrize("tags", ["<div>", "<b>", "<ul><li>"])
def test_deep_nesting_takes_linear_time(tags):
    start = time.process_time()
    assert main_text(tags * 40_000 + "deep") == "deep"
    assert time.process_time() - start < 5
