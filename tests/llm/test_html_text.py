"""Broken and unusual web pages, all made up for the tests."""

import time

import pytest

from eventide.llm import html_text

FURNITURE = "<nav><a href='/'>Home</a></nav><aside>Most read</aside>"


def text(spark, *pages):
    rows = [(n, "https://site.example/a", html) for n, html in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


@pytest.mark.parametrize("block", [
    '<p class="title">Kept text.</p>', '<table><tr><td class="head">Kept text.</td></tr></table>',
    '<figure><figcaption class="meta">Kept text.</figcaption></figure>', '<ul class="tags-explained"><li>Kept text.</li></ul>',
    '<svg viewBox="0 0 1 1"/><p>Kept text.</p>', '<p class="a"">Kept text.</p>', "<button><p>Kept text.</p>", "<!-- c --><p>Kept text.<!-- open"])
def test_everything_in_the_article_stays(block):
    page = f"<html><body>{FURNITURE}<article><h1>Heading</h1><p>First words.</p>{block}</article></body></html>"
    wrapper = html_text.page_wrapper(page)
    assert html_text.main_text(page, *html_text.rules(wrapper)) == "Heading\n\nFirst words.\n\nKept text."


def test_one_broken_page_does_not_stop_the_others(spark):
    good = f"<html><body>{FURNITURE}<article><p>Plain words.</p></article></body></html>"
    deep = f"<html><body>{FURNITURE}<article>" + "<div>" * 100_000 + "Deep words." + "</div>" * 100_000 + "<p>Last words.</p></article></body></html>"
    found = text(spark, good, deep, None, "", good)
    assert found == ["Plain words.", "Deep words.\n\nLast words.", "", "", "Plain words."]


@pytest.mark.parametrize("piece", ["<a ", "<a x=\"", "<p x='>", "<button>", "<!--", "</", "<", "<a x=\">\"", "&", "<svg"])
def test_time_grows_with_the_page_only(piece):
    page = "<article><p>Words.</p>" + piece * (1_000_000 // len(piece))
    start = time.monotonic()
    assert next(html_text.blocks(page))[1].startswith("Words.")
    list(html_text.blocks(page))
    assert time.monotonic() - start < 20


def test_tokens_equal_a_plain_reading_of_tidy_pages():
    """Every text between tags comes back, in order, with its tags."""
    tree = [("p", "one"), ("div", "two & three"), ("li", "4 < 5"), ("h2", "six")]
    page = "".join(f'<{tag} class="x > y">{said}</{tag}>' for tag, said in tree)
    assert [said for _, said, _ in html_text.blocks(page)] == [said for _, said in tree]


def test_repeated_rows_extra_columns_and_no_rows(spark):
    rows = [(1, "https://h.example/", "<article><p>Same.</p></article>", "x", "y")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string, template string")
    assert [r.text for r in html_text.extract_text(pages).collect()] == ["Same.", "Same."]
    assert html_text.extract_text(pages.limit(0)).count() == 0
