"""Main text of pages: what the deduced template decides, on small made-up sites."""

import time

from fundlake.llm import html_text
from fundlake.llm.html_text import extract_block, extract_main_text


def page(body):
    return f"<html><body><nav><a href=x>Home</a></nav>{body}<footer>End</footer></body></html>"


def story(k):
    return f"Story {k} tells of {k * 7} things that happened in place {k * 13} and what became of them later on."


def test_menu_inside_the_main_element_goes():
    pages = [page(f"<main><ul class=links><li><a href=a>One</a><li><a href=b>Two</a></ul><p>{story(k)}</p></main>") for k in range(5)]
    assert extract_block(pages) == [story(k) for k in range(5)]


def test_copies_of_an_article_keep_their_text():
    pages = [page(f"<div class=txt><h1>T{k}</h1><p>{story(k)}</p></div>") for k in (1, 2, 3, 9, 9, 9)]
    assert extract_block(pages) == [f"T{k} {story(k)}" for k in (1, 2, 3, 9, 9, 9)]


def test_section_of_one_article_is_no_template():
    own = "<section class=related-work><p>Earlier work did this.</p></section>"
    pages = [page(f"<article><p>{story(k)}</p>{own if k == 1 else ''}</article>") for k in range(5)]
    assert extract_block(pages)[:2] == [story(0), f"{story(1)} Earlier work did this."]


def test_template_tells_the_story_from_teaser_cards(monkeypatch):
    card = "<article class=card><a href=x>Next {0}</a><p>short {0}</p></article>"
    pages = [page(f"<div class=story><p>{story(k)}</p></div>{card.format(k)}{card.format(k + 50)}") for k in range(5)]
    assert extract_block(pages) == [story(k) for k in range(5)]
    monkeypatch.setattr(html_text, "deduce_template", lambda pages: set())
    assert extract_block(pages)[0] == f"{story(0)} Next 0 short 0 Next 50 short 50"


def test_notice_repeated_by_most_pages_goes():
    pages = [page(f"<p>We are open on Sundays.</p><div><p>{story(k)}</p><p>More on {k}.</p></div>") for k in range(4)]
    assert extract_block(pages) == [f"{story(k)} More on {k}." for k in range(4)]


def test_time_grows_with_the_length_of_broken_pages():
    def seconds(n):
        start = time.process_time()
        for broken in ("<a ", "<b>x", "<div>x</i>", '<a "', "<!", "<script"):
            extract_block(["<p>x" + broken * n])
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 4 * seconds(20_000) * 3 + 1


def test_odd_rows_and_repeated_rows(spark):
    schema = "page_id long, url string, html string, Main_Text string, body_ string"
    rows = [(1, None, None, "old", "b"), (2, "http://a.example/x", "", None, None), (3, "http://a.example/y", "<p>A &amp; b\n c", None, None)]
    out = extract_main_text(spark.createDataFrame([*rows, rows[2]], schema), "html", "url")
    assert out.columns == ["page_id", "url", "body_", "main_text"]
    assert sorted((r.page_id, r.main_text) for r in out.collect()) == [(1, ""), (2, ""), (3, "A & b c"), (3, "A & b c")]
    assert extract_main_text(spark.createDataFrame([], schema), "html", "url").count() == 0
