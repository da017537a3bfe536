"""Main text and archives of invented web pages."""

import os
import time

from widetable.llm import html_text, warc

FILL = "Plain running text of the article that goes on for a while, long enough to stand out. " * 2


def test_main_text_keeps_the_article_alone():
    page = (f"<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><nav><a href=x>Home</a></nav>"
            f"<div class='cookie-notice'>{FILL}</div><article><h1>Head&amp;line</h1><p><b>{FILL}<br><p>Short.</article>"
            f"<section id=comments><p>{FILL}</p></section><footer>&copy; site</footer>")
    assert html_text.main_text(page) == f"Head&line\n{FILL.strip()}\nShort."
    plain = page.replace("<article>", "<div>").replace("</article>", "</div>")
    assert html_text.main_text(plain) == f"Head&line\n{FILL.strip()}\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<!-- open") == ""


ADVERT = "<div class=ad><p>Buy<p>this<p>now<p>here</div>"
TEXT = FILL.strip()


def test_article_tags_do_not_hide_the_story():
    card = "<article><a href=x>Another story</a><p>A short teaser.</article>"
    page = f"<div id=story><h1>Title</h1><p>{FILL}<p>{FILL}</div><div class=cards>{card}{ADVERT}{card}</div>"
    assert html_text.main_text(page).startswith(f"Title\n{TEXT}\n{TEXT}")
    page = f"<article><h1>Title</h1><p>{FILL}</p>{ADVERT}<p>End.</article><div class=box>{ADVERT}<p>{FILL}</div>"
    assert html_text.main_text(page) == f"Title\n{TEXT}\nEnd."


def test_names_of_wrappers_do_not_hide_the_story():
    inner = f"<h1>Title</h1><p>{FILL}<p>{FILL}"
    replies = f"<div id=comments>{f'<p>{FILL}' * 9}</div>"
    want = f"Title\n{TEXT}\n{TEXT}"
    widget = "<div class='elementor-widget elementor-widget-text-editor'>"
    for page in (
        f"<div class='content no-sidebar'>{inner}</div><footer>Site</footer>",
        f"<div class='content no-sidebar'><article>{inner}</article>{replies}</div>",
        f"<div class='content no-sidebar'><article>{inner}</article></div>{replies}",
        f"<div class='content widget'>{inner}</div>{replies}",
        f"<div class='page with-comments'>{inner}</div><footer>Site",
        f"{widget}<h1>Title</h1></div>{widget}<p>{FILL}</div>{widget}<p>{FILL}</div>",
        f"<article>{inner}</article><div class=related><article><p>{FILL}</article></div>",
    ):
        assert html_text.main_text(page) == want


def test_text_around_asides_is_kept_whole():
    lead = "<h1><a href=x>Title</a></h1><p>By A. Writer<p>1 May"
    menu = "<div><a href=x>Home</a></div><div><a href=x>News</a></div>"
    page = (f"{menu}<div id=story>{lead}<p>{FILL}<ul><li><a href=x>One</a><li>Two</ul><p>{FILL}</p>{ADVERT}"
            f"<p>{FILL}</div><div class=box>{ADVERT}<p>{FILL}</div>")
    want = f"Title\nBy A. Writer\n1 May\n{TEXT}\nOne\nTwo\n{TEXT}\n{TEXT}"
    assert html_text.main_text(page) == want
    parts = f"<section><p>{FILL}<p>{FILL}</section>{ADVERT}" * 3
    assert html_text.main_text(f"<div id=story>{parts}</div>") == "\n".join([TEXT] * 6)


def test_archive_round_trip(spark, tmp_dir):
    rows = [(3, "http://a", "same"), (1, "http://b", "same"), (2, None, ""), (4, "http://d\r\nX: y", None), (5, "e", "é" * 99_999)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = os.path.join(tmp_dir, "archive")
    warc.write_archive(pages, path)
    found = {int(r.record): r for r in warc.read_archive(spark, path).collect()}
    assert {k: bytes(r.payload).decode() for k, r in found.items()} == {i: h or "" for i, _, h in rows}
    assert {k: r.refers_to for k, r in found.items()} == {1: None, 2: None, 3: "1", 4: "2", 5: None}
    assert found[2].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # SHA-1 of no bytes
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    for r in found.values():
        head, rest = bytes(r.content).split(b"\r\n\r\n", 1)
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        revisit = r.refers_to is not None
        assert rest == (b"" if revisit else bytes(r.payload)) + b"\r\n\r\n"
        assert int(fields["Content-Length"]) == len(rest) - 4 and ("WARC-Profile" in fields) == revisit
    empty = os.path.join(tmp_dir, "empty")
    warc.write_archive(pages.limit(0), empty)
    assert warc.read_archive(spark, empty).count() == 0
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_text_beside_the_article_is_left_out():
    inner = f"<h1>Title</h1><p>{FILL}<p>{FILL}<p>{FILL}"
    for name in ("more-stories", "author-bio", "latest", "box7"):
        beside = f"<div class={name}><h3>Read on</h3><p>{FILL}</div>"
        for page in (f"<article>{inner}</article>", f"<main>{inner}</main>", f"<div class=story>{inner}</div>"):
            assert html_text.main_text(f"{beside}{page}{beside}") == f"Title\n{TEXT}\n{TEXT}\n{TEXT}"
    page = f"<h1>Title</h1><p>1 May</p><div class=story><p>{FILL}<p>{FILL}</div>"
    assert html_text.main_text(page) == f"Title\n1 May\n{TEXT}\n{TEXT}"


def test_broken_markup_takes_no_longer():
    start = time.process_time()
    for part in ('<a "', "<a '", "<div>", "<script ", "<!", '<p class="x'):
        html_text.main_text(part * (1_000_000 // len(part)))
    html_text.main_text("<div>" * 100_000 + "</p>" * 100_000)
    assert time.process_time() - start < 60
    assert html_text.main_text(f'<p>{FILL}<a href="x>link</a><p>{FILL}').endswith(TEXT)
