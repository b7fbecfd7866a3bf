"""Web archives and main text on small made-up pages."""

import gzip
import hashlib
import io
import re
import time

import pytest

from stockroom.llm import main_text, warc

BIG = "<p>" + "é big page " * 200
PAGES = [
    (1, "http://a.example/", BIG), (5, "http://b.example/", BIG), (3, "http://c.example/x y\r\nz", BIG), (4, None, "short"), (6, "u", "short"),
    (7, "http://d.example/", None), (8, "u", ""), (9, "u", "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\n" + "x" * 1500), (9, "u", BIG + "!"), (9, "u", BIG + "!"),
    (None, "u", BIG), (None, "u", "x" * 3000), (10, "u", "y" * 1000), (11, "u", "y" * 1000), (12, "u", "y" * 999), (13, "u", "y" * 999),
]


def test_archives(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "z") for p in PAGES], "page_id long, url string, html string, payload string")
    path = str(tmp_path / "warc")
    warc.write_archives(pages.repartition(3), path)
    got = warc.read_archives(spark, path).collect()
    want = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        same = [p for p, _, h in PAGES if (h or "").encode() == data and p is not None]
        refers = max(same) if len(data) >= 1000 and same and page != max(same) else None
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == sorted(want, key=str)
    stored = [bytes(r.payload) for r in got if r.record_type == "response"]
    assert {(h or "").encode() for _, _, h in PAGES} == set(stored)
    assert {r.url for r in got if r.page_id == 3} == {"http://c.example/x%20y%20%20z"}


def test_records_follow_the_format(spark, tmp_path):
    pages = spark.createDataFrame(PAGES[:3], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "w"))
    data = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "w").glob("part-*"))
    heads = [h for h, _, _ in warc.records(io.BytesIO(data))]
    assert [h["warc-type"] for h in heads].count("revisit") == 2
    for h in heads:
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", h["warc-date"])
        assert {"warc-record-id", "warc-target-uri", "warc-payload-digest", "content-type", "content-length"} <= set(h)
    assert all("warc-profile" in h and h["warc-refers-to"] == "<urn:page:5>" for h in heads if h["warc-type"] == "revisit")


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archived_pages(empty).count() == 0
    assert main_text.page_texts(empty).count() == 0


TEXT = "A sentence of the article that has quite a few words in it, as most of them do. " * 3
AROUND = """<header class="site"><a href="/">Home</a> The site's slogan in some words</header>
<nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<div class="cookie-notice">We use cookies, in a long text that reads like a paragraph of an article. %s</div>
%s
<aside>Other <a href=x>stories</a></aside><form><label>Your name</label><input name=n><textarea>text</textarea></form>
<section id="comments"><p>A reader writes a comment that is as long as a paragraph. %s</p></section>
<footer>&copy; 2024 the site</footer></body></html>"""


def page(article):
    head = "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a='<p>x</p>';</script></head><body class='has-comments'>"
    return head + AROUND % (TEXT, article, TEXT)


def test_main_text():
    inner = f"<h1>Short &amp; bold</h1><p>One\n two<br>three &eacute;&#233; <b>bo<i>ld</i></b>.</p><p>{TEXT}<p>End.<ul><li>first<li>second</ul><script>x()</script>"
    want = f"Short & bold\nOne two three éé bold.\n{TEXT.strip()}\nEnd.\nfirst\nsecond"
    assert main_text.main_text(page(f"<article>{inner}</article>")) == want
    assert main_text.main_text(page(f"<main><div class=share>Share this</div>{inner}</main>")) == want


def test_main_text_without_named_parts():
    links = "".join(f"<div><a href=/{i}>Topic {i}</a></div>" for i in range(5))
    got = main_text.main_text(f"<body>{links}<div>{TEXT}</div><div>{TEXT}</div>{links}</body>")
    assert got == f"{TEXT.strip()}\n{TEXT.strip()}"


def test_pages_that_end_with_their_article():
    assert main_text.main_text("<article><p>one</p><p>last</p></article>") == "one\nlast"
    assert main_text.main_text(f"<nav><a href=/>Home</a></nav><main><h1>Title</h1><p>{TEXT}</p></main>") == f"Title\n{TEXT.strip()}"
    assert main_text.main_text(f"<body><h1>Title</h1><p>{TEXT}</p><h2>Notes</h2><p>{TEXT}</p><p>The end.</p>") == f"Title\n{TEXT.strip()}\nNotes\n{TEXT.strip()}\nThe end."
    for last in ("The end.", TEXT.strip()):
        for before in (f"<p>{TEXT}<a href=/>more on it</a></p>", "<p><a href=/>A link</a></p>"):
            assert main_text.main_text(f"<article><p>One.</p>{before}<p>{last}</p></article>").endswith(f"\n{last}")
    assert main_text.main_text(f"<body><div><a href=/>Home</a></div><div><a href=/a>News</a></div><p>{TEXT}</p>") == TEXT.strip()
    for title in ("News", "A short title", "A title of just six words"):
        assert main_text.main_text(f"<body><div><a href=/>Home</a></div><h1>{title}</h1><p>{TEXT}</p>") == f"{title}\n{TEXT.strip()}"
    for text in ("Short.", TEXT.strip()):
        assert main_text.main_text(f"<body><p>{text}</p></body>") == text


def test_head_without_end_tag():
    for start in ("<body>", "<div>", "<body class=x><div>", ""):
        page = f"<html><head><meta charset=utf-8><title>T</title><style>p{{}}</style>\n{start}<article><p>One.</p><p>{TEXT}</p></article>"
        assert main_text.main_text(page) == f"One.\n{TEXT.strip()}"
    assert main_text.main_text("<head><title>T</title>Plain text that ends the head.") == "Plain text that ends the head."
    assert main_text.main_text("<head><noscript><img src=x>Unseen</noscript></head><p>Seen</p>") == "Seen"


def test_names_of_what_stands_around_an_article():
    around = ["article-comments", "post-comments", "entry-footer", "page-header", "content-sidebar", "main-menu", "comment_body", "site-nav"]
    for name in around:
        part = f"<div class='x {name}'><p>{TEXT}</p></div>"
        assert main_text.main_text(f"<article><p>{TEXT}</p></article>{part}") == TEXT.strip(), name
        assert main_text.main_text(f"{part}<article><p>{TEXT}</p></article>") == TEXT.strip(), name
    for name in ("has-comments", "no-sidebar", "content-with-sidebar", "sidebar-layout", "post-content", "story"):
        assert main_text.main_text(f"<div class='{name}'><article><p>{TEXT}</p></article></div>") == TEXT.strip(), name
    assert main_text.main_text(f"<article><div class=entry-header><h1>Title</h1></div><p>{TEXT}</p></article>") == f"Title\n{TEXT.strip()}"


def test_closing_lines():
    for last in ("Copyright 2024 Example Ltd. All rights reserved.", "© 2024 Example", "Example Ltd. All rights reserved."):
        assert main_text.main_text(f"<body><p>{TEXT}</p><p>{TEXT}</p><p>{last}</p></body>") == f"{TEXT.strip()}\n{TEXT.strip()}"
        assert main_text.main_text(f"<article><p>{TEXT}</p><p>{last}</p></article>").endswith(last)


@pytest.mark.parametrize("part", ["<b>|</i>", "<b><div><i>|</b>", "<div>|</p>", "<i>|<p>", "<li>|<body>", "<b><p>|</b></i>"])
def test_deep_nesting_takes_linear_time(part):
    opening, closing = part.split("|")
    started = time.process_time()
    main_text.main_text(opening * 50_000 + "x" + closing * 50_000)
    assert time.process_time() - started < 3


def test_odd_pages(spark):
    odd = [None, "", "   ", "<", "<p", "plain", "<!-- never closed", "<script>never closed", "</div></p></b>", "<p>" * 5000, "<b>" * 2000 + "x", "&amp", "\x00<p>\x00"]
    pages = spark.createDataFrame([(i, None, h, "t") for i, h in enumerate(odd)] + [(None, "u", "x", "t")] * 2, "page_id long, url string, html string, text string")
    got = main_text.page_texts(pages).collect()
    assert len(got) == len(odd) + 2
    assert all(r.text is not None and r.n_chars == len(r.text) for r in got)


def test_tree_fits_its_table():
    rows, labels = [], []
    for number in {r[0] for r in main_text.LABELLED_BLOCKS}:
        own = [r for r in main_text.LABELLED_BLOCKS if r[0] == number]
        rows += main_text.block_features([r[1:4] for r in own])
        labels += [r[4] for r in own]
    right = sum(main_text.is_main(main_text.trained_tree(), x) == y for x, y in zip(rows, labels))
    assert right >= 0.95 * len(labels)
