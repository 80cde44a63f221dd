"""Jobs on web pages, with pages made up for the tests."""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections import Counter

import pytest

from starkeep.llm import article_text, url_filter, warc

SENTENCE = "In the long and winding story of the town, the river was the one thing that people could agree on."
SITE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "</p>";</script></head>
<body class="home has-sidebar"><nav><ul><li><a href=/>Home</a></li><li><a href=/x>More</a></li></ul></nav>
<div class="cookie-notice">{SENTENCE}</div><article><header><h1>Fish &amp; chips</h1></header><p><b>{SENTENCE}<br><p>Short\n one.
<!-- <p>no</p> --></p><ul><li>salt</li></ul><section id="comments"><p>{SENTENCE}</p><form><textarea>x</textarea></form></section>
</article><aside>{SENTENCE}</aside><footer>&copy; nobody</footer>"""
PLAIN_SITE = f"""<div><a href=/>Home</a></div><div><a href=/x>About us</a></div><h2>A title for it</h2><div>{SENTENCE}</div>
<div>{SENTENCE}</div><div>{SENTENCE}</div><div><a href=1>Next</a> <a href=2>Previous</a></div><div>All rights</div>"""


def pages(spark, rows):
    return spark.createDataFrame([(*row, "mine", 1) for row in rows], "page_id long, url string, html string, article string, n int")


def test_article_text(spark):
    rows = [(1, "u", SITE), (2, None, PLAIN_SITE), (3, "u", None), (4, "u", ""), (5, "u", "<!-- open"), (6, "u", "a < b <i")]
    found = article_text.with_article(pages(spark, rows), out="main").select("page_id", "main.text").collect()
    texts = {row.page_id: row.text for row in found}
    assert texts[1] == "\n\n".join(["Fish & chips", SENTENCE, "Short one.", "salt"])
    assert texts[2] == "\n\n".join(["A title for it", SENTENCE, SENTENCE, SENTENCE])
    assert [texts[i] for i in (3, 4, 5)] == ["", "", ""]


@pytest.mark.parametrize("piece", ["<", '<a "', "<p", "<!--", "<div>", "</div>", "<script>", "</script"])
def test_broken_markup_takes_linear_time(piece):
    article_text.text_blocks(piece * 50_000)


def test_url_rules_and_words(spark):
    urls = {
        1: ("http://WWW.Example.net/en/1?x#y", "example.net/en/", "allow"), 2: ("https://a.net/", "net/", "block"),
        3: ("https://a.net", None, "allow"), 4: ("https://m.example.com/de/2", "example.com/de/", "block"),
        5: ("http://casinowinbets.example.com/slots", None, "block"), 6: ("http://citylibrary.example.com/en/books", None, "allow"),
        7: (None, None, "allow"), 8: ("no scheme", None, "allow"), 9: ("http://" + "x" * 3000 + "/", None, "allow"),
        10: ("http://casino.example.org/fr/bets", "org/fr/", "allow"), 11: ("://notexample.com/de/", None, "allow"),
    }
    table = pages(spark, [(i, url, "<p>the river and the town, people of the city</p>") for i, (url, _, _) in urls.items()])
    rows = {row.page_id: row for row in url_filter.judged(table).collect()}
    assert {i: (row.rule, row.verdict) for i, row in rows.items()} == {i: rest for i, (_, *rest) in urls.items() for rest in [tuple(rest)]}
    assert (rows[1].host, rows[1].path, rows[8].host, rows[3].path) == ("www.example.net", "/en/1", "", "")
    assert rows[5].words[:3] == ["casino", "win", "bets"]


def test_archives_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "SEGMENT_BYTES", 700)
    monkeypatch.setattr(warc, "CHUNK_BYTES", 300)
    long = "é\r\n\r\nWARC/1.1\r\n" * 500
    rows = [(3, "http://a/ b", "same"), (1, None, "same"), (2, "u", None), (5, "u", ""), (4, "u", long), (9, "u", long), (7, "u", "x"), (7, "u", "x")]
    warc.write_archives(pages(spark, rows), f"{scratch}/warc")
    records = warc.read_archives(spark, f"{scratch}/warc")
    payloads = {row.record_id: bytes(row.payload) for row in records.where("record_type = 'response'").collect()}
    assert {name.rsplit(":", 3)[0]: payload for name, payload in payloads.items()} == {f"urn:page:{i}": text.encode() for i, text in ((1, "same"), (2, ""), (4, long), (7, "x"))}
    digest = lambda text: b32encode(hashlib.sha1(text.encode()).digest()).decode()
    expected = [
        (i, len((text or "").encode()), digest(text or ""), "revisit" if first else "response", first)
        for i, text, first in ((1, "same", None), (3, "same", 1), (2, "", None), (5, "", 2), (4, long, None), (9, long, 4), (7, "x", None), (7, "x", 7))
    ]
    assert Counter(map(tuple, warc.archive_report(records).collect())) == Counter(expected)


def test_every_row_has_a_record(spark, scratch):
    rows = [(1, "u", "a" * 70_000), (1, "u", "b" * 70_000), (None, "u", "x"), (None, "v", "x"), (None, "v", "x"), (2, None, "y"), (2, "u", "y")]
    warc.write_archives(pages(spark, rows), f"{scratch}/warc")
    report = warc.archive_report(warc.read_archives(spark, f"{scratch}/warc")).collect()
    assert Counter((row.page_id, row.payload_bytes) for row in report) == Counter((i, len(html)) for i, _, html in rows)


def test_empty_tables(spark, scratch):
    none = pages(spark, [(1, "u", "x")]).limit(0)
    assert article_text.with_article(none).isEmpty() and url_filter.judged(none).isEmpty()
    warc.write_archives(none, f"{scratch}/warc")
    assert warc.archive_report(warc.read_archives(spark, f"{scratch}/warc")).isEmpty()
