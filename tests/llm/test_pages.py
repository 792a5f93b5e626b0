import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from dropwise.llm import warc
from dropwise.llm.url_filter import automaton, count_terms, judge_urls
from dropwise.llm.warc import parse_archive, read_archives, write_archives

PAGES = "page_id long, url string, html string"


@pytest.mark.parametrize("address, hits", [
    ("www.casino-royal.com/", (1, 0)), ("occasinors.com/", (0, 0)), ("free-bets.com/free", (0, 2)),
    ("free.com/freedom", (0, 1)), ("essex.org/sussex", (0, 0)), ("", (0, 0)), ("porn", (1, 0))])
def test_terms_count_once_and_between_boundaries(address, hits):
    assert count_terms(address, automaton()) == hits


def test_verdicts(spark):
    cases = {
        "https://A.B.ORG/x": ("a.b.org", "/x", "org/", "allow"),
        "http://casino.org": ("casino.org", "", None, "block"),
        "http://casino.org/": ("casino.org", "/", "org/", "allow"),
        "http://m.example.org/es/1": ("m.example.org", "/es/1", "example.org/es/", "block"),
        "http://myexample.org/es/1": ("myexample.org", "/es/1", "org/", "allow"),
        "http://example.org/en/12?q=/": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://free-bets.net/a#b": ("free-bets.net", "/a", None, "block"),
        "http://free.net?bets://x": ("free.net", "", None, "block"),
        "http://a.net/search?q=Casino": ("a.net", "/search", None, "block"), "casino.net/a": ("", "", None, "block"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x\ny://Host\n/p": ("host\n", "/p", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(cases)], PAGES)
    got = judge_urls(pages.selectExpr("*", "1 as host", "2 as terms"), ["org/"],
                     ["example.org/es/", "example.org/en/1"]).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in got] == list(cases.values())
    assert judge_urls(pages.limit(0), [], []).count() == 0


def test_archives_store_equal_payloads_once(spark, tmp_path):
    html = ["<p>one</p>", "<p>one</p>", None, "", "a\r\n\r\nWARC/1.1\r\nb\r\n\r\n", "ünïcode\r\n\r\n", "x" * 300_000]
    rows = [(i * 7, f"http://a/{i}\r\nX: 1", h) for i, h in enumerate(html)]
    rows += [(500 + i, None, "copy") for i in range(40)]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(rows, PAGES).repartition(3).selectExpr("*", "1 as payload"), path)
    got = {r["page_id"]: r for r in read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    last = {(h or ""): i for i, _, h in sorted(rows)}
    for i, _, h in rows:
        payload = (h or "").encode()
        original = last[h or ""]
        assert got[i]["payload_bytes"] == len(payload)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i]["record_type"] == ("response" if i == original else "revisit")
        assert got[i]["refers_to"] == (None if i == original else original)
        assert got[i]["payload"] == (payload.decode() if i == original else None)


def test_archives_of_no_pages_and_null_ids(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
    write_archives(spark.createDataFrame([(None, None, "a"), (3, None, "a"), (None, None, "b")], PAGES),
                   str(tmp_path / "nulls"))
    got = read_archives(spark, str(tmp_path / "nulls")).collect()
    assert sorted((r["page_id"] or -1, r["record_type"], r["refers_to"]) for r in got) == \
        [(-1, "response", None), (-1, "revisit", 3), (3, "response", None)]


def test_broken_archive_is_noticed():
    with pytest.raises(ValueError):
        list(parse_archive(b"HTTP/1.1 200 OK\r\n\r\n"))


def test_archive_dates_are_in_utc(spark):
    # The clocks of the session's time zone skip 02:30 on the first day; the second is 01:30 for the second time.
    days = spark.sql("select explode(array(timestamp'2024-03-10 02:30:00Z', timestamp'2024-11-03 06:30:00Z', "
                     "timestamp'1969-12-31 23:59:58Z')) as at")
    assert [r[0] for r in days.select(warc.utc_date(F.col("at"))).collect()] == [
        "2024-03-10T02:30:00Z", "2024-11-03T06:30:00Z", "1969-12-31T23:59:58Z"]
