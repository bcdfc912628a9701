"""Archives, page texts and url rules; pages, damage and urls are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import tempfile
from pathlib import Path

import pytest

from cardlens.llm import warc
from cardlens.llm.main_text import extract_main_text
from cardlens.llm.url_rules import judge_urls

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def archive(spark):
    shared = "<p>é" + "x" * 2000
    rows = [(k, f"http://a.org/{k}\r\nX: y", f"<p>page {k} " + "text " * k) for k in range(60)]
    rows += [(70, None, shared), (71, "http://b", shared), (72, "http://c", None), (73, "http://d", "")]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    return {i: (h or "").encode() for i, _, h in rows}, warc.archive_pages(pages.coalesce(1), f"file:{tempfile.mkdtemp(prefix='cardlens-warc-')}")


def _read(archives):
    rows = warc.read_archives(archives).withColumn("id", warc.page_id_of("record_id")).collect()
    return {r["id"]: r for r in rows if r["record_type"] != "gap"}, [r for r in rows if r["record_type"] == "gap"]


@pytest.mark.parametrize("range_bytes", [1 << 26, 700])
def test_archives_return_every_page(archive, monkeypatch, range_bytes):
    monkeypatch.setattr(warc, "RANGE_BYTES", range_bytes)
    payloads, archives = archive
    found, gaps = _read(archives)
    assert found.keys() == payloads.keys() and not gaps
    for i, payload in payloads.items():
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert [found[i]["record_type"] for i in (70, 71, 72, 73)] == ["revisit", "response", "response", "response"]
    assert found[70]["refers_to"] == "urn:page:71"


@pytest.mark.parametrize("range_bytes", [1 << 26, 700])
def test_records_after_damage_are_recovered(spark, archive, monkeypatch, range_bytes):
    monkeypatch.setattr(warc, "RANGE_BYTES", range_bytes)
    payloads, archives = archive
    found, _ = _read(archives)
    row = archives.first()
    data = bytearray(Path(row["path"].removeprefix("file:")).read_bytes())
    hit = found[30]["offset"] + found[30]["length"] // 2
    data[hit : hit + 4] = b"\0\0\0\0"
    data = b"no record \x1f\x8b\x08 here" + data + data[:40]
    broken = Path(tempfile.mkdtemp(prefix="cardlens-warc-")) / "broken.warc.gz"
    broken.write_bytes(data)
    kept, gaps = _read(spark.createDataFrame([(str(broken.as_uri()), len(data))], "path string, size long"))
    assert kept.keys() == payloads.keys() - {30}
    assert sorted((g["offset"], g["length"]) for g in gaps) == [(0, 18), (18 + found[30]["offset"], found[30]["length"]), (len(data) - 40, 40)]


def test_odd_headers_are_read_or_skipped(spark):
    """Foreign ways to write a digest are checked; damaged lengths and digests fail no job."""
    block = b"HTTP/1.1 200 OK\r\n\r\nhello"
    digest = hashlib.sha1(block)
    labels = {
        "hex": f"sha1:{digest.hexdigest()}",
        "lower": f"SHA1:{base64.b32encode(digest.digest()).decode().lower()}",
        "other": "md5:abc",
        "broken": "sha1:" + "0" * 40,
    }

    def record(name, label, length=len(block), kind="response"):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\nWARC-Block-Digest: {label}\r\nWARC-Payload-Digest: {label}"
        return f"{head}\r\nContent-Type: application/http\r\nContent-Length: {length}\r\n\r\n".encode() + block + b"\r\n\r\n"

    data = b"".join(record(name, label) for name, label in labels.items())
    data += record("square", "", "3²") + record("far", "", 10**12) + record("again", labels["lower"], kind="revisit")
    path = Path(tempfile.mkdtemp(prefix="cardlens-warc-")) / "odd.warc"
    path.write_bytes(data)
    kept = warc.read_archives(spark.createDataFrame([(path.as_uri(), len(data))], "path string, size long")).collect()
    found = {r["record_id"]: r["payload_digest"] for r in kept if r["record_type"] != "gap"}
    assert found.keys() == {"hex", "lower", "other", "again"}
    assert found["again"] == digest.hexdigest()


def test_main_text_leaves_out_what_is_not_the_article(spark):
    article = "<nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>T &amp; U</h1><p><b>One\n two<br><p>Three<script>x</script></p><section class='comments'>me too</section></article><footer>f"
    template = "<div>Our shop</div><div><p>Own text {}</p></div>"
    rows = [(1, "http://a.org/1", article), (2, None, None), (3, "x", ""), (4, "http://a.org/2", "no <i>markup"), (5, "http://a.org", "<p>" + "long " * 50_000)]
    rows += [(10 + k, f"http://b.org/{k}", template.format(k)) for k in range(6)]
    found = {r["page_id"]: r for r in extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()}
    assert found[1]["text"] == "T & U\nOne two\nThree"
    assert [found[k]["text"] for k in (2, 3, 4, 12)] == ["", "", "no markup", "Own text 2"]
    assert found[12]["template_blocks"] == 1 and found[5]["n_chars"] == 249_999
    assert len(found) == len(rows)


def test_main_text_of_sites_without_article_tags(spark):
    """Menus that recur on a site go, articles stay, also one with several addresses."""
    words = "alpha beta gamma delta epsilon zeta eta theta".split()
    page = "<div id=top><p>Menu of {site}</p></div><div class=post><header>By line</header><p>{text}</p></div><div><p>Write to us</p></div>"
    rows, expected = [], {}
    for site in range(3):
        for number in range(8):
            # The last article of each site has six addresses.
            text = " ".join(words[(site + number * k) % 8] for k in range(40)) + f" {number}"
            for copy in range(6 if number == 7 else 1):
                rows.append((len(rows), f"http://s{site}.org/{number}/{copy}", page.format(site=site, text=text)))
                expected[rows[-1][0]] = text
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()}
    assert found == expected
    same = [(k, f"http://a.org/{k}", "<div class=post><p>Only this article<p>on one site</div>") for k in range(6)]
    found = extract_main_text(spark.createDataFrame(same, PAGE_SCHEMA)).collect()
    assert {r["text"] for r in found} == {"Only this article\non one site"}


def test_main_text_keeps_headlines_and_whole_words(spark):
    html = "<header>Site</header><article><header><h1>Head<wbr>line</h1></header><p>one<img src=x>word<br>two</p></article>"
    (row,) = extract_main_text(spark.createDataFrame([(1, "http://a.org", html)], PAGE_SCHEMA)).collect()
    assert row["text"] == "Headline\noneword two"


def test_no_pages_have_no_text(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []


def test_longest_rule_decides(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("b.a.org", "/x/", "allow"), ("com", "/", "block"), ("com", "/", "allow")]
    urls = ["http://A.org/x/1?q", "http://c.a.org/x/y1", "http://b.a.org/x/2", "http://aa.org/x/", "http://org", "https://q.com/#f", None, "no url", "", "http://a.org/x/1?q", "http://z.net/"]
    pages = spark.createDataFrame([(k, u, k) for k, u in enumerate(urls)], "page_id long, url string, verdict long")
    found = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert [found[k][2:] for k in range(len(urls))] == [
        ("a.org/x/", "block"), ("a.org/x/y", "allow"), ("b.a.org/x/", "allow"), ("org/", "allow"), (None, "allow"),
        ("com/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), ("a.org/x/", "block"), (None, "allow"),
    ]
    assert found[0][:2] == ("a.org", "/x/1") and found[6][:2] == ("", "")
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0
