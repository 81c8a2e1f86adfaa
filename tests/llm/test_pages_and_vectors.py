"""WARC round trips, URL verdicts and vector search against brute force."""

import base64
import hashlib
import math
import random
import re

from pyspark.sql import functions as F

from tidemark.llm import url_filters, vector_search, warc


def test_archives_return_every_payload_byte(spark, tmp_path):
    payloads = [None, b"", b"\r\n", b"x\r\n\r\n", b"\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nabc", bytes(range(256)), b"same", b"same", b"y" * 300_000]
    rows = [(i, f"http://example.org/{i}\r\nX: 1" if i % 2 else None, p) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "id long, target_uri string, payload binary")
    resolved = warc.resolve_revisits(records)
    warc.write_archive(resolved.coalesce(2), str(tmp_path / "warc"))
    back = {int(r["record_id"]): r for r in warc.read_archive(spark, str(tmp_path / "warc")).collect()}
    assert len(back) == len(rows)
    for i, p in enumerate(payloads):
        if i in (0, 6):  # others hold the same payload
            assert back[i]["record_type"] == "revisit" and back[i]["refers_to"] == {0: "1", 6: "7"}[i]
        else:
            assert back[i]["record_type"] == "response" and bytes(back[i]["payload"]) == p
    sizes = {int(r["record_id"]): r["payload_bytes"] for r in warc.join_originals(warc.read_archive(spark, str(tmp_path / "warc"))).collect()}
    assert sizes == {i: len(p or b"") for i, p in enumerate(payloads)}
    small = warc.resolve_revisits(records, least_bytes=5).where("record_type = 'revisit'")
    assert small.count() == 0 and warc.resolve_revisits(records.limit(0)).collect() == []


def test_revisits_equal_a_search_of_all_payloads(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, *range(150)]), rng.choice([None, b"", b"everywhere", b"everywhere", bytes([rng.randrange(60)])])) for _ in range(400)]
    found = warc.resolve_revisits(spark.createDataFrame(rows, "id long, payload binary")).collect()
    assert len(found) == len(rows)
    latest = {}
    for n, payload in rows:
        latest[payload or b""] = max(latest.get(payload or b"", -1), -1 if n is None else n)
    for r in found:
        original = latest[bytes(r["payload"])]
        refers_to = None if original in (-1, r["id"]) else original
        assert (r["record_type"], r["refers_to"]) == ("response" if refers_to is None else "revisit", refers_to)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(r["payload"]).digest()).decode()


def test_verdicts_equal_running_every_rule(spark):
    random.seed(1)
    hosts = ["example.org", "a.example.org", "notexample.org", "x.COM", "com", "b.com:80", "casino-x.net", "net", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12", "/en/2", "/fr/x?y=/de/", "/de/#z", "/login", "?q", "/ads/"]
    urls = [None, "", "no scheme", "a://b://c/d"] + [f"{random.choice(['http', 'https'])}://{h}{p}" for h in hosts for p in paths] * 2
    rules = url_filters.site_rules(url_filters.SITE_RULES) + url_filters.pattern_rules(url_filters.UNWANTED)
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r["page_id"]: r for r in url_filters.judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path = "", ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            host = re.match(r"[^/?#]*", rest)[0]
            path, host = re.match(r"[^?#]*", rest[len(host) :])[0], host.lower()
        fits = [r for r in rules if re.search(r[3], host + path)]
        best = min(fits, key=lambda r: (-r[2], r[0] or ""), default=(None, "allow"))
        assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == (host, path, best[0], best[1]), url


def brute_force(rows, k=5):
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, q in usable:
        if i % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in usable if j != i)
            out |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:k])}
    return out


def test_top_products_equal_brute_force(spark, monkeypatch):
    random.seed(9)
    monkeypatch.setattr(vector_search, "LEADERS", 8)
    vectors = [(i, [random.gauss(0, 1 + i % 7) for _ in range(12)]) for i in range(400)]
    vectors += [(i, [0.5] * 12) for i in range(400, 700)]  # many ties
    vectors += [(700, None), (None, [1.0] * 12), (702, [math.nan] * 12), (703, [None] * 12), (710, [math.inf] * 12), (720, [0.0] * 12), (730, [1e7] * 12)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = vector_search.top_products(table, table.where("vec_id % 10 = 0")).collect()
    assert {tuple(r) for r in found} == brute_force(vectors)
    assert vector_search.top_products(table.limit(0), table.limit(0)).collect() == []
    alone = table.where("vec_id = 0")
    assert vector_search.top_products(alone, alone).collect() == []
