"""Source mixing, inner products and archive derivatives."""

from __future__ import annotations

import gzip
import zlib
from collections import defaultdict

import numpy as np
import pytest
from odd_rows import SCHEMA, documents
from pyspark.sql import functions as F

from voltaic.llm import derivatives, inner_products, mixing


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 17), f"s{i % 4}" if i % 5 else None, "", "", "") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.plan_mix(docs).collect()
    words, taken, target = defaultdict(int), defaultdict(int), {}
    for r in plan:
        assert 0 <= r["taken"] <= 2 * r["size"]
        words[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert len(plan) == len(rows) and abs(sum(target.values()) - 1.5 * sum(words.values())) < 1
    assert all(abs(taken[s] - target[s]) <= 17 and target[s] <= 2 * words[s] for s in words)
    assert sorted(plan) == sorted(mixing.plan_mix(docs.repartition(7)).collect())


def test_mix_of_many_small_sources(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 1300}") for i in range(3900)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1,), share=0.5).collect()
    taken, target = defaultdict(int), {}
    for r in plan:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert len(plan) == len(rows) and len(target) == 1300 and all(abs(taken[s] - target[s]) <= 7 for s in target)


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    plan = mixing.plan_mix(docs)
    assert plan.count() == docs.count() and mixing.take_mix(docs, plan).columns == docs.columns
    assert mixing.plan_mix(docs.limit(0)).collect() == []


def test_top_inner_products(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, rng.integers(-9, 9, 12).tolist()) for i in range(300)]
    vectors += [(1000 + i, vectors[5][1]) for i in range(20)]  # ties
    odd = [(None, [1] * 12), (2000, None), (2001, [None] * 12), (2002, [float("nan")] * 12)]
    rows = [(i, v and [None if x is None else float(x) for x in v]) for i, v in vectors + odd]
    found = inner_products.search(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 10 == 0, 4).collect()
    expected = []
    for q, v in vectors:
        if q % 10 == 0:
            best = sorted((-int(np.dot(v, x)), i) for i, x in vectors if i != q)[:4]
            expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


@pytest.fixture
def derived(spark):
    page = b'<title>A &amp; B</title><script>x="<p>"</script><p>One <b>two</b></p><a href="/c?d=1">three</a>'
    rows = [("<urn:1>", "http://e.org/a/", "2026-01-01T00:00:00Z", b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Own: 7\r\n\r\n" + page),
            ("<urn:2>", "http://e.org/i", None, b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"), ("<urn:3>", None, None, b""), (None, None, None, b"x"), ("<urn:4>", None, None, None)]
    table = spark.createDataFrame(rows, "record_id string, target_uri string, date string, message binary")
    return {(r["refers_to"], r["type"]): r for r in derivatives.derive(table).collect()}


def test_derivatives_refer_to_their_response(derived):
    assert set(derived) == {("<urn:1>", "metadata"), ("<urn:1>", "conversion"), ("<urn:2>", "metadata"), ("<urn:3>", "metadata"), ("<urn:3>", "conversion")}
    text, meta = derived["<urn:1>", "conversion"], derived["<urn:1>", "metadata"]["block"]
    assert text["block"] == "One two\nthree"
    assert "http-header-x-own: 7\r\n" in meta and "outlink: http://e.org/c?d=1\r\n" in meta and "title: A & B\r\n" in meta
    head, _, rest = bytes(text["record"]).partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:1>" in head and text["block_digest"].encode() in head
    assert b"X-http-header-x-own: 7\r\n" in head and b"X-source-payload-digest: sha1:" in head
    assert rest == text["block"].encode() + b"\r\n\r\n" and f"Content-Length: {len(text['block'].encode())}".encode() in head


@pytest.mark.parametrize("packed", [False, True])
def test_chunked_responses_are_joined(packed):
    page = b"<title>A</title><p>One two three</p>"
    data = gzip.compress(page) if packed else page
    chunks = b"".join(b"%x;x=1\r\n%s\r\n" % (len(part), part) for part in (data[:25], data[25:])) + b"0\r\n\r\n"
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n" + b"Content-Encoding: gzip\r\n" * packed + b"\r\n"
    for payload in (chunks, data):  # some archives keep the header and join the chunks
        meta, text = derivatives.derive_one("<urn:1>", "http://e.org/", "", head + payload)
        assert text[6] == "One two three" and "title: A\r\n" in meta[6] and f"source-payload-digest: {derivatives.digest(payload)}" in meta[6]


def test_pages_that_cannot_be_unpacked_give_metadata_only():
    page = b"<title>A</title><p>One two</p>"
    raw = zlib.compress(page)[2:-4]  # deflate without its header
    for encoding, payload, kinds in (("gzip", gzip.compress(page), 2), ("deflate", zlib.compress(page), 2), ("deflate", raw, 2), ("br", b"\x8b\x07\x80abc", 1), ("gzip, br", page, 1), ("gzip", page, 1)):
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: {encoding}\r\n\r\n".encode()
        found = [*derivatives.derive_one("<urn:1>", "http://e.org/", "", head + payload)]
        assert len(found) == kinds and f"http-header-content-encoding: {encoding}" in found[0][6] and all(r[6] == "One two" for r in found[1:])


def test_no_responses_give_no_records(spark):
    assert derivatives.derive(spark.createDataFrame([], "block int, record_id string, target_uri string, date string, message binary")).count() == 0
