"""Conversations, vectors, quality and archive records.

All texts here are made up for the tests.
"""

from __future__ import annotations

import gzip
import random
import time
import zlib

import numpy as np
import pytest

from tripforge.llm import chat, embedding_dedup, quality, warc


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(2)
    bits = ["<", "|", "im_start|>", "\\", "\n", "<|im_end|>\n", "</s>", "[INST]", "[", "/INST]", "<s>", "a", "<\\|im_end|>\n"]
    for _ in range(20000):
        roles, texts = (["".join(rng.choice(bits) for _ in range(rng.randint(0, 8))) for _ in range(3)] for _ in range(2))
        formatted, _, _ = chat.format_turns(roles, texts)
        assert chat.read_turns(formatted) == list(zip(roles, texts, strict=True))
        assert not any(c in chat.escape(t) for c in chat.CONTROL for t in texts)


def test_best_branch_is_chosen(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", -1.0), (1, 3, 1, "assistant", "good", 2.0), (1, 4, 3, "user", None, 0.5), (2, 1, 9, None, "alone", None)]
    rows += [(3, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(70)]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    got = {r["tree"]: chat.read_turns(r["formatted"]) for r in chat.format_conversations(messages).collect()}
    assert got[1] == [("user", "q"), ("assistant", "good"), ("user", "")]
    assert got[2] == [("", "alone")]
    assert [t for _, t in got[3]] == [str(i) for i in range(70)]
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_linked_vectors(spark):
    rng, rows = np.random.default_rng(1), []
    for g in range(120):
        base = rng.standard_normal(32)
        rows += [(len(rows) + k, (base + rng.standard_normal(32) * rng.uniform(0.1, 0.4)).tolist(), g % 3) for k in range(6)]
    usable = np.array([v for _, v, _ in rows])
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    label = np.array([g for _, _, g in rows])
    linked = (usable @ usable.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    odd = [(9000, None, 1), (9001, [0.0] * 32, 1), (9002, [float("nan")] * 32, 1), (9003, rows[0][1], None), (9004, [None] * 32, 1), (9005, [1.0], 1)]
    got = {r["vec_id"]: r for r in embedding_dedup.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(got[i]["n_links"] <= n for i, n in enumerate(linked.sum(axis=1)))
    assert sum(got[i]["n_links"] for i in range(len(rows))) >= 0.9 * linked.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _, _ in odd)


def test_vectors_with_a_common_direction_are_linked(spark):
    rng = np.random.default_rng(3)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    base = unit(0.65**0.5 * unit(rng.standard_normal((1, 64))) + 0.35**0.5 * unit(rng.standard_normal((1500, 64))))
    side = rng.standard_normal(base.shape)
    side = unit(side - (side * base).sum(axis=1, keepdims=True) * base)
    x = np.concatenate([base, 0.94 * base + (1 - 0.94**2) ** 0.5 * side])
    linked = int((x @ x.T >= 0.93).sum()) - len(x)
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    assert linked >= 3000
    assert 0.9 * linked <= sum(r["n_links"] for r in embedding_dedup.link_vectors(vectors).collect()) <= linked


def test_small_sites_lean_on_the_level_above(spark):
    rng = random.Random(4)
    good = [" ".join(f"word{rng.randint(0, 3000)}" for _ in range(60)) for _ in range(300)]
    bad = ["#$% " * 40 + str(i) for i in range(300)]
    rows = [(i, t, "good.example" if i < 280 else "mixed.example", None) for i, t in enumerate(good)] + [(1000 + i, t, "bad.example", "p") for i, t in enumerate(bad)] + [(5000, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, *_ in rows if i % 2], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.score(docs, quality.train(docs, labels), "host", "path").collect()}
    assert len(got) == len(rows)
    right = [got[i]["keep"] == (i < 1000) for i, *_ in rows if i % 2 == 0 and i < 5000]
    assert sum(right) > 0.97 * len(right)
    assert got[1000]["site"] < got[290]["site"]


@pytest.mark.parametrize(
    "page",
    [
        "<head><title>t</title><body><p>text",
        "<html><head><meta charset=utf-8><title>a <b> c</title><style>p {}</style><p>text</p></html>",
        "<head><title>t</title>text",
        "<head><title>t<body>text",
        "<html><head><title>t</title><script>1 < 2</script></head><body>text</body></html>",
    ],
)
def test_text_after_a_head_without_end_tag_stays(page):
    assert warc.page_text(page) == "text"


def test_derived_records_refer_to_their_source(spark):
    page = '<html lang="en"><head><title>A &amp; B</title><script>var x = "<p>";</script></head><body><p>One<br>two &lt;3</p><a href="/x">link</a></body></html>'
    pages = spark.createDataFrame([(1, "http://a.example/b", page), (2, None, None)], "page_id long, url string, html string")
    responses = warc.archive_pages(pages, "2024-01-01T00:00:00Z")
    source = {r["page_id"]: dict(warc.read_headers(bytes(r["record"]))[1]) for r in responses.collect()}
    got = {(r["page_id"], r["type"]): r for r in warc.derived_records(responses).collect()}
    assert len(got) == 4
    for (page_id, kind), r in got.items():
        _, headers, block = warc.read_headers(bytes(r["record"]))
        headers = dict(headers)
        assert headers["WARC-Refers-To"] == source[page_id]["WARC-Record-ID"] and headers["WARC-Type"] == kind
        assert block == r["block"].encode() + b"\r\n\r\n" and headers["WARC-Block-Digest"] == warc.digest(r["block"].encode())
        assert r["source_digest"] == source[page_id]["WARC-Payload-Digest"]
    assert got[1, "conversion"]["block"] == "One\ntwo <3\nlink"
    assert "title: A & B" in got[1, "metadata"]["block"] and "outlink: http://a.example/x" in got[1, "metadata"]["block"]


def test_coded_bodies_and_other_records():
    page = b"<title>t</title><p>one</p><p>" + b"two " * 500 + b"</p>"
    packed = gzip.compress(page)
    chunked = b"".join(b"%x;x=1\r\n%b\r\n" % (len(c), c) for c in (packed[:9], packed[9:])) + b"0\r\n\r\n"
    for name, value, body in (("x", "y", page), ("CONTENT-encoding", "gzip", packed), ("content-encoding", "deflate", zlib.compress(page)), ("Transfer-Encoding", "chunked\r\nContent-Encoding: GZIP", chunked), ("Content-Encoding", "gzip", page)):
        http = f"HTTP/1.1 200 OK\r\n{name}: {value}\r\n\r\n".encode() + body
        record = warc.write_record("response", "<urn:uuid:1>", [("warc-target-uri", "http://a.example/"), ("WARC-PAYLOAD-DIGEST", "sha1:AB")], http)
        metadata, conversion = warc.derive(record)
        assert conversion["block"] == "one\n" + " ".join(["two"] * 500) and "title: t\r\n" in metadata["block"]
        for made in (metadata, conversion):
            assert dict(warc.read_headers(made["record"])[1])["WARC-Refers-To-Payload-Digest"] == made["source_digest"] == "sha1:AB"
            assert made["target_uri"] == "http://a.example/"
    assert warc.derive(warc.write_record("warcinfo", "<urn:uuid:2>", [], b"software: x\r\n")) == []


@pytest.mark.parametrize("tag", ["<a ", "<title>", "<title ", "<html ", "<p ", "<script ", "<a href=", "<!-- "])
def test_unclosed_tags_take_no_time(tag):
    record = warc.response_record("http://a.example/", "2024-01-01T00:00:00Z", tag * 20_000)
    begun = time.process_time()
    assert len(warc.derive(record)) == 2
    assert time.process_time() - begun < 2
