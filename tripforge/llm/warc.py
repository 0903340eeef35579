"""Derived WARC records: metadata and plain text of archived responses.

Every response record becomes a metadata record (title, language, links and
the source's HTTP headers) and a conversion record with the page's text.  Both
name the response they come from, its target and its date, and carry their own
digests, so they can be stored apart from the response and still be traced.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
# Elements whose content is no text, and elements that end a line.  A head holds
# no text but in these, and its end tag may be left out, so it is no element here.
# A tag ends at the next one at the latest, so unclosed tags cost no second look.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b[^<>]*>.*?(?:</\1\s*>|\Z)|<title\b[^<>]*>[^<]*+(?:<(?!/title\b|/head\b|body\b)[^<]*+)*+", re.S | re.I)
_BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|pre|blockquote|hr|title|form|main|aside|td|th|dd|dt)\b[^<>]*>", re.I)
_TAG = re.compile(r"</?[A-Za-z!?][^<>]*>")
_TITLE, _TITLE_END = re.compile(r"<title\b[^<>]*>", re.I), re.compile("</title", re.I)
_LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_LANG = re.compile(r"<html\b[^<>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)


def digest(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def one_line(value: str) -> str:
    """A header's value; line ends would begin another header."""
    return re.sub(r"[\r\n]+", " ", value).strip()


def write_record(kind: str, record_id: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    """The bytes of one record."""
    named = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *headers, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    return (f"{VERSION}\r\n" + "".join(f"{k}: {one_line(v)}\r\n" for k, v in named) + "\r\n").encode() + block + b"\r\n\r\n"


def read_headers(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """The first line, the headers and what follows them, of a WARC record or
    an HTTP response."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in lines if x)], rest


def response_record(url: str, date: str, content: str) -> bytes:
    """An archived response for a stored page.  The id is made from the page,
    so a task that runs again writes the same record."""
    body = content.encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(body)
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {digest(body)}')}>"
    return write_record("response", record_id, [("WARC-Target-URI", url), ("WARC-Date", date), ("Content-Type", "application/http;msgtype=response"), ("WARC-Payload-Digest", digest(body))], http + body)


def page_text(content: str) -> str:
    """The text of a page: no markup, scripts or styles; one line for each
    block, without empty lines."""
    text = _TAG.sub("", _BLOCK.sub("\n", _HIDDEN.sub(" ", content)))
    lines = (re.sub(r"\s+", " ", line).strip() for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def joined_chunks(body: bytes) -> bytes:
    """A body without the sizes that chunked transfer puts between its parts;
    what follows a size that can't be read is left out."""
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = re.fullmatch(rb"\s*([0-9A-Fa-f]+)\s*(?:;.*)?", body[at:end])
        if not size or not int(size[1], 16):
            break
        at = end + 2 + int(size[1], 16)
        out.append(body[end + 2 : at])
        at += 2
    return b"".join(out)


def plain_body(http: dict[str, str], body: bytes) -> bytes:
    """The body as its sender had it, before chunking and compression.  A body
    that is not coded as its headers say stays as it is."""
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = joined_chunks(body) or body
    if http.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        for form in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            try:
                return zlib.decompressobj(form).decompress(body)
            except zlib.error:
                continue
    return body


def derive(response: bytes) -> list[dict]:
    """The metadata and the conversion record of one response record; other
    records give none."""
    _, headers, block = read_headers(response)
    of = {k.lower(): v for k, v in headers}
    if of.get("warc-type", "").lower() != "response":
        return []
    length = of.get("content-length", "")
    status, http, body = read_headers(block[: int(length)] if length.isdecimal() else block)
    sent = {k.lower(): v for k, v in http}
    body = plain_body(sent, body)
    charset = re.search(r"charset=\"?([\w-]+)", sent.get("content-type", ""), re.I)
    try:
        content = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        content = body.decode("utf-8", "replace")
    target, source, date, payload = (of.get(k, "") for k in ("warc-target-uri", "warc-record-id", "warc-date", "warc-payload-digest"))
    title, lang = _TITLE.search(content), _LANG.search(content)
    title_end = _TITLE_END.search(content, title.end()) if title else None
    fields = [("title", html.unescape(content[title.end() : title_end.start()]))] if title_end else []
    fields += [("language", lang[1])] if lang else []
    fields += [("source-status", status), *((f"source-{k.lower()}", v) for k, v in http)]
    for m in _LINK.finditer(content):
        href = html.unescape(m[1] or m[2] or m[3] or "")
        try:
            fields.append(("outlink", urljoin(target, href)))
        except ValueError:
            fields.append(("outlink", href))
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{k}: {one_line(v)}\r\n" for k, v in fields)),
        "conversion": ("text/plain; charset=utf-8", page_text(content)),
    }
    out = []
    for kind, (form, text) in blocks.items():
        data = text.encode("utf-8", "replace")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"
        links = [("WARC-Refers-To", source), ("WARC-Refers-To-Target-URI", target), ("WARC-Refers-To-Date", date)]
        # No standard field names the digest of another record's payload.
        links += [("WARC-Refers-To-Payload-Digest", payload)] if payload else []
        record = write_record(kind, record_id, [("WARC-Target-URI", target), ("WARC-Date", date), *links, ("Content-Type", form)], data)
        out.append({"type": kind, "record_id": record_id, "refers_to": source, "target_uri": target, "source_digest": payload, "block_digest": digest(data), "block": text, "record": record})
    return out


def archive_pages(pages: DataFrame, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """A response record for each stored page: the id and ``record``.  A null
    url or page is empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "record": [response_record(u, date, h) for u, h in zip(b["url"], b["html"], strict=True)]})

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(url_col, F.lit("")).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    return rows.mapInPandas(run, "id long, record binary").withColumnRenamed("id", id_col)


def derived_records(responses: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Two rows for each response record (column ``record``): its metadata and
    its conversion to text, with ``refers_to``, ``target_uri``, digests, the
    text of the ``block`` and the whole ``record`` as bytes.  Null records and
    those of other types give no rows."""
    columns = ["type", "record_id", "refers_to", "target_uri", "source_digest", "block_digest", "block", "record"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            made = [{"id": i, **d} for i, r in zip(b["id"], b["record"], strict=True) for d in derive(bytes(r))]
            yield pd.DataFrame(made, columns=["id", *columns])

    rows = responses.where("record is not null").select(F.col(id_col).cast("long").alias("id"), "record")
    return rows.mapInPandas(run, "id long, " + ", ".join(f"{c} {'binary' if c == 'record' else 'string'}" for c in columns)).withColumnRenamed("id", id_col)
