"""Derives metadata and plain-text records from the response records of a web archive.

Every response gives a ``metadata`` record (its HTTP headers, title, language and
payload digest) and a ``conversion`` record (its text).  Both refer to the response
by its record id and keep its address and date.  Ids are made from the response's
id, so a rerun gives the same records.

Defined results: a null payload is the empty page; null headers, addresses and
dates leave their lines out; a response without an id gives records that refer to
nothing; repeated responses give repeated records; other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Of a page's head only these can hold text, so it needs no end tag, which pages may leave out.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|$)|"
    r"<title\b.*?(?:</title\s*>|(?=</head\b|<body\b))", re.S | re.I)
#: Elements that end a line of text.
BLOCK = re.compile(
    r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|h[1-6]|tr|table|section|article|aside|header|footer|nav|main|pre|"
    r"blockquote|form|figure|figcaption|body|html)\b[^>]*>", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^>]*>?")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
LANGUAGE = re.compile(r"<html\b[^>]*\blang\s*=\s*[\"']?([\w-]+)", re.I)
FIELDS = "record_type string, record_id string, refers_to string, target_uri string, date string, " \
         "block_digest string, payload_digest string, content string, record string"


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block, without runs of white space."""
    text = TAG.sub("", BLOCK.sub("\n", HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(content: bytes) -> str:
    """A digest in the form archives use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _first(pattern: re.Pattern, page: str) -> str:
    found = pattern.search(page)
    return " ".join(html.unescape(found[1]).split()) if found else ""


def _one_line(value: str) -> str:
    return " ".join(value.split())


def _record(kind: str, media: str, content: str, payload_digest: str, source: tuple) -> tuple:
    """The columns of one derived record, the whole record as text last."""
    source_id, uri, date = source
    block = content.encode()
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id} {uri} {date} {payload_digest}')}>"
    header = {
        "WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date, "WARC-Target-URI": uri,
        "WARC-Refers-To": source_id, "WARC-Block-Digest": digest(block), "Content-Type": media,
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {_one_line(value)}" for name, value in header.items() if value is not None]
    record = "\r\n".join(["WARC/1.1", *lines, "", content, "", ""])
    return (kind, record_id, source_id, uri, date, header["WARC-Block-Digest"], payload_digest, content, record)


def derived_records(response: tuple) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    *source, headers, payload, payload_digest = response
    page = payload or ""
    if payload_digest is None:
        payload_digest = digest(page.encode())
    about = {"title": _first(TITLE, page), "language": _first(LANGUAGE, page), "payload-digest": payload_digest}
    lines = [f"{name}: {value}" for name, value in about.items() if value]
    lines += [f"http-header: {_one_line(line)}" for line in (headers or "").splitlines() if line.strip()]
    content = "".join(line + "\r\n" for line in lines)
    return [_record("metadata", "application/warc-fields", content, payload_digest, tuple(source)),
            _record("conversion", "text/plain; charset=utf-8", plain_text(page), payload_digest, tuple(source))]


def derive(responses: DataFrame) -> DataFrame:
    """Two records per response.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (ISO text), ``http_headers`` (one per
    line) and ``payload``, the decoded page.  It may have ``payload_digest``, the archive's own, which is
    kept as it is; where there is none, the page's UTF-8 bytes are digested.  The result's ``record`` is
    the whole record as text.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                rows = [r for row in zip(*(c.to_pylist() for c in part.columns), strict=True)
                        for r in derived_records(row)]
                names = [f.split()[0] for f in FIELDS.split(", ")]
                columns = [pa.array(c, pa.string()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["record_id", "target_uri", "date", "http_headers", "payload"]
    known = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)
    return responses.select(*(F.col(c).cast("string") for c in names), known.cast("string")).mapInArrow(build, FIELDS)
