"""Derived records against hand-made pages, and against their own headers."""

import base64
import hashlib

from jobrefine.llm import warc

PAGE = """<!DOCTYPE html><html lang="de"><head><title>A &amp; B
 c</title><style>p{}</style></head><body><!-- no --><h1>Hi&nbsp;there</h1><script>var a="</p>";</script>
<p>One <b>t</b>wo &lt;3</p><p>5 < 6</p>é<br>x</body></html>"""


def test_plain_text():
    assert warc.plain_text(PAGE) == "Hi there\nOne two <3\n5 < 6\né\nx"
    assert warc.plain_text("<script>open") == warc.plain_text("") == ""


def test_head_without_end_tag():
    start = "<html><head><meta charset=utf-8><title>T</title><script>'<p>'</script>"
    for rest in ("<body><p>One</p>two", "<p>One</p>two", "</head><body>One<br>two"):
        assert warc.plain_text(start + rest) == "One\ntwo"
    assert warc.plain_text("<head><title>T</head><body>One") == "One"


def test_records_keep_source_and_digests(spark):
    schema = "record_id string, target_uri string, date string, http_headers string, payload string, content int"
    rows = [("<urn:uuid:1>", "http://a", "2026-01-01T00:00:00Z", "Server: x\r\nAge: 1\r\n", PAGE, 1),
            (None, None, None, None, None, 1)]
    got = warc.derive(spark.createDataFrame(rows, schema)).collect()
    assert [r["record_type"] for r in got] == ["metadata", "conversion"] * 2
    assert len({r["record_id"] for r in got}) == 4
    source = "sha1:" + base64.b32encode(hashlib.sha1(PAGE.encode()).digest()).decode()
    for r in got[:2]:
        assert (r["refers_to"], r["target_uri"], r["payload_digest"]) == ("<urn:uuid:1>", "http://a", source)
        head, _, rest = r["record"].encode().partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = rest[:int(fields["Content-Length"])]
        assert rest[len(block):] == b"\r\n\r\n" and block.decode() == r["content"]
        assert fields["WARC-Refers-To"] == "<urn:uuid:1>" and fields["WARC-Block-Digest"] == warc.digest(block)
    assert got[0]["content"].splitlines() == [
        "title: A & B c", "language: de", f"payload-digest: {source}", "http-header: Server: x", "http-header: Age: 1"]
    assert got[3]["content"] == "" and got[3]["refers_to"] is None


def test_digest_of_the_archive_is_kept(spark):
    latin = warc.digest("é".encode("latin-1"))
    rows = [("1", None, None, None, "é", latin), ("2", None, None, None, "é", None)]
    schema = "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string"
    got = warc.derive(spark.createDataFrame(rows, schema)).collect()
    assert [r["payload_digest"] for r in got] == [latin] * 2 + [warc.digest("é".encode())] * 2
    assert got[0]["content"] == f"payload-digest: {latin}\r\n"


def test_empty_table(spark):
    schema = "record_id string, target_uri string, date string, http_headers string, payload string"
    assert warc.derive(spark.createDataFrame([], schema)).collect() == []
