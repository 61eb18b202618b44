"""Archived responses as metadata and text. All pages here are made up for the tests."""

import gzip
import time
import zlib

import pytest

from meterline.llm.web_records import derivatives, derive_records, plain_text

HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"


def response(block: bytes | None, **more) -> dict:
    return {"record_id": "<r>", "target_uri": None, "date": None, "block": block} | more


def test_only_visible_text_stays():
    page = "<!-- a > b -->A<br>b<b>o</b>ld &lt;x&gt;<SCRIPT>if (a < b) {}</script ><p class='c'>x < y</p><noscript>no</noscript>z"
    assert plain_text(page) == "A\nbold <x>\nx < y\nz"
    assert plain_text("<script>left open <i>text</i>") == "left open text"
    assert plain_text("a <!-- left open") == "a <!-- left open"


@pytest.mark.parametrize("tag", ["<script>", "<!--", "<p ", "<!-- > ", "<style></script>"])
def test_time_grows_with_the_page_only(tag):
    began = time.process_time()
    plain_text(tag * (2_000_000 // len(tag)))
    assert time.process_time() - began < 20


@pytest.mark.parametrize(("encoding", "pack"), [
    ("gzip", gzip.compress), ("deflate", zlib.compress), ("deflate", lambda b: zlib.compress(b, wbits=-15)), ("gzip", bytes), ("identity", bytes)])
def test_packed_bodies_are_read(encoding, pack):
    body = pack(b"<p>caf\xc3\xa9</p>" * 50)
    chunks = b"".join(b"%x\r\n%s\r\n" % (len(body[i : i + 9]), body[i : i + 9]) for i in range(0, len(body), 9)) + b"0\r\n\r\n"
    for extra, sent in ((b"", body), (b"Transfer-Encoding: chunked\r\n", chunks), (b"Transfer-Encoding: chunked\r\n", body)):
        block = HEAD + b"Content-Encoding: " + encoding.encode() + b"\r\n" + extra + b"\r\n" + sent
        assert derivatives(response(block))[1]["block"].decode() == "\n".join(["caf\u00e9"] * 50)


def test_unknown_packing_gives_no_text():
    assert [r["type"] for r in derivatives(response(HEAD + b"Content-Encoding: br\r\n\r\nxx"))] == ["metadata"]


def test_headers_and_digest_of_the_source_are_kept(spark):
    header = "WARC/1.1\r\nWARC-Type: response\r\nWARC-IP-Address: 192.0.2.1\r\nWARC-Payload-Digest: sha1:ABC\r\n"
    rows = [("<r>", None, None, HEAD + b"\r\nhi", header), (None, "u", None, HEAD + b"\r\na", None), (None, "u", None, HEAD + b"\r\nb", None)]
    made = derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, warc_header string")).collect()
    assert b"source-warc-ip-address: 192.0.2.1" in bytes(made[0].block) and b"payload-digest: sha1:ABC" in bytes(made[0].block)
    assert "WARC-Refers-To-Payload-Digest: sha1:ABC" in made[1].header
    ids = {line for r in made for line in r.header.splitlines() if line.startswith("WARC-Record-ID")}
    assert len(ids) == len(made) == 6
