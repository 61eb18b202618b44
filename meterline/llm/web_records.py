"""Derive metadata and plain-text conversion records from archived web responses."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content isn't shown, and those that begin a new line.
_HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript")}
_BREAKS = frozenset(("p div li ul ol tr table h1 h2 h3 h4 h5 h6 article section nav header footer title blockquote pre br hr").split())
_MARKUP = re.compile(r"<(?:/?([a-zA-Z][a-zA-Z0-9]*)|/?[!?])")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)

_RECORD = "struct<type: string, header: string, block: binary>"


def digest(data: bytes) -> str:
    """Digest as web archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _shown(page: str) -> Iterator[str]:
    """Pieces of a page without markup, in one pass: an end that isn't found once is not looked for again."""
    at, unclosed = 0, set()
    while (tag := _MARKUP.search(page, at)) and (close := page.find(">", tag.end())) >= 0:
        yield page[at : tag.start()]
        name = (tag[1] or "").lower()
        at, between = close + 1, "\n" if name in _BREAKS else ""
        if page.startswith("<!--", tag.start()) and "!--" not in unclosed:
            end = page.find("-->", tag.start() + 4)
            at, between = (end + 3, " ") if end >= 0 else (at, between)
            unclosed |= {"!--"} if end < 0 else set()
        elif name in _HIDDEN and page[tag.start() + 1] != "/" and name not in unclosed:
            end = _HIDDEN[name].search(page, tag.end())
            at, between = (end.end(), " ") if end else (at, between)
            unclosed |= set() if end else {name}
        yield between
    yield page[at:]


def plain_text(page: str) -> str:
    """Visible text of a page: blocks on lines of their own, white space collapsed, entities resolved.

    Of a comment, script or other hidden element without an end, only the tag goes.
    """
    lines = (" ".join(html.unescape(line).split()) for line in "".join(_shown(page)).split("\n"))
    return "\n".join(line for line in lines if line)


def _joined_chunks(body: bytes) -> bytes:
    """Body sent in chunks, each after a line with its length; a body that isn't stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            length = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            break
        if length <= 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + length])
        at = end + 2 + length + 2
    return b"".join(parts) if parts and at >= len(body) else body


def _unpacked(body: bytes, encoding: str) -> bytes | None:
    """Body without its content encoding, as far as it is intact; null for encodings other than gzip and deflate."""
    for name in reversed([e.strip().lower() for e in encoding.split(",")]):
        if name in ("gzip", "x-gzip", "deflate"):
            # Some servers send deflate without the header it should have; its first byte then tells.
            bare = name == "deflate" and body[:1] and body[0] & 15 != 8
            body = _inflated(body, -zlib.MAX_WBITS if bare else zlib.MAX_WBITS | 32)
        elif name not in ("", "identity"):
            return None
    return body


def _inflated(data: bytes, window_bits: int) -> bytes:
    unpack, out = zlib.decompressobj(window_bits), []
    try:
        for at in range(0, len(data), 1 << 16):
            out.append(unpack.decompress(data[at : at + (1 << 16)]))
    except zlib.error:  # archives keep bodies that were already unpacked, and damaged ones
        return b"".join(out) or data
    return b"".join(out)


def _split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order, and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = [line.partition(":") for line in lines]
    return status, [(name.strip(), value.strip()) for name, colon, value in pairs if colon], body


def _source_fields(header: str | None) -> list[tuple[str, str]]:
    """Named fields of an archive record's header, in order."""
    pairs = [line.partition(":") for line in (header or "").splitlines()]
    return [(name.strip(), value.strip()) for name, colon, value in pairs if colon]


def _record(kind: str, source: dict, content_type: str, block: bytes, payload: str | None) -> dict:
    """Header and block of a record that refers to ``source``. Its id follows from the source's, so reruns agree."""
    named = source["record_id"] or f"{source['target_uri']} {source['date']} {digest(source['block'] or b'')}"
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {named}')}>"),
        ("WARC-Refers-To", source["record_id"]),
        ("WARC-Target-URI", source["target_uri"]),
        ("WARC-Date", source["date"]),
        ("WARC-Refers-To-Payload-Digest", payload),
        ("WARC-Block-Digest", digest(block)),
        ("Content-Type", content_type),
        ("Content-Length", str(len(block))),
    ]
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return {"type": kind, "header": header, "block": block}


def derivatives(source: dict) -> list[dict]:
    """The metadata record of one response and, if it holds text, its conversion record."""
    own = _source_fields(source.get("warc_header"))
    kept = [(f"source-{name.lower()}", value) for name, value in own]
    payload = next((value for name, value in own if name.lower() == "warc-payload-digest"), None)
    if source["block"] is None:
        return [_record("metadata", source, "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in kept).encode("utf-8", "replace"), payload)]
    status, headers, body = _split_response(source["block"])
    payload = payload or digest(body)
    fields = [("http-status", status), *((f"http-{name.lower()}", value) for name, value in headers), *kept, ("payload-digest", payload)]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in fields).encode("utf-8", "replace")
    out = [_record("metadata", source, "application/warc-fields", metadata, payload)]
    last = {name.lower(): value for name, value in headers}
    kind = next((value for name, value in headers if name.lower() == "content-type"), "text/html")
    if kind.lower().startswith(("text/", "application/xhtml")):
        if "chunked" in last.get("transfer-encoding", "").lower():
            body = _joined_chunks(body)
        body = _unpacked(body, last.get("content-encoding", ""))
        if body is None:
            return out
        charset = _CHARSET.search(kind)
        try:
            page = body.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:  # a name that is no encoding
            page = body.decode("utf-8", "replace")
        text = page if kind.lower().startswith("text/plain") else plain_text(page)
        out.append(_record("conversion", source, "text/plain; charset=utf-8", text.encode("utf-8", "replace"), payload))
    return out


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records for every response.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (text) and
    ``block``, the HTTP response in bytes. The text column ``warc_header``, if
    there is one, holds the header of the response's own archive record: its
    fields go to the metadata record, and its payload digest is kept instead of
    being computed. Other columns are ignored. Returns
    ``refers_to``, ``type``, ``header`` and ``block``; a header, an empty line,
    the block and two line ends make a record of an archive file. A response
    without block gets an empty metadata record, one that isn't text gets no
    conversion; neither does one packed in another way than gzip or deflate.
    Null fields are left out of the header. Repeated responses
    give repeated records with equal ids; where the id is null, address, date
    and content tell responses apart.
    """
    names = ["record_id", "target_uri", "date", "block", *(["warc_header"] if "warc_header" in responses.columns else [])]

    def derive(*columns: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in columns), strict=True)
        return pa.array([derivatives(dict(zip(names, row, strict=True))) for row in rows],
                        pa.list_(pa.struct([("type", pa.string()), ("header", pa.string()), ("block", pa.binary())])))

    derive.__annotations__ = {"columns": pa.Array, "return": pa.Array}
    made = F.arrow_udf(derive, f"array<{_RECORD}>").asNondeterministic()(*names)
    return responses.select(F.col("record_id").alias("refers_to"), F.explode(made).alias("r")).select("refers_to", "r.*")
