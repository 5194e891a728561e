"""Derive metadata and plain-text records from the responses of a web archive.

Each WARC response gives a metadata record (status, source headers, title and
links) and, if it holds readable text, a conversion record. Both refer to the
response by id, address and date, and carry its HTTP headers and digests of
their own block and of the response's block and payload, so every derivative
can be traced and checked.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<title\b.*?(?:</title\s*>|\Z)", re.S | re.I)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|main|pre|blockquote|body|td|th)\b[^<>]*>", re.I)
TAG = re.compile(r"<[/!?a-zA-Z][^<>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
LINK = re.compile(r"""<a\b[^<>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'<>]+))""", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
CHUNK = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
RECORD = "record_id string, type string, refers_to string, target_uri string, date string, content_type string, block string, block_digest string, record binary"


def digest(data: bytes) -> str:
    """A WARC digest: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def one_line(text: str) -> str:
    """Text that fits one header field."""
    return " ".join(text.split())


def plain_text(page: str) -> str:
    """The text of an HTML page without its hidden parts, a line for each block."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", page.replace("\n", " ").replace("\r", " "))))
    return "\n".join(line for line in map(one_line, text.split("\n")) if line)


def read_http(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order, and payload of an HTTP response."""
    head, _, payload = message.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(one_line(k), one_line(v)) for k, _, v in (x.partition(":") for x in lines) if k.strip()], payload


def without_chunks(payload: bytes) -> bytes:
    """The chunks of a payload joined, also if its end is cut off; one that the archive has joined already stays as it is."""
    parts, at = [], 0
    while size := CHUNK.match(payload, at):
        end = size.end() + int(size[1], 16)
        if end == size.end():
            return b"".join(parts)
        if payload[end : end + 2] not in (b"\r\n", b"\r", b""):
            return payload
        parts.append(payload[size.end() : end])
        at = end + 2
    return b"".join(parts) if parts and b"\n" not in payload[at:] else payload


def unpacked(encoding: str, payload: bytes) -> bytes | None:
    """The payload without its compression, as far as it goes if its end is cut off; None if it can't be read."""
    if encoding in ("", "identity"):
        return payload
    if encoding in ("gzip", "x-gzip", "deflate"):
        for bits in (47, -15):  # with a zlib or gzip header, or without any
            try:
                return zlib.decompressobj(bits).decompress(payload)
            except zlib.error:
                continue
    return None


def decoded(headers: dict[str, str], payload: bytes) -> str | None:
    """The payload as text, by its encoding and character set (UTF-8 if unknown); None if its compression is unknown or broken."""
    if headers.get("transfer-encoding", "").lower().endswith("chunked"):
        payload = without_chunks(payload)
    payload = unpacked(headers.get("content-encoding", "").lower(), payload)
    if payload is None:
        return None
    charset = CHARSET.search(headers.get("content-type", "")) or CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derive_one(record_id: str, target: str, date: str, message: bytes) -> Iterator[tuple]:
    """The records derived from one response, as rows of RECORD."""
    status, headers, payload = read_http(message)
    by_name = {k.lower(): v for k, v in headers}
    kind = by_name.get("content-type", "").partition(";")[0].strip().lower()
    is_html, text = kind in ("text/html", "application/xhtml+xml", ""), None
    source = [("http-status", status), *((f"http-header-{k.lower()}", v) for k, v in headers), ("source-block-digest", digest(message)), ("source-payload-digest", digest(payload))]
    fields = [*source]
    if is_html or kind.startswith("text/"):
        text = decoded(by_name, payload)
    if is_html and text is not None:
        if title := TITLE.search(text):
            fields.append(("title", one_line(html.unescape(title[1]))))
        text = HIDDEN.sub(" ", text)
        for parts in LINK.findall(text):
            link = html.unescape("".join(parts)).strip()
            try:
                link = urljoin(target, link)
            except ValueError:
                pass  # not a URL: kept as it is written
            fields.append(("outlink", one_line(link)))
        text = plain_text(text)
    blocks = [("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields))]
    if text is not None:
        blocks.append(("conversion", "text/plain; charset=utf-8", text))
    for name, content_type, block in blocks:
        data = block.encode("utf-8", "replace")
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {name}')}>"
        head = [("WARC-Type", name), ("WARC-Record-ID", own), ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Refers-To", record_id), ("WARC-Refers-To-Target-URI", target),
                ("WARC-Refers-To-Date", date), ("WARC-Block-Digest", digest(data)), ("Content-Type", content_type), ("Content-Length", str(len(data)))]
        if name == "conversion":  # the metadata block has them already
            head += [(f"X-{k}", v) for k, v in source]
        record = ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n").encode() + data + b"\r\n\r\n"
        yield own, name, record_id, target, date, content_type, data.decode(), digest(data), record


def derive(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records for each response.

    ``responses`` has ``record_id`` (with angle brackets), ``target_uri``,
    ``date`` (as in WARC-Date) and ``message``, the HTTP response in bytes;
    other columns are ignored. Returns rows of RECORD; ``record`` holds the
    whole record, ready to be written. Responses without id or message give
    none; a null address or date is written as empty; an image and the like,
    and a page whose compression can't be undone, gives metadata only. Repeated responses give repeated records with equal
    ids.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], pa.binary() if f.endswith("binary") else pa.string()) for f in RECORD.split(", ")])
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                columns = [c.to_pylist() for c in batch.slice(begin, 500).columns]
                rows = [r for i, t, d, m in zip(*columns, strict=True) if i and m is not None for r in derive_one(i, one_line(t or ""), one_line(d or ""), m)]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    return responses.select("record_id", "target_uri", "date", "message").mapInArrow(run, RECORD)
