"""Derivatives of web-archive responses: linked metadata and plain-text conversion records."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame

from meshlake.llm.html_text import blocks

_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
_CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
#: Bytes that no text has and that compressed data soon has.
_CONTROL = re.compile(rb"[\x00-\x08\x0e-\x1a\x1c-\x1f]")


@dataclass
class Record:
    """Named fields in their order and spelling, and the content block."""

    fields: list[tuple[str, str]]
    block: bytes

    def get(self, name: str) -> str | None:
        return next((value for key, value in self.fields if key.lower() == name.lower()), None)


def _fields(head: bytes) -> list[tuple[str, str]]:
    """Name and value of header lines; a line that starts with white space continues the last."""
    found: list[tuple[str, str]] = []
    for line in head.decode("utf-8", "replace").splitlines():
        if line[:1] in (" ", "\t") and found:
            found[-1] = (found[-1][0], f"{found[-1][1]} {line.strip()}")
        elif ":" in line:
            name, value = line.split(":", 1)
            found.append((name.strip(), value.strip()))
    return found


def parse_record(data: bytes) -> Record | None:
    """One uncompressed record; None if it has no version line or is cut short."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, _, names = head.partition(b"\r\n")
    record = Record(_fields(names), b"")
    length = record.get("Content-Length") or ""
    if not gap or not version.startswith(b"WARC/") or not length.isdecimal() or len(rest) < int(length):
        return None
    record.block = rest[: int(length)]
    return record


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialise(record: Record) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in record.fields)
    return f"WARC/1.0\r\n{head}\r\n".encode() + record.block + b"\r\n\r\n"


def _derived(source: Record, kind: str, content_type: str, block: bytes) -> Record:
    """A record about ``source``. Its id follows from the source's, so a repeated run agrees."""
    source_id = source.get("WARC-Record-ID") or ""
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"),
        ("WARC-Refers-To", source_id),
    ]
    fields += [(n, v) for n in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID") if (v := source.get(n))]
    fields += [("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    return Record(fields, block)


def _unchunked(data: bytes) -> bytes:
    """The chunks' content, as far as there is any; data that isn't chunked as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(data, at):
        n = int(size[1], 16)
        if not n:
            return b"".join(parts)
        parts.append(data[size.end() : size.end() + n])
        at = size.end() + n
        at += 2 if data[at : at + 2] == b"\r\n" else data[at : at + 1] == b"\n"
    return b"".join(parts) if parts and at >= len(data) else data


def _inflated(data: bytes) -> bytes:
    """Content of gzip members, a zlib or a bare deflate stream, up to where it is cut or broken.

    Data that is none of these was stored decoded and stays.
    """
    for window in (47, -15):  # gzip or zlib by their header, then bare
        if window < 0 and not _CONTROL.search(data[:1024]):
            break
        parts, rest, ended = [], data, False
        while rest:
            stream = zlib.decompressobj(window)
            try:
                # Small steps, so that what stands before a broken place is kept.
                for at in range(0, len(rest), 4096):
                    parts.append(stream.decompress(rest[at : at + 4096]))
                    if stream.eof:
                        break
            except zlib.error:
                break
            if not stream.eof:
                break
            rest, ended = stream.unused_data + rest[at + 4096 :], True
        if ended or any(parts):
            return b"".join(parts)
    return data


def _decoded(data: bytes, http: list[tuple[str, str]], header: str) -> bytes | None:
    """``data`` without the codings that ``header`` lists; None if it has one that isn't known."""
    codings = ",".join(value for name, value in http if name.lower() == header).lower().split(",")
    for coding in reversed([c.strip() for c in codings]):
        if coding == "chunked":
            data = _unchunked(data)
        elif coding in ("gzip", "x-gzip", "deflate"):
            data = _inflated(data)
        elif coding not in ("", "identity") and _CONTROL.search(data[:1024]):
            return None
    return data


def derive(source: Record) -> list[Record]:
    """The metadata and the conversion record of a response.

    Metadata is a JSON object with the source's own fields, its HTTP status and headers, the
    payload's digest, and a page's title and links. The conversion holds the page's visible
    text, a line for each block. Chunked, gzip and deflate payloads are decoded first. Payloads
    that aren't text, or are compressed in another way, have an empty conversion.
    """
    head, _, payload = source.block.partition(b"\r\n\r\n")
    status, _, names = head.partition(b"\r\n")
    http = _fields(names)
    kind = next((v for n, v in http if n.lower() == "content-type"), "text/html")
    sent = _decoded(payload, http, "transfer-encoding")
    payload_digest = source.get("WARC-Payload-Digest") or digest(payload if sent is None else sent)
    payload = None if sent is None else _decoded(sent, http, "content-encoding")
    text = ""
    if payload is not None and kind.lower().startswith(("text/", "application/xhtml")):
        charset = _CHARSET.search(kind) or _CHARSET.search(payload[:1024].decode("latin-1"))
        try:
            text = payload.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            text = payload.decode("utf-8", "replace")
    page = "html" in kind.lower()
    title = _TITLE.search(text) if page else None
    about = {
        "source": source.fields,
        "http": {"status": status.decode("latin-1"), "headers": http},
        "payload_digest": payload_digest,
        "title": " ".join(unescape(title[1]).split()) if title else None,
        "links": [unescape(m[1] or m[2] or m[3] or "") for m in _LINK.finditer(text)] if page else [],
    }
    plain = "\n".join(b.text for b in blocks(text)) if page else text
    return [
        _derived(source, "metadata", "application/json", json.dumps(about, ensure_ascii=False).encode()),
        _derived(source, "conversion", "text/plain", plain.encode("utf-8", "replace")),
    ]


_DERIVED = "refers_to string, record_id string, warc_type string, target_uri string, block_digest string, record binary"


def _derivatives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for data in batch["record"]:
            source = parse_record(data) if data is not None else None
            if source and (source.get("WARC-Type") or "").lower() == "response":
                rows += [
                    (*map(r.get, ("WARC-Refers-To", "WARC-Record-ID", "WARC-Type", "WARC-Target-URI", "WARC-Block-Digest")), serialise(r))
                    for r in derive(source)
                ]
        yield pd.DataFrame(rows, columns=["refers_to", "record_id", "warc_type", "target_uri", "block_digest", "record"])


def archive_derivatives(records: DataFrame) -> DataFrame:
    """Two records for each response in ``records``, which has one record a row in ``record``.

    Returns the derived records as bytes, with the fields they are looked up by. Other types,
    nulls and records that are cut short give none; repeated responses give repeated records.
    """
    return records.select("record").mapInPandas(_derivatives, _DERIVED)
