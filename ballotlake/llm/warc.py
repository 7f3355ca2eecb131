"""Derived records of a web archive: metadata and plain text of each response.

For each response record of a WARC collection there is a metadata record and a
conversion record.  Both refer to the response by its id, name its address and date,
and carry digests.  The metadata keeps the source's headers."""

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

_DROPPED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)(?=[\s/>]|\Z).*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
_BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|td|th|table|article|section|header|footer|nav|title|blockquote|pre)\b[^>]*>", re.IGNORECASE)
_TAG = re.compile(r"</?[A-Za-z!][^>]*>")
_CHUNK = re.compile(rb"([0-9A-Fa-f]{1,15})[^\r\n]*\r\n")
_CHARSET = re.compile(rb"charset=[\"']?([\w.:-]+)", re.IGNORECASE)


def _replaced(tags: re.Pattern, new: str, page: str) -> str:
    """``page`` with ``new`` for each tag.  None ends after the last ``>``, and looking there would take a scan for each ``<``."""
    end = page.rfind(">") + 1
    return tags.sub(new, page[:end]) + page[end:]


def page_text(page: str) -> str:
    """The visible text of an HTML page: a line per block, white space collapsed."""
    text = html.unescape(_replaced(_TAG, "", _replaced(_BREAKS, "\n", _DROPPED.sub(" ", page))))
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """A serialised WARC 1.1 record; fields without a value are left out."""
    fields = {"WARC-Type": kind, **fields, "WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    lines = [f"{k}: {' '.join(v.split())}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def payload(headers: dict[str, str], body: bytes) -> bytes:
    """The body as it was before transfer: chunks joined, then gzip or deflate undone.  What isn't encoded as stated stays as it is."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        parts, at = [], 0
        while found := _CHUNK.match(body, at):
            size = int(found[1], 16)
            parts.append(body[found.end() : found.end() + size])
            at = found.end() + size + 2
            if not size:
                break
        body = b"".join(parts) if parts else body
    for coding in reversed(headers.get("content-encoding", "").lower().split(",")):
        if coding.strip() in ("gzip", "x-gzip", "deflate"):
            for bits in (47, -15):  # with a header of either kind, or with none
                try:
                    body = zlib.decompressobj(bits).decompress(body)
                    break
                except zlib.error:
                    pass
    return body


def _decoded(head: bytes, body: bytes) -> str:
    for found in (_CHARSET.search(head), _CHARSET.search(body[:2048])):
        if found:
            try:
                return body.decode(found[1].decode("ascii", "ignore"), "replace")
            except LookupError:
                pass
    return body.decode("utf-8", "replace")


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for source, uri, date, block in zip(*(batch[c].to_pylist() for c in ("record_id", "target_uri", "date", "block"))):
            block = block or b""
            head, _, body = block.partition(b"\r\n\r\n")
            headers = [line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:]]
            sent = payload({k.strip().lower(): v.strip() for k, _, v in headers}, body)
            plain = page_text(_decoded(head, sent)).encode()
            facts = [("source-status", head.split(b"\r\n", 1)[0].decode("latin-1")), *((f"source-{k.strip().lower()}", v.strip()) for k, _, v in headers)]
            facts += [("source-payload-digest", digest(body)), ("text-digest", digest(plain)), ("text-length", str(len(plain)))]
            blocks = {"metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts).encode()), "conversion": ("text/plain; charset=utf-8", plain)}
            for kind, (mime, data) in blocks.items():
                own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source} {uri} {digest(block)}')}>"
                fields = {"WARC-Record-ID": own, "WARC-Refers-To": source, "WARC-Target-URI": uri, "WARC-Date": date, "Content-Type": mime}
                rows.append((own, kind, source, uri, digest(data), record(kind, fields, data)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.string()] * 5, pa.binary()])],
                                             ["record_id", "type", "refers_to", "target_uri", "block_digest", "record"])


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each row of ``responses``.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` and ``block``: the HTTP response as received.
    Returns ``record_id``, ``type``, ``refers_to``, ``target_uri``, ``block_digest`` and ``record``, the whole
    record as bytes: written one after the other they are a WARC file.

    A null id, address or date is left out of the records; a null block is an empty
    one, with an empty text.  Ids derive from the response, so repeated rows give equal
    records and a rerun the same ones.  An empty table gives an empty one."""
    return responses.select("record_id", "target_uri", "date", "block").mapInArrow(
        _derive, "record_id string, type string, refers_to string, target_uri string, block_digest string, record binary")
