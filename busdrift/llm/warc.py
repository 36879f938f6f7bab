"""Metadata and plain-text records derived from archived web responses.

Every response gives a ``metadata`` record (title, language, outlinks, and the source's
own headers and digest) and a ``conversion`` record with the page's visible text.  Both
name the response in WARC-Refers-To and each other in WARC-Concurrent-To.  Record ids
follow from the response's id, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

END = "\r\n"
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
_LANG = re.compile(r"""<html\b[^<>]*?\slang\s*=\s*["']?([\w-]+)""", re.I)
_LINK = re.compile(r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|nav|header|footer|title|blockquote|pre|td|th)\b[^<>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*>")
_BLANKS = re.compile(r"[^\S\n]{2,}|[^\S\n ]")
_LINES = re.compile(r" ?\n[ \n]+| \n")

SCHEMA = ("warc_type string, record_id string, refers_to string, concurrent_to string, target_uri string, "
          "warc_date string, content_type string, block_digest string, source_digest string, content string, record string")


def visible(page: str) -> str:
    """The page without comments, scripts and styles."""
    return _HIDDEN.sub(" ", page)


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block."""
    text = _TAG.sub("", _BREAK.sub("\n", visible(page)))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def _absolute(base: str, link: str) -> str:
    try:
        return urljoin(base, html.unescape(link).strip())
    except ValueError:  # such as an unclosed bracket in the host
        return link


def outlinks(page: str, base: str) -> list[str]:
    """Absolute targets of the page's links, each once, in the order of the page."""
    found = (next(filter(None, m), "") for m in _LINK.findall(visible(page)))
    return [re.sub(r"\s", "%20", link) for link in dict.fromkeys(_absolute(base, x) for x in found if x)]


def digest(content: bytes) -> str:
    """A WARC digest: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(source: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha256(f'{kind} {source}'.encode()).digest()[:16], version=5)}>"


def _field(name: str, value: str | None) -> str:
    value = " ".join(value.split()) if value else ""
    return f"{name}: {value}{END}" if value else ""


def _derive(row: dict) -> list[dict]:
    source, uri, payload = row["record_id"] or "", row["target_uri"] or "", row["payload"] or ""
    source_digest = row["payload_digest"] or digest(payload.encode())
    page = visible(payload)
    title, lang = _TITLE.search(page), _LANG.search(page)
    about = "".join([
        _field("title", html.unescape(title[1]) if title else None), _field("language", lang and lang[1]),
        _field("source-payload-digest", source_digest),
        *[_field("source-http-header", line) for line in (row["http_headers"] or "").splitlines()],
        *[_field("outlink", link) for link in outlinks(page, uri)]])
    ids = {kind: _record_id(source or f"{uri} {source_digest}", kind) for kind in ("metadata", "conversion")}
    out = []
    for kind, other, content_type, content in (("metadata", "conversion", "application/warc-fields", about),
                                               ("conversion", "metadata", "text/plain; charset=utf-8", plain_text(page))):
        block = content.encode()
        fields = {"WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Date": row["warc_date"], "WARC-Refers-To": row["record_id"],
                  "WARC-Concurrent-To": ids[other], "WARC-Target-URI": row["target_uri"], "WARC-Block-Digest": digest(block),
                  "Content-Type": content_type, "Content-Length": str(len(block))}
        head = "".join(_field(k, v) for k, v in fields.items())
        out.append({"warc_type": kind, "record_id": ids[kind], "refers_to": row["record_id"], "concurrent_to": ids[other],
                    "target_uri": row["target_uri"], "warc_date": row["warc_date"], "content_type": content_type,
                    "block_digest": fields["WARC-Block-Digest"], "source_digest": source_digest, "content": content,
                    "record": f"WARC/1.1{END}{head}{END}{content}"})
    return out


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for every response record.

    ``responses`` has the strings record_id, target_uri, warc_date, http_headers, payload
    and payload_digest; other columns are ignored.  A null payload is an empty page, a
    missing digest is computed, other missing values leave their header out.  ``record``
    is the whole record as it stands in a WARC file.
    """
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    schema = pa.schema([(n, pa.string()) for n in names])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200).to_pylist()
                yield pa.RecordBatch.from_pylist([r for row in rows for r in _derive(row)], schema)
    return responses.select("record_id", "target_uri", "warc_date", "http_headers", "payload", "payload_digest").mapInArrow(run, SCHEMA)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files, one per partition, to a new folder."""
    records.select("record").write.option("lineSep", END * 2).option("compression", "gzip").text(path)
