"""Metadata and plain-text records derived from archived web responses.

Each WARC response record gives two linked records: one with the response's
headers, title and links as JSON, and one with its text.  Both refer to the
response by its identifier.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_HIDDEN = {"script", "style", "noscript", "template"}
_BREAKING = set("address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
                "li main nav ol option p pre section table td th title tr ul".split())
_SPACES = re.compile(r"[^\S\n]+")
_BREAKS = re.compile(r" ?\n[ \n]*")

SCHEMA = """
    source_id {id}, record_type string, record_id string, refers_to string, target_uri string, date string,
    source_headers map<string,string>, source_digest string, content_type string, block_digest string,
    content_length long, content string
"""


def page_responses(pages: DataFrame, date: str = UNKNOWN_DATE) -> DataFrame:
    """Describe stored pages (``page_id``, ``url``, ``html``) as WARC response records.

    The record identifier follows from the page's id, address and content, so
    it stays the same from run to run.  Returns ``source_id``,
    ``warc_headers``, ``http_headers`` and ``payload``.
    """
    payload = F.coalesce("html", F.lit(""))
    key = F.md5(F.concat_ws("\n", F.col("page_id").cast("string"), "url", payload))
    record_id = F.regexp_replace(key, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")
    headers = F.map_filter(F.create_map(
        F.lit("WARC-Type"), F.lit("response"), F.lit("WARC-Record-ID"), record_id, F.lit("WARC-Date"), F.lit(date),
        F.lit("WARC-Target-URI"), F.col("url"), F.lit("WARC-Payload-Digest"), F.concat(F.lit("sha1:"), F.sha1(payload)),
    ), lambda _, value: value.isNotNull())
    http = F.create_map(F.lit("Content-Type"), F.lit("text/html; charset=utf-8"),
                        F.lit("Content-Length"), F.octet_length(payload).cast("string"))
    return pages.select(F.col("page_id").alias("source_id"), headers.alias("warc_headers"), http.alias("http_headers"),
                        payload.alias("payload"))


class _Page(HTMLParser):
    """Collects the visible text, title, links and named metadata of a page."""

    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.title: list[str] = []
        self.links: list[dict[str, str]] = []
        self.metas: dict[str, str] = {}
        self.inside: list[str] = []
        self.feed(source)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in _HIDDEN or tag == "title":
            self.inside.append(tag)
        if tag in _BREAKING:
            self.parts.append("\n")
        named = {name: value or "" for name, value in attrs}
        if tag in ("a", "link", "img") and (address := named.get("src" if tag == "img" else "href")):
            self.links.append({"tag": tag, "url": address})
        if tag == "meta" and "name" in named:
            self.metas[named["name"]] = named.get("content", "")

    def handle_endtag(self, tag):
        if tag in self.inside:
            del self.inside[self.inside.index(tag):]
        if tag in _BREAKING:
            self.parts.append("\n")

    def handle_data(self, data):
        if "title" in self.inside:
            self.title.append(data)
        if not _HIDDEN.intersection(self.inside):
            self.parts.append(data)

    def text(self) -> str:
        return _BREAKS.sub("\n", _SPACES.sub(" ", "".join(self.parts))).strip()


def _parsed(payload: str) -> tuple[str, dict]:
    """Plain text and metadata; a page that the parser gives up on has its tags cut out."""
    try:
        page = _Page(payload)
    except AssertionError:
        return html.unescape(re.sub(r"<[^>]*>", " ", payload)).strip(), {"Title": "", "Links": [], "Metas": {}}
    return page.text(), {"Title": " ".join("".join(page.title).split()), "Links": page.links, "Metas": page.metas}


def _derived(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, size = [], 0
        for source_id, warc, http, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            warc, http = dict(warc or ()), dict(http or ())
            text, facts = _parsed(payload or "")
            envelope = json.dumps({"WARC-Header-Metadata": warc, "HTTP-Response-Metadata": {"Headers": http, "HTML-Metadata": facts}},
                                  ensure_ascii=False, sort_keys=True)
            source = warc.get("WARC-Record-ID")
            named = source or hashlib.sha1(repr((source_id, sorted(warc.items()), payload)).encode("utf-8", "replace")).hexdigest()
            headers = warc | {f"HTTP-{name}" if name in warc else name: value for name, value in http.items()}
            for kind, content_type, content in (("metadata", "application/json", envelope), ("conversion", "text/plain", text)):
                data = content.encode()
                rows.append((source_id, kind, f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{named} {kind}')}>", source,
                             warc.get("WARC-Target-URI"), warc.get("WARC-Date"), list(headers.items()),
                             warc.get("WARC-Payload-Digest"), content_type, "sha1:" + hashlib.sha1(data).hexdigest(), len(data), content))
                size += len(data)
            if size > 16 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def derive_records(responses: DataFrame) -> DataFrame:
    """One ``metadata`` and one ``conversion`` record for each response.

    ``responses`` has ``source_id``, ``warc_headers``, ``http_headers`` and
    ``payload`` (see :func:`page_responses`); other columns are ignored.  Both
    records keep the response's identifier (``refers_to``), address, date,
    headers and payload digest, and carry their own identifier and digest.
    An HTTP header named like a WARC header is kept with ``HTTP-`` before its name.
    Missing headers stay null, and records of a response without an identifier are
    named by its content.  A null or empty payload gives an empty text, repeated
    responses give repeated records, and an empty table gives an empty table.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    source = responses.select("source_id", "warc_headers", "http_headers", "payload")
    ddl = SCHEMA.format(id=responses.schema["source_id"].dataType.simpleString())
    schema = to_arrow_schema(source.sparkSession.createDataFrame([], ddl).schema)
    return source.mapInArrow(lambda batches: _derived(batches, schema), ddl)


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records to ``path`` as WARC files, one per partition.

    The files aren't compressed, so a reader can start at any record.  The
    response's headers and digest go into two header fields of their own.
    """
    fields = [("WARC-Type", "record_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
              ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "block_digest"),
              ("WARC-Source-Digest", "source_digest"), ("Content-Type", "content_type"), ("Content-Length", "content_length")]
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(F.col(column).cast("string"), r"[\r\n]+", " ")) for name, column in fields]
    source = F.concat(F.lit("WARC-Source-Headers: "), F.to_json("source_headers"))
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.0"), *lines, source), F.lit("\r\n\r\n"), "content")
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path)
