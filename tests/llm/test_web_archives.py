"""Derived web archive records: responses of other archives, and written files read back record by record."""

import json

from readerlens.llm.web_archives import derive_records, page_responses, write_records

RESPONSES = "source_id long, warc_headers map<string,string>, http_headers map<string,string>, payload string"


def test_responses_without_identifier_or_with_clashing_headers(spark):
    """Made-up responses: two lack an identifier, one has a header of both kinds."""
    rows = [(1, {"WARC-Date": "d"}, None, "a"), (2, None, None, "a"),
            (3, {"WARC-Record-ID": "<x>", "Content-Type": "application/http"}, {"Content-Type": "text/html", "Server": "s"}, None)]
    records = derive_records(spark.createDataFrame(rows, RESPONSES)).collect()
    assert len({r.record_id for r in records}) == 6 and [r.refers_to for r in records] == [None] * 4 + ["<x>"] * 2
    assert records[4].source_headers == {"WARC-Record-ID": "<x>", "Content-Type": "application/http", "HTTP-Content-Type": "text/html", "Server": "s"}


def test_written_records_are_read_back(spark, tmp_path):
    pages = [(1, "http://a.example/\nb", "<title>é</title><p>one\r\n\r\ntwo</p>"), (2, None, None), (3, "http://c.example/", "<p>WARC/1.0</p>")]
    derived = derive_records(page_responses(spark.createDataFrame(pages, "page_id long, url string, html string")))
    write_records(derived, str(tmp_path / "warc"))
    found = {}
    for file in (tmp_path / "warc").glob("part-*"):
        data = file.read_bytes()
        while data:
            head, data = data.split(b"\r\n\r\n", 1)
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert version == "WARC/1.0" and data[length:length + 4] == b"\r\n\r\n"
            found[fields["WARC-Record-ID"]] = fields, data[:length].decode()
            data = data[length + 4:]
    assert len(found) == 6
    for r in derived.collect():
        fields, content = found[r.record_id]
        assert content == r.content and fields["WARC-Refers-To"] == r.refers_to and fields["WARC-Source-Digest"] == r.source_digest
        assert json.loads(fields["WARC-Source-Headers"]) == r.source_headers
