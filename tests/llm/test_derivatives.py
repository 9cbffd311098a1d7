"""Tests for WARC derivatives. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import json
import zlib
from base64 import b32encode

import pytest
from pyspark.sql import functions as F

from reviewtide.llm.derivatives import build_derivatives, derive_records
from reviewtide.llm.warc import Message, read_warc
from tests.llm.corpora import make_documents_df, to_sorted_tuples, generate_text

HTML_CONTENT_TYPE = "Content-Type: text/html"
SAMPLE_HTML = """<html lang=fr><title>A &amp; B</title><meta name=robots content="all"><script>x</script>
<p>Café <a href="/a?b=1&amp;c=2">crème</a><img src=i.png></p>\r\n\r\nWARC/1.1\r\n<li>two""".encode()
SAMPLE_TEXT = "Café crème\nWARC/1.1\ntwo"


def compute_sha1_digest(data):
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_record(name, payload, *http_headers, kind="response", digest=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        f"WARC-Date: 2024-05-06T07:08:09Z\r\nwarc-target-uri: http://a.example/{name}\r\n"
        f"WARC-Payload-Digest: {digest or compute_sha1_digest(payload)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def collect_derived_records(spark, *records, **options):
    records_df = make_documents_df(
        spark, [(record,) for record in records], "record binary"
    )
    return derive_records(
        records_df.withColumn("problem", F.lit(1)), **options
    ).collect()


def extract_record_block(row):
    return bytes(row.record).partition(b"\r\n\r\n")[2].removesuffix(b"\r\n\r\n")


def test_derived_records_are_linked_and_preserve_source_headers_and_digest(spark):
    source = make_warc_record(
        "a",
        SAMPLE_HTML,
        HTML_CONTENT_TYPE,
        "Set-Cookie: a",
        "Set-Cookie: b",
        "X-Long: one",
        " two",
    )
    conversion, metadata = sorted(collect_derived_records(spark, source))
    for row, sibling in [(conversion, metadata), (metadata, conversion)]:
        fields = Message.parse(bytes(row.record)).fields()
        assert fields["warc-refers-to"] == row.refers_to == "<urn:test:a>"
        assert fields["warc-target-uri"] == "http://a.example/a"
        assert fields["warc-date"] == "2024-05-06T07:08:09Z"
        assert (
            fields["warc-derived-with"] == sibling.record_id != fields["warc-record-id"]
        )
        assert fields["warc-source-payload-digest"] == compute_sha1_digest(SAMPLE_HTML)
        assert (
            fields["warc-block-digest"]
            == row.block_digest
            == compute_sha1_digest(extract_record_block(row))
        )
        assert (
            int(fields["content-length"])
            == row.content_length
            == len(extract_record_block(row))
        )
    assert extract_record_block(conversion).decode() == SAMPLE_TEXT
    envelope = json.loads(extract_record_block(metadata))["Envelope"]
    assert envelope["WARC-Header-Metadata"] == dict(Message.parse(source).headers)
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {
        "Content-Type": "text/html",
        "Set-Cookie": ["a", "b"],
        "X-Long": "one two",
    }
    assert http_metadata["HTML-Metadata"] == {
        "Head": {
            "Title": "A & B",
            "Language": "fr",
            "Metas": [{"name": "robots", "content": "all"}],
        },
        "Links": [
            {"path": "A@/href", "url": "/a?b=1&c=2"},
            {"path": "IMG@/src", "url": "i.png"},
        ],
    }


def test_decodes_payloads_and_reports_errors(spark):
    compressed = gzip.compress(SAMPLE_HTML)
    long_text = generate_text(1, 200_000)
    chunks = compressed[:9], compressed[9:], b""
    chunked = b"".join(b"%x;x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    cases = [
        (
            (chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"),
            SAMPLE_TEXT,
            None,
        ),
        (
            (
                zlib.compress(SAMPLE_HTML)[2:-4],
                HTML_CONTENT_TYPE,
                "Content-Encoding: deflate",
            ),
            SAMPLE_TEXT,
            None,
        ),
        ((b"<meta charset=latin1>\xe9\x80", HTML_CONTENT_TYPE), "é€", None),
        (("語".encode("utf-16"), f"{HTML_CONTENT_TYPE}; charset=utf-8"), "語", None),
        (
            (b"\xff", f"{HTML_CONTENT_TYPE}; charset=zip"),
            "\N{REPLACEMENT CHARACTER}",
            None,
        ),
        ((long_text.encode(), "Content-Type: text/plain"), long_text, None),
        ((b"", HTML_CONTENT_TYPE), "", None),
        ((b"\x89PNG", "Content-Type: image/png"), None, None),
        ((b"?", HTML_CONTENT_TYPE, "Content-Encoding: br"), None, "unknown_encoding"),
        (
            (
                compressed[:2] + b"\xff" * 20,
                HTML_CONTENT_TYPE,
                "Content-Encoding: gzip",
            ),
            None,
            "broken_encoding",
        ),
        (
            (gzip.compress(bytes(5000)), HTML_CONTENT_TYPE, "Content-Encoding: gzip"),
            None,
            "unpacks_too_large",
        ),
    ]
    records = [make_warc_record(i, *args) for i, (args, *_) in enumerate(cases)]
    rows = collect_derived_records(spark, *records, max_unpacked_bytes=1000)
    texts = {
        row.refers_to: extract_record_block(row).decode()
        for row in rows
        if row.warc_type == "conversion"
    }
    errors = {row.refers_to: row.problem for row in rows if row.warc_type == "metadata"}
    for i, (_, expected_text, expected_error) in enumerate(cases):
        assert (texts.get(f"<urn:test:{i}>"), errors[f"<urn:test:{i}>"]) == (
            expected_text,
            expected_error,
        )


def test_handles_edge_case_records(spark):
    valid = make_warc_record("a", SAMPLE_HTML, HTML_CONTENT_TYPE)
    bad_digest = make_warc_record("b", SAMPLE_HTML, HTML_CONTENT_TYPE, digest="md5:00")
    request = make_warc_record("c", b"", kind="request")
    rows = collect_derived_records(
        spark, None, b"junk", valid, valid, valid[:-20], bad_digest, request
    )
    assert sorted(row.problem or "" for row in rows) == (
        [""] * 4 + ["digest_mismatch"] * 2 + ["malformed"] * 2 + ["truncated"] * 2
    )
    assert len({bytes(row.record) for row in rows if not row.problem}) == 2
    assert collect_derived_records(spark) == []


def test_archives_round_trip_through_files(spark, tmp_path):
    records = [
        make_warc_record(name, SAMPLE_HTML + b"\xff\x00", HTML_CONTENT_TYPE)
        for name in "abcdef"
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    input_rows = read_warc(spark, str(tmp_path / "in")).collect()
    assert sorted(bytes(row.record) for row in input_rows) == records
    index_df = build_derivatives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert index_df.count() == 12
    assert to_sorted_tuples(
        read_warc(spark, str(tmp_path / "out")).select("record").collect()
    ) == (
        to_sorted_tuples(
            (row.record,) for row in collect_derived_records(spark, *records)
        )
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncated_file_keeps_complete_records_and_reports_truncation(
    spark, tmp_path, pack
):
    first_record = make_warc_record("a", SAMPLE_HTML, HTML_CONTENT_TYPE)
    last_record = make_warc_record(
        "b", generate_text(1, 900).encode(), HTML_CONTENT_TYPE
    )
    (tmp_path / "cut.warc").write_bytes(pack(first_record) + pack(last_record)[:-100])
    rows = derive_records(read_warc(spark, str(tmp_path))).collect()
    assert {(row.refers_to, row.problem) for row in rows} >= {
        ("<urn:test:a>", None),
        ("<urn:test:b>", "truncated"),
    }
