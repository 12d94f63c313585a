import base64
import gzip
import hashlib
import re
import zlib

import pytest

from cohortcast.llm.warc import (
    merge_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.support import documents, with_clashing_columns
from tests.support import collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that looks like the start of another WARC record.
FAKE_HEADER_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"


def iter_gzip_members(directory):
    for file in directory.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


def test_payloads_round_trip_and_are_stored_once(spark, tmp_path):
    rows = [
        (5, "http://a.example/", FAKE_HEADER_PAYLOAD),
        (2, "http://b.example/ ü\r\n", FAKE_HEADER_PAYLOAD),
        (None, None, FAKE_HEADER_PAYLOAD),
    ]
    rows += [(7, None, None), (8, "u", ""), (9, "u", "twice"), (9, "u", "twice")]
    rows += [(page_id, "u", "hot") for page_id in range(10, 400)]
    write_archives(
        with_clashing_columns(documents(spark, rows, PAGE_SCHEMA)), f"{tmp_path}/warc"
    )
    records_df = resolve_revisits(read_archives(spark, f"{tmp_path}/warc"))
    original_ids = {5: "2", None: "2", 8: "7", **dict.fromkeys(range(11, 400), "10")}
    expected = [
        (page_id and str(page_id), original_ids.get(page_id), (html or "").encode())
        for page_id, _, html in rows
    ]
    assert sorted(
        collect_sorted(records_df, "capture_id", "refers_to", "payload"), key=str
    ) == sorted(expected, key=str)
    assert ("http://b.example/%20%C3%BC%0D%0A",) in collect_sorted(records_df, "url")

    members = list(iter_gzip_members(tmp_path / "warc"))
    assert (len(members), sum(b"\r\n\r\nhot" in member for member in members)) == (
        len(rows),
        1,
    )
    for member in members:
        header, _, block = member.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        fields = dict(re.findall(r"(\S+): (.*?)(?:\r|$)", header.decode()))
        assert int(fields["Content-Length"]) == len(block)
        assert (
            fields["WARC-Block-Digest"]
            == f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
        )
        assert ("WARC-Refers-To" in fields) == (fields["WARC-Type"] == "revisit")


def test_deduplicates_large_payloads_and_keeps_small_ones_as_responses(spark, folder):
    pages_df = spark.range(4).selectExpr(
        "id AS page_id", "'u' AS url", "repeat('x', if(id < 2, 9, 17000000)) AS html"
    )
    write_archives(pages_df, f"{folder}/warc", min_revisit_bytes=10)
    records_df = resolve_revisits(
        read_archives(spark, f"{folder}/warc", payloads=False)
    )
    assert collect_sorted(records_df, "capture_id", "record_type", "payload_bytes") == [
        ("0", "response", 9),
        ("1", "response", 9),
        ("2", "response", 17_000_000),
        ("3", "revisit", 17_000_000),
    ]


def test_merge_deduplicates_payloads_and_preserves_capture_metadata(spark, tmp_path):
    not_found_headers = b"HTTP/1.1 404 Not Found\r\nServer: test"
    rows = [
        (1, "u", "gone", "2020-03-01T00:00:00Z", not_found_headers),
        (2, "v", "new", "2020-03-01T00:00:00Z", None),
    ]
    crawl_df = documents(spark, rows, f"{PAGE_SCHEMA}, fetched string, reply binary")
    write_archives(crawl_df, f"{tmp_path}/march", date="fetched", http_headers="reply")
    # Synthetic crawl from another tool: an older response with bare line feeds, a revisit whose payload exists
    # only in the first crawl, a revisit whose payload is in neither crawl, and a request.
    digest = base64.b32encode(hashlib.sha1(b"new").digest()).decode()
    external_records = [
        (
            "response",
            "2020-01",
            "Content-Type: application/http",
            "HTTP/1.0 410 Gone\n\ngone",
        ),
        ("revisit", "2020-04", f"WARC-Payload-Digest: sha1:{digest}", ""),
        ("revisit", "2020-05", "WARC-Payload-Digest: sha1:X", ""),
        (
            "request",
            "2020-06",
            "Content-Type: application/http",
            "GET / HTTP/1.1\r\n\r\n",
        ),
    ]
    template = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Date: {}-01T00:00:00Z\r\n{}\r\nContent-Length: {size}\r\n\r\n{}\r\n\r\n"
    (tmp_path / "other").mkdir()
    (tmp_path / "other/a.warc").write_bytes(
        "".join(
            template.format(*record, size=len(record[3])) for record in external_records
        ).encode()
    )

    skipped_df = merge_archives(
        spark, [f"{tmp_path}/march", f"{tmp_path}/other"], f"{tmp_path}/merged"
    )
    assert collect_sorted(skipped_df.selectExpr("record_type", "left(date, 7)")) == [
        external_records[3][:2],
        external_records[2][:2],
    ]
    merged_df = resolve_revisits(read_archives(spark, f"{tmp_path}/merged"))
    default_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 3"
    assert collect_sorted(
        merged_df.selectExpr("left(date, 7)", "record_type", "payload", "http_headers")
    ) == [
        ("2020-01", "response", b"gone", b"HTTP/1.0 410 Gone"),
        ("2020-03", "response", b"new", default_headers),
        ("2020-03", "revisit", b"gone", not_found_headers),
        ("2020-04", "revisit", b"new", default_headers),
    ]


def test_empty_input_produces_no_records(spark, folder):
    write_archives(documents(spark, [], PAGE_SCHEMA), f"{folder}/warc")
    assert resolve_revisits(read_archives(spark, f"{folder}/warc")).isEmpty()


def test_external_revisits_resolve_by_digest_and_truncated_files_raise(spark, tmp_path):
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    # Synthetic records, including a folded header line and a revisit whose response is missing.
    archive = (
        "WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID:\r\n <a>\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
        f"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <b>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
        "Content-Length: 0\r\n\r\n\r\n\r\n"
        "WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <c>\r\nWARC-Payload-Digest: sha1:X\r\n"
        "Content-Length: 0\r\n\r\n\r\n\r\n"
    ).encode()
    (tmp_path / "plain.warc").write_bytes(archive)
    records_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    expected = [("<a>", None, b"body"), ("<b>", "<a>", b"body"), ("<c>", None, None)]
    assert (
        collect_sorted(records_df, "record_id", "refers_to_record", "payload")
        == expected
    )

    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(archive[: archive.index(b"body") + 2])
    )
    with pytest.raises(Exception, match="cut short"):
        read_archives(spark, str(tmp_path)).collect()
