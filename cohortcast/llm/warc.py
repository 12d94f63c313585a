"""Read and write WARC 1.1 archives with payload deduplication.

Only headers are grouped by payload digest to select the capture stored as the `response`. The other captures become
`revisit` records, built from their headers alone. Unique payloads are written without a shuffle. Each record is a
separate gzip member, as archive tools expect. File I/O uses Spark's readers and commit protocol, so any Hadoop file
system is supported and retried tasks leave no partial output.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    isnull,
    lit,
    octet_length,
    sha1,
    sha2,
    struct,
    unhex,
)

from cohortcast.llm.relational import join_spread
from cohortcast.llm.workspace import (
    SHUFFLE_CLEANUP_SETTINGS,
    Workspace,
    settings,
    materialize_to_parquet,
)
from cohortcast.operators.relational import filter_bloom_matches, filter_bloom_misses

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Record columns read directly from a WARC header field. The last is an extension field specific to this library.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to_record": "warc-refers-to",
    "capture_id": "capture-id",
}
_CAPTURE_COLUMNS = ["content", "header"]
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 8 << 20
_GZIP_WBITS = zlib.MAX_WBITS | 16


def write_archives(
    captures: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: str | None = None,
    http_headers: str | None = None,
    min_revisit_bytes: int = 0,
    content_type: str = "text/html; charset=utf-8",
    compression_level: int = 3,
) -> None:
    """Write one record per capture, with newly generated headers, to `*.warc.gz` files in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the earliest capture becomes the response and
    the others become revisits. Ties are broken by smallest key, nulls last. Payloads are compared by SHA-256, since
    SHA-1 collisions can be forged.

    The payload may be text, stored as UTF-8, or binary; null is treated as empty. `date` names a column of ISO 8601
    strings and defaults to the time of the call. `http_headers` names a column with the server's status line and
    headers and defaults to a plain "200 OK". A null URL becomes `about:blank`, and characters not allowed in a URI are
    percent-encoded. Duplicate rows produce duplicate records. Other columns are not read, and empty input produces a
    directory with no records.
    """
    spark = captures.sparkSession
    now = lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    header = struct(
        (coalesce(date, now) if date else now).alias("date"),
        isnull(key).alias("unnamed"),
        col(key).alias("key"),
        coalesce(url, lit("about:blank")).alias("url"),
    )
    body = coalesce(col(payload).cast("binary"), lit(b""))
    hashed_captures = captures.select(
        header.alias("header"),
        (col(http_headers) if http_headers else lit(None)).cast("binary").alias("http"),
        body.alias("payload"),
        octet_length(body).alias("size"),
        unhex(sha1(body)).alias("digest"),
        unhex(sha2(body, 256)).alias("content"),
    )

    def encode_gzip_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                records = (
                    _record(row, content_type)
                    for row in batch.slice(start, 512).to_pylist()
                )
                members = [
                    _gzip_without_last_byte(record, compression_level)
                    for record in records
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    with (
        Workspace(spark, "archive") as workspace,
        settings(spark, SHUFFLE_CLEANUP_SETTINGS),
    ):
        deduplicated = _deduplicate_payloads(
            hashed_captures, min_revisit_bytes, workspace
        )
        members = deduplicated.mapInArrow(encode_gzip_members, "member binary").select(
            col("member").cast("string")
        )
        members.write.text(path, compression="none", lineSep="\0")
    _rename_archive_files(spark, path)


def merge_archives(
    spark: SparkSession,
    source_dirs: Sequence[str],
    path: str,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Merge the archives of several crawls into a new directory, deduplicating payloads across all of them.

    Revisits are resolved first, including against responses from other crawls. Each capture keeps its URL, date and
    HTTP headers, and gets new WARC headers from `write_archives`. Return the skipped records: revisits whose response
    is missing from every source, and non-capture records such as requests.
    """
    records = resolve_revisits(read_archives(spark, source_dirs))
    is_capture = expr(
        "record_type IN ('response', 'revisit') AND payload IS NOT NULL"
    ).eqNullSafe(True)
    columns = {
        "key": "capture_id",
        "payload": "payload",
        "date": "date",
        "http_headers": "http_headers",
    }
    write_archives(
        records.filter(is_capture), path, min_revisit_bytes=min_revisit_bytes, **columns
    )
    return records.filter(~is_capture)


def read_archives(
    spark: SparkSession, source_dirs: str | Sequence[str], payloads: bool = True
) -> DataFrame:
    """Read the `*.warc` and `*.warc.gz` files in the given directories as one row per record.

    The columns are `record_id`, `record_type`, `url`, `date`, `refers_to_record`, `capture_id`, `payload_digest`
    (unprefixed base32 SHA-1), `payload_bytes` and, if `payloads` is true, `payload` and `http_headers`. A revisit's
    payload and size are null. A response's digest is computed from its payload.

    Each task holds one compressed file in memory at a time. A truncated or malformed file fails the job.
    """
    schema = pa.schema(
        [
            *((name, pa.string()) for name in (*_COLUMN_TO_HEADER, "payload_digest")),
            ("payload_bytes", pa.int64()),
        ]
        + [("payload", pa.binary()), ("http_headers", pa.binary())] * payloads
    )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for fields, block in _parse_records(content.as_buffer()):
                rows.append(_record_to_row(fields, block))
                if (
                    buffered_bytes := buffered_bytes + len(block) + 1024
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths = [source_dirs] if isinstance(source_dirs, str) else list(source_dirs)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(paths)
    )
    ddl_schema = ", ".join(
        f"{field.name} {'long' if field.type == pa.int64() else field.type}"
        for field in schema
    )
    return files.select("content").mapInArrow(parse_files, ddl_schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's `payload_bytes`, and `payload` if it was read, from the response with the same digest.

    `refers_to_record` is set to that response's record id, and `refers_to` is added with its capture id. If several
    responses share a digest, the one the revisit references is used, falling back to the earliest. A revisit whose
    response is missing keeps its nulls. All other records pass through.
    """
    records = materialize_to_parquet(records, "archive-records")
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)

    # First resolve each distinct reference to a response using only the headers.
    ref_counts = revisits.groupBy("payload_digest", "refers_to_record").agg(
        count("*").alias("revisits")
    )
    responses = records.filter("record_type = 'response'")
    earliest = responses.groupBy("payload_digest").agg(
        F.min(struct("date", "record_id")).record_id.alias("earliest")
    )
    response_ids = responses.selectExpr(
        "payload_digest", "record_id AS refers_to_record", "record_id AS named"
    ).distinct()
    matched_refs = ref_counts.join(earliest, "payload_digest").join(
        response_ids, ["payload_digest", "refers_to_record"], "left"
    )

    response_struct = struct("record_id", "capture_id", *payload_columns)
    contents = responses.select(
        "payload_digest", "record_id", response_struct.alias("of")
    )
    originals = matched_refs.withColumn(
        "record_id", coalesce("named", "earliest")
    ).join(contents, contents.columns[:2])
    join_keys = ["payload_digest", "refers_to_record"]
    originals = materialize_to_parquet(
        originals.groupBy(*join_keys, "revisits").agg(first("of").alias("of")),
        "archive-originals",
    )
    resolved = join_spread(
        revisits, originals, join_keys, ["record_id"], "left", counts="revisits"
    ).withColumns(
        {
            "refers_to_record": coalesce("of.record_id", "refers_to_record"),
            "refers_to": col("of.capture_id"),
            **{name: col(f"of.{name}") for name in payload_columns},
        }
    )
    return records.filter(~is_revisit).unionByName(
        resolved.drop("of", "revisits"), allowMissingColumns=True
    )


def _deduplicate_payloads(
    captures: DataFrame, min_revisit_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return responses with their `payload`, and revisits with the header of their `original` instead."""
    headers = workspace.table(captures.drop("payload"))
    eligible = headers.filter(col("size") >= min_revisit_bytes)
    groups = eligible.groupBy("content").agg(
        F.min("header").alias("original"), count("*").alias("captures")
    )
    duplicates = workspace.table(groups.filter("captures > 1"))
    candidates = join_spread(
        filter_bloom_matches(headers, duplicates, ["content"]),
        duplicates,
        ["content"],
        ["header"],
        "left",
        "captures",
    )
    candidates = workspace.table(candidates.drop("captures"))

    is_revisit = (col("original") != col("header")).eqNullSafe(True)
    response_keys = candidates.filter(~is_revisit).select(*_CAPTURE_COLUMNS).distinct()
    matched_responses = filter_bloom_matches(
        filter_bloom_matches(captures, duplicates, ["content"]),
        response_keys,
        _CAPTURE_COLUMNS,
    ).join(response_keys, _CAPTURE_COLUMNS, "left_semi")
    responses = filter_bloom_misses(captures, duplicates, ["content"]).unionByName(
        matched_responses
    )
    return responses.unionByName(
        candidates.filter(is_revisit), allowMissingColumns=True
    )


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(header: Mapping[str, Any], content_hash: bytes) -> str:
    """Derive a deterministic id from the capture, so a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((*header.values(), content_hash)))}>"


def _record(capture: Mapping[str, Any], content_type: str) -> bytes:
    header = capture["header"]
    original = capture["original"]
    content_hash = capture["content"]
    is_revisit = original is not None
    default_headers = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {capture['size']}"
    block = (
        (capture["http"] or default_headers.encode())
        + b"\r\n\r\n"
        + (b"" if is_revisit else capture["payload"])
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(header, content_hash),
        "WARC-Date": header["date"],
        "WARC-Target-URI": quote(header["url"], _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['digest']).decode()}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, content_hash)
        fields["WARC-Refers-To-Target-URI"] = quote(original["url"], _URI_SAFE_CHARS)
        fields["WARC-Refers-To-Date"] = original["date"]
    if not header["unnamed"]:
        fields["Capture-ID"] = quote(str(header["key"]), _URI_SAFE_CHARS)
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def _gzip_without_last_byte(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer adds back as the line separator.

    A gzip member ends with the most significant byte of its uncompressed length. From 16 MiB that byte is nonzero, so
    an empty member is appended.
    """
    member = zlib.compress(record, level, _GZIP_WBITS)
    return (member + zlib.compress(b"", level, _GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def _rename_archive_files(spark: SparkSession, path: str) -> None:
    """Rename Spark's `.txt` output files to the `.warc.gz` extension that archive tools expect."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for file_path in (status.getPath() for status in fs.listStatus(hadoop_path(path))):
        name = file_path.getName()
        if name.endswith(".txt") and not fs.rename(
            file_path, hadoop_path(path, f"{name.removesuffix('.txt')}.warc.gz")
        ):
            raise OSError(f"could not rename {file_path}")


def _parse_records(content: pa.Buffer) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lower-case name, and its block. Decompression is streamed."""
    source = pa.BufferReader(content)
    is_gzipped = content[:2].to_pybytes() == b"\x1f\x8b"
    stream = (
        gzip.GzipFile(fileobj=source, mode="rb")
        if is_gzipped
        else io.BufferedReader(source)
    )
    while first_line := stream.readline():
        if first_line.isspace():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, but found {first_line[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(
                f"the WARC record {fields.get('warc-record-id')} is cut short"
            )
        yield fields, block


def _split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into headers and body. Accepts the bare LF line endings that some servers send."""
    separator = _BLANK_LINE.search(message)
    return (
        (message[: separator.start()], message[separator.end() :])
        if separator
        else (message.rstrip(b"\r\n"), b"")
    )


def _record_to_row(fields: Mapping[str, str], block: bytes) -> dict[str, Any]:
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_http(block) if is_http else (None, block)
    row = {column: fields.get(name) for column, name in _COLUMN_TO_HEADER.items()} | {
        "http_headers": http_headers
    }
    if row["record_type"] == "revisit":
        return {
            **row,
            "payload_digest": fields.get("warc-payload-digest", "")
            .rpartition(":")[2]
            .upper()
            or None,
        }
    return {
        **row,
        "payload_digest": _sha1(payload),
        "payload_bytes": len(payload),
        "payload": payload,
    }
