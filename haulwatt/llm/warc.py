"""Write web pages to deduplicated WARC archives and read archives back as DataFrames.

Tasks stream to and from the files through Arrow's file systems, which cover shared mounts, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulwatt.functions.clock import utc_midnight
from haulwatt.functions.json import try_parse_as
from haulwatt.llm.frames import attach, materialize_to_parquet, with_group_extreme
from haulwatt.llm.tasks import SLICE_BYTES, prepare_tasks, slice_by_bytes, text_as_bytes
from haulwatt.llm.warc_format import (
    CorruptArchiveError,
    Record,
    encode_header,
    encode_record,
    read_records,
    sha1_base32,
    split_header,
)
from haulwatt.sources.workspace import resolve_output_folder

UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# The standard WARC profile URI for revisit records with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BUFFER_BYTES = 1 << 20
_CAPTURE_OVERHEAD_BYTES = 512
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def _sanitize_target_uri(url: bytes | None) -> str:
    """Percent-encode spaces and ASCII control characters in a URL to prevent header injection."""
    text = url.decode(errors="replace") if url else UNKNOWN_URL
    return re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), text)


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts)))}>"


def _encode_page(page: dict, compression_level: int) -> bytes:
    """Encode a page as a response or revisit record. A revisit keeps the full HTTP header but omits the payload."""
    payload = page["payload"]
    original = page["original"]
    digest = sha1_base32(page["payload"])
    url = _sanitize_target_uri(page["url"])
    date = _format_warc_date(page["captured_at"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], url, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        url = _sanitize_target_uri(original["url"])
        date = _format_warc_date(original["captured_at"])
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], url, date, digest),
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_header = encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return encode_record(
        fields, http_header if original else http_header + payload, compression_level
    )


def _encode_warcinfo(file_name: str, compression_level: int) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": _format_warc_date(datetime.now(UTC)),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        fields,
        b"software: haulwatt\r\nformat: WARC File Format 1.1\r\n",
        compression_level,
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the page each revisit refers to. Only digests are grouped, never payloads."""
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    eligible = pages.where(F.octet_length("payload") >= min_revisit_bytes)
    digests = materialize_to_parquet(
        eligible.select(digest, F.struct("page_id", "url", "captured_at").alias("page"))
    )
    grouped = with_group_extreme(
        digests, "digest", F.max, F.col("page"), "fact", spread=F.col("page")
    )
    revisits = grouped.where(~F.col("page.page_id").eqNullSafe(F.col("fact.page_id")))
    originals = materialize_to_parquet(
        revisits.select(
            F.struct("page.page_id", "digest").alias("key"), "fact"
        ).distinct()
    )
    url_bytes = F.coalesce(F.octet_length("fact.url"), F.lit(0))
    return attach(
        pages,
        F.struct("page_id", digest),
        originals,
        "original",
        fact_bytes=url_bytes + 64,
    )


def _parse_capture_time(pages: DataFrame) -> Column:
    if "captured_at" not in pages.columns:
        return F.lit(None)
    if ("captured_at", "timestamp") in pages.dtypes:
        return F.col("captured_at")
    text = F.col("captured_at").cast("string")
    return F.coalesce(
        try_parse_as(text, "timestamp"), utc_midnight(try_parse_as(text, "date"))
    )


def write_archives(
    pages: DataFrame,
    out_dir: str | None = None,
    min_revisit_bytes: int = 0,
    default_time: datetime = UNKNOWN_TIME,
    file_bytes: int = 1 << 30,
    compression_level: int = 6,
) -> DataFrame:
    """Write a record per page to ``.warc.gz`` files in ``out_dir``; return their ``path``, ``records`` and ``bytes``.

    ``pages`` has ``page_id``, ``url``, ``html`` and optionally ``captured_at``: a timestamp, date or ISO string, in
    UTC unless it specifies a time zone. Missing or unparseable capture times fall back to ``default_time``.
    The payload is the UTF-8 encoded HTML, or empty if null. A missing URL becomes ``about:blank``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256: the page with the largest id is written
    as a response and the others as revisits of it. Null ids sort first. All rows with that largest id are responses,
    and duplicate rows are written as identical records.

    The returned manifest is also saved to ``out_dir/manifest``, which must not already exist. Each task attempt uses
    unique file names and only committed attempts are listed, so always read the archives through the manifest.
    """
    spark = pages.sparkSession
    prepare_tasks(spark)
    folder = resolve_output_folder(spark, out_dir)
    folder.make_folder()
    uri = folder.uri.rstrip("/")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page
            for batch in batches
            for chunk in slice_by_bytes(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        records = (_encode_page(page, compression_level) for page in rows)
        for first_record in records:
            file_name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
            file_system, path = FileSystem.from_uri(f"{uri}/{file_name}")
            with file_system.open_output_stream(
                path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                n_records, bytes_written = 0, stream.write(
                    _encode_warcinfo(file_name, compression_level)
                )
                for record in chain([first_record], records):
                    n_records, bytes_written = (
                        n_records + 1,
                        bytes_written + stream.write(record),
                    )
                    if bytes_written >= file_bytes:
                        break
            yield pa.record_batch(
                {
                    "path": [f"{uri}/{file_name}"],
                    "records": [n_records],
                    "bytes": [bytes_written],
                }
            )

    normalized_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string").cast("binary"),
        F.coalesce(_parse_capture_time(pages), F.lit(default_time)).alias(
            "captured_at"
        ),
        text_as_bytes("html").alias("payload"),
    )
    manifest = _with_originals(normalized_pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, records long, bytes long"
    )
    return materialize_to_parquet(manifest, folder / "manifest")


def _parse_capture(record: Record, path: str, with_payloads: bool) -> dict:
    fields = record.fields
    http_fields, payload = split_header(record.block)
    is_response = fields["warc-type"] == "response"
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = expected_digest if algorithm == "sha1" else None
    digest = sha1_base32(payload) if is_response else expected_digest
    if expected_digest not in (None, digest):
        raise CorruptArchiveError(
            f"the payload at byte {record.offset} does not have its digest"
        )

    def parse_int(text: str | None) -> int | None:
        return int(text) if text and re.fullmatch(r"-?[0-9]+", text) else None

    return {
        "page_id": parse_int(fields.get("warc-page-id")),
        "url": fields["warc-target-uri"],
        "captured_at": datetime.fromisoformat(fields["warc-date"]),
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "refers_to": parse_int(fields.get("warc-refers-to-page-id")),
        "payload_bytes": (
            len(payload)
            if is_response
            else parse_int(http_fields.get("content-length"))
        ),
        "payload_digest": digest,
        "path": path,
        "offset": record.offset,
        "length": record.length,
        "payload": payload if is_response and with_payloads else None,
    }


def _read_file(uri: str, with_payloads: bool) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(uri)
    captures, buffered_bytes = [], 0
    with file_system.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for record in read_records(stream):
            if record.fields.get("warc-type") in ("response", "revisit"):
                captures.append(_parse_capture(record, uri, with_payloads))
                buffered_bytes += _CAPTURE_OVERHEAD_BYTES + len(
                    captures[-1]["payload"] or b""
                )
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)
                captures, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)


def read_archives(manifest: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read one row per response or revisit record from the files in the ``path`` column, skipping other records.

    Rows have ``page_id``, ``url``, ``captured_at``, ``record_id``, ``record_type``, ``refers_to`` (a revisit's
    original page id), ``payload_bytes`` and ``payload_digest`` (both of the full payload), the record's ``path``,
    ``offset`` and ``length``, and optionally a response's ``payload``. Page ids are null in other tools' archives.
    Responses are verified against their digests, and corruption fails the job with :class:`CorruptArchiveError`.
    """
    prepare_tasks(manifest.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            try:
                yield from _read_file(uri, with_payloads)
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{uri}: {error}") from error

    paths = manifest.select("path").dropna()
    captures = paths.repartition(max(paths.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_CAPTURE_SCHEMA)
    )
    return captures if with_payloads else captures.drop("payload")


def fetch_payload(path: str, offset: int, length: int) -> bytes:
    """Read the payload of the record that an index entry points to. Revisit records return empty bytes."""
    file_system, file_path = FileSystem.from_uri(path)
    with file_system.open_input_file(file_path) as file:
        (record,) = read_records(pa.BufferReader(file.read_at(length, offset)))
    return split_header(record.block)[1]
