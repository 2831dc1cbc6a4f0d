"""Serialize and parse WARC 1.1 records, and read WARC files into a DataFrame."""

import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellwatch.llm.arc import split_http
from wellwatch.llm.storage import open_stream
from wellwatch.operators.frames import repartition_for_compute

HTTP_RESPONSE = "application/http;msgtype=response"

# Maps output columns to the WARC headers they are read from.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_BATCH_BYTES = 2**22
_ROW_BYTES = 512


def compute_digest(data: bytes) -> str:
    """Return the SHA-256 digest in the `algorithm:value` format used by WARC headers."""
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty headers and adding the block digest and content length."""
    headers = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        [f"{name}: {value}\r\n" for name, value in headers.items() if value]
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers, keyed by lowercased name, and the block of each record in an uncompressed stream.

    Raises `ValueError` if a record is truncated or does not match its SHA-256 block digest.
    """
    while version_line := stream.readline():
        if not version_line.startswith(b"WARC/1."):
            raise ValueError(f"expected a WARC record, found {version_line[:40]!r}")
        headers = {}
        while line := stream.readline().decode(errors="replace").strip():
            name, _, value = line.partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        expected = headers.get("warc-block-digest", "")
        if (
            stream.read(4) != b"\r\n\r\n"
            or len(expected) == len(actual := compute_digest(block))
            and expected != actual
        ):
            raise ValueError(f"record {headers.get('warc-record-id')} is damaged")
        yield headers, block


def read_warc_files(archives: DataFrame) -> DataFrame:
    """Stream the WARC files listed in the `path` column in parallel, returning one row per record.

    Columns are `path`, `record_id`, `record_type`, `date`, `url`, `refers_to`, `payload_digest`,
    `truncated`, and the block split into `http_headers` and `payload`. Revisit records have an empty payload.
    Null paths are skipped, and duplicate paths are read once.
    """
    string_cols = ["path", *_COLUMN_TO_HEADER]
    binary_cols = ["http_headers", "payload"]
    schema = pa.schema(
        dict.fromkeys(string_cols, pa.string())
        | dict.fromkeys(binary_cols, pa.binary())
    )

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_stream(path) as stream:
                for headers, block in read_warc(stream):
                    is_http = headers.get("content-type", "").startswith(
                        "application/http"
                    )
                    block_parts = split_http(block) if is_http else (b"", block)
                    rows.append(
                        (
                            path,
                            *map(headers.get, _COLUMN_TO_HEADER.values()),
                            *block_parts,
                        )
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(block) + _ROW_BYTES
                    ) >= _BATCH_BYTES:
                        yield to_record_batch(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    ddl_schema = ", ".join(
        [f"{name} string" for name in string_cols]
        + [f"{name} binary" for name in binary_cols]
    )
    paths_df = repartition_for_compute(
        archives.select("path").dropna(), "path"
    ).distinct()
    return paths_df.mapInArrow(read_partition, ddl_schema).withColumn(
        "date", F.col("date").try_cast("timestamp")
    )
