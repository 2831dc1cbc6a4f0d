"""Conversion of legacy ARC files to WARC, with payload deduplication.

The first pass lists each response with its payload digest, and Spark selects the original for each payload
from these narrow rows. The second pass streams each ARC file to a WARC file, so payloads are never shuffled.
"""

import hashlib
import posixpath
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellwatch.llm.arc import ArcRecord, read_arc
from wellwatch.llm.storage import resolve_new_folder, open_stream, atomic_write
from wellwatch.llm.warc import HTTP_RESPONSE, compute_digest, format_record
from wellwatch.operators.frames import repartition_for_compute
from wellwatch.operators.joins import lookup_join
from wellwatch.sources.workspace import materialize_as_table

MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_TYPES = ("warcinfo", "response", "revisit", "resource", "metadata")
_UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)
_COMPRESSION_LEVEL = 3
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CAPTURES_SCHEMA = "path string, offset bigint, url string, date string, digest string, http_headers string"


def list_arc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the `path` of every `.arc` or `.arc.gz` file under `input_dir`."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{arc,arc.gz}"
    )
    return reader.format("binaryFile").load(input_dir).select("path")


def convert_arc_files(
    archives_df: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each ARC file in the `path` column to a `.warc.gz` file in a new `output_dir`.

    Returns a manifest, also written to `manifest` under `output_dir`, with each file's `arc_path`, its
    output `path` and a count per record type:

    - `warcinfo` for a version block;
    - `response` for an HTTP response;
    - `revisit` for a response with a duplicate payload of at least `min_revisit_bytes`;
    - `resource` for content without HTTP headers;
    - `metadata` for unparseable bytes, which are kept to avoid data loss.

    Among duplicate payloads, the one with the lowest `precedence` is stored. This is an expression over the
    string columns `url`, `date` and `http_headers`, and defaults to the date. Nulls sort last, and ties are
    broken by path and offset. Truncated records are flagged and excluded from deduplication.

    Record IDs are derived from path and offset, so retries write identical bytes. Each task holds one record
    in memory at a time. Null paths are skipped, duplicate paths are converted once, and other columns are ignored.
    """
    spark = archives_df.sparkSession
    output_dir = resolve_new_folder(spark, output_dir)
    paths_df = repartition_for_compute(
        archives_df.select("path").dropna(), "path"
    ).distinct()

    def list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            if captures := list(_read_captures(path, min_revisit_bytes)):
                yield pa.RecordBatch.from_pylist(captures)

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, revisits in zip(batch["path"].to_pylist(), batch["revisits"]):
                originals_by_offset = {
                    revisit["offset"]: revisit["original"]
                    for revisit in revisits.as_py() or []
                }
                yield pa.RecordBatch.from_pylist(
                    [_convert_file(path, output_dir, originals_by_offset)]
                )

    rank = F.col("date") if precedence is None else precedence
    capture = F.struct(
        rank.isNull().alias("unranked"),
        rank.alias("rank"),
        "path",
        "offset",
        "url",
        "date",
    )
    captures_df = paths_df.mapInArrow(list_captures, _CAPTURES_SCHEMA).select(
        "digest", capture.alias("capture")
    )
    files_df = paths_df.join(
        _find_revisits(materialize_as_table(captures_df)), "path", "left"
    )
    manifest_schema = ", ".join(
        [
            "arc_path string",
            "path string",
            *[f"{record_type} bigint" for record_type in _RECORD_TYPES],
        ]
    )
    files_df.mapInArrow(convert_partition, manifest_schema).write.parquet(
        f"{output_dir}/manifest"
    )
    return spark.read.schema(manifest_schema).parquet(f"{output_dir}/manifest")


def _read_captures(path: str, min_bytes: int) -> Iterator[dict]:
    """Yield metadata for each response in a file that is eligible for deduplication."""
    with open_stream(path) as stream:
        for record in read_arc(stream):
            headers, payload = record.split()
            if headers and len(payload) >= min_bytes and not record.is_truncated:
                yield {
                    "path": path,
                    "offset": record.offset,
                    "url": record.url,
                    "date": _format_warc_date(record.date),
                    "digest": compute_digest(payload),
                    "http_headers": headers.decode("latin-1"),
                }


def _find_revisits(captures_df: DataFrame) -> DataFrame:
    """Collect duplicates per `path` into `revisits`, with at most one (`offset`, `original`) per record."""
    originals_df = captures_df.groupBy("digest").agg(
        F.min("capture").alias("original"), F.count("*").alias("n")
    )
    originals_df = materialize_as_table(originals_df.filter(F.col("n") > 1).drop("n"))
    return (
        lookup_join(captures_df, originals_df, ["digest"])
        .filter(F.col("capture") != F.col("original"))
        .groupBy(F.col("capture.path").alias("path"))
        .agg(F.collect_list(F.struct("capture.offset", "original")).alias("revisits"))
    )


def _convert_file(
    path: str, output_dir: str, originals_by_offset: dict[int, dict]
) -> dict:
    """Convert an ARC file to WARC, with one gzip member per record, and return its manifest row."""
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", posixpath.basename(path), count=1)
    file_name = f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    counts = Counter(dict.fromkeys(_RECORD_TYPES, 0))
    date = _UNKNOWN_DATE
    with open_stream(path) as source, atomic_write(
        f"{output_dir}/{file_name}"
    ) as target:
        for record in read_arc(source):
            date = record.date or date
            record_type, fields, block = _to_warc_record(
                record, file_name, originals_by_offset.get(record.offset)
            )
            id_fields = {
                "WARC-Type": record_type,
                "WARC-Record-ID": _make_record_id(path, record.offset),
            }
            record_bytes = format_record(
                {**id_fields, "WARC-Date": _format_warc_date(date), **fields}, block
            )
            target.write(zlib.compress(record_bytes, _COMPRESSION_LEVEL, _GZIP_WBITS))
            counts[record_type] += 1
    return {"arc_path": path, "path": f"{output_dir}/{file_name}", **counts}


def _to_warc_record(
    record: ArcRecord, file_name: str, original: dict | None
) -> tuple[str, dict, bytes]:
    """Map an ARC record to its WARC record type, additional header fields and content block."""
    if record.url is None:
        return "metadata", {"Content-Type": "application/octet-stream"}, record.content
    if record.is_description:
        return (
            "warcinfo",
            {"WARC-Filename": file_name, "Content-Type": "text/plain"},
            record.content,
        )

    headers, payload = record.split()
    fields = {
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": None if record.ip in ("0", "0.0.0.0") else record.ip,
        "WARC-Payload-Digest": compute_digest(payload),
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
        **{f"ARC-{name.title()}": value for name, value in record.fields},
    }
    if not headers:
        return (
            "resource",
            {**fields, "Content-Type": record.content_type},
            record.content,
        )
    fields |= {
        "WARC-Identified-Payload-Type": record.content_type,
        "Content-Type": HTTP_RESPONSE,
    }
    if not original:
        return "response", fields, record.content
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original["path"], original["offset"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return "revisit", fields | revisit_fields, headers


def _make_record_id(path: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}').urn}>"


def _format_warc_date(date: datetime) -> str:
    return date.isoformat().replace("+00:00", "Z")
