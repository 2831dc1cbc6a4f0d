"""Tests for lossless conversion of ARC v1 and v2 files to WARC."""

import gzip
import hashlib
import io
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from wellwatch.llm.arc import read_arc
from wellwatch.llm.archive_conversion import convert_arc_files, list_arc_files
from wellwatch.llm.warc import format_record, read_warc, read_warc_files

# All archives in this module, including the corrupt ones, are synthetic test data.
HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAGE = b"<p>" + b"x" * 97


def build_arc_record(
    version, content, url="http://example.org/", date="19970102030405", kind="text/html"
):
    v2_fields = " 200 0a1b - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def build_arc_records(version, *records):
    version_block = f"{version} 0 Test\nURL IP-address Archive-date\n".encode()
    return [
        build_arc_record(
            version, version_block, "filedesc://old.arc", kind="text/plain"
        ),
        *records,
    ]


def parse_arc_records(*raw_records):
    return list(read_arc(io.BytesIO(b"".join(raw_records))))


@given(
    st.sampled_from([1, 2]),
    st.lists(
        st.binary(max_size=50) | st.just(build_arc_record(1, b"inner")), max_size=5
    ),
)
def test_declared_length_delimits_arbitrary_content(version, contents):
    raw_records = build_arc_records(
        version, *[build_arc_record(version, content) for content in contents]
    )
    records = parse_arc_records(*raw_records)
    assert [record.content for record in records[1:]] == contents
    assert [record.offset for record in records] == [
        len(b"".join(raw_records[:n])) for n in range(len(raw_records))
    ]


def test_parses_version_specific_header_fields():
    fields = {
        "url": "http://example.org/a é",
        "date": "199701020304",
        "kind": "text/html; charset=x",
    }
    _, v1_record, _, v2_record = parse_arc_records(
        *build_arc_records(1, build_arc_record(1, b"", **fields)),
        *build_arc_records(2, build_arc_record(2, b"", **fields)),
    )
    expected = (
        "http://example.org/a%20%C3%A9",
        "192.0.2.1",
        datetime(1997, 1, 2, 3, 4, tzinfo=UTC),
        fields["kind"],
    )
    assert v1_record[2:7] == (*expected, ())
    assert v2_record[2:7] == (*expected, (("status", "200"), ("checksum", "0a1b")))


def test_preserves_corrupt_records_and_resumes_parsing():
    corrupt_bytes = build_arc_record(1, b"lost\n\nlines", date="19971345000000")
    _, unparsed, intact, truncated = parse_arc_records(
        *build_arc_records(
            1,
            corrupt_bytes,
            build_arc_record(1, b"whole"),
            build_arc_record(1, b"cut off")[:-5],
        )
    )
    assert (unparsed.url, unparsed.content) == (None, corrupt_bytes)
    assert (
        intact.content,
        intact.is_truncated,
        truncated.content,
        truncated.is_truncated,
    ) == (b"whole", False, b"cut", True)


@pytest.mark.parametrize(
    "spoil", [lambda data: data.replace(b"content", b"CONTENT"), lambda data: data[:-6]]
)
def test_rejects_corrupt_warc_record(spoil):
    with pytest.raises(ValueError, match="damaged"):
        list(
            read_warc(
                io.BytesIO(spoil(format_record({"WARC-Type": "resource"}, b"content")))
            )
        )


@pytest.fixture(scope="module")
def legacy(spark, tmp_path_factory):
    arc_dir = tmp_path_factory.mktemp("arc")
    v1_records = build_arc_records(
        1,
        build_arc_record(
            1, HEADERS + PAGE, "http://example.org/later", "19990101000000"
        ),
        *[build_arc_record(1, HEADERS + PAGE[:99], "http://example.org/short")] * 2,
        build_arc_record(1, PAGE, "ftp://example.org/file"),
        build_arc_record(1, HEADERS, "http://example.org/empty"),
        b"no header line\n",
        build_arc_record(
            1, HEADERS + bytes(range(256)) * 80_000, "http://example.org/long"
        ),
    )
    v2_records = build_arc_records(
        2,
        *[
            build_arc_record(2, HEADERS + PAGE, f"http://example.org/{name}")
            for name in ("first", "tied")
        ],
    )
    (arc_dir / "one 100%+.arc").write_bytes(b"".join(v1_records))
    (arc_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    return list_arc_files(spark, str(arc_dir))


def test_conversion_sets_record_types_digests_and_references(spark, legacy, tmp_path):
    paths_df = legacy.union(legacy).union(
        spark.createDataFrame([(None,)], "path string")
    )
    manifest_df = convert_arc_files(
        paths_df.selectExpr("path", "'mine' AS revisits"), str(tmp_path / "warc")
    )
    records = read_warc_files(manifest_df).collect()
    records_by_name = {row.url.rpartition("/")[2]: row for row in records if row.url}

    assert tuple(manifest_df.drop("arc_path", "path").groupBy().sum().first()) == (
        2,
        5,
        2,
        1,
        1,
    )
    assert len({row.record_id for row in records}) == len(records) == 11
    for name in ("later", "tied"):
        revisit = records_by_name[name]
        assert (revisit.record_type, revisit.refers_to, revisit.payload) == (
            "revisit",
            records_by_name["first"].record_id,
            b"",
        )
        assert revisit.payload_digest == f"sha256:{hashlib.sha256(PAGE).hexdigest()}"
    expected_payloads = {
        "first": PAGE,
        "short": PAGE[:99],
        "file": PAGE,
        "empty": b"",
        "long": bytes(range(256)) * 80_000,
    }
    assert {
        name: records_by_name[name].payload for name in expected_payloads
    } == expected_payloads
    assert records_by_name["later"].date.astimezone(UTC) == datetime(
        1999, 1, 1, tzinfo=UTC
    )


def test_conversion_is_deterministic_and_does_not_overwrite(legacy, tmp_path):
    first_run, second_run = (
        sorted(convert_arc_files(legacy, str(tmp_path / name)).collect())
        for name in "ab"
    )
    for first_row, second_row in zip(first_run, second_run, strict=True):
        assert (
            Path(first_row.path.removeprefix("file:")).read_bytes()
            == Path(second_row.path.removeprefix("file:")).read_bytes()
        )
    with pytest.raises(FileExistsError):
        convert_arc_files(legacy, str(tmp_path / "a"))


def test_empty_input_produces_no_records(legacy, tmp_path):
    assert read_warc_files(
        convert_arc_files(legacy.limit(0), str(tmp_path / "warc"))
    ).isEmpty()
