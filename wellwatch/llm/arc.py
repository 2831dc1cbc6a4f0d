"""Reader for versions 1 and 2 of ARC, the legacy web archive format.

A record consists of a header line, content of the declared length, and a line feed. The first record, whose
URL starts with `filedesc:`, declares the version, which determines the fields of all later header lines.
"""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

# Old crawlers left spaces in URLs and content types, so the other fields anchor the match.
_COMMON_FIELDS_PATTERN = rb"(?P<url>\S.*?) (?P<ip>[\da-fA-F.:]+|-) (?P<date>\d{8}(?:\d\d){0,3}) (?P<content_type>.*?)"
_VERSION_2_FIELDS_PATTERN = (
    rb" (?P<status>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
)
_LENGTH_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN),
    2: re.compile(_COMMON_FIELDS_PATTERN + _VERSION_2_FIELDS_PATTERN + _LENGTH_PATTERN),
}

_FILEDESC_PREFIX = b"filedesc:"
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_MAX_LINE_BYTES = 2**20
_READ_CHUNK_BYTES = 2**24


class ArcRecord(NamedTuple):
    """An ARC record whose header line starts at `offset` in the uncompressed file.

    `fields` holds the version 2 fields `status`, `checksum` and `location`, when present.
    Unparseable bytes are also represented as a record, with no `url` or `date`.
    """

    offset: int
    content: bytes
    url: str | None = None
    ip: str | None = None
    date: datetime | None = None
    content_type: str | None = None
    fields: tuple[tuple[str, str], ...] = ()
    is_truncated: bool = False

    @property
    def is_description(self) -> bool:
        """Whether this record is a version block."""
        return (self.url or "").startswith(_FILEDESC_PREFIX.decode())

    def split(self) -> tuple[bytes, bytes]:
        """Return the HTTP headers (including the closing blank line; empty if absent) and the payload."""
        if not (self.url or "").lower().startswith(("http:", "https:")):
            return b"", self.content
        return split_http(self.content)


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. Other input is treated entirely as payload."""
    if not message.startswith(b"HTTP/"):
        return b"", message
    headers_end = (
        match.end() if (match := _END_OF_HTTP_HEADERS.search(message)) else len(message)
    )
    return message[:headers_end], message[headers_end:]


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of an uncompressed ARC stream.

    Declared lengths are trusted, so content that looks like a header line is still read as content. After an
    invalid header, parsing resumes at the next valid one. A record cut off by EOF is marked as truncated.
    Concatenated files may use different versions; a file without a version block defaults to version 1.
    """
    version, offset, unparsed = 1, 0, bytearray()
    while line := stream.readline(_MAX_LINE_BYTES):
        header = _parse_header(
            line, (2, 1) if line.startswith(_FILEDESC_PREFIX) else (version,)
        )
        if unparsed and (header or len(unparsed) >= _READ_CHUNK_BYTES):
            yield ArcRecord(offset - len(unparsed), bytes(unparsed))
            unparsed.clear()
        if not header:
            if unparsed or line.strip():
                unparsed += line
            offset += len(line)
            continue
        length, *header_fields = header
        content = _read_up_to(stream, length)
        record = ArcRecord(
            offset, content, *header_fields, is_truncated=len(content) < length
        )
        if record.is_description:
            version = 2 if content.startswith(b"2 ") else 1
        offset += len(line) + len(content)
        yield record
    if unparsed:
        yield ArcRecord(offset - len(unparsed), bytes(unparsed))


def _parse_header(line: bytes, versions: tuple[int, ...]) -> tuple | None:
    """Return the declared length followed by the `ArcRecord` fields from `url` on, or None if invalid."""
    match = next(
        filter(
            None, (_HEADER_PATTERNS[version].fullmatch(line) for version in versions)
        ),
        None,
    )
    if not match:
        return None
    fields = {
        name: _percent_encode(value)
        for name, value in match.groupdict().items()
        if value not in (b"", b"-")
    }
    date_digits = fields.pop("date").ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{date_digits[:8]}T{date_digits[8:]}").replace(
            tzinfo=UTC
        )
    except ValueError:
        return None
    length = int(fields.pop("length"))
    url = fields.pop("url", "-").replace(" ", "%20")
    return (
        length,
        url,
        fields.pop("ip", None),
        date,
        fields.pop("content_type", None),
        tuple(fields.items()),
    )


def _percent_encode(value: bytes) -> str:
    """Percent-encode all bytes except printable ASCII, since the source encoding is unknown."""
    text = value.decode("latin-1")
    if text.isascii() and text.isprintable():
        return text
    return re.sub(r"[^ -~]", lambda match: f"%{ord(match[0]):02X}", text)


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
