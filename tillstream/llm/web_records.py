"""Record-level I/O for web archives: read ARC versions 1 and 2, and read and write WARC 1.1.

Files are streamed one record at a time, whether uncompressed, gzipped as a whole or gzipped per record.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple

from tillstream.llm.tasks import open_file

# Header line patterns by ARC version. Crawlers left spaces in URLs and content types, so those fields allow them.
_ARC_HEADER_PREFIX = (
    r"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>\d{12,17}) (?P<content_type>.*?)"
)
_ARC_HEADER_PATTERNS = {
    1: re.compile(_ARC_HEADER_PREFIX + r" (?P<length>\d{1,18})", re.ASCII),
    2: re.compile(
        _ARC_HEADER_PREFIX
        + r" (?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>.+?) (?P<offset>\d+|-) (?P<filename>\S+)"
        r" (?P<length>\d{1,18})",
        re.ASCII,
    ),
}
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_LINE_BYTES = _READ_CHUNK = 2**24


class ArcRecord(NamedTuple):
    """An ARC record. `offset` is in uncompressed bytes. Empty `fields` mark a section that could not be parsed."""

    offset: int
    fields: dict[str, str]
    content: bytes
    problem: str | None = None


@contextmanager
def open_archive(address: str) -> Iterator[BinaryIO]:
    with open_file(address) as file:
        is_gzipped = file.size() > 1 and file.read_at(2, 0) == _GZIP_MAGIC
        file.seek(0)
        yield (
            gzip.GzipFile(fileobj=file, mode="rb")
            if is_gzipped
            else io.BufferedReader(file)
        )


def read_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file, using the length in each header line. Version blocks set the header format.

    Corruption is reported in `problem` rather than raised: malformed lines are skipped up to the next valid header,
    a truncated file yields its partial last record, and a decompression error stops reading.
    """
    version, offset, skipping = 1, 0, False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            text = line.rstrip(b"\r\n").decode(errors="replace")
            is_version_block = text.startswith("filedesc:")
            fields = _parse_arc_header(text, (2, 1) if is_version_block else (version,))
            content = _read_in_chunks(stream, int(fields["length"])) if fields else b""
            if fields:
                if is_version_block:
                    version = 2 if content.startswith(b"2") else 1
                yield ArcRecord(
                    offset,
                    fields,
                    content,
                    "truncated" if len(content) < int(fields["length"]) else None,
                )
                skipping = False
            elif text.strip() and not skipping:
                yield ArcRecord(offset, {}, b"", "bad header line")
                skipping = True
            offset += len(line) + len(content)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield ArcRecord(offset, {}, b"", "broken compression")


def read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each WARC record's header fields, keyed by lowercase name, and block. Raise ValueError if malformed."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {line[:40]!r}")
        fields, name = {}, ""
        while text := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if text[0] in " \t" and name:
                fields[name] += " " + text.strip(" \t")
            else:
                name, _, value = text.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = int(fields.get("content-length", -1))
        if len(block := _read_in_chunks(stream, length)) != length:
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is cut short"
            )
        yield fields, block


def build_warc_member(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a WARC record as its own gzip member, omitting None fields and adding the length and block digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    return zlib.compress(
        b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"]),
        level,
        wbits=31,
    )


def compute_warc_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its status line and headers, including the closing blank line, and its raw body."""
    header_end = _HTTP_HEADER_END.search(block)
    return (
        (block[: header_end.end()], block[header_end.end() :])
        if header_end
        else (block, b"")
    )


def escape_control_chars(text: str) -> str:
    """Percent-encode control characters, which would break a header line."""
    return _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", text)


def _parse_arc_header(line: str, versions: tuple[int, ...]) -> dict[str, str] | None:
    """Parse a header line into fields, with the date in ISO 8601 format. Return None if the line is invalid."""
    match = next(
        filter(
            None,
            (
                _ARC_HEADER_PATTERNS[version].fullmatch(escape_control_chars(line))
                for version in versions
            ),
        ),
        None,
    )
    if match is None:
        return None
    digits = match["date"].ljust(14, "0")
    try:
        timestamp = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
    except ValueError:
        return None
    return match.groupdict() | {"date": f"{timestamp.isoformat()}Z"}


def _read_in_chunks(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that a corrupt length cannot trigger a huge up-front allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_CHUNK))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
