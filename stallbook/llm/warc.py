"""Read and write WARC files (ISO 28500), plain or gzip-compressed, on any file system that Spark supports.

The reader accounts for every byte: malformed data is emitted as a separate invalid record, and parsing resumes at the
next record. Offsets count uncompressed bytes, so they do not depend on how a file was compressed.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.sources.files import Folder

RECORD_END = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 16

_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 16
_RECORD_START = re.compile(rb"WARC/\d\.\d\r\n")
_HEADER_FIELD = re.compile(
    rb"\n(content-length|warc-record-id|warc-target-uri|warc-block-digest):[ \t]*([^\r\n]*)",
    re.I,
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcRecord(NamedTuple):
    """A WARC record, or a malformed byte range in place of one.

    Attributes:
        record_id, url: values from the header, if they can be parsed.
        is_sound: whether the block matches its declared length and, if present, its declared digest.
    """

    offset: int
    data: bytes
    record_id: str | None
    url: str | None
    is_sound: bool


def resource_record(
    page_id: Column, url: Column, html: Column, fetched_at: datetime
) -> Column:
    """Format a page as a record, without the trailing blank lines. A null URL becomes `about:blank`, null HTML empty.

    The record ID is derived from the page, so that a retried task writes the same bytes.
    """
    html = F.coalesce(html, F.lit(""))
    target_uri = F.regexp_replace(F.coalesce(url, F.lit("about:blank")), r"\s", "%20")
    page_hash = F.md5(
        F.concat_ws(
            " ", page_id.cast("string"), target_uri, F.xxhash64(html).cast("string")
        )
    )
    uuid = F.regexp_replace(
        page_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    fields = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")),
        "WARC-Date": F.lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(html, 256)),
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(html).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), html)


def write_warc(records: DataFrame, path: str) -> None:
    """Write a column of records to a new directory, one `part-<number>.warc.gz` per partition, gzipped as a whole."""
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression="gzip", lineSep=RECORD_END.decode())
    folder = Folder(records.sparkSession, path)
    for name in folder.find("part-*.txt.gz"):
        folder.rename(name, f"part-{name.split('-')[1]}.warc.gz")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the `content` of each `.warc` and `.warc.gz` file, with its relative path as `file`.

    Spark skips empty files and rejects those over 2 GB, twice the size that the standard recommends.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    relative_path = F.substr("path", F.lit(len(Folder(spark, path).path) + 2))
    return reader.load(path).select(relative_path.alias("file"), "content")


def iter_records(content: bytes) -> Iterator[WarcRecord]:
    """Yield a file's records in order, including malformed data between them, decompressing incrementally."""
    stream, offset = _DecompressedStream(content), 0
    while stream.fill(MAX_HEADER_BYTES):
        block_start, fields = _parse_header(stream.buffer)
        raw_length = fields.get("content-length", "")
        block_end = (
            block_start + int(raw_length)
            if raw_length.isdecimal() and len(raw_length) < 19
            else None
        )
        is_complete = block_end is not None and stream.holds(RECORD_END, block_end)
        data = stream.take(
            block_end + len(RECORD_END) if is_complete else stream.next_record()
        )
        is_valid = is_complete and _matches_digest(
            data[block_start:block_end], fields.get("warc-block-digest", "")
        )
        yield WarcRecord(
            offset,
            data,
            fields.get("warc-record-id"),
            fields.get("warc-target-uri"),
            is_valid,
        )
        offset += len(data)


class _DecompressedStream:
    """A buffered stream of a file's uncompressed bytes. `buffer` holds the next unconsumed bytes."""

    def __init__(self, content: bytes) -> None:
        self._chunks = (
            _decompress_members(content)
            if content.startswith(_GZIP_MAGIC)
            else _chunks(content, 0, len(content))
        )
        self.buffer = bytearray()

    def fill(self, size: int) -> int:
        """Read until the buffer holds at least `size` bytes or the file ends, and return the buffer's length."""
        while (
            len(self.buffer) < size and (chunk := next(self._chunks, None)) is not None
        ):
            self.buffer += chunk
        return len(self.buffer)

    def holds(self, expected: bytes, offset: int) -> bool:
        self.fill(offset + len(expected))
        return self.buffer.startswith(expected, offset)

    def next_record(self) -> int:
        """Return the buffer offset of the next record, or of the end of the file if there is none."""
        while not (match := _RECORD_START.search(self.buffer, 1)):
            if (size := len(self.buffer)) == self.fill(2 * size):
                return size
        return match.start()

    def take(self, size: int) -> bytes:
        data = bytes(self.buffer[:size])
        del self.buffer[:size]
        return data


def _chunks(content: bytes, start: int, end: int) -> Iterator[bytes]:
    return (
        content[offset : min(offset + _READ_BYTES, end)]
        for offset in range(start, end, _READ_BYTES)
    )


def _decompress_members(content: bytes) -> Iterator[bytes]:
    """Decompress each gzip member in turn. The remainder of a corrupt member is yielded as raw bytes."""
    start = 0
    while start < len(content):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        position = start
        try:
            for position in range(start, len(content), _READ_BYTES):
                yield decompressor.decompress(
                    content[position : position + _READ_BYTES]
                )
                if decompressor.eof:
                    break
            is_corrupt = not decompressor.eof
        except zlib.error:
            is_corrupt = True
        if is_corrupt:
            next_member = content.find(_GZIP_MAGIC, position + 1)
            start = next_member if next_member >= 0 else len(content)
            yield from _chunks(content, position, start)
        else:
            start = min(position + _READ_BYTES, len(content)) - len(
                decompressor.unused_data
            )


def _parse_header(buffer: bytearray) -> tuple[int, dict[str, str]]:
    """Return the length and relevant fields of the header at the start of the buffer, or `(0, {})` if there is none."""
    end = buffer.find(RECORD_END, 0, MAX_HEADER_BYTES)
    if end < 0 or not _RECORD_START.match(buffer):
        return 0, {}
    # A truncated header can run into the next one, so keep the first occurrence of each field.
    matches = reversed(_HEADER_FIELD.findall(buffer, 0, end))
    return end + len(RECORD_END), {
        name.decode().lower(): value.decode(errors="replace").strip()
        for name, value in matches
    }


def _matches_digest(block: bytes, declared_digest: str) -> bool:
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
