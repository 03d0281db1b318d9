"""WARC (ISO 28500) web archives: write pages as records and read records of any type.

I/O goes through Spark's own readers and writers, so any storage that Spark supports works. Reads
and writes are streamed, so task memory depends on the largest record rather than the file size.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.llm.batches import apply_arrow_udf, sanitize_text
from reelward.llm.file_streams import FileStream, map_files
from reelward.session import map_concurrently
from reelward.sources.folders import TemporaryFolder, list_names, move
from reelward.sources.workspace import eager_shuffle_cleanup

RECORD_SCHEMA = (
    "archive string, offset long, length long, sha256 binary, is_record boolean,"
    " record_type string, record_id string, target_uri string, content binary"
)
_RECORD_TERMINATOR = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n((?:[^\r\n]+\r\n)*)\r\n")
_PLAIN_START, _GZIP_START = b"WARC/", b"\x1f\x8b"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_READ_BYTES = 1 << 14


class _Record(NamedTuple):
    """A valid record: its stored size in bytes, header fields and content block."""

    length: int
    fields: dict[str, str]
    content: bytes


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    pages_per_archive: int = 2_000,
) -> None:
    """Write the pages (``page_id``, ``url``, ``html``) as individually gzipped resource records.

    Pages are partitioned into files by a hash of the whole row, so the output is deterministic. A
    null page is written as empty and a null URL as ``about:blank``. Duplicate rows are kept.
    Fails if the directory already contains a file with the same name.
    """
    n_archives = max(math.ceil(pages.count() / pages_per_archive), 1)
    row_hash = F.xxhash64("page_id", "url", "html")

    def compress(records: pa.Array) -> pa.Array:
        return pa.array(map(_compress_record, records.to_pylist()), pa.binary())

    gzip_members = pages.select(
        F.format_string("pages-%05d.warc.gz", F.pmod(row_hash, n_archives)).alias(
            "archive"
        ),
        row_hash.alias("position"),
        apply_arrow_udf(compress, "binary", _build_resource_record(captured_at)).alias(
            "data"
        ),
    )
    with eager_shuffle_cleanup(pages.sparkSession):
        write_files(gzip_members.repartition(n_archives, "archive"), output_dir)


def write_files(parts: DataFrame, output_dir: str) -> None:
    """Write one file per ``archive``, concatenating its parts' ``data`` in ``position`` order.

    All parts of an archive must be in one partition. Spark has no sink for raw bytes, but its text
    sink writes them unchanged with a separator after each row. Each part must therefore end with a
    zero byte, which is stripped and written back as the separator.
    """
    spark = parts.sparkSession
    staging = TemporaryFolder(spark, output_dir)
    line_expr = """
        if(endswith(data, X'00'), string(substr(data, 1, length(data) - 1)),
           raise_error('a part of ' || archive || ' does not end with a zero byte'))"""

    def commit_partition(partition: str) -> None:
        partition_dir = f"{staging.path}/{partition}"
        (file,) = [
            name
            for name in list_names(spark, partition_dir)
            if name.startswith("part-")
        ]
        move(
            spark,
            f"{partition_dir}/{file}",
            f"{output_dir}/{partition.removeprefix('archive=')}",
        )

    try:
        sorted_parts = parts.sortWithinPartitions("archive", "position")
        writer = sorted_parts.selectExpr("archive", f"{line_expr} AS line").write.mode(
            "append"
        )
        writer.partitionBy("archive").text(
            staging.path, compression="none", lineSep="\0"
        )
        partitions = [name for name in list_names(spark, staging.path) if "=" in name]
        map_concurrently(spark, commit_partition, partitions)
    finally:
        staging.remove()


def read_records(
    spark: SparkSession, input_dir: str, with_content: bool = True
) -> DataFrame:
    """Read a directory's ``.warc`` and per-record gzipped ``.warc.gz`` files, one row per record.

    ``archive`` is the file name. ``offset``, ``length`` and ``sha256`` describe the record's stored
    bytes, and ``content`` is its content block. Corrupt data does not fail the read: the bytes up
    to the next valid record become a row with ``is_record`` false, so every byte belongs to exactly
    one row. Offsets exclude a leading byte order mark, which is reported as corrupt at offset -3.
    """
    plain, gzipped = (
        map_files(
            spark,
            input_dir,
            suffix,
            magic,
            partial(_rows, read, magic, with_content),
            RECORD_SCHEMA,
        )
        for suffix, magic, read in (
            (".warc", _PLAIN_START, _read_plain_record),
            (".warc.gz", _GZIP_START, _read_gzipped_record),
        )
    )
    return plain.union(gzipped)


def _build_resource_record(captured_at: datetime) -> Column:
    content = sanitize_text("html").cast("binary")
    target_uri = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20"
    )
    digest = F.md5(F.concat_ws(" ", "page_id", target_uri, F.md5(content)))
    header = F.format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\n"
        "WARC-Target-URI: %s\r\nContent-Type: text/html; charset=utf-8\r\n"
        "Content-Length: %d\r\n\r\n",
        F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        ),
        F.lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        target_uri,
        F.length(content),
    )
    return F.concat(header.cast("binary"), content, F.lit(_RECORD_TERMINATOR))


def _compress_record(record: bytes) -> bytes:
    """Gzip a record, adding an empty member if the last byte (the size's high byte) is not 0."""
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return member + _EMPTY_MEMBER if member[-1] else member


def _rows(
    read: Callable[[FileStream], _Record | None],
    mark: bytes,
    with_content: bool,
    file: FileStream,
) -> Iterator[tuple]:
    def make_corrupt_row(start: int, end: int, digest: bytes) -> tuple:
        return file.name, start, end - start, digest, False, None, None, None, None

    while file.reach(1):
        start, corrupt_hash, record = file.offset, hashlib.sha256(), None
        while file.reach(1) and not (record := read(file)):
            corrupt_hash.update(file.take(file.find(mark, 1)))
        if start < file.offset:
            yield make_corrupt_row(start, file.offset, corrupt_hash.digest())
        if record:
            start, digest = (
                file.offset,
                hashlib.sha256(file.take(record.length)).digest(),
            )
            metadata = map(
                record.fields.get, ("warc-type", "warc-record-id", "warc-target-uri")
            )
            content = record.content if with_content else None
            yield file.name, start, record.length, digest, True, *metadata, content
    if file.skipped:
        yield make_corrupt_row(
            -len(file.skipped), 0, hashlib.sha256(file.skipped).digest()
        )


def _parse_header(data: bytes | bytearray) -> tuple[dict[str, str], int, int] | None:
    """Return the leading header's fields and its block's start and end, or None if invalid."""
    if not (header := _HEADER_PATTERN.match(data)):
        return None
    lines = (
        line.partition(":") for line in header[1].decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
        return None
    return fields, header.end(), header.end() + int(length)


def _read_plain_record(file: FileStream) -> _Record | None:
    """Parse the next uncompressed record, or return None if it is invalid."""
    file.find(_RECORD_TERMINATOR)
    if not (header := _parse_header(file.ahead)):
        return None
    fields, start, end = header
    length = end + len(_RECORD_TERMINATOR)
    if (
        file.offset + length > file.size
        or not file.reach(length)
        or file.ahead[end:length] != _RECORD_TERMINATOR
    ):
        return None
    return _Record(length, fields, bytes(file.ahead[start:end]))


def _read_gzipped_record(file: FileStream) -> _Record | None:
    """Parse the next gzip member, returning None unless it holds exactly one valid record."""
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    length = 0
    try:
        while not decompressor.eof and file.reach(length + 1):
            compressed = file.ahead[length : length + _READ_BYTES]
            chunks.append(decompressor.decompress(compressed))
            length += len(compressed)
    except zlib.error:
        return None
    decompressed = b"".join(chunks)
    if not decompressor.eof or not (header := _parse_header(decompressed)):
        return None
    fields, start, end = header
    if decompressed[end:] != _RECORD_TERMINATOR:
        return None
    length -= len(decompressor.unused_data)
    if file.reach(length + len(_EMPTY_MEMBER)) and file.ahead.startswith(
        _EMPTY_MEMBER, length
    ):
        length += len(_EMPTY_MEMBER)
    return _Record(length, fields, decompressed[start:end])
