"""Stream the raw bytes of arbitrarily large files through Spark tasks.

Spark's binary source loads a whole file into one row, which fails above 2 GB and uses several times
the file size in memory. The text source streams instead and preserves all bytes except the line
separator, which can be reinserted. Hadoop's passthrough codec prevents it from decompressing or
splitting a file, so one task sees all of a file's rows in order.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelward.llm.batches import SLICE_BYTES, slice_batch

_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
# The shaded Hadoop client bundled with Spark reads this option from the second key.
_EXTENSION_OPTIONS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)
_ROW_OVERHEAD_BYTES = 256


class FileStream:
    """A buffered reader for one file. ``ahead`` is a lazily filled buffer starting at ``offset``.

    The text source strips a leading byte order mark (BOM), so offsets exclude it. Once EOF is
    reached, ``skipped`` holds the BOM if there was one.
    """

    def __init__(
        self, name: str, size: int, lines: Iterable[bytes], separator: bytes
    ) -> None:
        self.name, self.size = name, size
        self.offset = 0
        self.ahead = bytearray()
        self.skipped = b""
        self._parts = self._rejoined(lines, separator)

    def reach(self, n_bytes: int) -> bool:
        """Fill the buffer to at least ``n_bytes``. Return False if EOF is reached first."""
        while (
            len(self.ahead) < n_bytes and (chunk := next(self._parts, None)) is not None
        ):
            self.ahead += chunk
        return len(self.ahead) >= n_bytes

    def find(self, marker: bytes, start: int = 0) -> int:
        """Read to the next ``marker`` and return its buffer index, or the buffer length at EOF."""
        while (index := self.ahead.find(marker, start)) < 0:
            start = max(start, len(self.ahead) - len(marker) + 1)
            if not self.reach(len(self.ahead) + 1):
                return len(self.ahead)
        return index

    def take(self, n_bytes: int) -> bytearray:
        """Consume and return up to ``n_bytes`` from the buffer."""
        data = self.ahead[:n_bytes]
        del self.ahead[:n_bytes]
        self.offset += len(data)
        return data

    def _rejoined(self, lines: Iterable[bytes], separator: bytes) -> Iterator[bytes]:
        n_remaining = self.size
        for i, line in enumerate(lines):
            chunk = separator + line if i else line
            n_remaining -= len(chunk)
            yield chunk
        # A stripped leading BOM or trailing separator can only be inferred from the file size.
        stripped_by_size = {
            len(prefix + suffix): (prefix, suffix)
            for prefix in (b"", codecs.BOM_UTF8)
            for suffix in (b"", separator)
        }
        if n_remaining not in stripped_by_size:
            raise OSError(f"{self.name} changed while it was read")
        self.skipped, suffix = stripped_by_size[n_remaining]
        yield suffix


def map_files(
    spark: SparkSession,
    input_dir: str,
    suffix: str,
    separator: bytes,
    func: Callable[[FileStream], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map ``func`` over the non-empty files in ``input_dir`` whose names end in ``suffix``.

    ``separator`` should occur regularly in the files, because a task holds all bytes between two
    occurrences in memory. It must not be three bytes long, the length of a UTF-8 BOM.
    """
    if len(separator) == len(codecs.BOM_UTF8):
        raise ValueError(
            "a separator of three bytes cannot be told from a byte order mark"
        )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            FileStream(unquote(name), size, map(itemgetter(2), file_rows), separator)
            for (name, size), file_rows in groupby(
                _iter_rows(batches), itemgetter(0, 1)
            )
        )
        for chunk in _chunk_rows_by_size(row for file in files for row in func(file)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    options = {
        "pathGlobFilter": f"*{suffix}",
        "lineSep": separator.decode("ISO-8859-1"),
        "encoding": "ISO-8859-1",
        "io.compression.codecs": _PASSTHROUGH_CODEC,
        **dict.fromkeys(_EXTENSION_OPTIONS, suffix[suffix.rindex(".") :]),
    }
    lines = spark.read.options(**options).format("text").load(input_dir)
    with_metadata = lines.selectExpr(
        "_metadata.file_name", "_metadata.file_size", "binary(value)"
    )
    return with_metadata.mapInArrow(process_files, schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in slice_batch(batch, SLICE_BYTES):
            yield from zip(*[column.to_pylist() for column in chunk.columns])


def _chunk_rows_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group consecutive rows into chunks of at most ``SLICE_BYTES`` plus one row."""
    chunk, n_bytes = [], 0
    for row in rows:
        chunk.append(row)
        n_bytes += _ROW_OVERHEAD_BYTES + sum(
            len(value) for value in row if isinstance(value, bytes)
        )
        if n_bytes >= SLICE_BYTES:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk
