"""Tests that files are streamed to tasks byte for byte, with bounded buffering."""

from __future__ import annotations

import codecs
import random

import pytest

from reelward.llm.file_streams import FileStream, map_files
from reelward.session import overridden


@pytest.mark.parametrize(
    ("suffix", "separator"), [(".bin.gz", b"\x1f\x8b"), (".bin", b"WARC/")]
)
def test_map_files_preserves_arbitrary_bytes(spark, tmp_path, suffix, separator):
    rng = random.Random(1)
    fragments = [
        separator,
        separator[:1],
        separator[:-1],
        b"\r\n",
        b"\0",
        b"\xff",
        codecs.BOM_UTF8,
    ]
    contents = {
        "noise": rng.randbytes(700_000),
        "near separators 100%+": b"x" + b"".join(rng.choices(fragments, k=200_000)),
        "one separator": separator,
        "closed": b"text" + separator * 2,
        "half closed": b"text" + separator[:-1],
        "marked": codecs.BOM_UTF8 + b"text",
        "marked and closed": codecs.BOM_UTF8 + separator + b"text" + separator,
    }
    for name, data in {**contents, "empty": b""}.items():
        (tmp_path / f"{name}{suffix}").write_bytes(data)
    (tmp_path / "other.txt").write_bytes(b"not asked for")

    def read_whole_file(stream):
        stream.reach(stream.size + 1)
        yield stream.name, stream.skipped + stream.take(stream.size)

    files = map_files(
        spark,
        str(tmp_path),
        suffix,
        separator,
        read_whole_file,
        "name string, data binary",
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        actual = {
            name.removesuffix(suffix): bytes(data) for name, data in files.collect()
        }
    assert actual == contents


def test_stream_buffers_only_requested_data():
    stream = FileStream(
        "long", 100 * 10_000 - 1, (b"x" * 99 for _ in range(10_000)), b"|"
    )
    max_buffered = 0
    while stream.reach(1):
        position = stream.find(b"|", 1)
        max_buffered = max(max_buffered, len(stream.ahead))
        stream.take(position)
    assert (stream.offset, max_buffered) == (stream.size, 200)


def test_raises_if_file_is_truncated_during_read():
    with pytest.raises(OSError, match="changed"):
        FileStream("short", 100, [b"text"], b"|").reach(100)
