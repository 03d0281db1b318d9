"""Tests for WARC I/O and fixity audits, using synthetic, deliberately corrupted archives."""

import gzip
import hashlib
import random
from datetime import datetime, timezone

import pytest

from reelward.llm.fixity import (
    MerkleTreeConfig,
    audit_replicas,
    locate_corruption,
    build_merkle_trees,
)
from reelward.llm.warc import read_records, write_archives
from reelward.sources.tables import create_small_dataframe
from reelward.sources.workspace import materialize
from tests.llm.support import with_extra_columns, read_sample
from tests.support import collect_sorted_rows

NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)
PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_TREE_SHAPE = MerkleTreeConfig(range_bytes=256, fan_out=3, height=4)


def make_record(index, content=None):
    content = content or b"content of record %04d" % index
    header = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://example.org/%04d\r\n"
    return header % index + b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (
        len(content),
        content,
    )


RECORDS = [make_record(index) for index in range(100)]
RECORD_SIZE = len(RECORDS[0])


def write_files(path, **files):
    path.mkdir()
    for name, parts in files.items():
        file_name = f"{name}.warc.gz" if name == "gzipped" else f"{name}.warc"
        (path / file_name).write_bytes(b"".join(parts))
    return str(path)


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def test_sample_pages_round_trip_through_standard_gzip_archives(
    spark, medium_dir, tmp_path
):
    pages = read_sample(medium_dir, "pages")
    write_archives(
        spark.createDataFrame(pages), f"{tmp_path}/a", NEW_YEAR, pages_per_archive=100
    )
    files = sorted((tmp_path / "a").glob("[!.]*"))
    assert [file.name for file in files] == [f"pages-0000{n}.warc.gz" for n in range(3)]
    decompressed = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert decompressed.count(b"WARC-Date: 2024-01-01T00:00:00Z\r\n") == len(pages)

    records = read_records(spark, f"{tmp_path}/a")
    actual = collect_sorted_rows(records.selectExpr("target_uri", "string(content)"))
    assert actual == collect_sorted_rows(pages.select(["url", "html"]))
    for row in records.collect():
        record_bytes = (tmp_path / "a" / row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert hashlib.sha256(record_bytes).digest() == row.sha256

    write_archives(
        spark.createDataFrame(pages).repartition(7), f"{tmp_path}/b", NEW_YEAR, 100
    )
    assert audit_replicas(spark, f"{tmp_path}/a", f"{tmp_path}/b").collect() == []


def test_write_archives_handles_edge_cases(spark, tmp_path):
    large_html = "x" * (17 << 20)
    nested_record = RECORDS[0].decode()
    rows = [
        (None, None, None),
        (1, "a\r\nb", nested_record),
        (1, "a\r\nb", nested_record),
        (2, "c", large_html),
    ]
    pages = with_extra_columns(
        create_small_dataframe(spark, rows, PAGES_SCHEMA), "archive", "position", "data"
    )
    write_archives(pages, f"{tmp_path}/odd", NEW_YEAR)
    actual = read_records(spark, f"{tmp_path}/odd").selectExpr(
        "target_uri", "string(content)"
    )
    assert collect_sorted_rows(actual) == [
        *2 * [("a%20%20b", nested_record)],
        ("about:blank", ""),
        ("c", large_html),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages.limit(1), f"{tmp_path}/odd", NEW_YEAR)
    write_archives(pages.limit(0), f"{tmp_path}/none", NEW_YEAR)
    assert audit_replicas(spark, f"{tmp_path}/none", f"{tmp_path}/none").collect() == []


@pytest.mark.parametrize(
    "shape", [MerkleTreeConfig(), SMALL_TREE_SHAPE, MerkleTreeConfig(height=1)]
)
def test_audit_locates_each_corruption_type(spark, tmp_path, shape):
    def replace_record(index, replacement):
        return [*RECORDS[:index], replacement, *RECORDS[index + 1 :]]

    replicas = {
        "sound": RECORDS,
        "rotten": replace_record(57, flip_bit(RECORDS[57], RECORD_SIZE - 6)),
        "broken": replace_record(3, flip_bit(RECORDS[3], 0)),
        "short": [*RECORDS[:98], RECORDS[98][:30]],
        "gap": RECORDS[:97] + RECORDS[98:],
        "better": RECORDS,
        "new": RECORDS[:1],
    }
    primaries = dict.fromkeys(set(replicas) - {"new"}, RECORDS)
    primaries |= {"better": replace_record(0, bytes(RECORD_SIZE)), "lost": RECORDS[:1]}
    folders = write_files(tmp_path / "a", **primaries), write_files(
        tmp_path / "b", **replicas
    )
    findings = audit_replicas(spark, *folders, shape)
    assert collect_sorted_rows(
        findings.selectExpr("archive", f"offset div {RECORD_SIZE}", "finding")
    ) == [
        ("better.warc", 0, "primary_damaged"),
        ("broken.warc", 3, "damaged"),
        ("gap.warc", 97, "missing"),
        ("gap.warc", 98, "moved"),
        ("gap.warc", 99, "moved"),
        ("lost.warc", 0, "missing"),
        ("new.warc", 0, "extra"),
        ("rotten.warc", 57, "changed"),
        ("short.warc", 98, "damaged"),
        ("short.warc", 99, "missing"),
    ]


def test_audit_locates_gzipped_record_with_bit_flip_at_any_offset(spark, tmp_path):
    members = [
        gzip.compress(make_record(n, random.Random(n).randbytes(40)))
        for n in range(600)
    ]
    flip_offsets = {3 * offset: offset for offset in range(min(map(len, members)))}
    replica_members = [
        flip_bit(data, flip_offsets[n]) if n in flip_offsets else data
        for n, data in enumerate(members)
    ]
    folders = write_files(tmp_path / "a", gzipped=members), write_files(
        tmp_path / "b", gzipped=replica_members
    )
    findings = audit_replicas(spark, *folders).select("offset", "length", "target_uri")
    assert collect_sorted_rows(findings) == [
        (sum(map(len, members[:n])), len(members[n]), f"http://example.org/{n:04d}")
        for n in flip_offsets
    ]


def test_corruption_changes_one_branch_and_matching_subtrees_are_skipped(
    spark, tmp_path
):
    def build_trees(name, parts):
        records = read_records(spark, write_files(tmp_path / name, x=parts))
        return materialize(
            build_merkle_trees(
                with_extra_columns(records, "level", "node"), SMALL_TREE_SHAPE
            )
        )

    intact_tree = build_trees("a", RECORDS)
    corrupt_tree = build_trees("b", [*RECORDS[:99], make_record(100)])
    assert collect_sorted_rows(corrupt_tree.subtract(intact_tree).select("level")) == [
        (level,) for level in range(5)
    ]
    # Drop leaves under matching nodes to verify that the traversal never visits them.
    pruned_tree = corrupt_tree.filter(f"level > 0 OR node > {90 * RECORD_SIZE}")
    (finding,) = locate_corruption(intact_tree, pruned_tree, SMALL_TREE_SHAPE).collect()
    assert finding.offset == 99 * RECORD_SIZE
