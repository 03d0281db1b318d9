"""Versioned tables updated in batches (deliveries), each applied exactly once.

Each batch is written to its own Parquet folder and then committed with an empty marker file.
Readers only see committed folders, which are immutable. An interrupted write therefore leaves the
previous version readable, and a replayed batch is detected by its commit marker. Each table
supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelward.operators.ranking import get_last_row_per_key
from reelward.sources.folders import list_names, touch

_WHOLE, _PART = "whole", "part"


class _CommitMarker(NamedTuple):
    version: int
    kind: str
    delivery: str


class _VersionedTable:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def deliveries(self) -> list[str]:
        """Return the IDs of committed batches in commit order."""
        return [marker.delivery for marker in self._marks() if marker.kind == _PART]

    def has(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return batch_id in self.deliveries()

    def changes(self, batch_id: str) -> DataFrame:
        """Return the rows inserted or updated by a batch, as of its commit."""
        batch_markers = [
            marker for marker in self._marks() if marker.delivery == batch_id
        ]
        return self._load(batch_markers).drop("version")

    def _marks(self) -> list[_CommitMarker]:
        fields = (
            name.split("-", 2)
            for name in list_names(self._spark, f"{self._folder}/_done")
        )
        return [
            _CommitMarker(int(version), kind, unquote(name))
            for version, kind, name in fields
        ]

    def _store(self, marker: _CommitMarker, rows: DataFrame) -> None:
        rows.selectExpr(*self._schema.names).write.mode("overwrite").parquet(
            self._path(marker)
        )
        filename = (
            f"{marker.version:012d}-{marker.kind}-{quote(marker.delivery, safe='')}"
        )
        touch(self._spark, f"{self._folder}/_done/{filename}")

    def _load(self, markers: Sequence[_CommitMarker]) -> DataFrame:
        """Read the rows of the given commits, with the ``version`` partition column."""
        if not markers:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return reader.parquet(*map(self._path, markers))

    def _path(self, marker: _CommitMarker) -> str:
        return f"{self._folder}/version={marker.version}"


class AppendTable(_VersionedTable):
    """An append-only table with idempotent batch writes."""

    def append(self, batch_id: str, rows: DataFrame) -> None:
        """Append the rows unless the batch is already committed."""
        if not self.has(batch_id):
            self._store(_CommitMarker(len(self._marks()), _PART, batch_id), rows)

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._load(self._marks()).drop("version")


class UpsertTable(_VersionedTable):
    """A merge-on-read table with one row per non-null key, updated by batch upserts.

    Each batch writes only its changed rows. Every ``rewrite_every`` commits, the table is
    compacted into a full snapshot, which bounds the number of folders a reader must merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        rewrite_every: int = 16,
    ) -> None:
        super().__init__(spark, folder, schema)
        self._keys = list(keys)
        self._rewrite_every = rewrite_every

    def upsert(self, batch_id: str, rows: DataFrame) -> None:
        """Upsert the rows (one per key) unless the batch is already committed."""
        if self.has(batch_id):
            return
        markers = self._marks()
        if len(markers) % self._rewrite_every == 0 and markers:
            markers.append(_CommitMarker(len(markers), _WHOLE, ""))
            self._store(markers[-1], self.read())
        self._store(_CommitMarker(len(markers), _PART, batch_id), rows)

    def add(self, batch_id: str, amounts: DataFrame) -> None:
        """Increment values by ``amounts`` (one row per key), skipping already committed batches."""
        columns = [name for name in self._schema.names if name not in self._keys]
        existing = self.read().selectExpr(
            *self._keys, *[f"{name} AS _{name}" for name in columns]
        )
        sum_exprs = [f"{name} + zeroifnull(_{name}) AS {name}" for name in columns]
        joined = amounts.join(existing, self._keys, "left")
        self.upsert(batch_id, joined.selectExpr(*self._keys, *sum_exprs))

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with subsequent changes."""
        markers = self._marks()
        base_version = max(
            (marker.version for marker in markers if marker.kind == _WHOLE), default=0
        )
        snapshot = self._load(markers[base_version : base_version + 1]).drop("version")
        if len(markers) <= base_version + 1:
            return snapshot
        changes = get_last_row_per_key(
            self._load(markers[base_version + 1 :]), self._keys, "version"
        )
        unchanged = snapshot.join(changes, self._keys, "left_anti")
        return unchanged.unionByName(changes.drop("version")).select(
            *self._schema.names
        )
