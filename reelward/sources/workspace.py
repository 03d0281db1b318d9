"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession

from reelward.session import overridden
from reelward.sources.folders import TemporaryFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_STEP_FOLDER_KEY = "reelward.stepFolder"
_log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``, which is optional only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reelward-")
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new path under the shared folder."""
    if output_dir is not None:
        return output_dir.rstrip("/")
    folder = f"{get_shared_folder(spark)}/reelward-output-{uuid4().hex}"
    _log.info("no output folder was given; writing to %s", folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder on shared storage, kept until the application ends by default."""
    parent = spark.sparkContext.getLocalProperty(_STEP_FOLDER_KEY) or get_shared_folder(
        spark
    )
    return TemporaryFolder(spark, parent).path


@contextmanager
def dropping_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that this thread and its steps materialized within the block."""
    context = spark.sparkContext
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    previous_folder = context.getLocalProperty(_STEP_FOLDER_KEY)
    context.setLocalProperty(_STEP_FOLDER_KEY, folder.path)
    try:
        yield
    finally:
        context.setLocalProperty(_STEP_FOLDER_KEY, previous_folder)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, in ``spark`` if given or its own session.

    Besides truncating the lineage, this gives downstream plans accurate size statistics and
    enables column pruning. A join against the result shuffles both sides, which is the only plan
    shape in which adaptive query execution (AQE) can split a skewed key.
    """
    spark = spark or rows.sparkSession
    return _copy(rows, spark, create_scratch_folder(spark))


def materialize_compact(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but use zstd to better compress large, narrow tables of IDs."""
    return _copy(
        rows, rows.sparkSession, create_scratch_folder(rows.sparkSession), "zstd"
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, delete each query's shuffle files as soon as it finishes."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def low_broadcast_threshold(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, limit automatic broadcast joins to very small tables.

    Spark estimates a materialized table's size from its files, but its hash table can be fifty
    times as large.
    """
    return overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"})


class ScratchSpace:
    """Context manager that materializes a step's intermediate results and deletes them on exit.

    Shuffle files are deleted as soon as each result is written, so a step with many shuffles
    needs disk space only for the largest one rather than for all of them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._copies: list[tuple[DataFrame, TemporaryFolder]] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*[df for df, _ in self._copies])

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame, keeping its files until it is released or the block exits."""
        folder = TemporaryFolder(self._spark, get_shared_folder(self._spark))
        with eager_shuffle_cleanup(self._spark):
            materialized_df = _copy(rows, self._spark, folder.path)
        self._copies.append((materialized_df, folder))
        return materialized_df

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame that remains available after the block exits."""
        with eager_shuffle_cleanup(self._spark):
            return materialize(rows, self._spark)

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of DataFrames returned by ``hold``. They must not be read again."""
        released_ids = set(map(id, dfs))
        for df, folder in self._copies:
            if id(df) in released_ids:
                folder.remove()
        self._copies = [
            entry for entry in self._copies if id(entry[0]) not in released_ids
        ]


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result, such as a vocabulary, raising an error if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"found more than {max_rows} {description}")
    return collected


def _copy(
    rows: DataFrame, spark: SparkSession, folder: str, codec: str | None = None
) -> DataFrame:
    rows.write.mode("append").parquet(folder, compression=codec)
    return spark.read.schema(rows.schema).parquet(folder)
