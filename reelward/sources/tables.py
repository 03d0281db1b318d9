"""Parquet table I/O. An input table is a ``<name>.parquet`` file or folder in the input folder."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelward.functions.columns import quoted
from reelward.session import map_concurrently
from reelward.sources.schemas import SCHEMAS


class InputError(ValueError):
    """Raised when an input table or one of its required columns is missing."""


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table, replacing NaN with null. Fail fast on a missing table or column."""
    path = f"{input_dir}/{name}.parquet"
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(f"cannot read table {name} at {path}") from error
    require_columns(df.columns, SCHEMAS[name].names, f"table {name}")
    return nan_as_null(df, SCHEMAS[name].names)


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables concurrently."""
    return map_concurrently(
        spark, lambda name: read_table(spark, input_dir, name), names
    )


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, replacing NaN with null."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single file path but accepts a glob that matches one.
    return nan_as_null(
        reader.parquet(f"{input_dir}/{{{name}.parquet}}"), SCHEMAS[name].names
    )


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``folder/name`` and return a DataFrame that reads it back."""
    path = f"{folder}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.selectExpr(*map(quoted, df.columns))


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, written_dfs, strict=True))


def write_json_document(
    spark: SparkSession, document: object, folder: str, name: str
) -> None:
    """Write a document, such as model settings, as JSON in a single-row table."""
    write_table(
        create_small_dataframe(spark, [[json.dumps(document)]], "document string"),
        folder,
        name,
    )


def read_json_document(spark: SparkSession, folder: str, name: str) -> Any:
    """Read and parse a document written by ``write_json_document``."""
    df = spark.read.schema("document string").parquet(f"{folder}/{name}")
    return json.loads(df.first().document)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as scores, and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def row_counts(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return a run summary with ``output_name`` and ``n_rows`` for each output."""
    counts = (
        df.select(F.lit(name).alias("output_name"), F.count("*").alias("n_rows"))
        for name, df in outputs.items()
    )
    return reduce(DataFrame.unionByName, counts)


def require_columns(
    actual: Iterable[str], expected: Iterable[str], source_name: str
) -> None:
    """Raise an ``InputError`` listing the missing columns, if there are any."""
    present = set(actual)
    missing = [name for name in expected if name not in present]
    if missing:
        raise InputError(f"{source_name} lacks the columns {', '.join(missing)}")


def nan_as_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns, replacing NaN with null.

    Both represent missing values, but NaN sorts above every number.
    """
    float_columns = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    return df.selectExpr(
        *[
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if name in float_columns
                else quoted(name)
            )
            for name in names
        ]
    )
