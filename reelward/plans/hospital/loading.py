"""Conversion of the hospital's CSV exports to the Parquet tables that all other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.functions.numbers import percent
from reelward.operators.profiling import content_profile, range_profile
from reelward.operators.reshaping import union_with_label
from reelward.session import map_concurrently
from reelward.sources.csv_files import read_csv
from reelward.sources.schemas import HOSPITAL_TABLES, SCHEMAS
from reelward.sources.tables import write_tables
from reelward.sources.workspace import resolve_output_folder


def load_hospital_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Convert each ``<table>.csv`` to ``<table>.parquet`` and profile the output.

    All three headers are validated before anything is written. Each ``<table>.csv`` may be a folder
    of many files. A single large file is splittable only if ``multiline`` is disabled.
    """
    tables = {
        f"{name}.parquet": read_csv(
            spark, f"{input_dir}/{name}.csv", SCHEMAS[name], multiline
        )
        for name in HOSPITAL_TABLES
    }
    written = write_tables(tables, resolve_output_folder(spark, output_dir)).values()
    profiles = dict(zip(HOSPITAL_TABLES, map(content_profile, written), strict=True))
    return union_with_label(profiles, "table_name")


def profile_hospital_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Convert each ``<table>.csv`` to Parquet with an inferred schema and profile the output.

    Column names come from the header and types are inferred from all values, so unexpected columns
    are kept and profiled with their type, null count and, if numeric, their range.
    """
    paths = [f"{input_dir}/{name}.csv" for name in HOSPITAL_TABLES]
    loaded = map_concurrently(
        spark, lambda path: read_csv(spark, path, multiline=multiline), paths
    )
    tables = {
        f"{name}.parquet": df for name, df in zip(HOSPITAL_TABLES, loaded, strict=True)
    }
    written = write_tables(tables, resolve_output_folder(spark, output_dir)).values()
    profiles = dict(zip(HOSPITAL_TABLES, map(range_profile, written), strict=True))
    return union_with_label(profiles, "table_name").select(
        *("table_name", "column_name", "column_no", "data_type", "n_rows", "n_null"),
        percent(F.col("n_null"), F.col("n_rows")).alias("null_pct"),
        *("min_value", "max_value"),
    )
