"""Profiling jobs for all source tables, intended as the first step in exploring the data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelward.operators.profiling import approximate_cardinality, column_profile
from reelward.operators.reshaping import union_with_label
from reelward.sources.schemas import HOSPITAL_TABLES, MOVIE_TABLES
from reelward.sources.tables import read_tables


def table_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each table's size and each column's position, type and count of populated values."""
    return _profile_all_tables(spark, input_dir, column_profile).drop(
        "n_null", "n_marker"
    )


def approx_column_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each column's distinct count, to distinguish categorical columns from IDs."""
    return _profile_all_tables(spark, input_dir, approximate_cardinality)


def _profile_all_tables(
    spark: SparkSession, input_dir: str, profiler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    names = (*MOVIE_TABLES, *HOSPITAL_TABLES)
    profiles = dict(
        zip(names, map(profiler, read_tables(spark, input_dir, *names)), strict=True)
    )
    return union_with_label(profiles, "table_name")
