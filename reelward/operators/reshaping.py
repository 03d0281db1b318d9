"""Structural DataFrame transformations: unions, schema alignment and column renaming."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelward.functions.columns import quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` that holds each DataFrame's key."""
    return union_by_name(
        df.select(F.lit(key).alias(label_column), "*") for key, df in dfs.items()
    )


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *[
            f"cast({quoted(name) if name in existing_columns else 'NULL'} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        ]
    )


def capitalize_columns(df: DataFrame) -> DataFrame:
    """Apply ``str.capitalize`` to each column name, raising ``ValueError`` on duplicates."""
    names = [name.capitalize() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"column names clash once capitalized: {', '.join(duplicates)}"
        )
    return df.toDF(*names)
