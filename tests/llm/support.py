"""Helpers for building small synthetic corpora and querying them with DuckDB."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.sources.tables import create_small_dataframe

# Synthetic edge cases for tokenization, casing, normalisation and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "It's we'RE they'll 'd ''s o'clock's!'t",
    "1234567890 3.14 ½ ٣٤ x²",
    "ÀÉÎÕÜ ß ÿ × ÷ İstanbul ΟΔΟΣ ǅ ſ K",
    "é a ́ ≮ 각 Å",
    "no\xa0break em​zero\x85next\x1cfile\x1funit line﻿",
    "日本語のテキスト。한국어 🙂👩‍👩‍👧 \x00\x7f",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext| !<|endoftext|≯",
    "...!!! (word) word... [[x]] a.b,c _ `~` \\",
    "trailing   spaces   \n\n\n  indented\r\n",
    "ab" * 3_000,
    " " * 1_000,
]


def make_random_words(seed: object, count: int) -> list[str]:
    """Generate random words. In practice, different seeds share no word sequences."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def documents(
    spark: SparkSession, texts: Iterable[str | Sequence[str] | None]
) -> DataFrame:
    """Create a documents DataFrame from texts or word lists, with IDs starting at 0."""
    joined = (" ".join(text) if isinstance(text, list) else text for text in texts)
    return make_documents_with_ids(spark, enumerate(joined))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its own name as the value."""
    return df.withColumns({name: F.lit(name) for name in names})


def read_sample(folder: str, name: str) -> pa.Table:
    """Read a sample table as an Arrow table."""
    return pq.read_table(Path(folder, f"{name}.parquet"))


def run_duckdb_query(query: str, **tables: DataFrame | pa.Table) -> pa.Table:
    """Run a DuckDB query against the named tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(
                name, table.toArrow() if isinstance(table, DataFrame) else table
            )
        return connection.sql(query).to_arrow_table()
