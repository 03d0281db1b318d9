"""Input tables for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelward.llm.batches import spread
from reelward.sources.tables import require_columns

# Required columns for each table. Extra columns are allowed.
COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet``, with enough partitions to use the whole cluster."""
    df = spark.read.parquet(f"{input_dir}/{name}.parquet")
    require_columns(df.columns, COLUMNS[name], f"table {name}")
    return spread(df)
