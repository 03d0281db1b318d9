"""Four-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. Every stage except the last preserves its input columns.
Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.llm.batches import spread
from reelward.llm.minhash_dedup import find_near_duplicate_documents
from reelward.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_plan,
    train_toxicity_model,
)
from reelward.llm.substring_dedup import remove_repeated_passages
from reelward.sources.workspace import ScratchSpace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null text is kept."""
    scored = train_toxicity_model(spark, sf_dir).score(_wrap_as_struct(docs))
    return scored.filter(F.col("score") < TOXICITY_THRESHOLD).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Rows with a null ID or no words are kept. Rows that share an ID are kept or dropped together.
    """
    duplicate_ids = (
        find_near_duplicate_documents(spread(docs)).filter("NOT kept").select("doc_id")
    )
    deduped = _wrap_as_struct(docs).join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    return deduped.select("document.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, dropping documents this leaves empty.

    ``n_chars``, if present, is updated to match the new text. Rows with nothing removed pass
    through unchanged, including rows with null text and duplicate rows.
    """
    trimmed = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        trimmed = trimmed.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        remove_repeated_passages(_wrap_as_struct(docs))
        .filter("n_removed = 0 OR n_removed < n_words")
        .select(
            F.when(F.col("n_removed") > 0, trimmed)
            .otherwise(F.col("document"))
            .alias("document")
        )
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row to a sequence. Null text yields one single-token chunk."""
    return build_packing_plan(spread(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filters, (_, pack) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filters:
            previous_docs, docs = docs, scratch.hold(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return scratch.result(pack(spark, docs, sf_dir))


def _wrap_as_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid collisions with columns operators add."""
    return spread(docs).select("doc_id", "text", F.struct("*").alias("document"))
