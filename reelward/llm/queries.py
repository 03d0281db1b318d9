"""Queries that run each corpus operator on its full input table and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.llm.batches import sanitize_text
from reelward.llm.byte_bpe import encode_and_decode
from reelward.llm.html_text import extract_main_text
from reelward.llm.minhash_dedup import find_near_duplicate_documents
from reelward.llm.packing import tokenize_and_chunk, pack_pieces
from reelward.llm.pivot_dedup import find_near_duplicate_vectors
from reelward.llm.substring_dedup import remove_repeated_passages
from reelward.llm.tables import read_corpus_table
from reelward.llm.threshold_search import quantize, top_inner_products
from reelward.llm.token_counts import count_tokens
from reelward.llm.toxicity import ToxicityModel, fit_toxicity
from reelward.llm.word_tokens import resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3
TOKEN_LIMIT = 2_048


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster vectors within each label, linking pairs with cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, input_dir, "embeddings")
    )


def document_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with 5-word shingle Jaccard similarity of at least 0.75."""
    return find_near_duplicate_documents(
        read_corpus_table(spark, input_dir, "documents")
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents and hash the remaining words."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, input_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's position."""
    return build_packing_plan(
        read_corpus_table(spark, input_dir, "documents"), tokenizer_dir
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_corpus_table(spark, input_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(char_length(text)) AS n_chars"
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the held-out labels."""
    documents = read_corpus_table(spark, input_dir, "documents")
    scored = train_toxicity_model(spark, input_dir).score(documents)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every 50th vector's top 5 neighbors by inner product, quantizing to steps of 1/256."""
    vectors = read_corpus_table(spark, input_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those too long for one sequence."""
    documents = read_corpus_table(spark, input_dir, "documents")
    return count_tokens(
        documents, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "n_whole_tokens",
    )


def byte_pair_round_trips(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every document through byte-level BPE and hash the token ids and decoded text."""
    documents = read_corpus_table(spark, input_dir, "documents")
    return encode_and_decode(
        documents, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's packed position, with its token ids replaced by a checksum."""
    chunks = tokenize_and_chunk(
        documents, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def train_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out set."""
    labels = read_corpus_table(spark, input_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, input_dir, "documents"), labels)


def is_held_out() -> Column:
    """Return whether a document is in the 25% split held out for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
