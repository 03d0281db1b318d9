"""Near-duplicate document detection using a multi-index Hamming join of b-bit MinHash signatures.

The signatures of two documents with Jaccard similarity ``j`` differ in about ``1 - j`` of their
digits. Each signature is split into ``m`` chunks. By the pigeonhole principle, two signatures that
differ in fewer than ``m * (e + 1)`` digits have a chunk that differs in at most ``e``. Indexing
each chunk once per choice of ``e`` ignored digits therefore guarantees that every such pair shares
a bucket (Norouzi, Punjani and Fleet 2012; the b-bit digits follow Li and Koenig 2010).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelward.llm.arrays import lengths_to_offsets, ranges, row_sums, struct_column
from reelward.llm.batches import apply_arrow_udf, sanitize_text, expand_struct
from reelward.llm.tiles import components_within_groups
from reelward.llm.words import WordSpans, mix_bits
from reelward.sources.workspace import ScratchSpace

_SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature binary"
# Small enough to keep a slice's shingles in the CPU cache across all hash functions.
_SKETCH_SLICE_BYTES = 512 << 10
_ENTRIES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and Jaccard similarity threshold that define near-duplicate texts."""

    shingle_words: int = 5
    min_percent: int = 75

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        offsets, shingles = WordSpans(pc.ascii_lower(texts)).shingles(
            self.shingle_words
        )
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return np.split(
            shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets[1:-1]]
        )

    def matcher(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that tests a text against candidates by exact Jaccard similarity."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        offsets = lengths_to_offsets(sizes)
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        in_query = np.zeros(len(encoded.dictionary), bool)

        def matches(query: int, candidates: np.ndarray) -> np.ndarray:
            query_codes = codes[offsets[query] : offsets[query + 1]]
            candidate_sizes = sizes[candidates]
            in_query[query_codes] = True
            candidate_codes = codes[ranges(offsets[candidates], candidate_sizes)]
            n_shared = row_sums(
                lengths_to_offsets(candidate_sizes), in_query[candidate_codes]
            )
            in_query[query_codes] = False
            return 100 * n_shared >= self.min_percent * (
                len(query_codes) + candidate_sizes - n_shared
            )

        return matches


@dataclass(frozen=True)
class SignatureConfig:
    """MinHash signature and index parameters. ``digit_bits`` must be 8, 16 or 32."""

    n_chunks: int = 26
    chunk_digits: int = 5
    chunk_errors: int = 1
    digit_bits: int = 16

    @property
    def n_digits(self) -> int:
        return self.n_chunks * self.chunk_digits

    @property
    def radius(self) -> int:
        """Maximum Hamming distance, in digits, at which two signatures always share a bucket."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    @property
    def probes(self) -> list[tuple[int, ...]]:
        """Digit positions that form the bucket key for each of a signature's index entries."""
        chunks = np.arange(self.n_digits).reshape(self.n_chunks, -1).tolist()
        n_key_digits = self.chunk_digits - self.chunk_errors
        return [
            positions
            for chunk in chunks
            for positions in combinations(chunk, n_key_digits)
        ]

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity exceeds the Hamming radius."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.digit_bits)
        n = self.n_digits
        miss_distances = range(self.radius + 1, n + 1)
        return sum(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in miss_distances
        )

    def sign(self, shingle_sets: list[np.ndarray]) -> pa.Array:
        """Compute each set's b-bit MinHash signature, with one digit per hash function."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
        hashes = np.concatenate(shingle_sets).astype(np.uint32) | np.uint32(1)
        multipliers = mix_bits(np.arange(1, self.n_digits + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        min_hashes = np.empty((self.n_digits, len(starts)), np.uint32)
        permuted = np.empty_like(hashes)
        for digit, multiplier in enumerate(multipliers | np.uint32(1)):
            np.multiply(hashes, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=min_hashes[digit])
        digits = iter(mix_bits(min_hashes.T.astype(np.uint64)).astype(self._digit_type))
        return pa.array(
            [next(digits).tobytes() if size else None for size in sizes], pa.binary()
        )

    def buckets(self, signatures: pa.Array) -> pa.Array:
        """Compute one bucket key per probe for each signature."""
        digits = self._digits(signatures)
        probes = np.array(self.probes)
        buckets = mix_bits(np.arange(1, len(probes) + 1, dtype=np.uint64))
        for positions in probes.T:
            buckets = mix_bits(buckets ^ digits[:, positions])
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            buckets.ravel().view(np.int64), len(probes)
        )
        return bucket_lists.cast(pa.list_(pa.int64()))

    def matcher(self, signatures: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that tests which candidates are within a query's Hamming radius."""
        digits = self._digits(signatures)
        return (
            lambda query, candidates: (digits[candidates] != digits[query]).sum(axis=1)
            <= self.radius
        )

    @property
    def _digit_type(self) -> str:
        return f"<u{self.digit_bits // 8}"

    def _digits(self, signatures: pa.Array) -> np.ndarray:
        digits = np.frombuffer(b"".join(signatures.to_pylist()), self._digit_type)
        return digits.reshape(-1, self.n_digits)


def find_near_duplicate_documents(
    documents: DataFrame,
    similarity_config: SimilarityConfig = SimilarityConfig(),
    signature_config: SignatureConfig = SignatureConfig(),
    strip_bytes: int = 1 << 20,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest ID) and ``kept``
    for each row. Text is ASCII-lowercased and split on ASCII whitespace. Every match is verified
    against the full shingle sets. With the defaults, the false negative rate is 1 in 8,000 at a
    similarity of exactly 0.75 and 1 in 7 million at 0.8; see ``miss_chance``.

    Texts that are null or have no words never match. Rows with a null ID never match either, and
    are kept. A text shorter than the shingle size counts as one shingle. Rows with the same ID are
    treated as one document, which can match on any of its texts. Other columns are ignored.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity_config.shingle_sets(texts)
        return struct_column(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            fingerprint=pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            signature=signature_config.sign(shingle_sets),
        )

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        sketch_col = apply_arrow_udf(
            compute_sketches, _SKETCH_SCHEMA, "text", slice_bytes=_SKETCH_SLICE_BYTES
        )
        sketches = scratch.hold(expand_struct(texts, sketch_col).drop("text"))
        # Deduplicate identical shingle sets before the search, keeping the smallest doc_id.
        representatives = scratch.hold(
            sketches.dropna()
            .groupBy("fingerprint", "signature")
            .agg(F.min("doc_id").alias("node"))
        )
        clusters = cluster_by_hamming_distance(
            representatives, signature_config, strip_bytes
        )
        candidates = scratch.hold(
            texts.toDF("node", "payload")
            .join(clusters.hint("shuffle_hash"), "node")
            .distinct()
            .selectExpr(
                "node", "component AS leader", "array(component) AS groups", "payload"
            )
        )
        verified_components = components_within_groups(
            candidates, similarity_config.matcher, strip_bytes
        )
        fingerprint_components = representatives.join(
            verified_components, "node", "left"
        ).selectExpr("fingerprint", "coalesce(component, node) AS component")
        return scratch.result(
            sketches.join(fingerprint_components, "fingerprint", "left").selectExpr(
                "doc_id",
                "n_shingles",
                "nvl2(doc_id, coalesce(component, doc_id), NULL) AS component_id",
                "coalesce(doc_id = component, true) AS kept",
            )
        )


def cluster_by_hamming_distance(
    nodes: DataFrame, signature_config: SignatureConfig, strip_bytes: int
) -> DataFrame:
    """Find connected components of rows (``node``, ``signature``) within the Hamming radius.

    Returns ``node`` and ``component`` for rows that have at least one match.
    """
    spark = nodes.sparkSession
    nodes = nodes.select("node", "signature")
    n_tasks = nodes.count() * len(signature_config.probes) // _ENTRIES_PER_TASK
    index_entries = (
        nodes.repartition(max(n_tasks, spark.sparkContext.defaultParallelism))
        .select(
            "node",
            apply_arrow_udf(signature_config.buckets, "array<long>", "signature").alias(
                "buckets"
            ),
        )
        .select("node", F.explode("buckets").alias("bucket"))
    )
    with ScratchSpace(spark) as scratch:
        shared_buckets = scratch.hold(
            index_entries.groupBy("bucket")
            .agg(F.min("node").alias("first"), F.count("*").alias("n_entries"))
            .filter("n_entries > 1")
            .drop("n_entries")
        )
        # Use the mode as the leader, since signatures that share more buckets are more similar.
        members = scratch.hold(
            index_entries.join(shared_buckets.hint("shuffle_hash"), "bucket")
            .groupBy("node")
            .agg(
                F.mode("first", True).alias("leader"),
                F.collect_list("bucket").alias("groups"),
            )
            .join(nodes.toDF("node", "payload"), "node")
        )
        return components_within_groups(members, signature_config.matcher, strip_bytes)
