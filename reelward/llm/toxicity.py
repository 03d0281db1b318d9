"""Toxicity scoring based on maximum-scoring segments.

Each word is scored by its log-odds of appearing in toxic rather than clean text, under a Dirichlet
prior (Monroe, Colaresi and Quinn 2008). A linear scan finds every maximal-scoring passage. The top
scores in clean text follow an extreme-value distribution (Karlin and Altschul 1990): as the scores
are log-odds, ``n`` words reach a total of ``s`` about ``rate * n * exp(-s)`` times by chance,
where ``rate`` is the fraction of marker words in toxic text. A passage is significant if that
number, its E-value, is below 1. The negative log E-values sum to a text's evidence (Karlin and
Altschul 1993), which a logistic curve calibrates to a probability. This detects a short insult in
a long text, while length alone does not make a text toxic.

Stems are counted and scored like words, so that rare forms of a word share statistics.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelward.llm.arrays import list_column, offsets_to_row_indices, struct_column
from reelward.llm.batches import (
    apply_arrow_udf,
    apply_arrow_udf_with_setup,
    broadcast_model,
    sanitize_text,
    expand_struct,
)
from reelward.llm.segments import (
    PASSAGES_SCHEMA,
    Lexicon,
    has_stem_among,
    split_lowercase_words,
    stem_words,
)
from reelward.llm.words import mix_bits
from reelward.sources.workspace import ScratchSpace

_N_FOLDS = 4
_N_FAMILY_HASHES = 3
# Evidence is clipped at this value, which is already conclusive.
_MAX_EVIDENCE = 30.0
# Prior slope of the logistic curve, and the strength of the L2 penalty towards it.
_PRIOR_SLOPE, _RIDGE = 1.0, 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on a hash sample of at most ``max_examples`` labelled rows."""

    max_examples: int = 50_000
    # Maximum number of marker words in a model; the most significant are kept.
    max_markers: int = 100_000
    # Dirichlet prior: a total weight in words, split by corpus frequency, plus a pseudocount each.
    prior_words: float = 1_000.0
    prior_count: float = 0.5
    # A marker must be this many times more frequent in toxic text and pass a G-test at p < 0.001.
    min_odds: float = 3.0
    min_g_statistic: float = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of word scores and the calibration curve that maps evidence to a score."""

    lexicon: Lexicon
    intercept: float
    slope: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 and the significant ``passages`` for each full ``text``.

        Each passage has zero-based ``start`` and ``end`` character offsets, ``log_odds`` and
        ``log_e_value``. Existing output columns are replaced. The score depends only on the text.
        Text that is null, empty or has no significant passage gets the minimum score.
        """
        load_lexicon = broadcast_model(documents.sparkSession, self.lexicon)
        passages = apply_arrow_udf_with_setup(
            lambda: load_lexicon().passages, PASSAGES_SCHEMA, sanitize_text()
        )
        score = 1 / (1 + F.exp(-self.intercept - self.slope * _compute_evidence()))
        return documents.withColumn("passages", passages).withColumn("score", score)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``documents`` (``doc_id``, ``text``) that have a ``toxic`` label of 0 or 1.

    The calibration curve is fitted on out-of-fold evidence. Duplicates of a text share one fold and
    one example's weight. Rows with a null id or label are dropped, and an id with conflicting
    labels is treated as toxic. With no training examples, every text scores 0.1.
    """
    sample = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_examples)
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        texts = documents.select("doc_id", sanitize_text().alias("text"))
        examples = _with_folds_and_weights(
            texts.join(F.broadcast(sample), "doc_id"), scratch
        )
        *fold_lexicons, lexicon = _fit_lexicons(examples, config)
        load_lexicons = broadcast_model(documents.sparkSession, fold_lexicons)
        passages = apply_arrow_udf_with_setup(
            lambda: partial(_find_passages_by_fold, load_lexicons()),
            PASSAGES_SCHEMA,
            "text",
            "fold",
        )
        points = (
            examples.withColumn("passages", passages)
            .groupBy("doc_id", "toxic")
            .agg(F.max(_compute_evidence()), F.sum("weight"))
            .toArrow()
        )
    return ToxicityModel(
        lexicon,
        *_fit_calibration_curve(*[col.to_numpy() for col in points.columns[1:]]),
    )


def _compute_evidence() -> Column:
    total = F.expr(
        "aggregate(passages, 0D, (so_far, passage) -> so_far - passage.log_e_value)"
    )
    return F.least(total, F.lit(_MAX_EVIDENCE))


def _with_folds_and_weights(examples: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add ``n_words``, a ``fold`` and a ``weight`` that stops duplicates from skewing training."""
    features = apply_arrow_udf(
        _compute_length_and_minhashes, "n_words long, families array<long>", "text"
    )
    examples = scratch.hold(expand_struct(examples, features))
    minhashes = examples.select(
        "doc_id", "toxic", F.explode("families").alias("family")
    )
    # Safe to broadcast: these tables have at most a few rows per example.
    duplicate_counts = minhashes.groupBy("family", "toxic").count().filter("count > 1")
    weights = scratch.hold(
        minhashes.join(F.broadcast(duplicate_counts), ["family", "toxic"])
        .groupBy("doc_id")
        .agg((1 / F.max("count")).alias("weight"))
    )
    weighted = examples.join(F.broadcast(weights), "doc_id", "left").fillna(
        {"weight": 1.0}
    )
    return weighted.withColumn("fold", F.pmod(F.col("families")[0], _N_FOLDS))


def _compute_length_and_minhashes(texts: pa.Array) -> pa.Array:
    """Return each text's word count and a short MinHash signature for finding near-duplicates."""
    words = split_lowercase_words(texts)
    offsets, shingles = words.shingles(5)
    minhashes = np.tile(np.arange(_N_FAMILY_HASHES), (len(texts), 1))
    has_words = words.counts > 0
    for i in range(_N_FAMILY_HASHES):
        shingles = mix_bits(shingles.view(np.uint64)).view(np.int64)
        minhashes[has_words, i] = np.minimum.reduceat(shingles, offsets[:-1][has_words])
    return struct_column(n_words=words.counts, families=pa.array(list(minhashes)))


def _distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct words and stems of each text."""
    words = split_lowercase_words(texts)
    encoded = words.strings().flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    terms = pa.concat_arrays([vocabulary, stem_words(vocabulary)]).dictionary_encode()
    term_ids = terms.indices.fill_null(-1).to_numpy().reshape(2, -1)
    # A missing stem stays -1, so it sorts first and is dropped along with the duplicates.
    keys = np.sort(
        offsets_to_row_indices(words.bounds) << 32 | term_ids[:, encoded.indices],
        axis=None,
    )
    keys = keys[np.diff(keys, prepend=-1) > 0]
    offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
    return list_column(offsets, terms.dictionary.take(keys.astype(np.int32)))


def _fit_lexicons(examples: DataFrame, config: TrainingConfig) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, then one on all folds. Words count once per text."""

    def sum_by_class_and_fold(expr: str) -> list[Column]:
        return [
            F.expr(
                f"coalesce(sum(if({cond} AND fold = {fold}, {expr}, 0)), 0) AS {name}_{fold}"
            )
            for name, cond in (("toxic", "toxic"), ("clean", "NOT toxic"))
            for fold in range(_N_FOLDS)
        ]

    totals = examples.agg(
        *sum_by_class_and_fold("weight"), *sum_by_class_and_fold("weight * n_words")
    )
    n_texts, n_words = np.reshape(totals.first(), (2, 2, _N_FOLDS))
    toxic, clean = (
        sum(F.col(f"{name}_{fold}") for fold in range(_N_FOLDS))
        for name in ("toxic", "clean")
    )
    expected = (toxic + clean) * float(n_texts[0].sum() / max(n_texts.sum(), 1))
    term_counts = (
        examples.withColumn(
            "words", apply_arrow_udf(_distinct_terms, "array<string>", "text")
        )
        .select("toxic", "fold", "weight", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*sum_by_class_and_fold("weight"))
        .filter((toxic > 1) & (toxic > expected))
        .orderBy(F.desc((toxic - expected) / F.sqrt(expected)), "word")
        .limit(config.max_markers)
        .toArrow()
    )
    words = term_counts["word"].combine_chunks()
    counts = np.array(term_counts.columns[1:]).reshape(2, _N_FOLDS, len(words))
    return [
        _build_lexicon(
            words, fold_mask @ counts, n_texts @ fold_mask, n_words @ fold_mask, config
        )
        for fold_mask in 1 - np.eye(_N_FOLDS + 1, _N_FOLDS)
    ]


def _build_lexicon(
    words: pa.Array,
    counts: np.ndarray,
    n_texts: np.ndarray,
    n_words: np.ndarray,
    config: TrainingConfig,
) -> Lexicon:
    """Score the significant words; all others share one score. Arrays are ordered toxic, clean."""
    if not n_words.all():
        return Lexicon(words[:0], np.empty(0), 0.0)
    # Split the prior in proportion to class size, so that an unseen word has even odds.
    prior = config.prior_words * counts.sum(axis=0) / n_words.sum() + config.prior_count
    rates = counts / n_words[:, None] + prior / n_words.sum()
    log_odds = np.log(rates[0] / rates[1])
    expected = n_texts[:, None] / n_texts.sum() * counts.sum(axis=0)
    lift = np.divide(counts, expected, out=np.ones_like(counts), where=counts > 0)
    is_marker = (
        (2 * (counts * np.log(lift)).sum(axis=0) >= config.min_g_statistic)
        & (lift[0] > 1)
        & (log_odds >= math.log(config.min_odds))
    )
    markers = words.filter(is_marker)
    rate = rates[0, is_marker][~has_stem_among(markers)].sum()
    return Lexicon(markers, log_odds[is_marker], rate)


def _find_passages_by_fold(
    lexicons: list[Lexicon], texts: pa.Array, folds: pa.Array
) -> pa.Array:
    fold_rows = [np.flatnonzero(folds.to_numpy() == fold) for fold in range(_N_FOLDS)]
    passages = [
        lexicon.passages(texts.take(rows))
        for lexicon, rows in zip(lexicons, fold_rows, strict=True)
    ]
    return pa.concat_arrays(passages).take(np.argsort(np.concatenate(fold_rows)))


def _fit_calibration_curve(
    labels: np.ndarray, evidence: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression on the evidence. A pseudo-example labelled 0.1 keeps it finite."""
    features = np.column_stack([np.ones(len(evidence) + 1), np.append(evidence, 0.0)])
    targets = np.append(labels, 0.1)
    weights = np.append(weights, 1.0)
    ridge = np.diag([0.0, _RIDGE])
    prior = np.array([0.0, _PRIOR_SLOPE])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ coefs))
        gradient = features.T @ (weights * (probs - targets)) + ridge @ (coefs - prior)
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(np.abs(step).max(), 1.0)
    return float(coefs[0]), max(float(coefs[1]), 0.0)
