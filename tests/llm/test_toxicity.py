"""Tests for toxicity scoring: segment search against brute force, and held-out model accuracy."""

import random
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelward.llm import queries
from reelward.llm.segments import find_maximal_segments
from reelward.llm.toxicity import TrainingConfig, fit_toxicity
from reelward.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    documents,
    make_random_words,
    read_sample,
    make_documents_with_ids,
)
from tests.support import assert_same, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic terms and a synthetic non-toxic vocabulary.
INSULTS = ["grobble", "snürk", "vex"]
VOCABULARY = make_random_words("vocabulary", 400)


def make_non_toxic_words(seed, count):
    return random.Random(seed).choices(VOCABULARY, k=count)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build 500 labelled texts (20% toxic), plus 200 toxic near-duplicates sharing a rare word."""
    texts = [
        make_non_toxic_words(n, 60)
        + INSULTS * (n % 5 == 0)
        + make_non_toxic_words(-n, 60)
        for n in range(500)
    ]
    texts += [[*texts[0], "heron", *make_non_toxic_words(n, 2)] for n in range(200)]
    labels = [(n, int("vex" in text)) for n, text in enumerate(texts)]
    return documents(spark, texts), create_small_dataframe(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(-9, 0), st.integers(1, 9)), max_size=14))
def test_maximal_segments_match_brute_force(steps):
    losses = [loss for loss, _ in steps[1:]]
    gains = [gain for _, gain in steps]

    def brute_force_segments(start, end):
        if start >= end:
            return []
        spans = [
            (first, last)
            for last in range(start, end)
            for first in range(start, last + 1)
        ]
        scored_spans = [
            (a, b, sum(gains[a : b + 1]) + sum(losses[a:b])) for a, b in spans
        ]
        best = max(scored_spans, key=lambda span: (span[2], span[0] - span[1]))
        return [
            *brute_force_segments(start, best[0]),
            best,
            *brute_force_segments(best[1] + 1, end),
        ]

    assert find_maximal_segments(gains, losses) == brute_force_segments(0, len(steps))


def test_held_out_precision_and_recall(spark, large_dir):
    scores_pdf = queries.toxicity_scores(spark, large_dir).toPandas()
    assert len(scores_pdf) == len(read_sample(large_dir, "documents"))
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores_pdf.doc_id
    ]
    assert scores_pdf.score.between(0, 1).all() and list(scores_pdf.predicted) == list(
        scores_pdf.score >= 0.3
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_sample(large_dir, "labels").to_pandas()
    )
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        true_positives > 0.9 * held_out_pdf.toxic.sum()
        and true_positives > 0.9 * held_out_pdf.predicted.sum()
    )


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, tmp_path):
    labels_pdf = read_sample(medium_dir, "labels").to_pandas()
    labels_pdf["toxic"] ^= labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2
    ).astype(int)
    pq.write_table(pa.Table.from_pandas(labels_pdf), tmp_path / "labels.parquet")
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    assert_same(
        *(
            queries.toxicity_scores(spark, input_dir)
            for input_dir in (medium_dir, str(tmp_path))
        )
    )


def test_near_duplicates_do_not_add_non_toxic_words_to_lexicon(model):
    assert sorted(model.lexicon.words.to_pylist()) == sorted(
        [*INSULTS, "grobb-", "snürk-"]
    )


def test_stem_learned_from_rare_word_forms_generalizes_to_unseen_forms(spark):
    def make_word_forms(n):
        return [f"snürk{n}{suffix}" for suffix in ("ed", "ish", "ly")]

    texts = [
        make_non_toxic_words(n, 60) + make_word_forms(n) * (n % 5 == 0)
        for n in range(300)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in range(200)], LABELS_SCHEMA
    )
    docs_df = documents(spark, texts)
    flagged_df = fit_toxicity(docs_df, labels_df).score(docs_df).where("score >= 0.3")
    assert collect_sorted_rows(flagged_df.select("doc_id")) == [
        (n,) for n in range(0, 300, 5)
    ]


def test_locates_toxic_passages_in_long_text_without_length_bias(spark, model):
    filler = "é « " + " ".join(make_non_toxic_words(1, 100_000))
    insult = "GROBBLE, “SNÜRK”… vex vex"
    texts = [f"{filler} {insult} {filler} {insult}", f"{filler} vex {filler}"]
    toxic_row, non_toxic_row = sorted(model.score(documents(spark, texts)).collect())
    assert [
        toxic_row.text[passage.start : passage.end] for passage in toxic_row.passages
    ] == [insult, insult]
    assert (
        toxic_row.score > 0.9
        and non_toxic_row.score < 0.05
        and not non_toxic_row.passages
    )


def test_scores_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "vex grobble snürk"),
        (None, "vex grobble snürk"),
    ]
    edge_case_df = with_extra_columns(
        make_documents_with_ids(spark, rows), "scan", "score", "passages", "toxic"
    )
    actual = collect_sorted_rows(
        model.score(edge_case_df).select("doc_id", "scan", "score")
    )
    assert {row[1] for row in actual} == {"scan"}
    assert [row[2] > 0.3 for row in actual] == len(EDGE_CASE_TEXTS) * [False] + [
        True,
        True,
    ]
    assert model.score(edge_case_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [
        ([], 0.099, 0.101),
        ([(0, None), (None, 1), (1, 7), (999, 1)], 0.099, 0.101),
        ([(0, 0), (4, 0), (4, 0)], 0, 0.1),
        ([(0, 1), (4, 1), (4, 0)], 0.5, 1),
    ],
    ids=["none", "unusable", "all clean", "all toxic"],
)
def test_degenerate_labels_produce_constant_score(spark, labels, low, high):
    docs_df = with_extra_columns(
        documents(spark, EDGE_CASE_TEXTS), "weight", "fold", "toxic"
    )
    fitted_model = fit_toxicity(
        docs_df.union(docs_df), create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    ((score,),) = set(collect_sorted_rows(fitted_model.score(docs_df).select("score")))
    assert low < score < high


def test_training_respects_lexicon_and_sample_size_limits(corpus):
    assert len(fit_toxicity(*corpus, TrainingConfig(max_markers=2)).lexicon.words) == 2
    assert len(fit_toxicity(*corpus, TrainingConfig(max_examples=3)).lexicon.words) == 0
