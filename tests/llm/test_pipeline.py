"""Per-stage, end-to-end and CLI tests for the corpus pipeline."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelward.cli import main
from reelward.llm import queries, sql
from reelward.sources.tables import create_small_dataframe
from reelward.sources.workspace import materialize
from tests.llm.support import (
    with_extra_columns,
    make_random_words,
    read_sample,
    run_duckdb_query,
)
from tests.support import assert_same, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_only_its_target_content(spark, large_dir):
    base_text = " ".join(make_random_words(1, 200))
    unique_text = "\n".join(make_random_words(2, 90))
    passage = " ".join(base_text.split()[20:80])
    # The first text is a synthetic toxic example.
    texts = [
        "You stupid idiot, you worthless pathetic moron.",
        base_text,
        base_text,
        f"{base_text} more",
    ]
    texts += [f"{unique_text}\n{passage}", passage, None, "", "short  text\n"]
    rows = [(n, text, None, "web", len(text or "")) for n, text in enumerate(texts)]
    rows += [rows[-1], (None, "no id", "en", None, None)]
    extra_columns = (
        "score",
        "kept",
        "kept_text",
        "n_removed",
        "document",
        "ids",
        "a.b c",
    )
    docs_df = with_extra_columns(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA), *extra_columns
    )

    after_toxicity = rows[1:]
    after_doc_dedup = [rows[1], *rows[4:]]
    after_passage_dedup = [
        rows[1],
        (4, f"{unique_text}\n", None, "web", len(unique_text) + 1),
        *rows[6:],
    ]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filter_stages, [after_toxicity, after_doc_dedup, after_passage_dedup]
    ):
        filtered_df = materialize(stage(spark, docs_df, large_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(filtered_df) == [
            (*row, *extra_columns) for row in expected
        ]
        docs_df = filtered_df
    packed_df = pack_stage(spark, docs_df, large_dir)
    assert collect_sorted_rows(packed_df.select("doc_id")) == [
        row[:1] for row in after_passage_dedup
    ]


def test_pipeline_output_matches_reference_filters(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir)
    docs = read_sample(medium_dir, "documents")
    non_toxic_sql = (
        "FROM docs ANTI JOIN (FROM scores WHERE predicted = 1) USING (doc_id)"
    )
    docs = run_duckdb_query(non_toxic_sql, docs=docs, scores=scores_df)
    canonical_docs_sql = f"FROM ({sql.DOCUMENT_DUPLICATES}) WHERE kept"
    dedup_sql = f"FROM documents SEMI JOIN ({canonical_docs_sql}) USING (doc_id)"
    docs = spark.createDataFrame(run_duckdb_query(dedup_sql, documents=docs))
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs, medium_dir)
    assert_same(
        corpus_pipeline.run(spark, medium_dir),
        queries.build_packing_plan(deduplicated_df),
    )


@pytest.mark.parametrize("n_rows", [0, 1])
def test_pipeline_handles_empty_and_single_document_input(
    spark, small_dir, tmp_path, n_rows
):
    for name, count in (("documents", n_rows), ("labels", 0)):
        pq.write_table(
            read_sample(small_dir, name)[:count], tmp_path / f"{name}.parquet"
        )
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count()
        == n_rows
    )


def test_cli_lists_and_runs_corpus_jobs(spark, small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"], [queries])
    assert "document_duplicates" in capsys.readouterr().out
    main(["page_texts", "--input", small_dir, "--output", str(tmp_path)], [queries])
    output_df = spark.read.parquet(f"{tmp_path}/results/page_texts")
    assert output_df.count() == len(read_sample(small_dir, "pages"))
