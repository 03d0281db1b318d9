"""Tests for the outputs and rerun behaviour of jobs that write tables."""

import csv
import shutil

import pyarrow.parquet as pq
import pytest

from reelward.cli import find_jobs, main
from reelward.plans.hospital.feed import (
    StayCountStore,
    ingest_discharge_feed,
    merge_discharge_feed,
)
from reelward.plans.hospital.study import health_study_run
from reelward.plans.movies.deployment import movie_deployment_run
from reelward.plans.movies.refresh import IncrementalCatalog, refresh_popular_catalog
from reelward.sources import deliveries
from reelward.sources.tables import InputError, read_tables
from tests.samples import make_edge_case_tables
from tests.support import (
    assert_matches_spec,
    make_input_table,
    collect_sorted_rows,
    write_inputs,
)


def mark_and_stop(*arguments, mark=deliveries.touch):
    """Interrupt a run immediately after it writes a batch's commit marker."""
    mark(*arguments)
    raise InterruptedError


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (movie_deployment_run, "movies", "genres"),
        (health_study_run, "town_aliases", "locality"),
    ],
)
def test_missing_table_or_column_fails_before_writing(
    spark, odd_dir, tmp_path, job, table, column
):
    filename = f"{table}.parquet"
    input_dir = shutil.copytree(
        odd_dir, tmp_path / "in", ignore=shutil.ignore_patterns(filename)
    )
    with pytest.raises(InputError, match=f"cannot read table {table}"):
        job(spark, str(input_dir), f"{tmp_path}/out")
    pq.write_table(
        make_input_table(table, []).drop_columns(column), input_dir / filename
    )
    with pytest.raises(InputError, match=f"lacks the columns {column}"):
        job(spark, str(input_dir), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_catalog_backfills_earlier_ratings_when_movie_qualifies(spark, tmp_path):
    catalog = IncrementalCatalog(spark, str(tmp_path))
    batches = [(1, 4, 0), (2, 6, 0), (2, 6, 0), (3, 1, 11), (4, 2, 13), (3, 1, 13)]
    for batch_id, n_rows, n_published in batches:
        rows = [(9, 1, 3.0, batch_id)] * n_rows + [(9, None, 3.0, 0)] * 11
        catalog.apply(
            batch_id, spark.createDataFrame(make_input_table("ratings", rows))
        )
        assert catalog.ratings().count() == n_published
    assert collect_sorted_rows(catalog.movies()) == [(1, 13, 3, 11)]


def test_feed_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    lines, discharges = read_tables(spark, odd_dir, "discharge_feed", "discharges")
    store = StayCountStore(spark, str(tmp_path))
    store.start(discharges)
    for part in (1, 0, 1):
        store.merge(lines.filter(f"line_id % 2 = {part}"))
    assert_matches_spec(store.read(), odd_dir, "merged_stay_counts")


def test_incremental_merge_processes_only_new_lines(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    del tables["discharge_feed"][90:]
    initial_dir = write_inputs(tmp_path / "in", **tables)
    merge_discharge_feed(spark, initial_dir, f"{tmp_path}/out")
    merged = merge_discharge_feed(spark, odd_dir, f"{tmp_path}/out", n_deliveries=3)
    assert_matches_spec(merged, odd_dir, "merged_stay_counts")


def test_late_arriving_lines_are_merged_without_loss_after_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = make_edge_case_tables()
    output_dir = f"{tmp_path}/out"
    del tables["discharge_feed"][:90]
    merge_discharge_feed(spark, write_inputs(tmp_path / "in", **tables), output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "touch", mark_and_stop)
        merge_discharge_feed(spark, odd_dir, output_dir)
    for _ in range(2):
        merged = merge_discharge_feed(spark, odd_dir, output_dir)
        assert_matches_spec(merged, odd_dir, "merged_stay_counts")


def test_new_ratings_for_ingested_year_are_counted_once(spark, tmp_path, monkeypatch):
    def refresh(n_ratings):
        ratings = [(user % 5, 1, 3.0, 1_600_000_000) for user in range(n_ratings)]
        input_dir = write_inputs(tmp_path / str(n_ratings), ratings=ratings)
        return collect_sorted_rows(
            refresh_popular_catalog(spark, input_dir, f"{tmp_path}/out")
        )

    assert refresh(12) == [(1, 12, 2020, 12)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "touch", mark_and_stop)
        refresh(20)
    assert refresh(30) == refresh(30) == [(1, 30, 2020, 12)]
    assert IncrementalCatalog(spark, f"{tmp_path}/out").ratings().count() == 30


def test_invalid_feed_lines_are_quarantined_with_source_metadata(spark, tmp_path):
    # Synthetic lines, most of them deliberately malformed.
    lines = ["id,yr", '7,2018,,ND,,"a ""b"", c", x ', ""]
    lines += ["7,2018,,,,", '7,2018,,,,"open,', "7,18,,,,,"]
    feed = [(n, "f.csv", n, line) for n, line in enumerate(lines, start=1)]
    input_dir = write_inputs(tmp_path / "in", discharge_feed=feed)
    ingest_discharge_feed(spark, input_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/feed_accepted")) == [
        (2, "ok", 7, 2018, None, None, None, 'a "b", c', " x ")
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/feed_quarantine")
    ) == [
        (*feed[3], "malformed"),
        (*feed[4], "malformed"),
        (*feed[5], "bad_number"),
    ]


def test_cli_runs_job_with_options(spark, odd_dir, tmp_path, capsys):
    main(
        [
            "viewing_history",
            "--input",
            odd_dir,
            "--output",
            str(tmp_path),
            "--user-id",
            "50",
        ]
    )
    history = spark.read.parquet(f"{tmp_path}/results/viewing_history")
    assert collect_sorted_rows(history.select("user_id", "movie_id")) == [
        (50, movie) for movie in range(1, 12)
    ]
    main(["popular_catalog", "--input", odd_dir, "--output", str(tmp_path)])
    assert (tmp_path / "ratings_final" / "_SUCCESS").exists()
    with pytest.raises(SystemExit, match="1"):
        main(["popular_catalog", "--input", str(tmp_path)])
    assert "cannot read table ratings" in capsys.readouterr().err


def test_cli_lists_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "health_study_run" in capsys.readouterr().out
    assert not {"load_training", "load_patients", "load_pre_input"} & set(find_jobs())
