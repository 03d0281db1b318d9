"""Tests that streams match the batch result regardless of micro-batch boundaries or restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelward.sources import deliveries
from reelward.streaming import hospital, movies
from tests.samples import make_edge_case_tables
from tests.support import assert_matches_spec, make_input_table

TABLES = make_edge_case_tables()
UPDATING_STREAMS = [
    (movies.stream_popular_ratings, "ratings", "published_ratings"),
    (movies.stream_current_ratings, "ratings", "current_ratings"),
    (movies.stream_genre_daily_views, "ratings", "genre_daily_views"),
    (movies.stream_user_genre_profiles, "ratings", "user_genre_shares"),
    (hospital.stream_patient_stays, "discharges", "patient_stays"),
]


def write_input_part(input_dir, table, part):
    """Write one of three interleaved slices of the table as a Parquet part file."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_input_table(table, TABLES[table][part::3]),
        table_dir / f"part{part}.parquet",
    )
    pq.write_table(
        make_input_table("movies", TABLES["movies"]), input_dir / "movies.parquet"
    )


@pytest.mark.parametrize(("job", "table", "spec"), UPDATING_STREAMS)
def test_batch_replay_after_failure_before_checkpoint_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, job, table, spec
):
    def run_stream():
        return job(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1
        )

    def mark_and_stop(*arguments, mark=deliveries.touch):
        mark(*arguments)
        raise InterruptedError

    write_input_part(tmp_path / "in", table, 2)
    run_stream()
    write_input_part(tmp_path / "in", table, 0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(deliveries, "touch", mark_and_stop)
        run_stream()
    write_input_part(tmp_path / "in", table, 1)
    assert_matches_spec(run_stream(), odd_dir, spec)


def test_checkups_are_accepted_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    for parts in ([1], [0, 2]):
        for part in parts:
            write_input_part(tmp_path / "in", "checkups", part)
        validation_df = hospital.stream_checkup_limits(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", 1
        )
    assert_matches_spec(validation_df, odd_dir, "broken_limits")
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/checkups").filter(
        "verdict = 'quarantine'"
    )
    assert quarantined_df.count() == validation_df.filter("n_broken > 0").count()
    two_violations_df = quarantined_df.filter("broken_columns = 'glucose,tsh'")
    assert {row.glucose for row in two_violations_df.collect()} == {600}
