"""Tests that a stream's partition count scales with its input size."""

from reelward.streaming import movies
from tests.support import assert_matches_spec, write_inputs


def test_genre_profile_partitions_scale_with_rating_count(spark, tmp_path, monkeypatch):
    ratings = [(user, movie, 3.0, 0) for user in range(60) for movie in (1, 2)]
    movie_rows = [(1, "One", "Drama|War"), (2, "Two", "War")]
    input_dir = write_inputs(tmp_path / "in", ratings=ratings, movies=movie_rows)
    monkeypatch.setattr(movies, "_RATINGS_PER_TASK", 10)
    profiles = movies.stream_user_genre_profiles(
        spark, input_dir, str(tmp_path / "out")
    )
    assert_matches_spec(profiles, input_dir, "user_genre_shares")
    state_dir = tmp_path / "out/_checkpoints/user_genre_profiles/state/0"
    assert profiles.rdd.getNumPartitions() == len(list(state_dir.glob("[0-9]*"))) == 12
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
