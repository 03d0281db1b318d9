"""Tests for share, count and ranking reports on synthetic tables small enough to verify by hand."""

from datetime import date

import pytest

from reelward.plans.hospital import reports
from reelward.plans.hospital.quality import profile_cleaned_tables
from reelward.plans.movies.audience import monthly_top_movies, movie_popularity_ranking
from tests.samples import make_checkup
from tests.support import collect_by_key, collect_sorted_rows, write_inputs

# Per patient: year, age, length of stay in days, and a label shared by all reported text columns.
PATIENTS = [
    (2018, 70.0, 1, "b"),
    (2018, 70.0, 1, "b"),
    (2018, 30.0, 5, "gone"),
    (2018, 70.0, None, None),
    (2022, 70.0, 1, "b"),
    (2022, 40.0, 0, "B"),
    (2022, 50.0, 2, "a"),
    (2022, 50.0, 2, "a"),
    (2020, 70.0, 1, "b"),
]
EXPECTED_SHARES = [
    (1, "a", 0, 2, 0.0, 50.0),
    (2, "B", 0, 1, 0.0, 25.0),
    (3, "b", 2, 1, 66.67, 25.0),
]
EXPECTED_POST_RANKS = [("post", 1, "a", 2), ("post", 2, "B", 1), ("post", 3, "b", 1)]
EXPECTED = {
    reports.diagnosis_shares: EXPECTED_SHARES,
    reports.specialty_shares: EXPECTED_SHARES,
    reports.age_shares: [
        (1, 50, 0, 2, 0, 50),
        (2, 40, 0, 1, 0, 25),
        (3, 70, 3, 1, 75, 25),
    ],
    reports.stay_length_shares: [
        (1, 2, "2 days", 0, 2, 0.0, 50.0),
        (2, 0, "0 days", 0, 1, 0.0, 25.0),
        (3, 1, "1 days", 2, 1, 66.67, 25.0),
    ],
    reports.functional_class_counts: [
        (1, "a", None, 2),
        (2, "B", None, 1),
        (3, "b", 2, 1),
    ],
    reports.life_stage_counts: [
        *EXPECTED_POST_RANKS,
        ("pre", 1, "Vejez", 3),
        ("pre", 2, "Adultez", 1),
    ],
    reports.discharge_type_counts: [
        *EXPECTED_POST_RANKS,
        ("pre", 1, "b", 2),
        ("pre", 2, "gone", 1),
    ],
}


@pytest.fixture(scope="module")
def hospital_dir(tmp_path_factory):
    """Write hospital inputs where each patient also has an earlier stay that reports must exclude."""
    members, discharges, checkups = [], [], []
    for patient_id, (yr, age, stay_days, label) in enumerate(PATIENTS):
        keys = {"row_id": patient_id, "patient_id": patient_id, "yr": yr}
        text_columns = ["diagnosis", "specialty", "discharge_type"]
        discharged_at = (
            None if stay_days is None else f"{yr}-03-0{1 + stay_days} 23:55:00"
        )
        stay = {"admitted_at": f"{yr}-03-01 23:50:00", "discharged_at": discharged_at}
        members.append(keys | {"age": age, "life_stage": label})
        discharges.append(
            keys | dict.fromkeys(text_columns, "earlier") | {"row_id": -1 - patient_id}
        )
        discharges.append(keys | dict.fromkeys(text_columns, label) | stay)
        checkups.append(
            make_checkup(patient_id, yr, functional_class=label or "unlabelled")
        )
    tables = {"members": members, "discharges": discharges, "checkups": checkups}
    return write_inputs(tmp_path_factory.mktemp("by-hand"), **tables)


@pytest.mark.parametrize("report", EXPECTED)
def test_cohort_report(spark, hospital_dir, report):
    assert collect_sorted_rows(report(spark, hospital_dir)) == EXPECTED[report]


def test_null_profile_of_cleaned_tables_is_written(spark, hospital_dir, tmp_path):
    profile_cleaned_tables(spark, hospital_dir, str(tmp_path))
    profile_df = spark.read.parquet(f"{tmp_path}/cleaned_null_profile")
    null_stats = collect_by_key(profile_df, "table_name", "cohort", "column_name")
    assert null_stats["discharges", "pre", "diagnosis"][3:] == (8, 1, 12.5)
    assert null_stats["checkups", "post", "weight"][3:] == (4, 0, 0.0)


def test_movie_rankings(spark, tmp_path):
    january_end = 1_612_137_599
    february_start = 1_612_137_600
    movies = [(movie_id, f"Film {movie_id}", None) for movie_id in (1, 2, 3, 4)]
    ratings = [
        (1, 1, 2.0, january_end),
        (1, 1, 45.0, january_end),
        (None, 3, None, None),
    ]
    ratings += [(user, 2, 2.0 + user, february_start) for user in (1, 2)]
    ratings += [
        (1, 2, 5.0, january_end),
        (2, 1, 3.0, None),
        (1, 9, 1.0, february_start),
    ]
    input_dir = write_inputs(tmp_path, movies=movies, ratings=ratings)
    assert collect_sorted_rows(movie_popularity_ranking(spark, input_dir)) == [
        (1, 2, "Film 1", 3, 2, 2.5),
        (2, 1, "Film 2", 3, 2, 4.0),
        (3, 3, "Film 3", 1, 0, None),
        (4, 4, "Film 4", 0, 0, None),
    ]
    assert collect_sorted_rows(monthly_top_movies(spark, input_dir)) == [
        (date(2021, 1, 1), 1, 1, "Film 1", 1, 0),
        (date(2021, 1, 1), 2, 2, "Film 2", 1, 0),
        (date(2021, 2, 1), 1, 2, "Film 2", 2, 1),
        (date(2021, 2, 1), 2, 9, None, 1, 0),
    ]
