"""Boundary-value tests for the hospital data cleaning rules."""

from reelward.plans.hospital.checkups import (
    checkup_column_decisions,
    clean_checkups_post,
    clean_checkups_pre,
)
from reelward.plans.hospital.members import clean_members_post, clean_members_pre
from reelward.plans.hospital.patients import patient_table
from tests.samples import NAN, make_checkup
from tests.support import collect_by_key, collect_sorted_rows, write_inputs


def test_drops_columns_at_null_rate_thresholds(spark, tmp_path):
    def make_cohort(first_id, yr, **null_counts):
        return [
            make_checkup(first_id + n, yr, copd="ND", smoking="ND" if n else "No")
            | {name: None for name, count in null_counts.items() if n < count}
            for n in range(10)
        ]

    rows = make_cohort(0, 2017, weight=3, height=4, bmi=5, hdl=5, patient_id=9)
    rows += make_cohort(10, 2022, bmi=5, hdl=4)
    decisions_df = checkup_column_decisions(
        spark, write_inputs(tmp_path, checkups=rows)
    )
    decisions = collect_by_key(decisions_df, "column_name", "cohort")
    expected = {
        "patient_id": ["kept", "kept"],
        "weight": ["kept", "kept"],
        "height": ["sparse", "kept"],
        "bmi": ["sparse_both", "sparse_both"],
        "hdl": ["sparse", "sparse"],
        "copd": ["only_nd", "kept"],
        "smoking": ["kept", "kept"],
        "filled_on": ["kept", "unused"],
    }
    for name, expected_decisions in expected.items():
        assert [
            decisions[name, cohort].decision for cohort in ("pre", "post")
        ] == expected_decisions


def test_applies_cohort_specific_row_filters(spark, tmp_path):
    # (column overrides, retained in the pre-pandemic cohort, retained in the post-pandemic cohort)
    cases = [
        ({"weight": 200.0, "spo2": 97.9}, True, True),
        ({"weight": 200.1}, False, True),
        ({"spo2": 100.5}, False, True),
        ({"glucose": NAN}, False, False),
        ({"glucose": -5.0, "notes": None}, True, True),
        ({"cigarettes": 90.9}, True, True),
        ({"cigarettes": 91.0}, True, False),
        ({"care_setting": "Sin dato"}, False, True),
        ({"visit_type": None}, True, False),
    ]
    rows = [
        make_checkup(yr * 100 + n, yr, **case[0])
        for yr in (2018, 2021)
        for n, case in enumerate(cases)
    ]
    input_dir = write_inputs(tmp_path / "in", checkups=rows)
    for cohort_index, job in enumerate(
        [clean_checkups_pre, clean_checkups_post], start=1
    ):
        valid_rows = {
            row.row_id % 100: row
            for row in job(spark, input_dir, f"{tmp_path}/out").collect()
        }
        assert set(valid_rows) == {
            n for n, case in enumerate(cases) if case[cohort_index]
        }
        assert valid_rows[0].spo2 == 97
    output_columns = spark.read.parquet(f"{tmp_path}/out/checkups_post").columns
    assert len(output_columns) == valid_rows[0].n_columns and not {
        "visit_type",
        "notes",
    } & set(output_columns)


def test_derives_missing_age_from_birth_date(spark, tmp_path):
    cases = [
        (41.9, None, None),
        (0.5, "2004-06-30", "mayo"),
        (NAN, "2004-06-30", "JUNIO"),
    ]
    cases += [(None, "2004-06-30", "JUN"), (0.0, "30/06/2004", "JUNIO")]
    members = [
        {
            "row_id": n,
            "yr": 2018,
            "age": age,
            "birth_date": birth_date,
            "month_name": month,
        }
        for n, (age, birth_date, month) in enumerate(cases)
    ]
    input_dir = write_inputs(tmp_path / "in", members=members)
    cleaned_df = clean_members_pre(spark, input_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(cleaned_df.select("row_id", "age", "life_stage")) == [
        (0, 41, "Adultez"),
        (1, 13, "Infancia"),
        (2, 14, "Juventud"),
        (3, None, None),
    ]


def test_applies_town_aliases_once_then_imputes_nulls_with_mode(spark, tmp_path):
    towns = ["Altos", "Altos", "Vega", "Llano", "altos", None]
    members = [{"row_id": n, "yr": 2021, "town": town} for n, town in enumerate(towns)]
    aliases = [("Altos", "Vega"), ("Vega", "Llano")]
    input_dir = write_inputs(tmp_path / "in", members=members, town_aliases=aliases)
    cleaned_rows = sorted(
        clean_members_post(spark, input_dir, f"{tmp_path}/out").collect()
    )
    assert [row.town for row in cleaned_rows] == [
        "Vega",
        "Vega",
        "Llano",
        "Llano",
        "altos",
        "Llano",
    ]


def test_patient_requires_discharge_and_valid_checkup_but_not_member_record(
    spark, tmp_path
):
    stays = [(1, 1, 2018, "first"), (9, 1, 2017, None), (2, 2, 2018, "a")]
    stays += [(3, 3, 2018, "b"), (4, 1, 2019, "c")]
    discharges = [
        dict(zip(("row_id", "patient_id", "yr", "diagnosis"), stay)) for stay in stays
    ]
    checkups = [
        make_checkup(1, 2017),
        make_checkup(5, 2018, patient_id=1, bmi=400.0),
        make_checkup(2, 2021),
    ]
    input_dir = write_inputs(tmp_path / "in", discharges=discharges, checkups=checkups)
    (patient,) = patient_table(spark, input_dir, f"{tmp_path}/out").collect()
    assert patient[:7] == ("pre", 1, 2, 9, None, 1, 2017)
    assert (patient.diagnosis, patient.age, patient.sex) == (None, None, None)
