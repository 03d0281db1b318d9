"""Schemas of the input tables, with columns in file order."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _schema(*column_groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, dtype)
            for dtype, names in column_groups
            for name in names.split()
        ]
    )


_COMMON_HOSPITAL_FIELDS = (
    (_LONG, "row_id patient_id"),
    (_INT, "yr"),
    (_TEXT, "month_name"),
)

MOVIE_TABLES = ("movies", "ratings")
HOSPITAL_TABLES = ("members", "discharges", "checkups")

SCHEMAS = {
    "movies": _schema((_LONG, "movie_id"), (_TEXT, "title genres")),
    "ratings": _schema(
        (_LONG, "user_id movie_id"), (_DOUBLE, "rating"), (_LONG, "rated_at")
    ),
    "members": _schema(
        *_COMMON_HOSPITAL_FIELDS,
        (_TEXT, "birth_date"),
        (_DOUBLE, "age"),
        (_TEXT, "sex life_stage age_band town"),
        (_TEXT, "province district enrolled_on first_class last_class"),
    ),
    "discharges": _schema(
        *_COMMON_HOSPITAL_FIELDS,
        (_TEXT, "id_type"),
        (_LONG, "admission_no"),
        (_TEXT, "birth_date admitted_at discharged_at medical_release discharge_type"),
        (
            _TEXT,
            "diagnosis_code diagnosis specialty doctor_specialty transfusion antibiotic",
        ),
        (_TEXT, "death_code death_cause ward bed_no entry_route payer contract_type"),
        (_DOUBLE, "bed_wait_hours"),
        (_TEXT, "related_dx billed_on"),
    ),
    "checkups": _schema(
        *_COMMON_HOSPITAL_FIELDS,
        (_TEXT, "filled_on"),
        (_DOUBLE, "weight height bmi spo2 thigh_girth waist_girth"),
        (_DOUBLE, "fold_triceps fold_abdomen fold_thigh fold_sum"),
        (
            _DOUBLE,
            "systolic diastolic heart_rate mets vo2 frailty stand_seconds walk_speed",
        ),
        (_DOUBLE, "glucose hba1c ldl hdl cholesterol triglycerides creatinine2 gfr2"),
        (_DOUBLE, "microalbumin tsh cigarettes smoking_years"),
        (_TEXT, "bmi_class exercise_level frailty_grade stand_grade speed_grade"),
        (_TEXT, "diabetes diabetes_control hypertension copd coronary heart_failure"),
        (_TEXT, "valve_disease arrhythmia cardiovascular smoking"),
        (_TEXT, "kidney_stage functional_class foot_ulcer main_dx care_setting"),
        (_TEXT, "diabetes_risk copd_grade ankle_index cardio_risk"),
        (_TEXT, "pressure_control pressure_risk has_next_visit needs_doctor"),
        (_TEXT, "other_dx glucose_on lipids_on"),
        (_DOUBLE, "uric_acid spirometry"),
        (_TEXT, "sputum_test visit_time"),
        (_LONG, "visit_no"),
        (_TEXT, "visit_type"),
        (_DOUBLE, "walk_seconds"),
        (_TEXT, "next_visit_on notes"),
        (_DOUBLE, "creatinine1 gfr1 gfr_change"),
        (_TEXT, "referral"),
    ),
    "discharge_feed": _schema(
        (_LONG, "line_id"), (_TEXT, "file_name"), (_INT, "line_no"), (_TEXT, "raw_line")
    ),
    "town_aliases": _schema((_TEXT, "locality town")),
}


def column_range(table: str, first: str, last: str) -> tuple[str, ...]:
    """Return a table's column names from ``first`` to ``last``, inclusive."""
    names = SCHEMAS[table].names
    return tuple(names[names.index(first) : names.index(last) + 1])
