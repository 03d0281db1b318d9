"""End-to-end pipeline for the hospital study."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.plans.hospital import reports
from reelward.plans.hospital.checkups import checkup_overview, build_cleaning_plans
from reelward.plans.hospital.cohorts import COHORTS, POST, PRE
from reelward.plans.hospital.discharges import tidy_discharges
from reelward.plans.hospital.features import FEATURES, ModelInput
from reelward.plans.hospital.members import repair_post_members, repair_pre_members
from reelward.plans.hospital.patients import (
    join_patient_sources,
    patient_overview,
    write_patients,
)
from reelward.session import map_concurrently
from reelward.sources.schemas import HOSPITAL_TABLES
from reelward.sources.tables import read_tables, row_counts, write_table
from reelward.sources.workspace import resolve_output_folder

_COHORT_REPORTS = {
    "diagnosis_shares": reports.diagnosis_report,
    "specialty_shares": reports.specialty_report,
    "age_shares": reports.age_report,
    "stay_length_shares": reports.stay_length_report,
    "functional_class_counts": reports.functional_class_report,
    "life_stage_counts": reports.life_stage_report,
    "discharge_type_counts": reports.discharge_type_report,
    "sex_life_stage_rollup": reports.sex_life_stage_report,
    "patient_histograms": reports.histogram_report,
}
_PARTITION_COLUMNS = {"clean_discharges": ["cohort"]}


def health_study_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned tables, patient tables, reports and model inputs, and return row counts.

    Each output is named after the standalone job that produces it. The full checkup and patient
    tables, whose schemas depend on the data, are written alongside them. All inputs are validated
    before anything is written. Every output is fully overwritten and never depends on outputs of
    an earlier run, so an interrupted run can safely be restarted.
    """
    members, discharges, checkups, aliases = read_tables(
        spark, input_dir, *HOSPITAL_TABLES, "town_aliases"
    )
    folder = resolve_output_folder(spark, output_dir)
    cleaning_plans = build_cleaning_plans(checkups)
    cleaned_tables = _build_and_write_stage(
        spark,
        folder,
        {
            **{
                f"checkups_{cohort}": cleaning_plans[cohort].cleaned
                for cohort in COHORTS
            },
            "clean_members_pre": partial(repair_pre_members, members),
            "clean_members_post": partial(repair_post_members, members, aliases),
            "clean_discharges": partial(tidy_discharges, discharges),
        },
    )
    cleaned_checkups = {
        cohort: cleaned_tables.pop(f"checkups_{cohort}") for cohort in COHORTS
    }
    joined_by_cohort = {
        cohort: join_patient_sources(
            cleaned_tables["clean_discharges"].filter(F.col("cohort") == cohort),
            cleaned_tables[f"clean_members_{cohort}"],
            cleaned_checkups[cohort],
        )
        for cohort in COHORTS
    }
    patients = write_patients(joined_by_cohort, folder)
    overview = write_table(patient_overview(patients), folder, "patient_table")
    pre, post = (
        ModelInput.of(patients[cohort], FEATURES[cohort]) for cohort in COHORTS
    )
    results = _build_and_write_stage(
        spark,
        folder,
        {
            "select_k_best": pre.best_features,
            "feature_matrix_pre": pre.matrix,
            "feature_matrix_post": post.matrix,
            "patient_correlations": partial(reports.correlation_report, patients[PRE]),
            **{
                name: partial(report, overview)
                for name, report in _COHORT_REPORTS.items()
            },
            "clean_checkups_pre": partial(checkup_overview, cleaned_checkups[PRE], PRE),
            "clean_checkups_post": partial(
                checkup_overview, cleaned_checkups[POST], POST
            ),
        },
    )
    return row_counts({**cleaned_tables, "patient_table": overview, **results})


def _build_and_write_stage(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(
            builders[name](), folder, name, _PARTITION_COLUMNS.get(name, ())
        )

    return dict(
        zip(builders, map_concurrently(spark, build_and_write, builders), strict=True)
    )
