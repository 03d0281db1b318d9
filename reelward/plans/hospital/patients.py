"""The patient table: one row per cohort and patient with both a stay and a valid checkup."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.functions.dates import parse_date
from reelward.functions.numbers import truncate
from reelward.operators.ranking import get_last_row_per_key
from reelward.operators.reshaping import (
    capitalize_columns,
    conform_to_schema,
    union_with_label,
)
from reelward.plans.hospital.checkups import build_cleaning_plans
from reelward.plans.hospital.cohorts import COHORTS, POST, PRE, filter_cohort
from reelward.plans.hospital.members import repair_post_members, repair_pre_members
from reelward.session import run_concurrently
from reelward.sources.tables import read_table, write_tables
from reelward.sources.workspace import resolve_output_folder

_DISCHARGE_COLUMNS = (
    "yr",
    "month_name",
    "diagnosis",
    "specialty",
    "discharge_type",
    "transfusion",
    "antibiotic",
)
_MEMBER_COLUMNS = ("member_row_id", "age", "sex", "life_stage", "age_band", "town")
# Dropped from checkups and members, because a patient's dates come only from their last stay.
_DATE_COLUMNS = ("yr", "month_name", "birth_date", "filled_on")
_OVERVIEW_SCHEMA = {
    "patient_id": "bigint",
    "stays": "bigint",
    "discharge_row_id": "bigint",
    "member_row_id": "bigint",
    "checkup_row_id": "bigint",
    "yr": "int",
    "month_name": "string",
    "diagnosis": "string",
    "specialty": "string",
    "discharge_type": "string",
    "admitted_on": "date",
    "discharged_on": "date",
    "age": "int",
    "sex": "string",
    "life_stage": "string",
    "town": "string",
    "functional_class": "string",
}


def join_patient_sources(
    discharges: DataFrame,
    members: DataFrame | None,
    checkups: DataFrame,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Join one cohort's cleaned tables on ``patient_id``, optionally pruned to ``columns``.

    Each table is deduplicated to the last row per patient by ``row_id`` before joining, so
    patients with many records cannot skew the joins.
    """

    def deduplicate(df: DataFrame, row_id_alias: str, *aggregates: Column) -> DataFrame:
        if columns is not None:
            required_columns = {"row_id", "patient_id", *columns}
            df = df.selectExpr(
                *[name for name in df.columns if name in required_columns]
            )
        last_rows = get_last_row_per_key(df, ["patient_id"], "row_id", *aggregates)
        return last_rows.withColumnRenamed("row_id", row_id_alias)

    dates = {
        f"{event}_on": parse_date(F.col(f"{event}_at"))
        for event in ("admitted", "discharged")
    }
    stays = discharges.withColumns(dates).selectExpr(
        "row_id", "patient_id", *_DISCHARGE_COLUMNS, *dates
    )
    patients = deduplicate(stays, "discharge_row_id", F.expr("count(*) AS stays")).join(
        deduplicate(checkups.drop(*_DATE_COLUMNS), "checkup_row_id"), "patient_id"
    )
    if members is None:
        return patients
    demographics = members.drop(*_DATE_COLUMNS).withColumn(
        "age", truncate(F.col("age"))
    )
    return patients.join(
        deduplicate(demographics, "member_row_id"), "patient_id", "left"
    )


def load_patients(
    spark: SparkSession,
    input_dir: str,
    cohorts: Sequence[str] = COHORTS,
    columns: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Build each cohort's patient table, reading only the raw tables needed for ``columns``."""

    def read_if_needed(name: str, *provided_columns: str) -> DataFrame | None:
        is_needed = columns is None or not set(provided_columns).isdisjoint(columns)
        return read_table(spark, input_dir, name) if is_needed else None

    def load_cleaned_members() -> dict[str, DataFrame]:
        members = read_if_needed("members", *_MEMBER_COLUMNS)
        if members is None:
            return {}
        aliases = read_if_needed("town_aliases", "town")
        return {
            PRE: repair_pre_members(members),
            POST: repair_post_members(members, aliases),
        }

    plans, members, discharges = run_concurrently(
        spark,
        lambda: build_cleaning_plans(read_table(spark, input_dir, "checkups"), cohorts),
        load_cleaned_members,
        lambda: read_table(spark, input_dir, "discharges"),
    )
    return {
        cohort: join_patient_sources(
            filter_cohort(discharges, cohort),
            members.get(cohort),
            plan.cleaned(),
            columns,
        )
        for cohort, plan in plans.items()
    }


def write_patients(
    patients: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write each ``patients_<cohort>`` table with capitalized column names.

    Return the written tables with their original column names restored.
    """
    tables = {
        f"patients_{cohort}": capitalize_columns(df) for cohort, df in patients.items()
    }
    written = write_tables(tables, folder)
    return {
        cohort: written[f"patients_{cohort}"].toDF(*df.columns)
        for cohort, df in patients.items()
    }


def patient_overview(patients: Mapping[str, DataFrame]) -> DataFrame:
    """Union the cohorts under the overview schema used by the reports."""
    overviews = {
        cohort: conform_to_schema(df, _OVERVIEW_SCHEMA)
        for cohort, df in patients.items()
    }
    return union_with_label(overviews, "cohort")


def patient_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one full patient table per cohort and return the main columns of both."""
    patients = load_patients(spark, input_dir)
    return patient_overview(
        write_patients(patients, resolve_output_folder(spark, output_dir))
    )
