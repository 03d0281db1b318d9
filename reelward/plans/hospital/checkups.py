"""Cleaning of the chronic-care checkups.

The form changed between the cohorts, so each has its own rules and output columns. Columns are
selected before rows are filtered, because null checks apply only to the remaining columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.functions.columns import all_of, typed_array_sql, text_literal
from reelward.functions.numbers import truncate
from reelward.operators.cleaning import excludes_values, is_complete, exceeds_limits
from reelward.operators.profiling import column_profile, get_string_columns
from reelward.operators.reshaping import conform_to_schema
from reelward.plans.hospital.cohorts import (
    COHORTS,
    POST,
    PRE,
    filter_cohort,
    with_cohort,
)
from reelward.sources.schemas import column_range
from reelward.sources.tables import read_table, write_table
from reelward.sources.workspace import resolve_output_folder

KEY_COLUMNS = ("row_id", "patient_id", "yr")
MEASURES = column_range("checkups", "weight", "smoking_years")
CORE_MEASURES = column_range("checkups", "weight", "gfr2")
NO_DATA = "ND"
# Drop a column if its null percentage is at least SPARSE_IN_BOTH_PCT in both cohorts, or above
# SPARSE_PCT in the cohort being cleaned.
SPARSE_IN_BOTH_PCT = 50
SPARSE_PCT = 30


@dataclass(frozen=True)
class CheckupCleaningRules:
    """Cleaning rules for one cohort's checkups.

    Attributes:
        limits: Maximum plausible value of each measure.
        unused: Columns excluded from the study.
        whole_numbers: Measures truncated to integers.
        overview: Output schema of the cleaning job, as column names and types.
        limited_as_whole: Measures truncated before they are checked against their limit.
        required_but_unused: Columns that must be non-null but are dropped from the output.
        banned: Disallowed value per column. Matching rows are dropped.
        drops_unanswered: Whether to drop columns that contain only ``ND``.
    """

    limits: Mapping[str, float]
    unused: Sequence[str]
    whole_numbers: Sequence[str]
    overview: Mapping[str, str]
    limited_as_whole: Sequence[str] = ()
    required_but_unused: Sequence[str] = ()
    banned: Mapping[str, str] = field(default_factory=dict)
    drops_unanswered: bool = False


_OVERVIEW_SCHEMA = {
    "row_id": "bigint",
    "patient_id": "bigint",
    "yr": "int",
    "weight": "double",
    "spo2": "int",
    "glucose": "double",
}

CLEANING_RULES = {
    PRE: CheckupCleaningRules(
        # Pre-pandemic plausibility limits.
        limits={
            "weight": 200,
            "height": 200,
            "heart_rate": 200,
            "bmi": 100,
            "spo2": 100,
            "thigh_girth": 150,
            "waist_girth": 150,
            "fold_abdomen": 150,
            "fold_triceps": 73,
            "fold_thigh": 90,
            "hba1c": 250,
            "glucose": 250,
            "ldl": 350,
            "hdl": 350,
            "cholesterol": 450,
            "triglycerides": 700,
            "microalbumin": 8000,
            "tsh": 900,
            "gfr2": 900,
        },
        unused=column_range("checkups", "visit_time", "referral"),
        whole_numbers=("spo2",),
        banned={"care_setting": "Sin dato"},
        drops_unanswered=True,
        overview={
            **_OVERVIEW_SCHEMA,
            "gfr2": "double",
            "functional_class": "string",
            "care_setting": "string",
            "copd_grade": "string",
            "cardio_risk": "string",
        },
    ),
    POST: CheckupCleaningRules(
        # Post-pandemic plausibility limits.
        limits={
            "glucose": 1000,
            "triglycerides": 1000,
            "cigarettes": 90,
            "smoking_years": 90,
            "ldl": 350,
            "hdl": 350,
            "cholesterol": 450,
            "tsh": 400,
            "gfr2": 270,
        },
        unused=(
            *column_range("checkups", "other_dx", "lipids_on"),
            *column_range("checkups", "notes", "referral"),
        ),
        whole_numbers=("cigarettes", "smoking_years", "spo2"),
        limited_as_whole=("cigarettes", "smoking_years"),
        required_but_unused=(
            "filled_on",
            *column_range("checkups", "visit_time", "next_visit_on"),
        ),
        overview={
            **_OVERVIEW_SCHEMA,
            "cigarettes": "int",
            "smoking_years": "int",
            "functional_class": "string",
            "copd_grade": "string",
            "cardio_risk": "string",
        },
    ),
}


def build_column_decisions(
    checkups: DataFrame, cohorts: Sequence[str] = COHORTS
) -> DataFrame:
    """Return each column's keep/drop ``decision`` and row and null counts, per non-empty cohort."""
    n_very_sparse = f"count_if(100 * n_null >= {SPARSE_IN_BOTH_PCT} * n_rows)"
    cases = [
        (_column_name_predicate(KEY_COLUMNS), "kept"),
        (
            f"{n_very_sparse} OVER (PARTITION BY column_name) = {len(COHORTS)}",
            "sparse_both",
        ),
        (f"100 * n_null > {SPARSE_PCT} * n_rows", "sparse"),
    ]
    markers = {}
    for cohort in cohorts:
        rules = CLEANING_RULES[cohort]
        in_cohort = f"cohort = '{cohort}'"
        unused = [*rules.unused, *rules.required_but_unused]
        if rules.drops_unanswered:
            markers |= _find_no_data_candidates(filter_cohort(checkups, cohort))
            cases.append((f"{in_cohort} AND n_marker = n_rows", "only_nd"))
        cases.append((f"{in_cohort} AND {_column_name_predicate(unused)}", "unused"))
    decision = " ".join(
        f"WHEN {condition} THEN '{label}'" for condition, label in cases
    )
    # The profile has only one row per cohort and column, so coalesce it to avoid another shuffle.
    profile = column_profile(
        with_cohort(checkups, cohorts), ["cohort"], markers
    ).coalesce(1)
    return profile.selectExpr(
        "cohort",
        "column_name",
        "n_rows",
        "n_null",
        f"CASE {decision} ELSE 'kept' END AS decision",
    )


@dataclass(frozen=True)
class CheckupCleaningPlan:
    """One cohort's cleaning rules, combined with the results of profiling its data.

    Attributes:
        raw: The cohort's raw checkups.
        rules: The cohort's cleaning rules.
        unusable: Columns dropped for missing data, mapped to the reason.
    """

    raw: DataFrame
    rules: CheckupCleaningRules
    unusable: Mapping[str, str]

    @property
    def checked_columns(self) -> list[str]:
        """The columns subject to row-level validation."""
        dropped = {*self.unusable, *self.rules.unused}
        return [name for name in self.raw.columns if name not in dropped]

    @property
    def kept_columns(self) -> list[str]:
        """The columns of the cleaned table."""
        return [
            name
            for name in self.checked_columns
            if name not in self.rules.required_but_unused
        ]

    def row_tests(self) -> list[str]:
        """Return the validation predicates in order: no nulls, within limits, no banned values."""
        columns = self.checked_columns
        limits = {
            name: limit for name, limit in self.rules.limits.items() if name in columns
        }
        banned = {
            name: value for name, value in self.rules.banned.items() if name in columns
        }
        violations = exceeds_limits(limits, self.rules.limited_as_whole).values()
        is_within_limits = all_of(f"NOT {violation}" for violation in violations)
        return [is_complete(columns), is_within_limits, excludes_values(banned)]

    def cleaned(self) -> DataFrame:
        """Return the output columns of the valid rows, with integer measures truncated."""
        cols = self.kept_columns
        truncated = {
            col: truncate(F.col(col)) for col in self.rules.whole_numbers if col in cols
        }
        return (
            self.raw.filter(all_of(self.row_tests()))
            .selectExpr(*cols)
            .withColumns(truncated)
        )


def build_cleaning_plans(
    checkups: DataFrame, cohorts: Sequence[str] = COHORTS
) -> dict[str, CheckupCleaningPlan]:
    """Build the plans in one profiling pass, collecting at most one row per cohort and column."""
    never_used = set.intersection(
        *[set(CLEANING_RULES[cohort].unused) for cohort in cohorts]
    )
    decisions = build_column_decisions(checkups.drop(*never_used), cohorts)
    unusable = decisions.filter("decision NOT IN ('kept', 'unused')").collect()
    return {
        cohort: CheckupCleaningPlan(
            filter_cohort(checkups, cohort),
            CLEANING_RULES[cohort],
            {row.column_name: row.decision for row in unusable if row.cohort == cohort},
        )
        for cohort in cohorts
    }


def checkup_overview(cleaned: DataFrame, cohort: str) -> DataFrame:
    """Conform cleaned rows to the cohort's fixed overview schema and add their column count."""
    overview = conform_to_schema(cleaned, CLEANING_RULES[cohort].overview)
    return overview.withColumn("n_columns", F.lit(len(cleaned.columns)))


def checkup_column_decisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which checkup columns are kept per cohort, and why the others are dropped."""
    return build_column_decisions(read_table(spark, input_dir, "checkups"))


def clean_checkups_pre(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned 2017-2018 checkups to ``checkups_pre`` and return their main columns."""
    return _clean_and_write(spark, input_dir, output_dir, PRE)


def clean_checkups_post(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned 2021-2022 checkups to ``checkups_post`` and return their main columns."""
    return _clean_and_write(spark, input_dir, output_dir, POST)


def _find_no_data_candidates(checkups: DataFrame) -> dict[str, str]:
    """Find the columns that are ``ND`` in the first row, as only these few can be all ``ND``."""
    names = get_string_columns(checkups)
    (values,) = checkups.selectExpr(typed_array_sql(names, "string")).first() or [[]]
    return {name: NO_DATA for name, value in zip(names, values) if value == NO_DATA}


def _column_name_predicate(names: Sequence[str]) -> str:
    return f"column_name IN ({', '.join(map(text_literal, names))})"


def _clean_and_write(
    spark: SparkSession, input_dir: str, output_dir: str | None, cohort: str
) -> DataFrame:
    plan = build_cleaning_plans(read_table(spark, input_dir, "checkups"), [cohort])[
        cohort
    ]
    folder = resolve_output_folder(spark, output_dir)
    return checkup_overview(
        write_table(plan.cleaned(), folder, f"checkups_{cohort}"), cohort
    )
