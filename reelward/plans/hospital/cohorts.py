"""Pre- and post-pandemic cohort definitions. The pandemic years between them are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

PRE, POST = "pre", "post"
# The years of each cohort.
COHORT_YEARS = {PRE: (2017, 2018), POST: (2021, 2022)}
COHORTS = tuple(COHORT_YEARS)

# Placeholder for unknown values in the hospital's records.
UNKNOWN = "Sin información"


def filter_cohort(df: DataFrame, cohort: str) -> DataFrame:
    """Filter rows to one cohort's years."""
    return df.filter(_cohort_years_predicate(cohort))


def with_cohort(df: DataFrame, cohorts: Sequence[str] = COHORTS) -> DataFrame:
    """Filter rows to the given cohorts and add a ``cohort`` column."""
    cohort_expr = f"if({_cohort_years_predicate(PRE)}, '{PRE}', '{POST}') AS cohort"
    return df.filter(_cohort_years_predicate(*cohorts)).selectExpr("*", cohort_expr)


def _cohort_years_predicate(*cohorts: str) -> str:
    years = [str(year) for cohort in cohorts for year in COHORT_YEARS[cohort]]
    return f"yr IN ({', '.join(years)})"
