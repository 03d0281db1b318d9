"""Tests for the physical plan optimizations that determine how the jobs scale."""

import re

import pytest

from reelward.plans.hospital.discharges import patient_cohort_changes
from reelward.plans.hospital.reports import discharge_type_counts
from reelward.plans.movies.audience import monthly_top_movies, viewing_history
from reelward.sources import workspace


@pytest.fixture
def plan_of(spark, odd_dir, capsys, monkeypatch):
    """Capture the physical plans of a job's result and of every intermediate it materializes."""

    def explain_and_copy(df, *args, original_copy=workspace._copy):
        df.explain("formatted")
        return original_copy(df, *args)

    monkeypatch.setattr(workspace, "_copy", explain_and_copy)

    def explain(job, **options):
        job(spark, odd_dir, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_user_filter_is_pushed_down(plan_of):
    assert "EqualTo(user_id,50)" in plan_of(viewing_history, user_id=50)


def test_cohort_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(patient_cohort_changes)
    assert "In(yr, [2017,2018,2021,2022])" in plan
    assert (
        "ReadSchema: struct<row_id:bigint,patient_id:bigint,yr:int,diagnosis:string>"
        in plan
    )


def test_report_skips_free_text_columns_and_unused_tables(plan_of):
    plan = plan_of(discharge_type_counts)
    assert (
        "checkups.parquet" in plan
        and "members.parquet" not in plan
        and "notes" not in plan
    )


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(monthly_top_movies))
