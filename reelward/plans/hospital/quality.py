"""Data quality reports on the hospital's raw records and the effects of cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.functions.columns import all_of
from reelward.functions.numbers import percent
from reelward.operators.profiling import (
    column_profile,
    distinct_values,
    get_string_columns,
    typed_value_counts,
    value_counts,
)
from reelward.operators.ranking import add_row_number
from reelward.operators.reshaping import union_with_label
from reelward.operators.statistics import approximate_percentiles, box_summary
from reelward.plans.hospital.checkups import (
    MEASURES,
    CLEANING_RULES,
    CheckupCleaningPlan,
    build_cleaning_plans,
)
from reelward.plans.hospital.cohorts import POST, PRE, with_cohort
from reelward.plans.hospital.discharges import tidy_discharges
from reelward.plans.hospital.members import repair_post_members, repair_pre_members
from reelward.sources.schemas import HOSPITAL_TABLES, column_range
from reelward.sources.tables import (
    read_table,
    read_tables,
    create_small_dataframe,
    write_table,
)
from reelward.sources.workspace import ScratchSpace, resolve_output_folder

_PERCENTILES = (1, 25, 50, 75, 99)


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the null count and percentage of every hospital column, per cohort."""
    tables = zip(
        HOSPITAL_TABLES, read_tables(spark, input_dir, *HOSPITAL_TABLES), strict=True
    )
    profiles = {
        name: column_profile(with_cohort(table), by=["cohort"])
        for name, table in tables
    }
    null_pct = percent(F.col("n_null"), F.col("n_rows")).alias("null_pct")
    return union_with_label(profiles, "table_name").select(
        "table_name", "cohort", "column_name", "n_rows", "n_null", null_pct
    )


def member_distinct_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the distinct values of each member string column per cohort, to spot misspellings."""
    members = read_table(spark, input_dir, "members")
    return distinct_values(
        with_cohort(members), get_string_columns(members), by=["cohort"]
    )


def discharge_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return value counts for every string column of the discharges, most frequent first."""
    discharges = read_table(spark, input_dir, "discharges")
    return value_counts(discharges, get_string_columns(discharges))


def checkup_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return value counts for the checkups' grade, condition and class columns, per cohort."""
    checkups = with_cohort(read_table(spark, input_dir, "checkups"))
    return value_counts(
        checkups, column_range("checkups", "bmi_class", "needs_doctor"), ["cohort"]
    )


def profile_cleaned_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return ranked value counts for every column of the cleaned tables, per cohort.

    Null counts as a value and ranks last in ties. Each column's null count, even if 0, is also
    written to ``cleaned_null_profile``.
    """
    members, discharges, checkups, aliases = read_tables(
        spark, input_dir, *HOSPITAL_TABLES, "town_aliases"
    )
    plans = build_cleaning_plans(checkups)
    stays = tidy_discharges(discharges)
    tables = {
        "members": {
            PRE: repair_pre_members(members),
            POST: repair_post_members(members, aliases),
        },
        "discharges": {
            cohort: stays.filter(F.col("cohort") == cohort) for cohort in plans
        },
        "checkups": {cohort: plan.cleaned() for cohort, plan in plans.items()},
    }

    def count_values(cohort_dfs: Mapping[str, DataFrame]) -> DataFrame:
        profiles = (
            typed_value_counts(df.drop("row_id", "cohort"))
            for df in cohort_dfs.values()
        )
        return union_with_label(dict(zip(cohort_dfs, profiles, strict=True)), "cohort")

    keys = ["table_name", "cohort", "column_name"]
    order = [F.desc("n_rows"), F.asc_nulls_last("reading"), F.asc_nulls_last("cell")]
    counts = union_with_label(
        {name: count_values(dfs) for name, dfs in tables.items()}, "table_name"
    )
    with ScratchSpace(spark) as scratch:
        ranked = add_row_number(scratch.hold(counts), keys, order, "rank_no")
    n_null = F.expr("sum(if(cell IS NULL AND reading IS NULL, n_rows, 0)) AS n_null")
    nulls = ranked.groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"), n_null)
    nulls = nulls.withColumn("null_pct", percent(F.col("n_null"), F.col("n_rows")))
    nulls = write_table(
        nulls, resolve_output_folder(spark, output_dir), "cleaned_null_profile"
    )
    return ranked.join(nulls.selectExpr(*keys, "n_rows AS n_total"), keys).selectExpr(
        *keys, "rank_no", "cell", "reading", "n_rows", "100 * n_rows / n_total AS pct"
    )


def columns_only_in_post(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the checkup columns usable only after the pandemic, with their distinct counts."""
    plans = build_cleaning_plans(read_table(spark, input_dir, "checkups"))
    pre, post = plans[PRE], plans[POST]
    post_columns = [] if post.raw.isEmpty() else post.kept_columns
    names = [name for name in post_columns if name in pre.unusable]
    reasons = create_small_dataframe(
        spark,
        [(name, pre.unusable[name]) for name in names],
        "column_name string, pre_decision string",
    )
    counts = (
        distinct_values(post.cleaned(), names)
        .groupBy("column_name")
        .agg(F.count("cell").alias("n_post_values"))
    )
    return reasons.join(counts, "column_name", "left").fillna(0)


def checkup_cleaning_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the checkups and patients remaining after each cleaning step, per cohort.

    Step 1 is all rows. Later steps drop rows with nulls, out-of-range values, then banned values.
    """
    plans = build_cleaning_plans(read_table(spark, input_dir, "checkups"))
    return union_with_label(
        {cohort: _build_cleaning_funnel(plan) for cohort, plan in plans.items()},
        "cohort",
    )


def out_of_range_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the raw checkups and patients that exceed each plausibility limit."""
    keys = ["cohort", "column_name"]
    limits = [
        (cohort, *limit)
        for cohort, rules in CLEANING_RULES.items()
        for limit in rules.limits.items()
    ]
    limits_df = create_small_dataframe(
        spark, limits, "cohort string, column_name string, upper_limit double"
    )
    measure_columns = sorted({name for _, name, _ in limits})
    exceeds_limit = F.col("value") > F.col("upper_limit")
    stats = (
        with_cohort(read_table(spark, input_dir, "checkups"))
        .unpivot(["cohort", "patient_id"], measure_columns, "column_name", "value")
        .join(F.broadcast(limits_df), keys)
        .groupBy(*keys)
        .agg(
            F.count("value").alias("n_values"),
            F.count_if(exceeds_limit).alias("n_over"),
            F.count_distinct(F.when(exceeds_limit, F.col("patient_id"))).alias(
                "n_patients_over"
            ),
            F.max("value").alias("max_value"),
        )
    )
    return limits_df.join(stats, keys, "left").fillna(
        0, ["n_values", "n_over", "n_patients_over"]
    )


def measure_boxplot_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean, exact quartiles, whiskers and outliers per cohort and raw checkup measure."""
    return box_summary(
        _load_unpivoted_measures(spark, input_dir), ["cohort", "measure"], "value"
    )


def approx_measure_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate percentiles per cohort and raw checkup measure, using single-pass sketches."""
    measurements = _load_unpivoted_measures(spark, input_dir)
    return approximate_percentiles(
        measurements, ["cohort", "measure"], "value", _PERCENTILES
    )


def _load_unpivoted_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    checkups = with_cohort(read_table(spark, input_dir, "checkups"))
    return checkups.unpivot("cohort", list(MEASURES), "measure", "value")


def _build_cleaning_funnel(plan: CheckupCleaningPlan) -> DataFrame:
    """Count each patient's remaining rows per step, then aggregate across patients."""
    checks = plan.row_tests()
    steps = range(len(checks) + 1)
    row_counts = [
        F.expr(f"count_if({all_of(checks[:step])}) AS left{step}") for step in steps
    ]
    summaries = [
        f"struct({step + 1}, nvl(sum(left{step}), 0), count(if(left{step} > 0, patient_id, NULL)), "
        f"nvl(sum(left{max(step - 1, 0)} - left{step}), 0))"
        for step in steps
    ]
    return (
        plan.raw.groupBy("patient_id")
        .agg(*row_counts)
        .selectExpr(f"array({', '.join(summaries)}) AS steps")
        .selectExpr("inline(steps) AS (step_no, n_rows, n_patients, n_removed)")
    )
