"""Reports that compare hospitalised patients before and after the pandemic.

Each patient is counted once per cohort, using their latest discharge, member record and checkup.
Each report transforms the patient overview and has a matching job that starts from the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.functions.numbers import percent
from reelward.operators.ranking import top_k, top_k_per_group
from reelward.operators.reshaping import conform_to_schema, union_with_label
from reelward.operators.statistics import correlation_matrix, histogram
from reelward.plans.hospital.checkups import CORE_MEASURES
from reelward.plans.hospital.cohorts import COHORTS, PRE, UNKNOWN
from reelward.plans.hospital.patients import load_patients
from reelward.sources.workspace import materialize

_CORRELATION_COLUMNS = ("age", "stays", *CORE_MEASURES)


def compare_shares(patients: DataFrame, category: str, k: int) -> DataFrame:
    """Return the top ``k`` post-pandemic values with counts and percentages for both cohorts.

    The denominator is all patients in the cohort with a non-null value, not just the top ``k``.
    """
    counts = materialize(_count_by_cohort(patients, category))
    share_columns = {
        f"{cohort}_pct": percent(
            F.col(f"n_{cohort}"), counts.agg(F.sum(f"n_{cohort}")).scalar()
        )
        for cohort in COHORTS
    }
    return _top_k_by_post_count(counts, category, k).withColumns(share_columns)


def compare_counts(patients: DataFrame, category: str, k: int) -> DataFrame:
    """Return counts for the top ``k`` post-pandemic values; ``n_pre`` is null for new values."""
    top_values = _top_k_by_post_count(_count_by_cohort(patients, category), category, k)
    return top_values.withColumn("n_pre", F.nullif("n_pre", F.lit(0)))


def rank_within_cohorts(patients: DataFrame, category: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values within each cohort."""
    counts = (
        patients.dropna(subset=[category])
        .groupBy("cohort", category)
        .agg(F.count("*").alias("n_patients"))
    )
    ranked = top_k_per_group(counts, ["cohort"], [F.desc("n_patients"), category], k)
    return ranked.select("cohort", "rank_no", category, "n_patients")


def diagnosis_report(patients: DataFrame) -> DataFrame:
    """Compare cohort shares for the top 10 diagnoses."""
    return compare_shares(patients, "diagnosis", 10)


def specialty_report(patients: DataFrame) -> DataFrame:
    """Compare cohort shares for the top 15 specialties."""
    return compare_shares(patients, "specialty", 15)


def age_report(patients: DataFrame) -> DataFrame:
    """Compare cohort shares for the 15 most frequent ages."""
    return compare_shares(patients, "age", 15)


def stay_length_report(patients: DataFrame) -> DataFrame:
    """Compare cohort shares for the 10 most frequent lengths of stay, in calendar days."""
    stay_lengths = patients.withColumn(
        "stay_days", F.datediff("discharged_on", "admitted_on")
    )
    shares = compare_shares(stay_lengths, "stay_days", 10)
    label = F.format_string("%d days", "stay_days").alias("stay_label")
    return shares.select(
        "rank_no", "stay_days", label, "n_pre", "n_post", "pre_pct", "post_pct"
    )


def functional_class_report(patients: DataFrame) -> DataFrame:
    """Compare cohort counts for the top 10 functional classes."""
    return compare_counts(patients, "functional_class", 10)


def life_stage_report(patients: DataFrame) -> DataFrame:
    """Return the top 15 life stages by patient count in each cohort."""
    return rank_within_cohorts(patients, "life_stage", 15)


def discharge_type_report(patients: DataFrame) -> DataFrame:
    """Return the top 10 discharge types in each cohort, excluding unknown types."""
    known_discharges = patients.filter(F.col("discharge_type") != UNKNOWN)
    return rank_within_cohorts(known_discharges, "discharge_type", 10)


def sex_life_stage_report(patients: DataFrame) -> DataFrame:
    """Roll up patient counts by cohort (depth 0), sex (1) and life stage within sex (2)."""
    levels = ["cohort", "sex", "life_stage"]
    depth = 2 - F.grouping("sex") - F.grouping("life_stage")
    return (
        patients.dropna(subset=levels)
        .groupingSets([levels[:1], levels[:2], levels], *levels)
        .agg(depth.cast("int").alias("depth"), F.count("*").alias("n_patients"))
        .select("cohort", "depth", "sex", "life_stage", "n_patients")
    )


def histogram_report(patients: DataFrame) -> DataFrame:
    """Compute 10-bin histograms of stay count and age for each cohort."""
    unpivoted = patients.unpivot("cohort", ["stays", "age"], "measure", "value")
    bins = histogram(unpivoted, ["cohort", "measure"], "value")
    return bins.withColumnRenamed("n_values", "n_patients")


def correlation_report(cohort_patients: DataFrame) -> DataFrame:
    """Correlate age, stay count and the core measures in one cohort's full patient table."""
    numeric_df = conform_to_schema(
        cohort_patients, dict.fromkeys(_CORRELATION_COLUMNS, "double")
    )
    return correlation_matrix(numeric_df, _CORRELATION_COLUMNS).withColumnRenamed(
        "n_rows", "n_patients"
    )


def diagnosis_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the top post-pandemic diagnoses and their share of each cohort."""
    return diagnosis_report(_load_all_cohorts(spark, input_dir, "diagnosis"))


def specialty_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the top post-pandemic specialties and their share of each cohort."""
    return specialty_report(_load_all_cohorts(spark, input_dir, "specialty"))


def age_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the most frequent post-pandemic patient ages and their share of each cohort."""
    return age_report(_load_all_cohorts(spark, input_dir, "age"))


def stay_length_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the length of patients' latest stays before and after the pandemic."""
    return stay_length_report(
        _load_all_cohorts(spark, input_dir, "admitted_on", "discharged_on")
    )


def functional_class_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count patients by functional class before and after the pandemic."""
    return functional_class_report(
        _load_all_cohorts(spark, input_dir, "functional_class")
    )


def life_stage_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank life stages by patient count in each cohort."""
    return life_stage_report(_load_all_cohorts(spark, input_dir, "life_stage"))


def discharge_type_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count patients in each cohort by the discharge type of their latest stay."""
    return discharge_type_report(_load_all_cohorts(spark, input_dir, "discharge_type"))


def sex_life_stage_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count patients in each cohort by sex, and by life stage within sex."""
    return sex_life_stage_report(
        _load_all_cohorts(spark, input_dir, "sex", "life_stage")
    )


def patient_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the distributions of stay count and age in each cohort."""
    return histogram_report(_load_all_cohorts(spark, input_dir, "stays", "age"))


def patient_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report pre-pandemic correlations between age, stay count and the clinical measures."""
    return correlation_report(
        load_patients(spark, input_dir, [PRE], _CORRELATION_COLUMNS)[PRE]
    )


def _load_all_cohorts(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    return union_with_label(load_patients(spark, input_dir, columns=columns), "cohort")


def _count_by_cohort(patients: DataFrame, category: str) -> DataFrame:
    counts = [
        F.count_if(F.col("cohort") == cohort).alias(f"n_{cohort}") for cohort in COHORTS
    ]
    return patients.dropna(subset=[category]).groupBy(category).agg(*counts)


def _top_k_by_post_count(counts: DataFrame, category: str, k: int) -> DataFrame:
    return top_k(counts.filter(F.col("n_post") > 0), [F.desc("n_post"), category], k)
