"""Cleaning of the hospital discharges and aggregation of stays per patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.operators.ranking import get_last_row_per_key
from reelward.plans.hospital.cohorts import COHORTS, with_cohort
from reelward.sources.schemas import column_range
from reelward.sources.tables import read_table, write_table
from reelward.sources.workspace import resolve_output_folder

# The death_code value for a patient discharged alive.
SURVIVED = "No muere"


def tidy_discharges(discharges: DataFrame) -> DataFrame:
    """Select both cohorts' clinical columns and fill null death codes with ``SURVIVED``."""
    clinical_columns = column_range("discharges", "patient_id", "death_cause")
    clinical_df = with_cohort(discharges).select("row_id", "cohort", *clinical_columns)
    return clinical_df.fillna({"death_code": SURVIVED})


def stays_per_patient(cleaned: DataFrame) -> DataFrame:
    """Return the last discharge row and ``stays`` count per cohort and non-null patient ID."""
    valid_df = cleaned.dropna(subset=["patient_id"])
    return get_last_row_per_key(
        valid_df, ["cohort", "patient_id"], "row_id", F.count("*").alias("stays")
    )


def clean_discharges(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned discharges, partitioned by cohort so each can be read separately."""
    cleaned = tidy_discharges(read_table(spark, input_dir, "discharges"))
    folder = resolve_output_folder(spark, output_dir)
    return write_table(cleaned, folder, "clean_discharges", partition_by=["cohort"])


def patient_cohort_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each patient's stay count and last diagnosis before and after the pandemic."""

    def row_id_in(cohort: str) -> Column:
        return F.when(F.col("cohort") == cohort, F.col("row_id"))

    valid_df = with_cohort(read_table(spark, input_dir, "discharges")).dropna(
        subset="patient_id"
    )
    histories = valid_df.groupBy("patient_id").agg(
        *[F.count(row_id_in(name)).alias(f"{name}_stays") for name in COHORTS],
        *[
            F.max_by("diagnosis", row_id_in(name)).alias(f"{name}_diagnosis")
            for name in COHORTS
        ],
    )
    presence = (
        F.when(F.col("post_stays") == 0, "pre_only")
        .when(F.col("pre_stays") == 0, "post_only")
        .otherwise("both")
    )
    return histories.select(
        "patient_id", presence.alias("presence"), *histories.columns[1:]
    )
