"""Streaming jobs that maintain hospital tables from discharges and checkups.

Each job processes all available files and returns its table. Rerunning it with the same output
folder processes only new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.functions.columns import typed_array_sql, text_literal
from reelward.operators.cleaning import exceeds_limits
from reelward.plans.hospital.checkups import CLEANING_RULES, CheckupCleaningRules
from reelward.plans.hospital.cohorts import with_cohort
from reelward.plans.hospital.discharges import stays_per_patient, tidy_discharges
from reelward.sources.tables import stream_table
from reelward.sources.workspace import resolve_output_folder
from reelward.streaming.runner import FILES_PER_BATCH, append_stream, upsert_stream


def stream_patient_stays(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the stay count and last recorded discharge per cohort and patient."""
    keys = ["cohort", "patient_id"]
    detail_columns = ["diagnosis", "discharge_type", "death_code"]
    discharges = tidy_discharges(
        stream_table(spark, input_dir, "discharges", files_per_batch)
    )
    stays = stays_per_patient(
        discharges.select(*keys, "row_id", *detail_columns)
    ).select(*keys, "stays", F.col("row_id").alias("last_row_id"), *detail_columns)
    return upsert_stream(
        stays, keys, resolve_output_folder(spark, output_dir), "patient_stays"
    )


def stream_checkup_limits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate incoming checkups against their cohort's limits and return per-row results.

    A single stream appends full rows to ``checkups/verdict=accepted`` or, with the names of the
    out-of-range columns, to ``checkups/verdict=quarantine``.
    """
    violations = F.coalesce(
        *[
            F.when(F.col("cohort") == cohort, _out_of_range_columns(rules))
            for cohort, rules in CLEANING_RULES.items()
        ]
    )
    validated_df = with_cohort(
        stream_table(spark, input_dir, "checkups", files_per_batch)
    ).withColumns(
        {
            "n_broken": F.size(violations),
            "broken_columns": F.array_join(violations, ","),
        }
    )
    labeled_df = validated_df.withColumn(
        "verdict", F.expr("if(n_broken = 0, 'accepted', 'quarantine')")
    )
    written_df = append_stream(
        labeled_df, resolve_output_folder(spark, output_dir), "checkups", ["verdict"]
    )
    return written_df.select(
        "row_id", "cohort", "patient_id", "n_broken", "broken_columns"
    )


def _out_of_range_columns(rules: CheckupCleaningRules) -> Column:
    """Return an array of the out-of-range column names, in alphabetical order."""
    conditions = exceeds_limits(rules.limits, rules.limited_as_whole)
    name_exprs = (
        f"if({conditions[name]}, {text_literal(name)}, NULL)"
        for name in sorted(conditions)
    )
    return F.expr(f"array_compact({typed_array_sql(name_exprs, 'string')})")
