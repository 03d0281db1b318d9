"""Cleaning of the member records.

Pre-pandemic records often lack age and life stage, and rarely have a town. Post-pandemic records
have these populated, but the town column mixes towns with their localities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.functions.dates import month_number, parse_date
from reelward.functions.numbers import truncate
from reelward.functions.people import age_at_period, life_stage, restrict_categories
from reelward.operators.cleaning import fill_mode, remap_categories
from reelward.plans.hospital.cohorts import POST, PRE, UNKNOWN, filter_cohort
from reelward.sources.schemas import column_range
from reelward.sources.tables import read_table, write_table
from reelward.sources.workspace import resolve_output_folder

SEXES = ("F", "M")


def repair_pre_members(members: DataFrame) -> DataFrame:
    """Clean the 2017-2018 records, deriving age from the birth date where it is 0 or missing.

    Records with neither an age nor a valid birth date are dropped.
    """
    has_age = F.expr("abs(age) >= 1")
    birth_date = parse_date(F.col("birth_date"))
    derived_age = age_at_period(
        F.col("born"), F.col("yr"), month_number(F.col("month_name"))
    )
    return (
        filter_cohort(members, PRE)
        .filter(has_age | birth_date.isNotNull())
        .withColumn("born", F.when(~has_age.eqNullSafe(True), birth_date))
        .withColumn(
            "age", F.when(has_age, truncate(F.col("age"))).otherwise(derived_age)
        )
        .select(
            *column_range("members", "row_id", "month_name"),
            "age",
            life_stage(F.col("age")).alias("life_stage"),
            restrict_categories(F.col("sex"), SEXES, UNKNOWN).alias("sex"),
        )
    )


def repair_post_members(
    members: DataFrame, town_aliases: DataFrame | None
) -> DataFrame:
    """Clean the 2021-2022 records: map localities to towns and impute missing towns with the mode.

    Callers that do not need towns can pass ``town_aliases=None`` to drop the ``town`` column.
    """
    records = (
        filter_cohort(members, POST)
        .select(*column_range("members", "row_id", "town"))
        .withColumn("birth_date", parse_date(F.col("birth_date")))
    )
    if town_aliases is None:
        return records.drop("town")
    remapped = remap_categories(
        records, "town", town_aliases.select("locality", "town")
    )
    return fill_mode(remapped, "town")


def clean_members_pre(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean age, life stage and sex in the 2017-2018 member records and write the result."""
    cleaned = repair_pre_members(read_table(spark, input_dir, "members"))
    return write_table(
        cleaned, resolve_output_folder(spark, output_dir), "clean_members_pre"
    )


def clean_members_post(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the towns in the 2021-2022 member records and write the result."""
    cleaned = repair_post_members(
        read_table(spark, input_dir, "members"),
        read_table(spark, input_dir, "town_aliases"),
    )
    return write_table(
        cleaned, resolve_output_folder(spark, output_dir), "clean_members_post"
    )
