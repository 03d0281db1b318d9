"""Column expressions for age, life stage and categorical responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Life stages with their inclusive maximum age in years. The last stage has no upper bound.
LIFE_STAGES = (
    ("Primera infancia", 5),
    ("Infancia", 13),
    ("Juventud", 28),
    ("Adultez", 59),
)
LAST_LIFE_STAGE = "Vejez"


def age_at_period(birth_date: Column, year: Column, month: Column) -> Column:
    """Compute age in whole years as of a month. Age increments at the start of the birth month."""
    return year - F.year(birth_date) - (F.month(birth_date) > month).cast("int")


def life_stage(age: Column) -> Column:
    """Bucket an age into a life stage, or null if the age is null."""
    bounded_stages = [F.when(age <= max_age, stage) for stage, max_age in LIFE_STAGES]
    return F.coalesce(*bounded_stages, F.when(age.isNotNull(), LAST_LIFE_STAGE))


def restrict_categories(value: Column, allowed: Sequence[str], default: str) -> Column:
    """Replace nulls and values not in ``allowed`` with ``default``."""
    return F.when(value.isin(*allowed), value).otherwise(default)
