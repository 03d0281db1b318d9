"""Rounding, scaling and fold assignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelward.functions.columns import double_literal, quoted

SCORE_SCALE = 1e9
SEED = 7


def truncate(value: Column) -> Column:
    """Truncate toward zero. Values that cannot be cast to int become null."""
    return value.try_cast("int")


def percent(numerator: Column, denominator: Column) -> Column:
    """Compute a percentage rounded half-even to 2 decimals. A zero denominator gives 0."""
    return F.coalesce(
        F.rint(F.try_divide(numerator * 10000.0, denominator)) / 100, F.lit(0.0)
    )


def score_sort_key(score_col: str) -> Column:
    """Build a sort key that compares scores at 9 decimals, so float error cannot break ties."""
    return F.expr(f"rint({quoted(score_col)} * {double_literal(SCORE_SCALE)})")


def to_significant_digits(value: Column, digits: int) -> Column:
    """Round to the given number of significant digits, for scores of any magnitude."""
    return F.format_string(f"%.{digits - 1}e", value).try_cast("double")


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def min_max_scale(col_name: str, low: float | None, high: float | None) -> str:
    """Build SQL that scales ``[low, high]`` to ``[0, 1]``. Null or a zero-width range gives 0."""
    if low == high:
        return "0D"
    return f"nvl(({quoted(col_name)} - {double_literal(low)}) / {double_literal(high - low)}, 0D)"


def standard_deviation(value: Column | str) -> Column:
    """Aggregate to the population standard deviation, exactly 0 when all values are equal."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))


def assign_fold(n_folds: int, *keys: str, seed: int = SEED) -> Column:
    """Assign a deterministic, pseudorandom cross-validation fold by hashing the seed and keys.

    MD5 is used because every engine has it, so the folds can be reproduced outside Spark.
    """
    hash_input = f"concat_ws(':', {seed}, {', '.join(map(quoted, keys))})"
    return F.expr(f"int(bigint(conv(left(md5({hash_input}), 8), 16, 10)) % {n_folds})")
