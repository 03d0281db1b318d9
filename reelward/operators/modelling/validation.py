"""Cross-validation folds and error metrics shared by the regression models and recommenders."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_usable_folds(df: DataFrame, fold_column: str) -> list[int]:
    """Return the folds that give non-empty training and test sets."""
    folds = sorted(fold for (fold,) in df.select(fold_column).distinct().collect())
    return folds if len(folds) > 1 else []


def split_fold(
    df: DataFrame, fold_column: str, fold: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training and test DataFrames, holding out ``fold`` as the test set."""
    return df.filter(f"{fold_column} != {fold}"), df.filter(f"{fold_column} = {fold}")


def error_metrics(actual: str, predicted: str) -> list[Column]:
    """Return aggregates for ``rmse``, ``mae`` and ``mape`` (a fraction, not a percentage)."""
    abs_error = f"abs({actual} - {predicted})"
    return [
        F.expr(f"sqrt(avg({abs_error} * {abs_error})) AS rmse"),
        F.expr(f"avg({abs_error}) AS mae"),
        F.expr(
            f"avg({abs_error} / greatest(abs({actual}), {sys.float_info.epsilon})) AS mape"
        ),
    ]
