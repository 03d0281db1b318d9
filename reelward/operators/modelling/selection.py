"""Feature selection by ANOVA F-value and by model-based feature importance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelward.functions.columns import to_columns, lookup_by_index
from reelward.functions.numbers import to_significant_digits
from reelward.operators.modelling.dataset import Dataset
from reelward.operators.ranking import top_k_per_group

# Default number of features selected by ANOVA.
N_BEST = 25


def anova_f(features_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Compute the one-way ANOVA ``f_value`` per trial and feature, with target values as classes.

    ``features_df`` has ``y``, ``feature`` and ``x`` and may omit zeros; ``targets_df`` has the
    ``y`` of every row. Constant features are dropped, and other features with zero within-class
    variance score null. Trials with fewer than two classes or one class per row return no rows.
    """
    class_sizes_df = targets_df.groupBy("trial", "y").agg(F.expr("count(*) AS size"))
    totals_df = class_sizes_df.groupBy("trial").agg(
        *to_columns("count(*) n_classes", "sum(size) n_rows")
    )
    stat_exprs = (
        "count(*) n",
        "avg(x) mean",
        "var_pop(x) variance",
        "min(x) low",
        "max(x) high",
    )
    ss_within = "n * variance + mean * mean * n * (size - n) / size"
    class_stats_df = (
        features_df.filter("x != 0")
        .groupBy("trial", "feature", "y")
        .agg(*to_columns(*stat_exprs))
        .join(class_sizes_df, ["trial", "y"])
        .join(totals_df, "trial")
        .selectExpr(
            "*",
            "sum(mean * n) OVER (PARTITION BY trial, feature) / n_rows AS overall_mean",
            f"if(low = high AND n = size, 0, {ss_within}) AS within",
        )
    )
    ss_zero_classes = "(n_rows - sum(size)) * pow(max(overall_mean), 2)"
    ss_between = (
        f"(sum(size * pow(mean * n / size - overall_mean, 2)) + {ss_zero_classes})"
    )
    f_value = f"try_divide({ss_between} * (n_rows - n_classes), sum(within) * (n_classes - 1))"
    has_variance = "sum(n) < n_rows OR min(low) < max(high)"
    return (
        class_stats_df.groupBy("trial", "feature", "n_classes", "n_rows")
        .agg(*to_columns(f"{f_value} AS f_value", f"{has_variance} AS varies"))
        .filter("varies AND 1 < n_classes AND n_classes < n_rows")
        .select("trial", "feature", "f_value")
    )


def rank_by_anova(scores_df: DataFrame, k: int = N_BEST) -> DataFrame:
    """Return each trial's top ``k`` features by ``f_value``, nulls (perfect separation) first."""
    order_by = [
        to_significant_digits(F.col("f_value"), 8).desc_nulls_first(),
        "feature",
    ]
    return top_k_per_group(scores_df, ["trial"], order_by, k)


def select_k_best(
    dataset: Dataset, held_out: Sequence[int | None], k: int = N_BEST
) -> list[list[int]]:
    """Return the top ``k`` feature indices for each held-out fold, scored on its training rows."""
    train_df = dataset.training_rows(dict(enumerate(held_out)))
    scores_df = anova_f(
        train_df.selectExpr("trial", "y", "explode(x) AS (feature, x)"), train_df
    )
    feature_name = lookup_by_index(dataset.names, "string", "feature")
    named_scores_df = scores_df.withColumns(
        {"position": F.col("feature"), "feature": feature_name}
    )
    top_features = rank_by_anova(named_scores_df, k).collect()
    return [
        sorted(row.position for row in top_features if row.trial == i)
        for i in range(len(held_out))
    ]


def select_important_features(
    weights: np.ndarray, threshold_factor: float
) -> list[int]:
    """Select features with at least ``threshold_factor`` times the mean importance in any model."""
    importances = np.abs(weights)
    meets_threshold = importances >= threshold_factor * importances.mean(
        axis=1, keepdims=True
    )
    return np.flatnonzero(meets_threshold.any(axis=0)).tolist()
