"""Tests for encoding, feature selection and regression on small tables with a known signal."""

from dataclasses import replace

import numpy as np
import pytest

from reelward.operators.modelling.dataset import Dataset
from reelward.operators.modelling.encoding import Encoder, FeatureSpec
from reelward.operators.modelling.selection import (
    select_important_features,
    select_k_best,
)
from reelward.sources.tables import create_small_dataframe
from tests.support import collect_by_key

SPEC = FeatureSpec(["dose", "noise", "flat"], ["shift"], ["ward"])
SCHEMA = "id long, fold int, y double, dose double, noise double, flat double, shift int, ward string"


@pytest.fixture(scope="module")
def data(spark):
    """The target depends on ``dose``, ``shift`` and one ward. Only fold 0 has the highest doses."""
    rng = np.random.default_rng(5)
    rows = []
    for row_id in range(400):
        dose = float(rng.integers(12 if row_id % 4 == 0 else 9))
        shift = int(rng.integers(-2, 3))
        ward = ["a", "b", "c", None][rng.integers(4)]
        y = dose + 6 * (ward == "b") + 3 * (shift < 0) + rng.normal()
        rows.append(
            (row_id, row_id % 4, y, dose, float(rng.integers(8)), 7.0, shift, ward)
        )
    df = create_small_dataframe(spark, rows, SCHEMA)
    return Dataset.encode(df, Encoder.fit(df, SPEC), "id", "y", "fold")


@pytest.fixture(scope="module")
def continuous(spark):
    """Continuous features, one long-tailed. A third of the rows have identical feature values."""
    rng = np.random.default_rng(8)
    rows = []
    for row_id in range(600):
        features = (
            rng.lognormal(0, 2),
            rng.normal(),
            7.0,
            row_id % 2,
            "abc"[row_id % 7 % 3],
        )
        features = features if row_id % 3 else (1.0, 0.0, 7.0, 0, "a")
        y = np.log(features[0]) + np.sin(3 * features[1]) + rng.normal()
        rows.append((row_id, row_id % 4, y, *features))
    df = create_small_dataframe(spark, rows, SCHEMA)
    return Dataset.encode(df, Encoder.fit(df, SPEC), "id", "y", "fold")


def arrays(dataset):
    """Return the features, target and folds as NumPy arrays sorted by id."""
    rows = sorted(dataset.rows.collect())
    x = np.array(
        [[row.x.get(index, 0.0) for index in dataset.features] for row in rows]
    )
    return x, np.array([row.y for row in rows]), np.array([row.fold for row in rows])


def collect_predictions(model, dataset, trial=0):
    rows_by_id = collect_by_key(
        model.predict(dataset.rows.selectExpr("*", f"{trial} AS trial")), "id"
    )
    return np.array([rows_by_id[row_id].prediction for row_id in sorted(rows_by_id)])


def fit_exhaustive_tree(x, y, depth):
    """Return the fitted values of a regression tree built by exhaustive split search."""
    split_masks = [
        values >= threshold for values in x.T for threshold in np.unique(values)[1:]
    ]
    fitted = np.full(len(y), y.mean())
    if depth and split_masks:
        best_split = min(
            split_masks,
            key=lambda mask: sum(y[s].var() * s.sum() for s in (mask, ~mask)),
        )
        for mask in (best_split, ~best_split):
            fitted[mask] = fit_exhaustive_tree(x[mask], y[mask], depth - 1)
    return fitted


def test_encoder_round_trips_and_handles_unseen_values(spark, tmp_path):
    schema = "`a b` double, yr int, `it's` string"
    train_df = create_small_dataframe(
        spark, [(2.0, 2017, "é"), (6.0, 2018, "Z"), (None, None, None)], schema
    )
    Encoder.fit(train_df, FeatureSpec(["a b"], ["yr"], ["it's"])).save(
        spark, str(tmp_path)
    )
    encoder = Encoder.load(spark, str(tmp_path))
    assert list(encoder.sources) == ["a b", "yr", "it's=Z", "it's=é"]
    unseen_df = create_small_dataframe(
        spark, [(10.0, 2021, "é"), (0.0, 2022, "z"), (None, None, None)], schema
    )
    assert [row.x for row in encoder.transform(unseen_df).collect()] == [
        {0: 2.0, 1: 2021.0, 3: 1.0},
        {0: -0.5, 1: 2022.0},
        {0: 0.0, 1: 0.0},
    ]


def test_anova_ranks_features_on_training_rows_of_each_fold(data):
    binned_data = replace(
        data, rows=data.rows.selectExpr("id", "fold", "rint(y / 5) AS y", "x")
    )
    x, y, fold = arrays(binned_data)

    def get_top_features(train_mask):
        groups = [x[train_mask & (y == label)] for label in np.unique(y[train_mask])]
        ss_within = sum(group.var(axis=0) * len(group) for group in groups)
        ratio = x[train_mask].var(axis=0) / np.where(ss_within > 0, ss_within, np.inf)
        return sorted(np.argsort(-ratio)[:4])

    assert select_k_best(binned_data, [0, 3, None], k=4) == [
        get_top_features(fold != holdout) for holdout in (0, 3, -1)
    ]


def test_feature_is_selected_if_it_meets_threshold_in_any_model():
    weights = np.array([[-6.0, 1.0, 1.0, 0.0], [0.0, 0.25, 0.75, 0.0]])
    assert select_important_features(weights, 1) == [0, 1, 2]
    assert select_important_features(weights, 3) == [0, 2]


def test_each_batch_is_serialized_to_python_as_one_record(data, monkeypatch):
    to_rdd, row_counts = type(data.rows).rdd.func, []
    rdd_spy = property(lambda df: row_counts.append(df.count()) or to_rdd(df))
    monkeypatch.setattr(type(data.rows), "rdd", rdd_spy)
    ids, folds, y, matrices = zip(*data.arrays().collect())
    assert row_counts == [2]
    order, (x, *expected_arrays) = np.argsort(np.concatenate(ids)), arrays(data)
    numeric_features = np.hstack([numeric for numeric, _, _ in matrices])
    assert np.array_equal(numeric_features.T[order], x[:, : data.n_numbers])
    for actual, expected in zip((y, folds), expected_arrays):
        assert np.concatenate(actual)[order] == pytest.approx(expected, abs=1e-6)
