"""Tests for a task's peak memory when evaluating many trees on a batch of rows."""

import tracemalloc

import numpy as np
from reelward.operators.modelling.matrices import FeatureMatrix

ROWS = FeatureMatrix(
    np.zeros((0, 10_000)), np.indices((40, 10_000), np.int32)[0], n_flags=41
)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_one_hot_lookup_does_not_copy_features_per_tree():
    rows = np.tile(np.arange(10_000), 100)
    columns = np.arange(1_000_000) % 41
    values, peak_bytes = measure_peak_memory(lambda: ROWS.values(rows, columns))
    assert np.array_equal(values, columns < 40) and peak_bytes < 40_000_000
