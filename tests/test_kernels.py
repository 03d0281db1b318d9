"""Properties of the array helpers that run inside tasks, on generated inputs."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays as matrices

from reelward.operators.collaborative.kernels import arrays

deterministic_settings = settings(derandomize=True, database=None, deadline=None)
small_int_lists = st.lists(st.integers(0, 5), max_size=30)


def small_matrices(n_columns):
    shapes = st.tuples(st.integers(1, 40), st.just(n_columns))
    return matrices(np.int64, shapes, elements=st.integers(0, 3), fill=st.nothing())


@deterministic_settings
@given(small_int_lists, small_int_lists.map(sorted))
def test_a_sorted_join_finds_every_match(wanted, ordered):
    found = zip(
        *arrays.join_sorted(np.array(wanted, int), np.array(ordered, int)), strict=True
    )
    assert list(found) == [
        (i, j)
        for i, left in enumerate(wanted)
        for j, right in enumerate(ordered)
        if left == right
    ]


@deterministic_settings
@given(small_matrices(2), st.integers(1, 6))
def test_the_first_of_each_group_are_found(rows, k):
    group, score = rows.T
    ranked = np.argsort(score, kind="stable")
    expected = sorted(
        row for each in set(group) for row in ranked[group[ranked] == each][:k]
    )
    found = arrays.top_k_mask(group, [score, np.arange(len(rows))], k)
    assert list(np.flatnonzero(found)) == expected
