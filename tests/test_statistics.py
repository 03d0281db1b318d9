"""Tests for descriptive statistics against NumPy and pandas, and for sketch error bounds."""

import numpy as np
import pandas as pd
import pytest

from reelward.operators.reshaping import capitalize_columns
from reelward.plans.hospital.checkups import MEASURES
from reelward.plans.hospital.cohorts import COHORT_YEARS
from reelward.plans.hospital.quality import approx_measure_quantiles
from reelward.plans.inventory import approx_column_cardinality
from reelward.sources.schemas import HOSPITAL_TABLES, MOVIE_TABLES
from reelward.sources.tables import create_small_dataframe
from tests.support import collect_by_key

GROUPS = {
    "skewed": [*np.random.default_rng(2).lognormal(size=300).round(2), *[1.0] * 150],
    "flat": [4.0] * 3,
    "single": [-2.0],
    "pair": [0.0, 10.0],
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [(name, value) for name, group in GROUPS.items() for value in [*group, None]]
    return create_small_dataframe(
        spark, [*rows, ("unmeasured", None)], "name string, x double"
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark, large_dir):
    checkups = pd.read_parquet(
        f"{large_dir}/checkups.parquet", columns=["yr", *MEASURES]
    )
    estimates = collect_by_key(
        approx_measure_quantiles(spark, large_dir), "cohort", "measure", "pct"
    )
    assert len(estimates) == 2 * len(MEASURES) * 5
    for (cohort, measure, pct), row in estimates.items():
        non_null = checkups.loc[
            checkups.yr.isin(COHORT_YEARS[cohort]), measure
        ].dropna()
        min_rank = (non_null < row.estimate).sum() + 1
        max_rank = (non_null <= row.estimate).sum()
        tolerance = 0.001 * len(non_null) + 1
        assert row.n_values == len(non_null)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= pct / 100 * len(non_null)
            <= max_rank + tolerance
        )


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir", "empty_dir"])
def test_approximate_cardinality_is_within_five_percent(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    estimates = collect_by_key(
        approx_column_cardinality(spark, input_dir), "table_name", "column_name"
    )
    for table in (*MOVIE_TABLES, *HOSPITAL_TABLES):
        for column_name, series in pd.read_parquet(
            f"{input_dir}/{table}.parquet"
        ).items():
            row = estimates.pop((table, column_name))
            assert row.n_filled == series.count()
            assert row.approx_distinct == pytest.approx(series.nunique(), rel=0.05)
    assert not estimates


def test_capitalize_columns_rejects_name_collisions(spark):
    capitalized = capitalize_columns(spark.sql("SELECT 1 AS `ÁREA m2`, 2 AS b_C"))
    assert capitalized.columns == ["Área m2", "B_c"]
    with pytest.raises(ValueError, match="Age"):
        capitalize_columns(spark.sql("SELECT 1 AS age, 2 AS AGE"))
