"""Feature encoding: min-max scaling, numeric passthrough and one-hot encoding."""

from __future__ import annotations

import zlib
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelward.functions.columns import (
    array_literal,
    typed_array_sql,
    quoted,
    text_literal,
)
from reelward.functions.numbers import min_max_scale
from reelward.operators.profiling import distinct_values
from reelward.session import run_concurrently
from reelward.sources.tables import read_json_document, write_json_document
from reelward.sources.workspace import collect_bounded

# Every model has a weight per one-hot flag, so higher-cardinality columns cannot be categorical.
MAX_FLAGS = 100_000
_NO_FLAG = -1

Ranges = Mapping[str, Sequence[float | None]]


@dataclass(frozen=True)
class FeatureSpec:
    """The input columns to use as features, grouped by encoding.

    Attributes:
        scaled: Numeric columns to min-max scale to [0, 1]. Null becomes 0.
        plain: Numeric columns to pass through unscaled. Null becomes 0.
        categorical: Columns to one-hot encode as ``column=value`` flags. Null sets no flag.
    """

    scaled: Sequence[str]
    plain: Sequence[str]
    categorical: Sequence[str]

    @property
    def columns(self) -> list[str]:
        """The names of all input columns."""
        return [*self.scaled, *self.plain, *self.categorical]

    def within(self, available: Collection[str]) -> FeatureSpec:
        """Return a copy of this spec restricted to the available columns."""
        groups = (self.scaled, self.plain, self.categorical)
        return FeatureSpec(
            *([name for name in names if name in available] for names in groups)
        )

    def ranges(self, df: DataFrame) -> Ranges:
        """Compute the minimum and maximum of each scaled column."""
        bound_exprs = [
            f"array(min({name}), max({name}))" for name in map(quoted, self.scaled)
        ]
        bounds = df.selectExpr(*bound_exprs).first() if bound_exprs else []
        return dict(zip(self.scaled, bounds, strict=True))

    def numbers(self, ranges: Ranges) -> list[str]:
        """Return SQL expressions for the numeric features, scaled first and then unscaled."""
        scaled_exprs = [min_max_scale(name, *ranges[name]) for name in self.scaled]
        return scaled_exprs + [
            f"nvl(double({quoted(name)}), 0D)" for name in self.plain
        ]


def to_long_features(
    df: DataFrame, spec: FeatureSpec, keep: Sequence[str]
) -> DataFrame:
    """Unpivot to the ``keep`` columns, ``feature`` and its value ``x``, omitting zero flags.

    The long format needs no category vocabulary, so it works at any cardinality.
    """
    name_exprs = [text_literal(name) for name in (*spec.scaled, *spec.plain)]
    name_exprs += [
        f"concat({text_literal(name + '=')}, {quoted(name)})"
        for name in spec.categorical
    ]
    value_exprs = spec.numbers(spec.ranges(df)) + ["1D"] * len(spec.categorical)
    pairs_expr = f"arrays_zip({typed_array_sql(name_exprs, 'string')}, {typed_array_sql(value_exprs, 'double')})"
    return df.selectExpr(*keep, f"inline({pairs_expr}) AS (feature, x)").dropna(
        subset="feature"
    )


@dataclass(frozen=True)
class Encoder:
    """A feature encoder with scaling ranges and categories fitted on a training DataFrame.

    Values outside the fitted range are scaled without clipping. Unseen categories set no flag.
    """

    spec: FeatureSpec
    ranges: Ranges
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> Encoder:
        """Fit the scaling ranges and collect the categories in code point order."""
        categories_df = distinct_values(df, spec.categorical).dropna()
        ranges, category_rows = run_concurrently(
            df.sparkSession,
            lambda: spec.ranges(df),
            lambda: collect_bounded(categories_df, MAX_FLAGS, "categories"),
        )
        categories: dict[str, list[str]] = {name: [] for name in spec.categorical}
        for name, value in sorted(category_rows):
            categories[name].append(value)
        return cls(spec, ranges, categories)

    @property
    def sources(self) -> dict[str, str]:
        """A mapping from feature name to source column, in feature index order."""
        numeric_sources = {name: name for name in (*self.spec.scaled, *self.spec.plain)}
        flag_sources = {
            f"{name}={value}": name
            for name, values in self.categories.items()
            for value in values
        }
        return numeric_sources | flag_sources

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``x``, a sparse map from feature index to value that omits only zero flags."""
        numeric_exprs = self.spec.numbers(self.ranges)
        index_exprs = [str(index) for index in range(len(numeric_exprs))]
        # Spark map lookups are linear scans, so hash each column's categories into small buckets.
        buckets: list[dict[str, int]] = []
        index_counter = count(len(numeric_exprs))
        for name, values in self.categories.items():
            column_buckets: list[dict[str, int]] = [
                {} for _ in range(len(values) // 2 + 1)
            ]
            for value in values:
                column_buckets[zlib.crc32(value.encode()) % len(column_buckets)][
                    value
                ] = next(index_counter)
            key_expr = f"string({quoted(name)})"
            bucket_expr = f"_categories[int({len(buckets)} + crc32({key_expr}) % {len(column_buckets)})]"
            index_exprs.append(f"coalesce({bucket_expr}[{key_expr}], {_NO_FLAG})")
            buckets += column_buckets
        ones_expr = f"array_repeat(1D, size(x) - {len(numeric_exprs)})"
        return (
            df.withColumn("_categories", array_literal(buckets, "map<string, int>"))
            .withColumn(
                "x",
                F.expr(
                    f"array_remove({typed_array_sql(index_exprs, 'int')}, {_NO_FLAG})"
                ),
            )
            .withColumn(
                "x",
                F.expr(
                    f"map_from_arrays(x, {typed_array_sql(numeric_exprs, 'double')} || {ones_expr})"
                ),
            )
            .drop("_categories")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the encoder as JSON in the model directory."""
        write_json_document(spark, asdict(self), model_dir, "encoder")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Encoder:
        """Load the encoder from the model directory."""
        state = read_json_document(spark, model_dir, "encoder")
        return cls(FeatureSpec(**state["spec"]), state["ranges"], state["categories"])
