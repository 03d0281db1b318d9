"""Column profiling. Each profile processes all columns of a DataFrame in the same pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reelward.functions.columns import typed_array_sql, quoted, text_literal
from reelward.operators.ranking import add_row_number
from reelward.sources.tables import create_small_dataframe

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def get_string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def column_profile(
    rows: DataFrame, by: Sequence[str] = (), markers: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per group and column, with the column's position, data type and counts.

    The output has the ``by`` columns, ``column_name``, ``column_no``, ``data_type``, ``n_rows``,
    ``n_filled``, ``n_null`` and ``n_marker``, which counts the column's sentinel from ``markers``.
    """
    dtypes, markers = {
        name: dtype for name, dtype in rows.dtypes if name not in by
    }, markers or {}
    non_null_counts = [f"count({quoted(name)})" for name in dtypes]
    marker_counts = [
        (
            f"count_if({quoted(name)} = {text_literal(markers[name])})"
            if name in markers
            else "0"
        )
        for name in dtypes
    ]
    totals_df = rows.groupBy(*by).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"{typed_array_sql(non_null_counts, 'long')} AS filled"),
        F.expr(f"{typed_array_sql(marker_counts, 'long')} AS marked"),
    )
    return totals_df.selectExpr(
        "*", "posexplode(filled) AS (position, n_filled)"
    ).selectExpr(
        *by,
        f"{_string_array_literal(dtypes)}[position] AS column_name",
        "position + 1 AS column_no",
        f"{_string_array_literal(dtypes.values())}[position] AS data_type",
        "n_rows",
        "n_filled",
        "n_rows - n_filled AS n_null",
        "marked[position] AS n_marker",
    )


def unpivot_as_strings(
    rows: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns into ``column_name`` and ``cell``, the value cast to string."""
    dtypes = dict(rows.dtypes)
    # Adding zero normalizes -0.0 to 0.0, so equal numbers produce equal strings.
    value_exprs = (
        f"string({quoted(name)}{' + 0D' * (dtypes[name] == 'double')})"
        for name in names
    )
    exploded_df = rows.selectExpr(
        *by, f"posexplode({typed_array_sql(value_exprs, 'string')}) AS (position, cell)"
    )
    return exploded_df.selectExpr(
        *by, f"{_string_array_literal(names)}[position] AS column_name", "cell"
    )


def distinct_values(
    rows: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct values of each named column, including null."""
    return unpivot_as_strings(rows, names, by).distinct()


def value_counts(
    rows: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each named column's non-null values as ``n_rows``, ranked by descending frequency."""
    keys = [*by, "column_name"]
    values_df = unpivot_as_strings(rows, names, by).dropna()
    counts_df = values_df.groupBy(*keys, "cell").agg(F.expr("count(*) AS n_rows"))
    return add_row_number(counts_df, keys, [F.desc("n_rows"), "cell"], "rank_no")


def typed_value_counts(rows: DataFrame) -> DataFrame:
    """Count the occurrences of each value in every column as ``n_rows``, including null.

    Floating-point values go in ``reading``; all other values go in ``cell`` as strings.
    """
    struct_exprs = [
        (
            f"struct({text_literal(name)}, string(NULL), double({quoted(name)}))"
            if dtype in ("double", "float")
            else f"struct({text_literal(name)}, string({quoted(name)}), double(NULL))"
        )
        for name, dtype in rows.dtypes
    ]
    return (
        rows.selectExpr(
            f"inline(array({', '.join(struct_exprs)})) AS (column_name, cell, reading)"
        )
        .groupBy("column_name", "cell", "reading")
        .agg(F.expr("count(*) AS n_rows"))
    )


def range_profile(rows: DataFrame) -> DataFrame:
    """Return the ``column_profile`` with ``min_value`` and ``max_value`` for numeric columns."""
    numeric_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    range_exprs = [
        f"struct({text_literal(name)}, double(min({quoted(name)})), double(max({quoted(name)})))"
        for name in numeric_columns
    ]
    range_schema = "struct<column_name: string, min_value: double, max_value: double>"
    ranges_df = rows.agg(
        F.expr(f"{typed_array_sql(range_exprs, range_schema)} AS ranges")
    ).selectExpr("inline(ranges)")
    return column_profile(rows).join(ranges_df, "column_name", "left")


def approximate_cardinality(rows: DataFrame) -> DataFrame:
    """Return each column's exact ``n_filled`` and a HyperLogLog estimate, ``approx_distinct``."""

    def build_summary_expr(name: str) -> str:
        column = quoted(name)
        sketch_expr = (
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_SKETCH_BITS})"
        )
        return f"struct({text_literal(name)}, count({column}), hll_sketch_estimate({sketch_expr}))"

    summaries_df = rows.selectExpr(
        f"array({', '.join(map(build_summary_expr, rows.columns))}) AS summaries"
    )
    return summaries_df.selectExpr(
        "inline(summaries) AS (column_name, n_filled, approx_distinct)"
    )


def content_profile(rows: DataFrame) -> DataFrame:
    """Compute per-column reconciliation metrics to detect lost or altered values in a table copy.

    The metrics are ``n_rows``, ``n_filled``, exact ``n_distinct`` and, for strings, ``n_chars``.
    """
    metrics_df = (
        unpivot_as_strings(rows, rows.columns)
        .groupBy("column_name", "cell")
        .count()
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(nvl2(cell, count, 0)) AS n_filled"),
            F.expr("count(cell) AS n_distinct"),
            F.expr("sum(length(cell) * count) AS n_chars"),
        )
    )
    return (
        create_small_dataframe(
            rows.sparkSession, rows.dtypes, "column_name string, data_type string"
        )
        .join(metrics_df, "column_name", "left")
        .fillna(0)
        .withColumn("n_chars", F.expr("if(data_type = 'string', n_chars, NULL)"))
        .drop("data_type")
    )


def _string_array_literal(values: Iterable[str]) -> str:
    return typed_array_sql(map(text_literal, values), "string")
