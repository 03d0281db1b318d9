"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema

from reelward.sources.schemas import SCHEMAS
from reelward.sql_specs import load_sql_spec

Record = Mapping[str, object] | Sequence[object]


def make_input_table(name: str, records: Iterable[Record]) -> pa.Table:
    """Build an input table from mappings or sequences in column order. Missing fields are null."""
    schema = to_arrow_schema(SCHEMAS[name])
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def write_inputs(input_dir: Path, **tables: Iterable[Record]) -> str:
    """Write every input table as Parquet. Omitted tables are written with no rows."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def simulate_interrupted_write(output_dir, *names):
    """Create the partial output that an interrupted write would leave behind."""
    for name in names:
        (output_dir / name / "_temporary").mkdir(parents=True)
        (output_dir / name / "part-00000.parquet").write_bytes(b"cut off")


def run_sql(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in an input directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in microseconds.

    Float columns come last in the sort key so that rounding errors do not disturb the order.
    """
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    sort_key_indices = sorted(range(len(columns)), key=is_float.__getitem__)
    rows = zip(*columns, strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_key_indices]
    )


def collect_by_key(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect rows into a dict by key, asserting uniqueness. Composite keys are tuples."""
    rows = df.collect()
    rows_by_key = {itemgetter(*keys)(row): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and small float differences."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_spec(actual: DataFrame, input_dir: str, spec_name: str) -> None:
    """Assert that the result matches the named SQL spec run against the input directory."""
    assert_same(actual, run_sql(input_dir, load_sql_spec(spec_name)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted and type(got) is type(wanted)
