"""Read and write CSV with a header and RFC 4180 quoting, so that arbitrary text round-trips."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from reelward.functions.columns import quoted, text_literal
from reelward.operators.reshaping import conform_to_schema
from reelward.sources.tables import InputError, nan_as_null, require_columns

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INTEGER_PATTERN = text_literal(r"\A[+-]?\d++\z")
_NUMBER_PATTERN = text_literal(
    r"(?i)\A[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|inf(inity)?)\z"
)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write one CSV file per partition, overwriting any existing output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or folder. Empty fields, and NaN in declared numeric columns, become null.

    With a ``schema``, columns are matched by name and extra columns are ignored; a missing column,
    inconsistent headers across files or a type mismatch is an error. Without one, all columns are
    kept and ``infer_types`` determines their types in an extra pass.

    Multiline files are not splittable, so each is read by a single task. Pass ``multiline=False``
    when no field contains a line break to let Spark split large files.
    """

    def load(**options: object) -> DataFrame:
        return spark.read.csv(
            path, multiLine=multiline, mode="FAILFAST", **_CSV_OPTIONS, **options
        )

    try:
        raw_df = load(enforceSchema=False)
    except AnalysisException as error:
        raise InputError(f"cannot read CSV at {path}") from error
    if schema is None:
        return conform_to_schema(raw_df, infer_types(raw_df))
    require_columns(raw_df.columns, schema.names, f"the header of {path}")
    ordered_fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in raw_df.columns
    ]
    typed_df = load(schema=StructType(ordered_fields), enforceSchema=False)
    return nan_as_null(typed_df, schema.names)


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type (``bigint``, ``double`` or ``string``) for each string column.

    Spark's built-in schema inference also parses dates and trims text, which would alter values.
    """

    def build_type_rank_expr(column: str) -> str:
        return f"""max(CASE
            WHEN {column} RLIKE {_INTEGER_PATTERN} AND try_cast({column} AS bigint) IS NOT NULL THEN 1
            WHEN {column} RLIKE {_NUMBER_PATTERN} THEN 2
            WHEN {column} IS NOT NULL THEN 3 END)"""

    ranks = df.selectExpr(
        *[build_type_rank_expr(quoted(name)) for name in df.columns]
    ).first()
    type_by_rank = {1: "bigint", 2: "double"}
    return {
        name: type_by_rank.get(rank, "string") for name, rank in zip(df.columns, ranks)
    }
