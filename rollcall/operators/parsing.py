"""Add parsed columns while ensuring each row is parsed only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rollcall.functions.json_text import array_elements, parse_array, parse_document


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown so an expensive expression is evaluated once.

    Spark pushes a filter below a plain projection by inlining the projected expression into every condition. It can't
    push one below a generator, so exploding a one-element array keeps a single evaluation per row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_parsed_json(df: DataFrame, json_col: Column) -> DataFrame:
    """Parse `json_col` into a `document` column."""
    _allow_duplicate_keys(df)
    return with_column_no_pushdown(df, "document", parse_document(json_col))


def with_parsed_json_array(
    df: DataFrame, name: str, json_col: Column, element_type: DataType
) -> DataFrame:
    """Parse `json_col` into an array column, which is null if the input is not a JSON array."""
    _allow_duplicate_keys(df)
    return with_column_no_pushdown(
        with_column_no_pushdown(df, name, parse_array(json_col, element_type)),
        name,
        array_elements(F.col(name)),
    )


def _allow_duplicate_keys(df: DataFrame) -> None:
    """Keep the last value of a duplicate JSON key, as `from_json` does. For variants this is a session-level config."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
