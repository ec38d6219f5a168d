"""Row filters and simple profiles used across the flows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.functions.documents import is_json_array


def require_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every listed column is non-NULL."""
    return df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def missing_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where any listed column is NULL."""
    return df.filter(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))


def null_profile(df: DataFrame, column: str) -> DataFrame:
    """All rows, rows with a value and rows without, in one aggregate."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(column).alias("with_value"),
        F.count_if(F.col(column).isNull()).alias("without_value"),
    )


def value_range(df: DataFrame, column: str) -> DataFrame:
    """Smallest and largest non-NULL value of a column."""
    return df.agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"))


def json_array_rows(df: DataFrame, column: str, element_type: str = "map<string,string>",
                    keep: list[str] | None = None) -> DataFrame:
    """One row per element of a JSON array held as text, with its position.

    Text that is not a JSON array (an object, a scalar, broken or empty
    text) gives no rows.
    """
    arrays = df.filter(is_json_array(column))
    elements = F.from_json(F.col(column), f"array<{element_type}>")
    return arrays.select(*(keep or []), F.posexplode(elements).alias("pos", "element")).withColumn(
        "pos", F.col("pos").cast("int")
    )
