"""Batch readers for files and catalog tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def source_path(source_dir: str, name: str) -> str:
    """Location of a named raw table stored as Parquet under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_parquet_if_any(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder that may not exist yet; without it there are no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table of a landing folder by name."""
    return read_parquet(spark, source_path(source_dir, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
             header: bool = True, multiline: bool = False) -> DataFrame:
    """Read delimited text under a declared schema.

    Columns bind by position.  A cell that does not fit its type becomes
    NULL (permissive mode) instead of failing the read, and empty cells read
    as NULL.  Keep ``multiline`` off unless quoted cells hold line breaks:
    it stops Spark from splitting large files across tasks.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("multiLine", multiline)
        .csv(path)
    )


def read_json_documents(spark: SparkSession, path: str, schema: StructType | str,
                        multiline: bool = True, options: dict[str, str] | None = None) -> DataFrame:
    """Read JSON under a (possibly partial) nested schema.

    Undeclared fields are ignored.  ``multiline=True`` suits one
    pretty-printed document per file (only the first document of a file is
    read); use ``multiline=False`` for JSON Lines, one record per line.
    """
    return spark.read.schema(schema).option("multiLine", multiline).options(**(options or {})).json(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view by name."""
    return spark.table(name)
