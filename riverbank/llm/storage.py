"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverbank.session import run_dir


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as Parquet to the shared folder and read them back.

    Later steps then start from the files: a lost executor costs its own
    tasks, not everything that led to the table.
    """
    path = run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
