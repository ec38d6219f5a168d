"""Readers: files, catalog tables, JDBC, HTTP responses and object listings."""

from riverbank.sources.files import (
    read_csv,
    read_json_documents,
    read_parquet,
    read_source,
    read_table,
    source_path,
)
from riverbank.sources.http import UrllibTransport, fetch_json

__all__ = [
    "UrllibTransport",
    "fetch_json",
    "read_csv",
    "read_json_documents",
    "read_parquet",
    "read_source",
    "read_table",
    "source_path",
]
