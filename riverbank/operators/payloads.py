"""Which fields JSON documents hold: a profile that shows new fields and changed types."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def refuse(constant: str) -> None:
    """Python also reads NaN and Infinity, which are no JSON."""
    raise ValueError(constant)


def fields_of(text: str | None) -> list[tuple[str, str, int]] | None:
    """Path, type and number of all values in a document; None if the text is not exactly one.

    Paths join field names with ``.`` and add ``[]`` for each array entered.
    Documents nested deeper than Python can read (a thousand levels and more)
    count as broken.
    """
    try:
        document = json.loads(text or "", parse_int=float, parse_constant=refuse)
    except (ValueError, RecursionError):
        return None
    found, open_values = Counter(), [("", document)]
    while open_values:
        path, value = open_values.pop()
        found[path, TYPES[type(value)]] += 1
        if isinstance(value, dict):
            open_values += [(f"{path}.{name}" if path else name, inner) for name, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{path}[]", inner) for inner in value]
    # Half of a surrogate pair can be written in JSON, but not stored as text.
    return [(path.encode(errors="replace").decode(), kind, n) for (path, kind), n in found.items()]


def document_fields(text: str) -> Column:
    """The fields of each document in a text column, counted in the document."""
    @F.pandas_udf("array<struct<path: string, type: string, occurrences: long>>")
    def fields(texts: pd.Series) -> pd.Series:
        return texts.map(fields_of)

    return fields(F.col(text))


def payload_fields(replies: DataFrame) -> DataFrame:
    """Every field that successful replies hold, per endpoint, path and type.

    ``documents`` counts the replies with such a value and ``occurrences`` the
    values; the first and last time are those of the replies.  Bodies that are
    missing, or not exactly one JSON document, are left out.  Each document is
    reduced to its distinct fields before anything is shuffled.
    """
    fields = replies.where("status = 200 and body is not null").select(
        "endpoint", "fetched_at", F.explode(document_fields("body")).alias("field"))
    return fields.groupBy("endpoint", "field.path", "field.type").agg(
        F.count("*").alias("documents"), F.sum("field.occurrences").alias("occurrences"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
