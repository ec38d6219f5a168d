"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = "[ \\x09-\\x0D]+"
#: Separators of normalised words: every ASCII character but digits and lower-case letters.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row.

    A column that a lambda refers to may otherwise be computed again for
    every element the lambda visits.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column, separators: str) -> Column:
    """The non-empty parts of ``text`` between separators; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def covered(starts: Column, width: int | Column) -> Column:
    """Size of the union of ``[start, start + width)`` over ascending distinct starts."""
    width = F.lit(width) if isinstance(width, int) else width
    return let(starts, lambda s: F.aggregate(
        F.zip_with(s, F.slice(s, 2, F.greatest(F.size(s), F.lit(1))),
                   lambda here, after: F.least(width, F.coalesce(after - here, width))),
        F.lit(0).cast("long"), lambda total, part: total + part))


def broadcast_within(small: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``small`` for broadcasting only if it has at most ``max_rows`` rows.

    A larger table keeps no hint: Spark then joins by shuffling both sides.
    """
    return F.broadcast(small) if small.limit(max_rows + 1).count() <= max_rows else small
