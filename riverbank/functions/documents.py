"""Strict reading of JSON held as text.

Spark's own readers accept single quotes, text after the document, and
numbers where text is declared.  Here a text counts only if all of it is one
standard JSON document, and a field only if it has the declared type.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbank.functions.columns import as_col

#: Ends every parsed text; new in each process, so that no text can hold it.
END = uuid.uuid4().hex
#: Declared type -> types, as a document has them, that it accepts.
ACCEPTED = {"string": "STRING", "double": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)", "int": "BIGINT", "boolean": "BOOLEAN"}


def json_document(text) -> Column:
    """The JSON value that a text holds, as a variant; NULL for anything else.

    The text is parsed as the first of two elements of an array.  If it is
    cut off or goes on after its value, the second one is not where it should
    be.  An object that repeats a name counts as broken.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), as_col(text), F.lit(f',"{END}"]')))
    return F.when(F.try_variant_get(framed, "$[1]", "string") == END, F.try_variant_get(framed, "$[0]", "variant"))


def json_field(document, path: str, kind: str) -> Column:
    """A field of a document, such as ``$.value.humidity``; NULL if it is missing or not of type ``kind``.

    ``kind`` is ``string``, ``double``, ``int`` or ``boolean``.  A number with
    a fraction is no ``int``, and a quoted number no number.
    """
    value = F.try_variant_get(as_col(document), path, "variant")
    return F.when(F.schema_of_variant(value).rlike(f"^{ACCEPTED[kind]}$"), F.try_variant_get(value, "$", kind))


def is_valid_json(text) -> Column:
    """True when the text is exactly one JSON value of any kind; false for NULL."""
    return json_document(text).isNotNull()


def is_json_object(text) -> Column:
    """True when the text is exactly one JSON object; false for NULL."""
    return as_col(text).rlike(r"^\s*\{") & is_valid_json(text)


def is_json_array(text) -> Column:
    """True when the text is exactly one JSON array; false for NULL."""
    return as_col(text).rlike(r"^\s*\[") & is_valid_json(text)
