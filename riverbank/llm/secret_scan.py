"""Secret scans: fixed patterns, and strings too new to be words or code.

A candidate near a sensitive word is compressed together with its
surroundings, after a list of ordinary identifiers.  The bytes it adds tell how
much of it is new: names and phrases cost little, keys and passwords cost
nearly their full length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in their order of rank: (kind, pattern, group whose length counts, least length).
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    # Runs of this length only: shorter ones are dropped anyway.
    ("hex", re.compile("[0-9a-f]{24,}"), 0, 24),
)
KINDS = ("assign", "access", "hex", "novel")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
SENSITIVE = "passw|secret|token|key|auth|bearer|credential|private|signature"
SENSITIVE_WORD = re.compile(SENSITIVE, re.IGNORECASE | re.ASCII)
LEAST_CHARS, LEAST_ASSIGNED_CHARS = 16, 8
LONG = f"[A-Za-z0-9+/_=.-]{{{LEAST_CHARS},}}"
#: A long string that goes on in the next lines, as in key files; the breaks may be written out as in JSON.
WRAPPED = r"[A-Za-z0-9+/]{40,}(?:(?:\\r|\r)?(?:\\n|\n)[ \t]*[A-Za-z0-9+/=]+(?=[\s\\\"']|$))+"
LONG_STRING = re.compile(f"{WRAPPED}|{LONG}")
#: What bears on the search, in the order of the text: candidates, and sensitive words outside them.
PARTS = re.compile(f"({WRAPPED}|[A-Za-z0-9+/_=.-]{{{LEAST_ASSIGNED_CHARS},}})|(?i:{SENSITIVE})", re.ASCII)
#: A sensitive name and its assignment, whose value may stand on the next line.
ASSIGNED = re.compile(f"(?:{SENSITIVE})[\\w-]*[\"']?\\s*[:=]\\s*(?:[|>]-?\\s*)?[\"']?$", re.IGNORECASE | re.ASCII)
#: So many characters may lie between a sensitive word and a candidate, other long candidates not counted.
REACH = 80
#: Identifiers and words that often stand where a secret could; they are compressed before every candidate.
ORDINARY = (
    "username password token secret api_key access_key private_key client_id client_secret session cookie "
    "authorization authentication bearer credentials signature certificate encryption decrypt environment variable "
    "config settings default example placeholder change_me your_token_here getElementById toString addEventListener "
    "process.env os.environ import return function class public static void const string integer boolean null true false "
    "https://www.example.com/index.html application/json text/plain charset=utf-8 0123456789 abcdefghijklmnopqrstuvwxyz "
    "configuration-service deployment-pipeline production-environment internal-directory external-database "
    "management-interface application-server local-network user-account system-message request-response information "
    "development international organization responsibility implementation performance documentation communication "
    "transaction registration notification administrator distribution requirement available different important following "
    "together something government university technology src/main/java/org/project/controller/Utils.java "
    "docs/guide/getting-started.html README.md test_module.py node_modules "
)
CONTEXT = 120
#: Share of a candidate's length that it must add to the compressed text.  Random letters and digits add over 0.7,
#: names and words mostly under 0.5.
LEAST_NEW = 0.6
SPANS = "array<struct<kind:string,start:int,end:int>>"


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns: kind, start and end."""
    lower = text.lower()
    found = []
    for kind, pattern, group, least in PATTERNS:
        if kind == "assign" and not any(word in lower for word in ASSIGN_WORDS):
            continue
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def is_mixed(value: str) -> bool:
    """Whether a string holds both letters and digits."""
    return any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def novel_spans(text: str, compressor: zstandard.ZstdCompressor) -> list[tuple[str, int, int]]:
    """Strings near a sensitive word that compress hardly at all, on the same line or the next ones.

    Several secrets may follow one sensitive word, so the reach starts anew
    at the end of each.  Strings under 16 characters are too short to judge by
    their size alone: they also need a sensitive name that they are assigned
    to, and both letters and digits.
    """
    if not SENSITIVE_WORD.search(text):
        return []
    # Without the long strings, so that a secret which occurs twice is still new.
    others = LONG_STRING.sub(lambda match: " " * len(match[0]), text)

    def is_new(start: int, end: int) -> bool:
        around = ORDINARY + others[max(0, start - CONTEXT):start] + "\n" + others[end:end + CONTEXT]
        alone = len(compressor.compress(around.encode()))
        return len(compressor.compress((around + text[start:end]).encode())) - alone >= LEAST_NEW * (end - start)

    found = []
    reached = -1  # the last place where a candidate may start
    for part in PARTS.finditer(text):
        start, end = part.span()
        if part[1] is None:
            reached = end + REACH
            continue
        name, _, assigned = part[1].partition("=")
        if len(assigned) >= LEAST_CHARS and SENSITIVE_WORD.search(name):
            start = reached = end - len(assigned)
        near, long = start <= reached, end - start >= LEAST_CHARS
        if near and (long or is_mixed(part[1]) and ASSIGNED.search(text, max(0, start - REACH), start)) and is_new(start, end):
            found.append(("novel", start, end))
            reached = end + REACH
        elif SENSITIVE_WORD.search(part[1]):
            reached = end + REACH
        elif near and long:
            reached += end - start
    return found


def find_secrets(text: Column) -> Column:
    """Spans of secrets: ``kind``, ``start`` and ``end`` in characters, by start and rank of kind.

    Null and empty texts have none.  A novel string may overlap the spans of
    the fixed patterns, which are always listed.
    """
    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressor = zstandard.ZstdCompressor(level=9, write_content_size=False)
        for texts in batches:
            yield pd.Series([[
                {"kind": kind, "start": start, "end": end} for kind, start, end in sorted(
                    base_spans(text) + novel_spans(text, compressor),
                    key=lambda span: (span[1], KINDS.index(span[0]), span[2]))]
                for text in texts.fillna("")], dtype=object)

    return spans(text)


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Set ``secrets`` to the spans of :func:`find_secrets`; a column of that name is replaced."""
    return docs.withColumn("secrets", find_secrets(F.col(text)))


def mask_secrets(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every run of overlapping ``spans`` replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    return F.aggregate(spans, start, lambda done, span: F.struct(
        F.greatest(done["end"], span["end"]).alias("end"),
        F.when(span["start"] >= done["end"], F.concat(
            done["text"], F.substring(text, done["end"] + 1, span["start"] - done["end"]), F.lit(mask)))
        .otherwise(done["text"]).alias("text")),
        lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text))))
