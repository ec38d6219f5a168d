"""Quality counts against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter

from riverbank.llm import quality


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def check(docs):
    for row in quality.judge_quality(docs).collect():
        expected = counts(row.text)
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == expected, (row.doc_id, found, expected)
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row.base_failed and row.kept)


def test_odd_texts(documents):
    run = "one two three four five six"
    check(documents([
        None, "", " \n\t ", "one", run, f"{run} {run}", f"{run} x {run}", "a " * 5, "a " * 6, "a " * 200,
        "\n".join([run, run, " ", " ", f"{run} ", "é ü　x", "# ** $%&|<>", "\U0001f600 é"]),
        f"{run}\x0b{run}\x0c{run}\r\n{run}", "word " * 30000]))


def test_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    check(docs)
    kept = quality.judge_quality(docs.where("length(text) > 300")).groupBy("kept").count().collect()
    assert {row.kept: row["count"] for row in kept}[True] > 500


def test_empty_table(documents):
    assert quality.judge_quality(documents(["x"]).limit(0)).count() == 0


def test_long_texts_need_more_than_one_stop_word(documents):
    prose = " ".join(f"the house{i} of stone{i}" for i in range(50))
    junk = " ".join(f"cell{i}" for i in range(199))
    rows = quality.judge_quality(documents([prose, f"{junk} The", junk])).orderBy("doc_id").collect()
    assert [(row.n_stop_words, row.base_failed, row.kept) for row in rows] == [
        (100, False, True), (1, False, False), (0, False, False)]
