"""Rule-based text quality: one projection of counts, ratios and thresholds.

Every rule is a named measure with the range it may take.  The rules compile
into a single column expression, so filtering a corpus is one scan without a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.llm.columns import WHITE_SPACE, covered, let, split_words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Very common short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in is that for it as with on at by this be are was from or an a "
    "der die das und ist nicht mit von den zu ein eine im auf für "
    "le la les des et en un une du que qui dans pour par est "
    "el los las de y que por con para una del se su"
).split()
#: Of labelled texts of ten words or more, about one in 700 good ones has a smaller share, and three in four bad ones.
LEAST_STOP_WORDS = 0.05

#: measure -> (least, most) allowed; None leaves a side open.
RULES: dict[str, tuple[float | None, float | None]] = {
    "mean_word_chars": (1.5, 30.0),
    "symbols_per_word": (None, 0.5),
    "stop_word_share": (LEAST_STOP_WORDS, None),
    "duplicate_line_share": (None, 0.5),
}


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words inside any run of ``window`` words that occurs twice or more in the text.

    Runs are compared by 64-bit hashes.  Only texts that do repeat a run pay
    for sorting them.
    """
    def positions(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda runs: F.sort_array(F.transform(
            F.filter(
                F.zip_with(
                    runs,
                    F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), F.slice(runs, 1, F.size(runs) - 1)),
                    lambda run, before: F.struct(run["i"].alias("i"), run["h"].alias("h"), before["h"].alias("before"),
                                                 before["i"].alias("j"))),
                lambda pair: pair["h"] == pair["before"]),
            lambda pair: F.array(pair["i"], pair["j"]))))

    def count(hashes: Column) -> Column:
        starts = F.sort_array(F.array_distinct(F.flatten(positions(hashes))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")) \
            .otherwise(covered(starts, window))

    runs = let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - window),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])))
    return F.when(F.size(words) < window, F.lit(0).cast("long")).otherwise(let(runs, count))


def text_measures(text: Column) -> dict[str, Column]:
    """Counts of a text, by name; an empty or null text counts zero everywhere."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)
    return {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda each: F.size(each) - F.size(F.array_distinct(each))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_stop_words": F.size(F.filter("_words", lambda word: F.lower(word).isin(STOP_WORDS))).cast("long"),
    }


def ratios() -> dict[str, Column]:
    """The measures that rules refer to, from the counts of :func:`text_measures`."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


def rules_hold(rules: dict[str, tuple[float | None, float | None]], measures: dict[str, Column]) -> Column:
    """True where every measure lies in its range."""
    held = F.lit(True)
    for name, (least, most) in rules.items():
        if least is not None:
            held = held & (measures[name] >= least)
        if most is not None:
            held = held & (measures[name] <= most)
    return held


def judge_quality(docs: DataFrame, text: str = "text",
                  rules: dict[str, tuple[float | None, float | None]] = RULES) -> DataFrame:
    """Add the counts of each text, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ten words and those with more
    than a fifth of their words in repeated five-word runs; ``kept`` is true
    for the rest if they also meet every rule.  Null and empty texts have no
    words, so they fail.  Columns that already have the added names are
    replaced.
    """
    counted = docs.withColumn("_words", split_words(F.col(text), WHITE_SPACE))
    counted = counted.withColumns(text_measures(F.col(text))).drop("_words")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & rules_hold(rules, ratios())))
