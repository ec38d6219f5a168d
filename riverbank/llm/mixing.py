"""Language-model scores by logistic mixing of bit predictors.

A text is scored word by word, and a word bit by bit.  Its first letter is
predicted from the end of the word before, the other letters from those
already read.  Each predictor looks up, in a hashed table, how often the next
bit was one in its context; a gated set of weights mixes their votes, the
weights learn online from one batch after another, and a last table corrects
the mixed probabilities by how they turned out.

Contexts of up to three letters are as many as the alphabet allows, and share
one set of tables.  Contexts that reach back to the start of the word grow in
number with the corpus: words are sorted over the tasks, so that those with
the same beginning meet, and each task counts the contexts of its own words.

Two things are scored, each distinct one once, however often it occurs: words
without their first letter, and *links*, which are the last letters of a word,
a space and the first letter of the next word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.llm.storage import stored

#: Bytes of context that the predictors with shared tables see; a byte beyond the start counts as zero.
ORDERS = (0, 1, 2, 3)
#: One more predictor sees everything since the start of the word or link.
PREDICTORS = len(ORDERS) + 1
TABLE_BITS = 19
SHARED = len(ORDERS) << TABLE_BITS
#: The predictors with shared tables, and the one with a table in each task.
SHORT, WHOLE = slice(0, len(ORDERS)), slice(len(ORDERS), None)
#: Letters of the word before that the first letter of a word depends on.
LINKED = 4
#: Distinct words in each online step, in each step of scoring, and in each step of filling the shared tables.
STEP, BATCH, FILLED = 2048, 8192, 32768
GATES = 4 * (PREDICTORS + 1)
BINS = 33
#: So many frequent words and links travel to every task; the rest meet their scores in a join.
FREQUENT_WORDS = 150_000
LONGEST_FREQUENT = 64
WORDS_PER_TASK = 60_000
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Texts whose words are counted together, and looked up together.
TEXTS, LOOKED_UP = 200, 500
#: Parts in which tables are added up.
PIECES = 64
LOG2_10 = np.log2(10)


def stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -14, 14)))


@dataclass
class Letters:
    """The bytes to predict: their word, place in it (up to 3), value and hashed contexts, one row a predictor."""

    word: np.ndarray
    place: np.ndarray
    value: np.ndarray
    seen: np.ndarray


def spell(words: list[bytes]) -> Letters:
    """The bytes to predict in words and links.

    These are all but the first of a word and the space after it, and the
    last of a link.  Only links hold a space.
    """
    link = np.array([b" " in word for word in words], bool)
    lengths = np.array([len(word) + 1 for word in words]) - link
    data = np.frombuffer(b"".join(word if is_link else word + b" " for word, is_link in zip(words, link)), np.uint8)
    data = data.astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)
    start = (np.cumsum(lengths) - lengths)[word]
    place = np.arange(len(data)) - start
    context = np.zeros(len(data), np.uint64)
    for back in range(1, max(ORDERS) + 1):
        before = np.zeros(len(data), np.uint64)
        before[back:] = data[:-back]
        before[place < back] = 0
        context |= before << np.uint64(8 * (back - 1))
    # A sum over the bytes before, each times a number that depends on its place: overflow does no harm.
    powers = np.cumprod(np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[place])])
    masks = np.array([(1 << 8 * order) - 1 for order in ORDERS], np.uint64)[:, None]
    told = np.flatnonzero(np.where(link[word], place == lengths[word] - 1, place > 0))
    seen = np.vstack([context[told] & masks, sums[told] - sums[start[told]]]) * np.uint64(0xD6E8FEB86659FD93)
    seen = ((seen ^ seen >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(32)).astype(np.uint32)
    return Letters(word[told], np.where(link[word], 0, np.minimum(place, 3))[told], data[told].astype(np.uint32), seen)


def slots(letters: Letters, own_bits: int, predictors: slice = slice(None)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the bytes, from the highest: the table slots of the predictors (rows), and the bits.

    The shared tables come first, then that of whole beginnings with ``2 ** own_bits`` slots.
    """
    seen, tables = letters.seen[predictors], (np.arange(PREDICTORS) << TABLE_BITS)[predictors, None]
    shifts = np.array([32 - TABLE_BITS] * len(ORDERS) + [32 - own_bits], np.uint32)[predictors, None]
    for bit in range(8):
        node = (np.uint32(1 << bit) | letters.value >> np.uint32(8 - bit)) * np.uint32(0x9E3779B1)
        yield (seen + node >> shifts) + tables, (letters.value >> np.uint32(7 - bit) & np.uint32(1)).astype(np.int64)


def count_bits(words: list[bytes], counts: np.ndarray, own_bits: int, predictors: slice) -> np.ndarray:
    """How often each slot of some predictors was visited, and how often the bit was one."""
    letters = spell(words)
    places, ones = zip(*slots(letters, own_bits, predictors))
    times, one = np.tile(counts[letters.word].astype(float), 8), np.concatenate(ones)
    tables = []
    for row, k in enumerate(range(PREDICTORS)[predictors]):  # one at a time: smaller tables are filled faster
        size = 1 << (TABLE_BITS if k < len(ORDERS) else own_bits)
        visits = np.concatenate([at[row] for at in places]) - (k << TABLE_BITS)
        found = np.bincount(visits + one * size, times, 2 * size).reshape(2, size)
        tables.append(np.array([found.sum(0), found[1]], np.float32))
    return np.hstack(tables)


def votes_of(n: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The vote for a one, after ``n`` bits of which ``ones`` were one."""
    return np.log((ones + np.float32(0.2)) / (np.maximum(n - ones, 0) + np.float32(0.2)))


def cell_of(mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
    """Place of each mixed vote in the table of outcomes."""
    return gate * BINS + np.clip(np.rint(mixed * 2) + BINS // 2, 0, BINS - 1).astype(int)


@dataclass
class Mixer:
    """Tables of bit counts, mixing weights for each gate, and the final correction."""

    table: np.ndarray
    weights: np.ndarray
    refined: np.ndarray
    own_bits: int = 0

    @classmethod
    def untrained(cls, table: np.ndarray) -> Mixer:
        return cls(table, np.full((PREDICTORS, GATES), 0.3, np.float32), np.zeros((2, GATES * BINS)))

    def knowing(self, words: list[bytes], counts: np.ndarray) -> Mixer:
        """This mixer with a table of whole beginnings, as large as the words of a task need."""
        letters = sum(len(word) for word, n in zip(words, counts) if n > 0)
        own_bits = max(10, (4 * letters).bit_length())
        own = np.zeros((2, 1 << own_bits), np.float32)
        seen = np.flatnonzero(counts > 0)
        if len(seen):
            own = count_bits([words[i] for i in seen], counts[seen], own_bits, WHOLE)
        return Mixer(np.hstack([self.table, own]), self.weights, self.refined, own_bits)

    def mix(self, letters: Letters, votes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mixed vote and its gate: the place in the word and how many predictors know the context."""
        gate = letters.place * (PREDICTORS + 1) + known.sum(0)
        return (self.weights.take(gate, axis=1) * votes).sum(0), gate

    def learn(self, words: list[bytes], counts: np.ndarray, moments: np.ndarray, step: int) -> None:
        """One online step of the weights, and of the table of outcomes; the bits themselves do not count."""
        letters = spell(words)
        times = counts[letters.word].astype(float)
        slope, total = np.zeros(self.weights.shape), np.full(GATES, 1e-9)
        for at, one in slots(letters, self.own_bits):
            own = one.astype(np.float32)
            n, ones = np.maximum(self.table[0].take(at) - 1, 0), np.maximum(self.table[1].take(at) - own, 0)
            votes = votes_of(n, ones)
            mixed, gate = self.mix(letters, votes, n >= 2)
            error = (one - squash(mixed)) * times
            for k in range(PREDICTORS):
                slope[k] += np.bincount(gate, error * votes[k], GATES)
            total += np.bincount(gate, times, GATES)
            cell = cell_of(mixed, gate)
            self.refined[0] += np.bincount(cell, times, GATES * BINS)
            self.refined[1] += np.bincount(cell, times * one, GATES * BINS)
        slope /= total
        moments[0] = 0.8 * moments[0] + 0.2 * slope
        moments[1] = 0.95 * moments[1] + 0.05 * slope ** 2
        rate = 0.05 / np.sqrt(1 + step / 20)
        self.weights += (rate * moments[0] / (np.sqrt(moments[1] / (1 - 0.95 ** (step + 1))) + 1e-4)).astype(np.float32)

    def log2(self, words: list[bytes]) -> np.ndarray:
        """The log2 probability of the predicted letters of each word or link."""
        votes, known = votes_of(*self.table), self.table[0] >= 2  # once for each slot, not for each visit
        trust = np.where(self.refined[0] >= 1000, 0.25, 0.0)
        outcome = (trust * stretch((self.refined[1] + 0.5) / (self.refined[0] + 1))).astype(np.float32)
        kept = (1 - trust).astype(np.float32)
        found = [np.zeros(0)]
        for start in range(0, len(words), BATCH):
            letters = spell(words[start:start + BATCH])
            total = np.zeros(len(letters.value))
            for at, one in slots(letters, self.own_bits):
                mixed, gate = self.mix(letters, votes.take(at), known.take(at))
                cell = cell_of(mixed, gate)
                vote = np.clip(kept.take(cell) * mixed + outcome.take(cell), -14, 14)
                total -= np.log1p(np.exp(np.where(one == 1, -vote, vote)))
            found.append(np.bincount(letters.word, total, len(words[start:start + BATCH])) / np.log(2))
        return np.concatenate(found)


def whole(frames: Iterator[pd.DataFrame]) -> tuple[list[bytes], np.ndarray]:
    """All words of a task, about ``WORDS_PER_TASK``, and their counts."""
    words, counts = [], [np.zeros(0)]
    for frame in frames:
        words += frame["word"].tolist()
        counts.append(frame["count"].to_numpy(float))
    return words, np.concatenate(counts)


def steps(words: list[bytes], counts: np.ndarray, size: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and counts, at most ``size`` at a time."""
    for at in range(0, len(words), size):
        yield words[at:at + size], counts[at:at + size]


def in_pieces(array: np.ndarray) -> pd.DataFrame:
    """A flat array cut into ``PIECES`` packed parts."""
    return pd.DataFrame({"part": range(PIECES), "data": [p.astype(np.float32).tobytes() for p in np.array_split(array, PIECES)]})


def summed(parts: DataFrame) -> np.ndarray | None:
    """Sum of the arrays that tasks gave :func:`in_pieces`; adds up one after another, in the cluster."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for frame in frames:
            for part, data in zip(frame["part"], frame["data"]):
                values = np.frombuffer(data, np.float32)
                totals[part] = totals[part] + values if part in totals else values.astype(float)
        yield pd.DataFrame({"part": list(totals), "data": [total.astype(np.float32).tobytes() for total in totals.values()]})

    rows = parts.repartition(PIECES, "part").mapInPandas(add, "part int, data binary").collect()  # as large as one model
    data = [np.frombuffer(row["data"], np.float32) for row in sorted(rows, key=lambda row: row["part"])]
    return np.concatenate(data) if data else None


def sorted_over_tasks(words: DataFrame, rows: int) -> DataFrame:
    """Words dealt over tasks in order, so that those with the same beginning are together.

    Where one task ends and the next begins, a beginning may be counted in two parts.
    """
    return words.repartitionByRange(rows // WORDS_PER_TASK + 1, "word")


def train(words: DataFrame, rows: int) -> Mixer:
    """Learn from ``rows`` distinct values of ``word`` and their ``count``; every word takes part.

    Each task fills the shared tables from its words, and the tables are added
    up.  Then each task learns mixing weights online, which are averaged.
    """
    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros((2, SHARED), np.float32)
        for frame in frames:
            for part in steps(frame["word"].tolist(), frame["count"].to_numpy(float), FILLED):
                table += count_bits(*part, 1, SHORT)
        if table.any():
            yield in_pieces(table.ravel())

    seen = words.where("count > 0").select("word", "count")
    table = summed(seen.mapInPandas(fill, "part int, data binary"))
    start = Mixer.untrained(np.zeros((2, SHARED), np.float32) if table is None else table.reshape(2, -1))
    shared = words.sparkSession.sparkContext.broadcast(start)

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, counts = whole(frames)
        if not words:
            return
        mixer = shared.value.knowing(words, counts)
        mixer.weights, mixer.refined = mixer.weights.copy(), mixer.refined.copy()
        moments = np.zeros((2, *mixer.weights.shape))
        # Neighbours in the alphabet are much alike: each step takes words from all over the task.
        mixed = np.random.default_rng(len(words)).permutation(len(words))
        for step, part in enumerate(steps([words[i] for i in mixed], counts[mixed], STEP)):
            mixer.learn(*part, moments, step)
        yield in_pieces(np.concatenate([[len(words)], mixer.weights.ravel() * len(words), mixer.refined.ravel()]))

    learned = summed(sorted_over_tasks(seen, rows).mapInPandas(learn, "part int, data binary"))
    if learned is None:
        return start
    weights, refined = np.split(learned[1:], [PREDICTORS * GATES])
    return Mixer(start.table, (weights / learned[0]).reshape(-1, GATES), refined.reshape(2, -1).astype(float))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, and the empty word that ends every text."""
    return [*(text or "").encode().lower().split(), b""]


def links_of(words: list[bytes]) -> np.ndarray:
    """For each word its link, as a number: the last letters of the word before, and its first letter (a space at the end).

    The words of several texts may follow each other, as every text ends in an empty word.
    """
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    spaces = np.flatnonzero(data == ord(" "))[:-1]  # the one before each word
    known = np.minimum(np.diff(spaces, prepend=-1) - 1, LINKED)
    links = known << 8 | data[spaces + 1]
    for back in range(1, LINKED + 1):
        links = links << 8 | np.where(known >= back, data.take(spaces - back, mode="clip"), 0)
    return links


def link_bytes(link: int) -> bytes:
    """The letters of a link: the end of a word, a space and the first letter of the next word."""
    known, first, *before = link.to_bytes(LINKED + 2, "big")
    return bytes([*before[:known][::-1], ord(" "), first])


def link_number(link: bytes) -> int:
    """The number that :func:`links_of` gives to these letters."""
    return int.from_bytes(bytes([len(link) - 2, link[-1], *link[-3::-1]]).ljust(LINKED + 2, b"\0"), "big")


def added_up(tallies: list[pa.Table]) -> pa.Table:
    """One tally (distinct values of ``word`` and their ``uses``) of several, in order of first use."""
    found = pa.concat_tables(tallies).combine_chunks()
    words = found["word"].chunk(0).dictionary_encode()
    return pa.table({"word": words.dictionary, "uses": np.bincount(words.indices, found["uses"]).astype(np.int64)})


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (or link), its ``count`` in the texts that are not ``held_out`` and its ``uses`` in all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies: dict[bool, tuple[list[pa.Table], list[pa.Table]]] = {held_out: ([], []) for held_out in (True, False)}

        def counted(held_out: bool) -> Iterator[pa.RecordBatch]:
            words, links = map(added_up, tallies[held_out])
            for parts in tallies[held_out]:
                parts.clear()
            letters = pa.array(map(link_bytes, links["word"].to_pylist()), pa.binary())
            found = pa.concat_tables([words, links.set_column(0, "word", letters)])
            yield from (found.add_column(1, "count", pc.multiply(found["uses"], int(not held_out)))
                        .to_batches(max_chunksize=50_000))

        for batch in batches:
            for held_out, (words, links) in tallies.items():
                texts = batch.column("text").filter(pc.equal(batch.column("held_out"), held_out)).to_pylist()
                for at in range(0, len(texts), TEXTS):
                    part = list(chain.from_iterable(map(words_of, texts[at:at + TEXTS])))
                    found = pa.array(part, pa.binary()).value_counts()
                    words.append(pa.table({"word": found.field("values"), "uses": found.field("counts")}))
                    links.append(pa.table(dict(zip(("word", "uses"), np.unique(links_of(part), return_counts=True)))))
                    if sum(map(len, words + links)) >= 2 * COUNTED_WORDS:
                        words[:], links[:] = [added_up(words)], [added_up(links)]
                        if len(words[0]) + len(links[0]) >= COUNTED_WORDS:
                            yield from counted(held_out)
        for held_out, (words, _) in tallies.items():
            if words:
                yield from counted(held_out)

    return (docs.select("text", "held_out").mapInArrow(count, "word binary, count long, uses long")
            .groupBy("word").agg(F.sum("count").alias("count"), F.sum("uses").alias("uses")))


#: Columns of the table of scored words and links.
SCORED = {"word": "binary", "uses": "long", "known": "boolean", "base": "double", "model": "double"}


def score_texts(docs: DataFrame, in_training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text under a model of the texts that ``in_training`` marks.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (log10 by
    smoothed word counts), ``score`` (log10 by the mixed model) and
    ``bits_per_byte``.  Null and empty texts consist of their end.  Rows with
    equal ids are scored apart.  ``score`` can differ in its third digit from
    run to run, as Spark estimates where to divide the sorted words.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(~in_training, F.lit(True)).alias("held_out"))
    counted = stored(word_counts(docs), "word-counts")
    is_word = ~F.contains("word", F.lit(b" "))
    totals = counted.agg(F.sum(F.when(is_word, F.col("count"))).alias("n"), F.count_if(is_word & (F.col("count") > 0)).alias("v"),
                         F.count("*").alias("rows")).first()
    n, v = totals["n"] or 0, totals["v"] or 0
    model = docs.sparkSession.sparkContext.broadcast(train(counted, totals["rows"]))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat([pd.DataFrame({"word": [], "count": [], "uses": []}), *frames])
        if frame.empty:
            return
        words, counts = frame["word"].tolist(), frame["count"].to_numpy(float)
        mixer = model.value.knowing(words, counts)
        scores = mixer.log2(words) / LOG2_10
        link = np.array([b" " in word for word in words], bool)
        yield frame.assign(known=(counts > 0) & ~link, model=scores,
                           base=np.where(link, 0, np.log10((counts + 0.5) / (n + 0.5 * (v + 1)))))[list(SCORED)]

    scored = stored(sorted_over_tasks(counted, totals["rows"]).mapInPandas(
        score, ", ".join(f"{name} {kind}" for name, kind in SCORED.items())), "word-scores")
    short = F.octet_length("word") <= LONGEST_FREQUENT
    if totals["rows"] > FREQUENT_WORDS:
        least = counted.agg(F.percentile_approx("uses", 1 - FREQUENT_WORDS / totals["rows"])).first()[0]
        short &= F.col("uses") > least
    top = scored.where(short).select("word", is_word.alias("is_word"), F.col("known").cast("double"), "base", "model").toArrow()
    words, links = top.filter(top["is_word"]), top.filter(pc.invert(top["is_word"]))
    numbers = pa.array(map(link_number, links["word"].to_pylist()), pa.int64())
    values_of = lambda part: np.vstack([part.select(["known", "base", "model"]).to_pandas().to_numpy(float), np.zeros(3)])
    frequent = docs.sparkSession.sparkContext.broadcast(
        ((words["word"].combine_chunks(), values_of(words)), (numbers, values_of(links))))

    def look_up(values: pa.Array, keys: pa.Array, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores of words or links, zeros for those that are not frequent, and which these are."""
        at = pc.fill_null(pc.index_in(values, keys), len(keys)).to_numpy(zero_copy_only=False)
        return scores.take(at, axis=0), np.flatnonzero(at == len(keys))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, frequent_links = frequent.value
        for batch in (batch.slice(at, LOOKED_UP) for batch in batches for at in range(0, batch.num_rows, LOOKED_UP)):
            texts = [words_of(text) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([len(words) for words in texts])
            sizes = np.diff(ends, prepend=0)
            words = list(chain.from_iterable(texts))
            links, words = links_of(words), pa.array(words, pa.binary())
            word_scores, rare_words = look_up(words, *frequent_words)
            link_scores, rare_links = look_up(pa.array(links), *frequent_links)
            sums = np.add.reduceat(word_scores + link_scores, ends - sizes)
            rest = pa.concat_arrays([words.take(pa.array(rare_words)),
                                     pa.array(map(link_bytes, links[rare_links].tolist()), pa.binary())])
            places = np.concatenate([rare_words, rare_links])
            order = np.argsort(places, kind="stable")
            offsets = np.searchsorted(places[order], np.append(0, ends)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                **{name: batch.column(name) for name in ("row", "doc_id", "held_out")}, "n_tokens": sizes,
                "n_bytes": pc.add(pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64()), 1),
                "known": np.rint(sums[:, 0]).astype(np.int64), "base": sums[:, 1], "model": sums[:, 2],
                "rest": pa.ListArray.from_arrays(pa.array(offsets), rest.take(pa.array(order)))})

    # Once written, a row keeps its number.
    sums = stored(docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        add_up, "row long, doc_id " + docs.schema["doc_id"].dataType.simpleString() + ", held_out boolean, n_tokens long, "
        "n_bytes long, known long, base double, model double, rest array<binary>"), "text-sums")
    others = (sums.select("row", F.explode("rest").alias("word"))
              .join(scored.select("word", F.col("known").alias("k"), F.col("base").alias("b"), F.col("model").alias("m")), "word")
              .groupBy("row").agg(F.count_if("k").alias("more_known"),
                                  F.sum("b").alias("more_base"), F.sum("m").alias("more_model")))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return sums.drop("rest").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("known", "more_known").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), plus("model", "more_model").alias("score"),
        (-plus("model", "more_model") * float(LOG2_10) / F.col("n_bytes")).alias("bits_per_byte"))
