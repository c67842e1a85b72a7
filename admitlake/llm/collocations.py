"""Mining the phrases of each language whose words belong together.

A phrase scores by how much more often its words stand together than its two
parts would by chance, at the cut where that is least.  No phrase that starts or
ends with a word can score more than the words of its language by the count of
that word, so rare words promise most.  The search is best first: it grows phrases
from the most promising words, one word at a time and only from beginnings that are
frequent themselves, and takes in less promising words until the best phrases found
beat everything that the words left out could still give.

Texts are read twice: once to count words, once to write them as runs of hashed
frequent words.  All growing is done on those runs.  What the tasks get to know
about the frequent phrases of the last length is a bit table of limited size, in
which a wrong hit costs time but changes no count.  Words and phrases are told
apart by 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlake.llm.tables import Batches, materialize, texts_of
from admitlake.session import ship_package

LONGEST = 5  # words in a phrase
# The first search takes in words up to this many times the least count, later ones more by WIDER.
FIRST_WORDS, WIDER = 16, 256
LEAST_BITS, MOST_BITS = 16, 28  # of the number of bits in a bit table: 8 KB to 32 MB
HELD_WORDS = 300_000  # different words that a task counts before it passes them on
RUN_WORDS = 1 << 17  # words that a task looks through at once
MIX = np.uint64(0x9E3779B97F4A7C15)

# UTF-8 has no byte 255; it stands for the end of a piece.
_ENDS = bytes(255 if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))


def pieces_as_words(text: str) -> list[bytes]:
    """The words of a text, A-Z in lower case, with b"\\xff" between pieces."""
    return text.encode().lower().translate(_ENDS).replace(b"\xff", b" \xff ").split()


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    """What Spark's ``xxhash64(lang, word)`` gives, and 0 for the end of a piece."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    known = {w: xxhash.xxh64_intdigest(w, seed) for w in set(words)}
    known[b"\xff"] = 0
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def grown(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    h = (phrases ^ (phrases >> np.uint64(31))) * MIX + words
    return (h ^ (h >> np.uint64(29))) * MIX


class BitTable:
    """A set of hashes that may hold some more than were put in."""

    def __init__(self, hashes: DataFrame, column: str, rows: int):
        self.bits = min(max(rows.bit_length() + 4, LEAST_BITS), MOST_BITS)
        places = hashes.select(F.shiftrightunsigned(column, 64 - self.bits).alias("place"))
        found = places.groupBy(F.shiftright("place", 6).alias("cell")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
        self.cells = np.zeros(1 << self.bits - 6, np.int64)
        self.cells[found["cell"].to_numpy()] = found["bits"].to_numpy()

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        return (self.cells[place >> 6] >> (place & 63) & 1).astype(bool)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    texts: dict[str, list[str]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch, "text"), strict=True):
        texts.setdefault(lang, []).append(text)
    yield from texts.items()


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n) from (lang, text), in parts that still have to be added
    up; the empty word has the number of all words."""

    def rows(counts: dict[str, Counter]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([lang for lang, c in counts.items() for _ in c], pa.string()),
            pa.array([w.decode() for c in counts.values() for w in c], pa.string()),
            pa.array([n for c in counts.values() for n in c.values()], pa.int64())], names=["lang", "word", "n"])

    def count(batches: Batches) -> Batches:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, texts in _by_language(batch):
                of = counts.setdefault(lang, Counter())
                for text in texts:
                    words = pieces_as_words(text)
                    of.update(words)
                    of[b""] += len(words) - of.pop(b"\xff", 0)
            if sum(map(len, counts.values())) > HELD_WORDS:
                yield rows(counts)
                counts = {}
        yield rows(counts)

    return docs.mapInArrow(count, "lang string, word string, n bigint")


def write_runs(docs: DataFrame, frequent: BitTable) -> DataFrame:
    """(lang, words): the hashed frequent words of each text, with 0 where
    others or the ends of pieces stood, and at the end."""

    def hash_words(batches: Batches) -> Batches:
        for batch in batches:
            langs, runs = [], []
            for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch, "text"), strict=True):
                h = word_hashes(lang, [*pieces_as_words(text), b"\xff"])
                h[~shared.value.holds(h)] = 0
                h = h[np.append(True, (h[1:] != 0) | (h[:-1] != 0))]
                if len(h) > 1:
                    langs.append(lang)
                    runs.append(h.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(runs, pa.binary())], names=["lang", "words"])

    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    return docs.mapInArrow(hash_words, "lang string, words binary")


def _joined_runs(batches: Batches) -> Iterator[np.ndarray]:
    """The runs of many texts in one array, so that short ones cost little."""
    for batch in batches:
        held, size = [], 0
        for run in batch.column("words"):
            held.append(run.as_buffer())
            size += len(held[-1])
            if size > 8 * RUN_WORDS:
                yield np.frombuffer(b"".join(held), np.uint64)
                held, size = [], 0
        if held:
            yield np.frombuffer(b"".join(held), np.uint64)


def windows(words: np.ndarray, promising: BitTable, frequent: list[BitTable]) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """For each length from 2 words on: the hashes of all stretches of up to
    that length, and the places of those that may be frequent phrases.

    Only phrases that start or end with a promising word are looked for.  One
    length more than ``frequent`` has tables for is given.
    """
    good = promising.holds(words) & (words != 0)
    hashes, may = [words], words != 0
    for length in range(2, len(frequent) + 3):
        n = len(words) - length + 1
        if n <= 0:
            return
        hashes.append(grown(hashes[-1][:n], words[length - 1:]))
        wanted = good[:n] | good[length - 1:]
        may = may[:n] & may[1:n + 1]
        if length - 2 < len(frequent):
            may = may & ~wanted | _checked(may & wanted, hashes[-1], frequent[length - 2])
        yield length, hashes, np.flatnonzero(may & wanted)


def _checked(at: np.ndarray, hashes: np.ndarray, table: BitTable) -> np.ndarray:
    places = np.flatnonzero(at)
    out = np.zeros(len(at), bool)
    out[places[table.holds(hashes[places])]] = True
    return out


def _count_next(runs: DataFrame, promising: BitTable, frequent: list[BitTable]) -> DataFrame:
    """(phrase, n) for the phrases one word longer than those in ``frequent``."""
    shared = runs.sparkSession.sparkContext.broadcast((promising, frequent))

    def count(batches: Batches) -> Batches:
        for run in _joined_runs(batches):
            for length, hashes, at in windows(run, *shared.value):
                if length == len(shared.value[1]) + 2 and len(at):
                    found, n = np.unique(hashes[-1][at], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["phrase", "n"])

    return runs.mapInArrow(count, "phrase bigint, n bigint").groupBy("phrase").agg(F.sum("n").alias("n"))


def _describe(runs: DataFrame, promising: BitTable, frequent: list[BitTable]) -> DataFrame:
    """(phrase, words, lefts, rights) of every phrase found: its words and the
    parts before and after each cut."""
    shared = runs.sparkSession.sparkContext.broadcast((promising, frequent))

    def describe(batches: Batches) -> Batches:
        told: set[int] = set()
        for run in _joined_runs(batches):
            out: list[list] = [[], [], [], []]
            for length, hashes, at in windows(run, *shared.value):
                if length > len(shared.value[1]) + 1:
                    break
                _, first = np.unique(hashes[-1][at], return_index=True)
                for i in at[first].tolist():
                    phrase = int(hashes[-1][i].view(np.int64))
                    if phrase not in told:
                        told.add(phrase)
                        out[0].append(phrase)
                        out[1].append(hashes[0][i:i + length].view(np.int64))
                        out[2].append([int(hashes[k][i].view(np.int64)) for k in range(length - 1)])
                        out[3].append([int(hashes[length - 2 - k][i + k + 1].view(np.int64)) for k in range(length - 1)])
            if len(told) > HELD_WORDS:
                told.clear()
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[0], pa.int64()), *(pa.array(c, pa.list_(pa.int64())) for c in out[1:])],
                names=["phrase", "words", "lefts", "rights"])

    return runs.mapInArrow(describe, "phrase bigint, words array<bigint>, lefts array<bigint>, rights array<bigint>").dropDuplicates(["phrase"])


def score_cuts(cuts: DataFrame) -> DataFrame:
    """The lowest-scoring cut of each phrase from (phrase, k, a, l, r, n): the
    columns a, l, r, n and ``score``, floor(1000 * a * n / (l * r)); ties go to
    the smallest k.  Products are exact up to 38 digits."""
    score = F.expr(
        "cast(cast(a as decimal(19,0)) * cast(n as decimal(16,0)) * 1000 as decimal(38,0))"
        " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    return cuts.withColumn("score", score).groupBy("phrase").agg(
        F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "k")).alias("best")).select("phrase", "best.*")


def _search(runs: DataFrame, words: DataFrame, langs: DataFrame, min_count: int, top: int) -> DataFrame:
    """The ``top`` best phrases, ties included, of each language in ``langs``
    (lang, total, limit) that start and end with words found up to ``limit``
    times: lang, words, a, l, r, n, score."""
    taken = words.join(langs, "lang").select("hash", "lang", "total", F.col("n").alias("times"), "limit")
    promising = taken.where("times <= limit").select("hash")
    good = BitTable(promising, "hash", promising.count())
    runs = runs.join(langs.select("lang"), "lang", "left_semi")
    counts = words.select(F.col("hash").alias("phrase"), "n")
    frequent: list[BitTable] = []
    while len(frequent) < LONGEST - 1:
        found = materialize(_count_next(runs, good, frequent).where(F.col("n") >= min_count), "frequent_phrases")
        rows = found.count()
        if not rows:
            break
        frequent.append(BitTable(found, "phrase", rows))
        counts = counts.union(found)
    phrases = materialize(_describe(runs, good, frequent).join(counts.withColumnRenamed("n", "a"), "phrase"), "phrases")
    within = phrases.where(F.size("words") > 2).select(
        "a", F.explode(F.array(F.element_at("lefts", -1), F.element_at("rights", 1))).alias("phrase"))
    covered = within.join(counts, "phrase").where("a = n").select("phrase")
    end = lambda at, name: taken.where("times <= limit").select(F.col("hash").alias(name), *at)
    ended = (
        phrases.join(covered, "phrase", "left_anti")
        .withColumns({"first": F.element_at("words", 1), "last": F.element_at("words", -1)})
        .join(end(["lang", F.col("total").alias("n")], "first"), "first").join(end([], "last"), "last"))
    cuts = (
        ended.select("phrase", "a", "n", F.posexplode(F.arrays_zip("lefts", "rights")).alias("k", "part"))
        .select("phrase", "a", "n", "k", "part.lefts", "part.rights")
        .join(counts.select(F.col("phrase").alias("lefts"), F.col("n").alias("l")), "lefts")
        .join(counts.select(F.col("phrase").alias("rights"), F.col("n").alias("r")), "rights"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    return score_cuts(cuts).join(ended.select("phrase", "lang", "words"), "phrase").withColumn(
        "place", F.rank().over(best)).where(F.col("place") <= top).drop("place")


def top_collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = 100,
                     top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language: ``lang``, ``rank``,
    ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its parts at the
    lowest-scoring cut, the number ``n`` of all words, and ``score``.

    Phrases stand within pieces that end at ``.,;:!?`` or a line break, and
    occur ``min_count`` times at least; one that always stands inside the same
    longer phrase is left out.  Ranks go by score, count and phrase.  A null
    language is ``und``; null and empty texts have no words, repeated texts
    count each time.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    named = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), docs[text_col].alias("text"))
    counted = materialize(count_words(named).groupBy("lang", "word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count).withColumn("hash", F.xxhash64("lang", "word")), "frequent_words")
    words = counted.where("word != ''")
    runs = materialize(write_runs(named, BitTable(words, "hash", words.count())), "word_runs")
    most = words.groupBy("lang").agg(F.max("n").alias("most"))
    langs = materialize(counted.where("word = ''").select("lang", F.col("n").alias("total")).join(most, "lang").withColumn(
        "limit", F.lit(FIRST_WORDS * min_count).cast("long")), "languages")
    found = None
    while not langs.isEmpty():
        best = materialize(_search(runs, words, langs, min_count, top), "best_phrases")
        worst = best.groupBy("lang").agg(F.count("*").alias("found"), F.min("score").alias("least"))
        # Nothing left out scores more than the words of the language by the count of a word left out.
        state = materialize(langs.join(worst, "lang", "left").withColumn("full", F.coalesce(F.col("found") >= top, F.lit(False))).withColumn(
            "settled", (F.col("limit") >= F.col("most")) | F.col("full") & (F.col("least") > F.expr("1000 * total div (limit + 1)"))), "languages")
        settled = best.join(state.where("settled").select("lang"), "lang", "left_semi")
        found = settled if found is None else found.union(settled)
        langs = state.where("not settled").select("lang", "total", "most", F.when(
            F.col("full"), F.expr("1000 * total div least + 1")).otherwise(F.col("limit") * WIDER).alias("limit"))
    if found is None:
        return spark.createDataFrame([], "lang string, rank int, phrase string, a long, l long, r long, n long, score long")
    spelled = found.select("*", F.posexplode("words").alias("at", "hash")).join(words.select("hash", "word"), "hash").groupBy(
        "lang", "words", "a", "l", "r", "n", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return spelled.withColumn("phrase", F.array_join("spelled.word", " ")).withColumn(
        "rank", F.row_number().over(ranked)).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
