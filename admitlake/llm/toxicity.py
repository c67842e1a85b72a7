"""Scoring texts for toxicity by a weighted list of words and word beginnings.

Texts are folded first: letters that look alike, digits and signs put in place
of letters, and accents become plain letters, so a word in disguise is still
the word.  One Aho-Corasick automaton then finds every entry of the list in a
single pass over a text, together with phrases in which an entry means no harm.
The weights of the rest are summed, divided by a measure of the text's length
and turned into a probability.

The list, its weights, the harmless phrases and the scale are learned from
labelled texts.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.llm.tables import Batches, keep_columns, materialize, texts_of
from admitlake.session import ship_package

# Signs that stand for a Latin letter: digits and symbols, then Cyrillic and Greek letters of the same shape.
SIGNS = "0134578@$" "авекмнорстухіјѕԁһԛԝ" "αβεηικνορτυχ"
LETTERS = "oieastbas" "abekmhopctyxijsdhqw" "abenikvoptux"

SHORTEST, LONGEST = 3, 10  # letters of a word's beginning that may be an entry
LEAST_TEXTS = 3  # toxic texts that hold an entry, or texts that hold a harmless phrase
SURENESS = 2.0  # how far above chance an entry must mark toxic texts, as a logarithm
LEAST_WEIGHT = 2.5
FOLDS = 2
_NUMBERS = re.compile(r"\b\d+\b")


class _Folding(dict):
    """A table for ``str.translate`` that grows with the characters met."""

    def __missing__(self, code: int) -> str:
        if unicodedata.category(chr(code)) in ("Mn", "Cf"):  # accents by themselves and invisible characters
            folded = ""
        else:
            c = unicodedata.normalize("NFKD", chr(code))[0].lower()[0]
            c = _LETTER_OF.get(c, c)
            folded = c if c.isalnum() else " "
        self[code] = folded
        return folded


_LETTER_OF = dict(zip(SIGNS, LETTERS, strict=True))
_FOLDING = _Folding()


def folded_words(text: str) -> list[str]:
    """The words of a text in plain lower-case letters.  Numbers are left out;
    digits inside words count as the letters that they resemble."""
    return _NUMBERS.sub(" ", text).translate(_FOLDING).split()


@dataclass
class Lexicon:
    """``weights`` of entries: `` word `` stands for the whole word and
    `` wor`` for all words that begin so.  Entries inside one of the
    ``harmless`` phrases do not count.  The score is the logistic function of
    ``scale`` times the amount of entries plus ``offset``."""

    weights: dict[str, float]
    harmless: list[str] = field(default_factory=list)
    scale: float = 1.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry.rstrip()), len(entry), weight))
        for phrase in self.harmless:
            spaced = f" {' '.join(folded_words(phrase))} "
            if spaced not in self.weights and spaced.strip():
                found.add_word(spaced, (0, len(spaced), 0.0))
        if not len(found):
            return None
        found.make_automaton()
        return found

    def hits(self, automaton: ahocorasick.Automaton | None, words: list[str]) -> dict[str, tuple[float, str, str]]:
        """Weight and neighbours of each different word that is an entry."""
        text = f" {' '.join(words)} "
        heaviest: dict[int, float] = {}
        safe = []
        for end, (letters, length, weight) in automaton.iter(text) if automaton and words else ():
            start = end + 1 - length
            if not letters:
                safe.append((start, end))
            elif weight > heaviest.get(start, 0):
                heaviest[start] = weight
        found = {}
        for start, weight in heaviest.items():
            if not any(low <= start < high for low, high in safe):
                end = text.index(" ", start + 1)
                before = text[text.rfind(" ", 0, start) + 1:start] if start else ""
                after = text[end + 1:text.find(" ", end + 1)] if end + 1 < len(text) else ""
                found[text[start + 1:end]] = weight, before, after
        return found

    def amounts(self, texts: Iterable[str]) -> np.ndarray:
        """Sum of the weights of each text's entries, set against its length."""
        automaton = self.automaton()
        out = []
        for text in texts:
            words = folded_words(text)
            weights = [w for w, _, _ in self.hits(automaton, words).values()]
            out.append(sum(weights) / (1 + np.log1p(len(words) / 50)))
        return np.array(out, float)

    def score(self, texts: Iterable[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.amounts(texts) + self.offset, -40, 40)))


def entries_of(words: Iterable[str]) -> set[str]:
    """All entries that the words could be found by."""
    found = set()
    for w in set(words):
        if len(w) >= SHORTEST:
            found.add(f" {w} ")
            found.update(f" {w[:k]}" for k in range(SHORTEST, min(len(w), LONGEST) + 1))
    return found


def choose_entries(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Entries that mark toxic texts, with their weights.

    ``toxic`` and ``clean`` say how many texts of each kind hold an entry.  An
    entry must mark toxic texts more clearly than any of so many would by
    chance.  Its weight is the logarithm of how much likelier it is in a toxic
    text, less one standard error.  A longer entry is taken only if it weighs
    more than its beginnings; of beginnings found in the same texts, the
    longest is taken.
    """
    same = {e[:-1] for e in toxic if toxic[e[:-1]] == toxic[e] and clean[e[:-1]] == clean[e]}
    usual = n_toxic / max(n_toxic + n_clean, 1)
    needed = np.log(len(toxic) + 1) + SURENESS
    chosen: dict[str, float] = {}
    for entry in sorted(toxic, key=lambda e: (len(e), e)):
        p, n = toxic[entry], clean[entry]
        share = p / (p + n)
        if entry in same or share <= usual:
            continue
        gain = p * np.log(share / usual) + (n * np.log((1 - share) / (1 - usual)) if n else 0)
        p, n = p + 0.5, n + 0.5
        weight = np.log(p / (n_toxic + 1)) - np.log(n / (n_clean + 1)) - np.sqrt(1 / p + 1 / n)
        shorter = max((chosen.get(entry[:k], 0.0) for k in range(SHORTEST + 1, len(entry))), default=0.0)
        if gain >= needed and weight >= LEAST_WEIGHT and weight > shorter + 0.3:
            chosen[entry] = float(weight)
    return chosen


def fit_scale(amounts: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Scale and offset of a logistic curve, by Newton's method with a weak
    pull to scale 1 and offset -3."""
    x = np.stack([amounts, np.ones(len(amounts))], 1)
    start = np.array([1.0, -3.0])
    at = start.copy()
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -40, 40)))
        slope = x.T @ (weight * (toxic - p)) - 0.1 * (at - start)
        step = np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
        at += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(at[0], 0.0)), float(at[1])


def _count_entries(sample: DataFrame) -> list[list[Counter]]:
    """How many texts hold each entry, by half of the sample and label.

    Each task counts its own texts; entries that no toxic text holds are left
    out before the rest reaches the driver.
    """

    def count(batches: Batches) -> Batches:
        for batch in batches:
            counts: Counter = Counter()
            for text, half, toxic in zip(texts_of(batch, "text"), *(batch.column(c).to_pylist() for c in ("half", "toxic")),
                                         strict=True):
                counts.update((entry, 2 * half + toxic) for entry in entries_of(folded_words(text)))
            yield pa.RecordBatch.from_arrays([
                pa.array([e for e, _ in counts], pa.string()), pa.array([k for _, k in counts], pa.int32()),
                pa.array(list(counts.values()), pa.int64())], names=["entry", "kind", "n"])

    per_kind = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(f"n{k}") for k in range(4)]
    rows = sample.mapInArrow(count, "entry string, kind int, n bigint").groupBy("entry").agg(*per_kind).where(
        f"n1 + n3 >= {LEAST_TEXTS}").toArrow().to_pydict()
    return [[Counter({e: n for e, n in zip(rows["entry"], rows[f"n{2 * half + toxic}"], strict=True) if n})
             for toxic in (0, 1)] for half in (0, 1)]


def _harmless_phrases(sample: DataFrame, lexicon: Lexicon, usual: float) -> list[str]:
    """Entries with a neighbour that toxic texts hold no more often than others.

    Only entries of the list can be in them: a word that is harmless in most
    texts that hold it never gets into the list.
    """

    def phrases(batches: Batches) -> Batches:
        automaton = lexicon.automaton()
        for batch in batches:
            found, labels = [], []
            for text, toxic in zip(texts_of(batch, "text"), batch.column("toxic").to_pylist(), strict=True):
                for word, (_, before, after) in lexicon.hits(automaton, folded_words(text)).items():
                    both = [f"{before} {word}"] * bool(before) + [f"{word} {after}"] * bool(after)
                    found += both
                    labels += [toxic] * len(both)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(labels, pa.int32())], names=["phrase", "toxic"])

    rated = sample.mapInArrow(phrases, "phrase string, toxic int").groupBy("phrase").agg(
        F.count("*").alias("n"), F.avg("toxic").alias("share"))
    return sorted(r["phrase"] for r in rated.where((F.col("n") >= LEAST_TEXTS) & (F.col("share") <= usual)).collect())


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample_texts: int = 10_000) -> Lexicon:
    """Learns the list from the texts of ``docs`` that ``labels`` (id, 0 or 1)
    names, from at most ``sample_texts`` of each label, equal texts once.

    The bound keeps what is broadcast, counted and sent to the driver small at
    any size of the tables.  The list is learned on both halves of the sample
    and each half sets the scale for the list of the other, so words that
    mark toxic texts by chance do not make the scores too sure.  Without
    toxic texts or without others the list is empty.
    """
    ship_package(docs.sparkSession)
    rows = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("toxic")).where(
        "id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    of_label = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(of_label) < 2:
        return Lexicon({})
    some = [rows.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(sample_texts) for k in (0, 1)]
    named = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    sample = materialize(
        named.join(F.broadcast(some[0].union(some[1])), "id").groupBy("text").agg(F.max("toxic").alias("toxic")).where(
            "text is not null").withColumn("half", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")), "labelled_texts")
    sizes = {(r["half"], r["toxic"]): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    total = [sum(n for (_, toxic), n in sizes.items() if toxic == k) for k in (0, 1)]
    if not all(total):
        return Lexicon({})
    counts = _count_entries(sample)
    halves = [Lexicon(choose_entries(counts[h][1], counts[h][0], sizes.get((h, 1), 0), sizes.get((h, 0), 0))) for h in (0, 1)]
    lexicon = Lexicon(choose_entries(counts[0][1] + counts[1][1], counts[0][0] + counts[1][0], total[1], total[0]))
    lexicon.harmless = _harmless_phrases(sample, lexicon, total[1] / sum(total))
    for half in halves:
        half.harmless = lexicon.harmless

    def measure(batches: Batches) -> Batches:
        for batch in batches:
            texts, half = np.array(texts_of(batch, "text"), object), np.array(batch.column("half").to_pylist(), int)
            amounts = np.zeros(len(texts))
            for h in (0, 1):
                amounts[half == h] = halves[1 - h].amounts(texts[half == h])
            yield keep_columns(batch, ["toxic"], {"amount": pa.array(amounts)})

    measured = sample.mapInArrow(measure, "toxic int, amount double").toArrow()
    toxic = measured["toxic"].to_numpy()
    share = np.array([of_label[k] / total[k] for k in (0, 1)])
    lexicon.scale, lexicon.offset = fit_scale(measured["amount"].to_numpy(), toxic, share[toxic] / share.max())
    return lexicon


def score_texts(docs: DataFrame, lexicon: Lexicon, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``docs`` (default all) with ``score`` (0 to 1,
    higher for toxic texts) and ``predicted`` (1 from a score of 0.5 on).

    A null or empty text scores like one without any entry.  The added columns
    replace columns of their names.
    """
    ship_package(docs.sparkSession)
    keep = [c for c in (keep or docs.columns) if c not in ("score", "predicted")]
    kept = [f"c{i}" for i in range(len(keep))]
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def rate(batches: Batches) -> Batches:
        for batch in batches:
            score = shared.value.score(texts_of(batch, "_text"))
            yield keep_columns(batch, kept, {"score": pa.array(score), "predicted": pa.array((score >= 0.5).astype(np.int32))})

    named = docs.select(*(docs[c].alias(k) for c, k in zip(keep, kept, strict=True)), docs[text_col].alias("_text"))
    types = "".join(f"{k} {docs.schema[c].dataType.simpleString()}, " for c, k in zip(keep, kept, strict=True))
    return named.mapInArrow(rate, types + "score double, predicted int").toDF(*keep, "score", "predicted")
