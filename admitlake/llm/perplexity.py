"""Quality rules: repetition counts and character n-gram perplexity.

Spark counts every run of five characters in all texts, per language, and
turns the counts into an interpolated modified Kneser-Ney model with one row
for each different run.  Characters stay as they are, so the model knows every
script, where capitals stand and which words follow each other, and it grows
with the texts.  A text is rejected when its perplexity lies outside its
language's band on either side: too high for noise or words in senseless
order, too low for boilerplate.

The most frequent runs, at most ``TABLE_RUNS``, are sent to all tasks as one
sorted array; texts meet the weights of all other runs in a join.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlake.llm.tables import Batches, keep_columns, materialize, texts_of
from admitlake.session import ship_package

ORDER = 5
START = "\x01"  # stands four times before every text
TABLE_RUNS = 4_000_000

GROUP_CHARS = 4_000_000
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WINDOW = 5


def _points(text: str) -> np.ndarray:
    return np.maximum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 1)


def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _keys(seeds: np.ndarray, points: np.ndarray, starts: slice | np.ndarray, step: int = 1) -> np.ndarray:
    """64-bit keys of the runs that begin at ``starts``, told apart by language."""
    mixed = points * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    n = (len(points) - ORDER) // step + 1
    keys = np.full(n, seeds, np.uint64)
    for k in range(ORDER):
        keys *= np.uint64(0xD6E8FEB86659FD93)
        keys += mixed[k::step][:n]
    return keys[starts]


class _Runs:
    """All runs of some texts of one language, one for each character."""

    def __init__(self, lang: str, texts: list[str]):
        head = START * (ORDER - 1)
        self.points = _points(head + head.join(texts))
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])[:-1]
        # Runs that end in the next text's start characters are left out.
        self.at = np.arange(self.sizes.sum()) + np.repeat(np.arange(len(texts)) * (ORDER - 1), self.sizes)
        keys = _keys(np.uint64(_seed(lang)), self.points, self.at)
        # Sorting keys that end in their place is much faster than argsort.
        bits = np.uint64(len(keys).bit_length())
        placed = keys >> bits << bits
        placed |= np.arange(len(keys), dtype=np.uint64)
        placed.sort()
        self.order = (placed & np.uint64((1 << int(bits)) - 1)).view(np.int64)
        keys = keys[self.order]
        self.first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.n = np.diff(np.append(self.first, len(keys)))
        self.keys = keys[self.first]

    def texts(self) -> np.ndarray:
        """Each different run as text, in the order of ``keys``."""
        begin = self.at[self.order[self.first]]
        return self.points[begin[:, None] + np.arange(ORDER)].view(f"<U{ORDER}").ravel()

    def spread(self, values: np.ndarray) -> np.ndarray:
        """One value for each different run, dealt to every place of it."""
        out = np.empty(len(self.order), values.dtype)
        out[self.order] = np.repeat(values, self.n)
        return out


def _groups(langs: list[str], texts: list[str]):
    """Rows of one language at a time, about ``GROUP_CHARS`` characters each;
    empty texts are left out."""
    by_lang: dict[str, list[int]] = {}
    for i, lang in enumerate(langs):
        if texts[i]:
            by_lang.setdefault(lang, []).append(i)
    for lang, rows in by_lang.items():
        group, chars = [], 0
        for i in rows:
            group.append(i)
            chars += len(texts[i])
            if chars >= GROUP_CHARS:
                yield lang, group
                group, chars = [], 0
        if group:
            yield lang, group


def count_runs(docs: DataFrame) -> DataFrame:
    """(lang, run, n) over all rows of (lang, text)."""

    def count(batches: Batches) -> Batches:
        for batch in batches:
            texts = texts_of(batch, "text")
            for lang, rows in _groups(batch.column("lang").to_pylist(), texts):
                runs = _Runs(lang, [texts[i] for i in rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(runs.n)), pa.array(runs.texts()), pa.array(runs.n)], ["lang", "run", "n"])

    return docs.mapInArrow(count, "lang string, run string, n bigint").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def _discounted(runs: DataFrame) -> DataFrame:
    """Adds the modified Kneser-Ney discount ``d`` of each run's count.

    A run seen once is discounted in full: it comes from the text that is to
    be judged, which must not vouch for itself.
    """
    n1, n2, n3, n4 = (F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))
    y = F.try_divide(n1, n1 + 2 * n2)
    # One row per language.
    discounts = runs.groupBy("lang").agg(
        F.coalesce(F.greatest(2 - 3 * y * F.try_divide(n3, n2), F.lit(1.0)), F.lit(1.25)).alias("d2"),
        F.coalesce(F.greatest(3 - 4 * y * F.try_divide(n4, n3), F.lit(1.0)), F.lit(1.5)).alias("d3"))
    d = F.when(F.col("n") == 1, 1.0).when(F.col("n") == 2, F.least("d2", F.lit(1.95))).otherwise(F.least("d3", F.lit(2.95)))
    return runs.join(F.broadcast(discounts), "lang").select("lang", "run", "n", d.alias("d"))


def estimate(runs: DataFrame) -> DataFrame:
    """(lang, run, n, p): the probability of each run's last character after
    the characters before it."""
    levels = [materialize(runs, "runs")]
    for order in range(ORDER - 1, 0, -1):  # how many characters come before each shorter run
        shorter = levels[-1].groupBy("lang", F.substring("run", 2, order).alias("run")).agg(F.count("*").alias("n"))
        levels.append(materialize(shorter, "runs"))
    lower = None
    for order, level in enumerate(reversed(levels), 1):
        # A context is followed by no more rows than there are characters.
        same = Window.partitionBy("lang", F.substring("run", 1, order - 1))
        level = _discounted(level).select(
            "lang", "run", "n", ((F.col("n") - F.col("d")) / F.sum("n").over(same)).alias("own"),
            (F.sum("d").over(same) / F.sum("n").over(same)).alias("left"), F.count("*").over(same).alias("next"))
        if lower is None:
            level = level.withColumn("below", 1 / F.col("next"))
        else:
            level = level.withColumn("shorter", F.substring("run", 2, order - 1)).join(
                lower.select("lang", F.col("run").alias("shorter"), F.col("p").alias("below")), ["lang", "shorter"])
        lower = level.select("lang", "run", "n", (F.col("own") + F.col("left") * F.col("below")).alias("p"))
        if order < ORDER:
            lower = materialize(lower, "weights")
    return lower


def fit(runs: DataFrame) -> DataFrame:
    """(key, n, log_p) of every counted run."""

    def add_keys(batches: Batches) -> Batches:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            seeds = np.array([_seed(lang) for lang in langs.dictionary.to_pylist()], np.uint64)
            if batch.num_rows:
                keys = _keys(seeds[langs.indices.to_numpy()], _points("".join(batch.column("run").to_pylist())),
                             slice(None), ORDER)
                yield keep_columns(batch, ["n", "log_p"], {"key": pa.array(keys.view(np.int64))})

    weights = estimate(runs).select("lang", "run", "n", F.ln("p").cast("float").alias("log_p"))
    return materialize(weights.mapInArrow(add_keys, "n bigint, log_p float, key bigint"), "weights")


def _least_frequent(model: DataFrame, most: int) -> int:
    """The least power of two so that at most ``most`` runs are seen that often."""
    power = F.floor(F.log2("n")).cast("int")
    sizes = dict(model.groupBy(power.alias("power")).count().collect())
    least, total = max(sizes, default=-1) + 1, 0
    while least > 0 and total + sizes.get(least - 1, 0) <= most:
        least -= 1
        total += sizes.get(least, 0)
    return 1 << least


def repetition(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in
    repeated windows of five words.  Words are divided by ASCII white space."""
    raw = text.encode()
    words = raw.split()
    chars = len(text) - (len(raw) - len(raw.translate(None, WHITE_SPACE)))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > WINDOW:
        h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = h[:len(h) - WINDOW + 1].copy()
        for k in range(1, WINDOW):
            windows *= np.uint64(0x9E3779B97F4A7C15)
            windows ^= windows >> np.uint64(29)
            windows += h[k:len(h) - WINDOW + 1 + k]
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        if same.any():
            covered = np.zeros(len(words) + 1, np.int64)
            again = np.zeros(len(windows), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            covered[:len(windows)] += again
            covered[WINDOW:] -= again[:len(words) + 1 - WINDOW]
            repeated = int((np.cumsum(covered) > 0).sum())
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  lower: float = 3.5, upper: float = 2.5,
                  table_runs: int = TABLE_RUNS) -> DataFrame:
    """One row per row of ``docs``: id, language, the repetition counts,
    ``log_perplexity`` per character, ``base_failed`` (fewer than ten words,
    or over a fifth of them in repeated windows) and ``kept``.

    ``kept`` is false if the base rules fail or the log perplexity lies more
    than ``lower`` spreads below or ``upper`` spreads above the language's
    median.  The spread is taken on each side from the quarter of the texts
    next to the median, of those which pass the base rules, and wider for
    short texts, whose perplexity is less certain.  A null text counts as
    empty; rows without a language form a language of their own; repeated
    rows are scored each for itself.  ``table_runs`` bounds the memory of a
    task, not the model.
    """
    ship_package(docs.sparkSession)
    named = docs.select(docs[id_col].alias("id"), F.coalesce(docs[lang_col], F.lit("")).alias("lang"),
                        docs[text_col].alias("text"))
    model = fit(count_runs(named.select("lang", "text")))
    least = _least_frequent(model, table_runs)
    frequent = model.where(F.col("n") >= least).select("key", "log_p").toArrow()
    keys = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast((keys[order], frequent["log_p"].to_numpy()[order]))

    def score(batches: Batches) -> Batches:
        keys, logs = shared.value
        for batch in batches:
            texts, total, others = texts_of(batch, "text"), np.zeros(batch.num_rows), [[]] * batch.num_rows
            for lang, rows in _groups(batch.column("lang").to_pylist(), texts):
                runs = _Runs(lang, [texts[i] for i in rows])
                at = np.searchsorted(keys, runs.keys)
                known = np.append(keys, 0)[at] == runs.keys if least > 1 else np.ones(len(at), bool)
                found = runs.spread(np.where(known, np.append(logs, 0)[at], 0))
                total[rows] = np.add.reduceat(found, runs.starts, dtype=np.float64)
                if not known.all():
                    rare, all_keys = runs.spread(~known), runs.spread(runs.keys.view(np.int64))
                    for i, start, size in zip(rows, runs.starts, runs.sizes, strict=True):
                        others[i] = all_keys[start:start + size][rare[start:start + size]]
            counts = np.array([repetition(t) for t in texts], np.int64).reshape(-1, 5).T
            yield keep_columns(batch, ["row", "id", "lang"], {
                **{c: pa.array(v) for c, v in zip(COUNTS, counts, strict=True)},
                "n_chars": pa.array([len(t) for t in texts], pa.int64()), "log_p": pa.array(total),
                "others": pa.array(others, pa.list_(pa.int64()))})

    id_type = docs.schema[id_col].dataType.simpleString()
    counted = ", ".join(f"{c} bigint" for c in COUNTS)
    scored = materialize(
        named.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            score, f"row bigint, id {id_type}, lang string, {counted}, n_chars bigint, log_p double, others array<bigint>"),
        "quality")
    if least > 1:
        rest = scored.select("row", F.explode("others").alias("key")).join(model.where(F.col("n") < least), "key")
        rest = materialize(rest.groupBy("row").agg(F.sum("log_p").alias("rest")), "quality")
        scored = scored.join(rest, "row", "left").withColumn("log_p", F.col("log_p") + F.coalesce("rest", F.lit(0.0)))
    scored = scored.select(
        "id", "lang", *COUNTS, F.try_divide(-F.col("log_p"), "n_chars").alias("log_perplexity"),
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"))
    return _apply_bands(scored, lower, upper).withColumnRenamed("id", id_col).withColumn("lang", F.nullif("lang", F.lit("")))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Variance of a mean over n characters, as found on texts of all lengths.
CHAR_VARIANCE = 1.0


def _apply_bands(scored: DataFrame, lower: float, upper: float) -> DataFrame:
    quarters = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000)
    # One row per language.
    bands = scored.where(~F.col("base_failed")).groupBy("lang").agg(quarters.alias("q")).select(
        "lang", F.col("q")[0].alias("low"), F.col("q")[1].alias("middle"), F.col("q")[2].alias("high"))
    away = F.col("log_perplexity") - F.col("middle")
    # From the middle to a quarter lie 0.6745 spreads; copied phrases make the lower side wider.
    side = F.when(away > 0, F.col("high") - F.col("middle")).otherwise(F.col("middle") - F.col("low")) / 0.6745
    spread = F.sqrt(side * side + CHAR_VARIANCE / F.greatest("word_chars", F.lit(1)))
    inside = (away / spread).between(-lower, upper)
    return scored.join(F.broadcast(bands), "lang", "left").select(
        *scored.columns, (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))
