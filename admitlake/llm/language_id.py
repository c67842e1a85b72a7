"""Language identification in two steps: first the family, then the language.

Linear support vector machines stand one against one: between the families,
and between the languages inside each family, where telling apart is hard.
Features are the shares of hashed byte pairs and triples of the lower-cased
letters, so a text of any length costs one table lookup per byte.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.llm.tables import Batches, has_letter, keep_columns, texts_of
from admitlake.session import ship_package

# Language codes by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is", "fy", "lb"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "bs", "sl"],
    "turkic": ["tr", "az", "kk", "ky", "uz", "tk", "tt"],
    "indo-aryan": ["hi", "mr", "ne", "bn", "gu", "pa", "ur", "si"],
    "finnic": ["fi", "et"],
    "semitic": ["ar", "he", "mt", "am"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

FEATURE_BITS = 13
GROUP_CHARS = 1_000_000
UNDETERMINED = "und"

# Bytes outside the letters become spaces; bytes of non-ASCII letters stay.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte pairs and triples of the joined texts as one row per byte
    (two columns), and the row at which each text starts.  Feature 0 stands
    for the triples that span two words and carries no weight."""
    parts = [b" " + b" ".join(t.lower().encode().translate(_LETTERS).split()) + b" " for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])[:-1]
    b = np.frombuffer(b"".join(parts) + b"  ", np.uint8).astype(np.uint32)
    pair = b[:-1] << 8 | b[1:]
    triple = pair[:-1] << 8 | b[2:]
    shift = 32 - FEATURE_BITS
    hashed = np.stack([pair[:-1] * np.uint32(2654435761) >> shift, triple * np.uint32(2246822519) >> shift], 1)
    hashed[hashed == 0] = 1
    hashed[b[1:-1] == 32, 1] = 0
    return hashed, starts


@dataclass
class Decision:
    """One-against-one machines between the members of one group."""

    members: list[str]
    first_column: int = 0
    pairs: list[tuple[int, int]] = field(default_factory=list)

    def __post_init__(self):
        self.pairs = list(combinations(range(len(self.members)), 2))

    def choose(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the member with most won pairs (ties: the larger sum of
        margins) and the least probability with which it won one of them."""
        n = len(margins)
        if not self.pairs:
            return np.zeros(n, int), np.ones(n)
        votes, least = np.zeros((n, len(self.members))), np.ones((n, len(self.members)))
        for k, (a, b) in enumerate(self.pairs):
            m = margins[:, self.first_column + k]
            for member, margin in ((a, m), (b, -m)):
                votes[:, member] += (margin > 0) + 1e-3 * np.tanh(margin)
                least[:, member] = np.minimum(least[:, member], 1 / (1 + np.exp(-3 * np.clip(margin, -50, 50))))
        best = votes.argmax(1)
        return best, least[np.arange(n), best]


@dataclass
class LanguageModel:
    """``weights``: per feature the weight in every machine, then whether the
    feature occurred in training and whether it counts at all."""

    families: Decision
    languages: list[Decision]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and share of known features for each text."""
        sums = np.zeros((len(texts), self.weights.shape[1]))
        start = 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars + len(texts[end]) <= GROUP_CHARS):
                chars += len(texts[end])
                end += 1
            hashed, starts = _features(texts[start:end])
            sums[start:end] = sum(np.add.reduceat(self.weights[hashed[:, k]], starts, axis=0, dtype=np.float64)
                                  for k in range(2))
            start = end
        total = np.maximum(sums[:, -1:], 1)
        margins, known = sums[:, :-2] / total + self.bias, sums[:, -2] / total[:, 0]
        family, sure = self.families.choose(margins)
        names, score = np.empty(len(texts), object), sure
        for i, decision in enumerate(self.languages):
            rows = np.flatnonzero(family == i)
            language, surely = decision.choose(margins[rows])
            names[rows] = np.array(decision.members, object)[language]
            score[rows] *= surely
        return names.tolist(), score * known, known


def _separate(products: np.ndarray, y: np.ndarray, strength: float = 1e-4, steps: int = 100) -> np.ndarray:
    """A linear support vector machine (squared hinge loss, both sides weighed
    alike) by accelerated gradient steps.  ``y`` is 1 or -1.

    The weights are a sum of the rows, so the steps need only the rows' inner
    products; the result is how often each row counts in that sum.
    """
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    # The largest eigenvalue of the weighted products bounds the curvature.
    v = np.ones(len(y), np.float32)
    for _ in range(15):
        v = products @ (share * v)
        size = np.linalg.norm(v)
        v /= max(size, 1e-12)
    rate = 1 / (2 * size * 1.1 + strength)
    w = ahead = np.zeros(len(y), np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (products @ ahead))
        new = ahead - rate * (-2 * share * y * slack + strength * ahead)
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          sample_docs: int = 2000) -> LanguageModel | None:
    """Fits the machines on about ``sample_docs`` of the labelled texts, the
    same number of each language; None without any.

    The sample bounds what the one task that fits them holds: a few kilobytes
    of feature counts per text.  Rows without text, letters or language are left out.
    """
    ship_package(labelled.sparkSession)
    known = labelled.select(labelled[text_col].alias("text"), labelled[lang_col].alias("lang")).where(
        F.col("lang").isNotNull() & has_letter(F.col("text")))
    per_language = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not per_language:
        return None
    each = max(20, sample_docs // len(per_language))

    def measure(batches: Batches) -> Batches:
        for batch in batches:
            rows = [np.unique(_features([t])[0], return_counts=True) for t in texts_of(batch, "text")]
            yield keep_columns(batch, ["lang"], {
                "feature": pa.array([k.astype("<u2").tobytes() for k, _ in rows], pa.binary()),
                "times": pa.array([n.astype("<f4").tobytes() for _, n in rows], pa.binary())})

    def fit(batches: Batches) -> Batches:
        rows = sorted(((lang, f, t) for batch in batches for lang, f, t in zip(
            *(batch.column(c).to_pylist() for c in ("lang", "feature", "times")), strict=True)))
        x = np.zeros((len(rows), 1 << FEATURE_BITS), np.float32)
        for i, (_, feature, times) in enumerate(rows):
            x[i, np.frombuffer(feature, "<u2")] = np.frombuffer(times, "<f4")
        x[:, 0] = 0
        x /= np.maximum(x.sum(1, keepdims=True), 1)
        model = _fit(x, np.array([lang for lang, _, _ in rows], object), sorted(per_language))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    sample = known.sampleBy("lang", {lang: min(1.0, each / n) for lang, n in per_language.items()}, seed=7)
    measured = sample.mapInArrow(measure, "lang string, feature binary, times binary")
    # One executor task fits the machines on the bounded sample; only the finished model reaches the driver.
    return pickle.loads(measured.repartition(1).mapInArrow(fit, "model binary").first()["model"])


def _fit(x: np.ndarray, langs: np.ndarray, languages: list[str]) -> LanguageModel:
    seen = x.any(0)
    scale = np.where(seen, 1 / (x.std(0) + 1e-4), 0).astype(np.float32) / np.sqrt(max(seen.sum(), 1))
    x = x * scale
    family_of = {lang: FAMILY_OF.get(lang, lang) for lang in languages}
    families = Decision(sorted(set(family_of.values())))
    inside = [Decision([lang for lang in languages if family_of[lang] == f]) for f in families.members]
    rows_of = {m: np.array([family_of[a] == m for a in langs], bool) for m in families.members}
    products = x @ x.T + 1  # the 1 stands for the bias
    columns, bias = [], []
    for decision, members in [(families, rows_of), *((d, {m: langs == m for m in d.members}) for d in inside)]:
        decision.first_column = len(columns)
        for a, b in decision.pairs:
            ours, theirs = members[decision.members[a]], members[decision.members[b]]
            rows = np.flatnonzero(ours | theirs)
            times = _separate(products[np.ix_(rows, rows)], np.where(ours[rows], 1, -1).astype(np.float32))
            columns.append(times @ x[rows] * scale)
            bias.append(float(times.sum()))
    counts = np.ones(len(seen))
    counts[0] = 0
    return LanguageModel(families, inside, np.stack([*columns, seen, counts], 1).astype(np.float32), np.array(bias))


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", keep: list[str] | None = None
             ) -> DataFrame:
    """The ``keep`` columns of ``docs`` (default all) with ``lang_pred``,
    ``score`` (0 to 1) and ``known_share``, the share of a text's letter
    groups that occurred in training.

    A text that is null or holds no letter is ``und`` with score 0, as is
    every text when nothing was labelled.  The added columns replace columns
    of their names.  The model has a few hundred kilobytes for a handful of
    languages and is sent along with the tasks.
    """
    ship_package(docs.sparkSession)
    keep = [c for c in (keep or docs.columns) if c not in ("lang_pred", "score", "known_share")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Batches:
        for batch in batches:
            rows = np.array(batch.column("_letters").to_pylist(), bool)
            texts = [t for t, ok in zip(texts_of(batch, "_text"), rows, strict=True) if ok]
            names, score, known = np.full(len(rows), UNDETERMINED, object), np.zeros(len(rows)), np.zeros(len(rows))
            if texts and shared.value is not None:
                names[rows], score[rows], known[rows] = shared.value.predict(texts)
            yield keep_columns(batch, kept, {
                "lang_pred": pa.array(names, pa.string()), "score": pa.array(score), "known_share": pa.array(known)})

    kept = [f"c{i}" for i in range(len(keep))]
    named = docs.select(*(docs[c].alias(k) for c, k in zip(keep, kept, strict=True)), docs[text_col].alias("_text"),
                        has_letter(docs[text_col]).alias("_letters"))
    types = "".join(f"{k} {docs.schema[c].dataType.simpleString()}, " for c, k in zip(keep, kept, strict=True))
    return named.mapInArrow(predict, types + "lang_pred string, score double, known_share double").toDF(
        *keep, "lang_pred", "score", "known_share")
