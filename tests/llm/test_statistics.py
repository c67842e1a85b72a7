"""Phrases and source comparison against plain counts, toxicity on held-out
texts, and the rules of their queries.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from admitlake.llm import collocations, divergence, toxicity
from tests.llm.conftest import sentence


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def phrases_by_hand(rows, least, top):
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + m] for p, a in often.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if a >= f[p[i:i + m]]}
        scored = []
        for p in often.keys() - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, r, p.decode(), -a, left, right, total[lang], -s) for r, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [30, 2000])
def test_phrases_equal_plain_counts(spark, docs, top):
    rng = random.Random(4)
    names = [sentence(rng, 3) for _ in range(12)]
    extra = [(rng.choice(["en", None]), f"{sentence(rng, 6, 'ab')}, {rng.choice(names).upper()}: {sentence(rng, 4, 'abc')}") for _ in range(400)]
    rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()] + extra + [("fr", "a a a a a a a a")] * 2
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = sorted(tuple(r) for r in collocations.top_collocations(df, min_count=4, top=top).collect())
    assert got == phrases_by_hand(rows, 4, top) and len(got) > 40


def test_phrase_scores_beyond_64_bits(spark):
    a, n, left, right = 9 * 10**12, 8 * 10**14, 9 * 10**12 + 7, 10**13
    cuts = spark.createDataFrame([(1, 0, a, left, right, n), (1, 1, a, right, right, n), (1, 2, a, right, right, n)],
                                 "phrase long, k int, a long, l long, r long, n long")
    assert tuple(collocations.score_cuts(cuts).first()) == (1, a, right, right, n, 1000 * a * n // (right * right))


def divergence_by_hand(rows, least, top):
    texts, counts, sources, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), []
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))
        texts[lang].update(set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, names in sources.items():
        kept = [t for t, n in texts[lang].items() if n >= least]
        share = lambda c: [1 + 10**9 * (c[t] + 2) // (sum(c[t] for t in kept) + 2 * len(kept)) for t in kept]
        p, q = {s: share(counts[lang, s]) for s in names}, share(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = sorted((-sum(map(gap, p[s], p[o])), o.encode()) for o in names - {s})
            terms = sorted((-gap(x, y), t.encode()) for x, y, t in zip(p[s], q, kept, strict=True) if counts[lang, s][t] and x > y)[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -v, r) for r, (v, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("tile, block", [(256, 4096), (2, 16)])
def test_divergence_equals_plain_counts(docs, monkeypatch, tile, block):
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    got = sorted(tuple(r) for r in divergence.source_divergence(docs, min_docs=3).collect())
    assert got == divergence_by_hand(rows, 3, 10)


def test_shares_are_exact_for_huge_counts():
    assert divergence.shares([9 * 10**17], 10**18, 10)[0] == 1 + 10**9 * (9 * 10**17 + 2) // (10**18 + 20)


def labelled_texts(spark):
    rng, rows, labels = random.Random(8), [], []
    for i in range(900):
        words, bad = sentence(rng, rng.randint(5, 120)).split(), i % 6 == 0
        if bad:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grobnak", "zworfel" + rng.choice(["ing", "ed", "s"]), "Gr0bn@k", "grоbnаk"]))
        elif i % 30 == 1:
            words.insert(rng.randrange(len(words)), "grobnak soup")
        rows.append((i, " ".join(words), 1))
        labels.append((i, int(bad), "x"))
    rows += [(2000, None, 1), (2001, "", 1), (2002, "Zworfelish grobnak you", 1), (2003, "hot grobnak soup", 1), (None, "grobnak", 1)]
    return (spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(3),
            spark.createDataFrame(labels + [(5000, 1, "x"), (3, None, "x"), (None, 1, "x")], "doc_id long, toxic int, text string"))


def test_toxic_texts_are_told_from_others(spark):
    docs, labels = labelled_texts(spark)
    lexicon = toxicity.train(docs, labels.where("doc_id % 5 != 0 or doc_id is null"))
    scored = toxicity.score_texts(docs, lexicon)
    assert scored.columns == ["doc_id", "text", "score", "predicted"]
    got = {r.doc_id: r for r in scored.collect()}
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got.values())
    held_out = [r for r in labels.collect() if r.doc_id is not None and r.toxic is not None and r.doc_id in got and r.doc_id % 5 == 0]
    wrong = [r.doc_id for r in held_out if got[r.doc_id].predicted != r.toxic]
    assert len(held_out) > 150 and len(wrong) <= 3
    assert "grobnak soup" in lexicon.harmless
    assert (got[2000].predicted, got[2001].predicted, got[2002].predicted, got[2003].predicted) == (0, 0, 1, 0)


def test_nothing_to_learn_from(spark, no_docs, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.train(docs, none).weights == {}
    assert toxicity.score_texts(no_docs, toxicity.Lexicon({})).count() == 0
    assert collocations.top_collocations(no_docs).count() == 0
    assert divergence.source_divergence(no_docs).count() == 0
    assert toxicity.folded_words("Ｈéllo 1d10t 108.5 сaт ze​ro") == ["hello", "idiot", "cat", "zero"]
