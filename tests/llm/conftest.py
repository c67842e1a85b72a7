import random

import pytest

LETTERS = {"en": "etaoinsh", "de": "enisrätu", "es": "eaosñrnd", "fr": "esaitné"}


def sentence(rng, n, letters="etaoinshrdlu"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up documents: four invented languages, copies, odd texts, and
    extra columns whose names the operators use for themselves."""
    rng = random.Random(1)
    rows = []
    for i in range(240):
        lang = list(LETTERS)[i % 4]
        text = sentence(rng, rng.randint(30, 300), LETTERS[lang])
        rows.append((i, text, lang if i % 5 else None, f"s{i % 3}" if i % 7 else None))
    rows += [(1000 + i, rows[3][1], "en", "s0") for i in range(40)]  # copies
    rows += [(2000, None, "en", "s0"), (2001, "", None, "s1"), (2002, " \t\n", "de", None), (2003, "12 345 --", "en", "s1"),
             (2004, "word", "en", "s2"), (2005, "long " * 30_000, "en", "s2"), (2006, "x" * 120_000, "en", "s2"),
             (None, sentence(rng, 50), "en", "s0"), (7, rows[7][1], rows[7][2], rows[7][3])]
    return spark.createDataFrame(
        [(*r, len(r[1] or ""), 1, 2, "k") for r in rows],
        "doc_id long, text string, lang string, source string, n_chars long, id int, row int, label string").repartition(4).cache()


@pytest.fixture(scope="session")
def rows(docs):
    return [(r.doc_id, r.text or "", r.source) for r in docs.collect()]


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
