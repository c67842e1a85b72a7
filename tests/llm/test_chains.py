"""Chains of similar documents, and large sets."""

import numpy as np

from admitlake.llm import shingle_join


def test_long_chains_join_in_few_rounds(spark, monkeypatch):
    rounds = []
    write = shingle_join.materialize
    monkeypatch.setattr(shingle_join, "materialize", lambda df, name: (rounds.append(name), write(df, name))[1])
    links = [(i, i + 1) for i in range(1000)] + [(5000, 5000 + i) for i in range(1, 300)] + [(9000, 9000)]
    labels = {r.node: r.label for r in shingle_join.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert rounds.count("moves") <= 20
    assert len({labels[i] for i in range(1001)}) == 1 and len({labels[i] for i in range(5000, 5300)}) == 1
    assert labels[0] != labels[5000]


def test_common_members_of_large_and_small_sets():
    rng = np.random.default_rng(1)
    for n in (100, shingle_join.LARGE_SET, shingle_join.LARGE_SET + 1, 20_000):
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64) * np.uint64(2))
        for m in (n, n - 1):
            b = a[:m][::2]
            assert shingle_join.common_members(
                shingle_join.packed_members(a), len(a), shingle_join.packed_members(b), len(b)) == len(b)
