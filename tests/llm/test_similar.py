"""Shingle join, shared passages and vector search against plain searches."""

import random

import numpy as np

from admitlake.llm import passages, shingle_join, vector_search
from tests.llm.conftest import sentence


def shingles(text):
    w = text.encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def groups_by_hand(rows):
    """(shingles, least id of the group) of each row, from all pairs."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and group[i] != group[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            least[g] = min(least.get(g, i), i)
    return sorted(((i, len(s), least.get(g)) for (i, _), s, g in zip(rows, sets, group)), key=str)


def test_groups_equal_those_from_all_pairs(spark, docs, rows, no_docs):
    found = shingle_join.similar_groups(docs).collect()
    assert sorted((tuple(r) for r in found), key=str) == groups_by_hand([r[:2] for r in rows])
    assert shingle_join.similar_groups(no_docs).count() == 0


def test_near_copies_at_the_threshold_and_short_texts(spark):
    rng = random.Random(3)
    base = sentence(rng, 200).split()
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(200)] = "other"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join("a b c d e f g h i j k l m".split()[:i % 13 + 1])) for i in range(40)]
    found = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in found), key=str) == groups_by_hand(rows)


def test_blocks_larger_than_one_tree(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "PART_POINTS", 7)
    test_near_copies_at_the_threshold_and_short_texts(spark)


def test_one_of_each_group_keeps_columns_and_single_documents(docs, rows):
    kept = shingle_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    least = {i for i, _, g in groups_by_hand([r[:2] for r in rows]) if i == g}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(i for i in least if i is not None)


def test_tree_lets_every_close_pair_pass():
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.poisson(3, (200, 16)), np.repeat(rng.poisson(3, (20, 16)), 5, 0)])
    sizes = points.sum(1)
    q, p, _ = shingle_join.close_points(points, sizes, points, sizes, 0.8)
    found = set(zip(q.tolist(), p.tolist()))
    common = np.minimum(points[:, None], points[None]).sum(2)
    close = common * 1.8 + 1e-9 >= 0.8 * (sizes[:, None] + sizes[None])
    assert found == set(zip(*(x.tolist() for x in np.nonzero(close))))


def test_passages_with_changes_are_found_and_others_are_not(spark):
    rng = random.Random(5)
    passage = sentence(rng, 70).split()
    rows, places = [], {}
    for i in range(40):
        changed = list(passage)
        if i % 3 == 1:
            changed[35] = "changed"
        if i % 3 == 2:
            del changed[40]
        before = sentence(rng, rng.randrange(100)).split()
        places[i] = (len(before), len(before) + len(changed))
        rows.append((i, " ".join(before + changed + sentence(rng, 50).split())))
    rows += [(i, sentence(rng, 300)) for i in range(100, 140)]
    rows += [(200, None), (201, ""), (202, rows[-1][1]), (202, rows[-1][1])]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} | {r.other_id for r in found} == {*range(40), 139, 202}
    for i in {r.doc_id for r in found if r.doc_id < 40}:
        own = [r for r in found if r.doc_id == i]
        assert abs(min(r.start for r in own) - places[i][0]) <= 3 and abs(max(r.end for r in own) - places[i][1]) <= 3
        assert all(r.similarity > 0.95 for r in own)


def test_holders_of_parts_do_not_hide_a_passage(spark):
    rng = random.Random(8)
    texts = []
    for parts in ([(0, 34), (23, 60)], [(0, 36), (12, 48), (24, 60)]):
        for _ in range(10):
            passage = sentence(rng, 60).split()
            for low, high in [*parts, (0, 60), (0, 60)]:
                texts.append(" ".join([sentence(rng, 30), *passage[low:high], sentence(rng, 30)]))
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    whole = {(*sorted((r.doc_id, r.other_id)),) for r in found.collect() if r.n_common >= 60}
    assert whole == {(i - 1, i) for i in [*range(3, 40, 4), *range(44, 90, 5)]}


def test_passages_with_evenly_spread_changes(spark):
    rng = random.Random(9)
    texts, cases = [], []
    for every, kind in [(8, "change"), (6, "change"), (5, "change"), (5, "leave out"), (4, "leave out"), (9, "add")]:
        for length in [80, 100, 200] * 4:
            passage = sentence(rng, length).split()
            other = []
            for i, word in enumerate(passage):
                changes = i % every == every - 1
                other += [word] if not changes else {"change": [f"new{i}"], "leave out": [], "add": [word, f"new{i}"]}[kind]
            cases.append((every, kind, length))
            texts += [" ".join([sentence(rng, 30), *p, sentence(rng, 30)]) for p in (passage, other)]
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    pairs = {min(r.doc_id, r.other_id) for r in found.collect() if abs(r.doc_id - r.other_id) == 1}
    assert [case for i, case in enumerate(cases) if 2 * i not in pairs] == []


def test_most_passages_near_both_limits_are_found(spark):
    """50 to 60 words, about every sixth changed at random places."""
    rng = random.Random(12)
    texts, near = [], set()
    while len(near) < 200:
        passage = sentence(rng, rng.randint(50, 60)).split()
        other = [f"new{i}" if rng.random() < 0.17 else word for i, word in enumerate(passage)]
        same = sum(a == b for a, b in zip(passage, other))
        if same >= 40 and 0.8 <= same / len(passage) <= 0.9 and passage[0] == other[0] and passage[-1] == other[-1]:
            near.add(len(texts))
            texts += [" ".join([sentence(rng, 30), *p, sentence(rng, 30)]) for p in (passage, other)]
    found = passages.shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    pairs = {min(r.doc_id, r.other_id) for r in found.collect() if r.doc_id // 2 == r.other_id // 2}
    assert len(pairs & near) >= 0.9 * len(near), len(pairs & near)


def test_keys_shared_by_chunks_are_told_from_others():
    rng = np.random.default_rng(1)
    lists = [np.unique(rng.integers(0, 2**30, 500).astype(np.uint64)) for _ in range(3)]
    lists[2] = np.union1d(lists[2], lists[0][:50])
    assert all(np.array_equal(passages.unpack_sorted(passages.pack_sorted(x)), x) for x in lists)
    for i, states in enumerate(passages.holders(lists)):
        before, after = np.concatenate([[], *lists[:i]]), np.concatenate([[], *lists[i + 1:]])
        assert np.array_equal(states, np.where(np.isin(lists[i], before), 2, np.isin(lists[i], after)))


def test_two_passages_with_other_text_between(spark):
    rng = random.Random(10)
    one, two = sentence(rng, 45), sentence(rng, 45)
    rows = [(i, " ".join([one, sentence(rng, 24), two])) for i in range(2)]
    found = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.start, r.end) for r in found) == [(0, 45), (69, 114)]


def test_passages_of_copies_and_empty_tables(docs, no_docs):
    whole = [r for r in passages.shared_passages(docs).collect() if (r.doc_id or 0) >= 1000 or r.doc_id == 3]
    assert len({r.doc_id for r in whole}) == 40 and len({r.other_id for r in whole}) == 1
    assert passages.shared_passages(no_docs).count() == 0


def test_common_words_is_the_longest_common_subsequence():
    assert passages.common_words(np.array([1, 2, 3, 4, 5]), np.array([2, 9, 4, 5, 1])) == 3
    assert passages.common_words(np.array([1, 1, 2]), np.array([1, 2, 2])) == 2
    assert passages.common_words(np.array([1]), np.array([], int)) == 0


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(3000, 12)) * rng.uniform(0.5, 2, (3000, 1))
    v[100:500] = v[99]  # one vector many times over
    rows = [(i, x) for i, x in enumerate(v.tolist())]
    rows += [(9000, None), (9020, [0.0] * 12), (9040, [float("nan")] * 12), (9060, [None] * 12), (9080, [1.0] * 3), rows[20]]
    found = {}
    for r in vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 20 = 0").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for q, got in found.items():
        scores = np.round(v @ v[q], 9)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        ids = [i for _, i, _ in sorted(got)]
        assert len(ids) == 20 and q not in ids
        assert all(abs(v[i] @ v[q] - s) < 1e-9 for _, i, s in got)
        hits += len(set(ids) & set(best.tolist()))
    assert hits / (20 * len(found)) >= 0.95


def test_clusters_far_apart_are_all_reached(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_VECTORS", 10)  # 600 lists
    rng = np.random.default_rng(6)
    sizes = [3000, *[60] * 49, 50, 5, 5]
    v = np.concatenate([rng.normal(size=8) * 20 + rng.normal(size=(n, 8)) for n in sizes])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(v.tolist())), "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest(table, "vec_id % 10 = 0", probes=8).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert sorted(found) == list(range(0, len(v), 10)) and {len(f) for f in found.values()} == {20}
    hits = 0
    for q, ids in found.items():
        scores = v @ v[q]
        scores[q] = -np.inf
        hits += len(ids & set(np.argsort(-scores)[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.95


def test_few_vectors_find_all_others(spark):
    few = spark.createDataFrame([(20, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [0.5, 3.0])], "vec_id long, embedding array<float>")
    found = vector_search.nearest(few, "vec_id % 20 = 0").orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 1, 0.5), (2, 2, 0.5)]
    assert vector_search.nearest(few.where("false"), "true").count() == 0
