"""Joining documents whose sets of word shingles overlap by a given share.

Shingles are hashed into a fixed number of groups, and a document's counts per
group are a point.  Two documents share at most the sum of the smaller count
of every coordinate, so an R-tree over the points rules out most pairs without
a look at their sets; the pairs that survive are verified on the whole sets.

An R-tree over all documents cannot be spread over executors: boxes of many
unrelated texts rule nothing out.  The points are therefore dealt into blocks
by several min-hash keys, and every block has its own tree.  A pair at the
threshold of 0.8 misses all 24 keys once in thirty million; more alike pairs
even less often.

Groups of copies never become pairs.  Equal sets count as one, every set is
first tried against one other set of its blocks and then against the nearest
one in their trees, and only sets which that leaves unconnected are compared
with all that the trees let pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.llm.tables import Batches, keep_columns, materialize, texts_of
from admitlake.session import ship_package, spread_rows

WORDS = 5
GROUPS = 256
BANDS, BAND_ROWS = 24, 3
# Points that one tree holds; larger blocks are split into parts that meet pairwise.
PART_POINTS = 2000
FANOUT = 16
# Counts are kept in two bytes; this one stands for itself and all above.
MANY = 65535
LARGE_SET = 8192
MIX = np.uint64(0x9E3779B97F4A7C15)
_ORDERS = np.random.default_rng(5).integers(1 << 62, 1 << 63, BANDS * BAND_ROWS).astype(np.uint64) | np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX
    return h ^ (h >> np.uint64(29))


def shingle_set(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words.
    Fewer words count as one run; a text without words has none."""
    split = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space divides
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    if not len(h):
        return h
    span = min(words, len(h))
    runs = np.full(len(h) - span + 1, span, np.uint64)
    for k in range(span):
        runs = _mixed(runs + h[k:len(h) - span + 1 + k])
    return np.unique(runs)


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_ORDERS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at:at + 4096, None] * _ORDERS).min(0), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = _mixed(keys + least[k::BAND_ROWS])
    return keys.view(np.int64)


def measure_sets(docs: DataFrame) -> DataFrame:
    """(id, n, digest, bands, counts, members) from (id, text)."""

    def measure(batches: Batches) -> Batches:
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("n", "digest", "bands", "counts", "members")}
            for text in texts_of(batch, "text"):
                s = shingle_set(text)
                out["n"].append(len(s))
                out["digest"].append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                out["bands"].append(_band_keys(s) if len(s) else None)
                out["counts"].append(np.bincount(s % np.uint64(GROUPS), minlength=GROUPS).clip(max=MANY).astype("<u2").tobytes())
                out["members"].append(packed_members(s))
            yield keep_columns(batch, ["id"], {c: pa.array(v, t) for (c, v), t in zip(
                out.items(), [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary()], strict=True)})

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(
        measure, f"id {id_type}, n bigint, digest binary, bands array<bigint>, counts binary, members binary")


def close_points(points: np.ndarray, sizes: np.ndarray, asked: np.ndarray, asked_sizes: np.ndarray, share: float
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (number of an asked point, number of a point) whose sets may
    overlap by ``share``, found in an R-tree over ``points``, and for each the
    most that they may have in common by the sum of their sizes.

    Points are packed by size and then by their largest coordinate; a box is
    known by its upper corner and its least size.
    """
    order = np.lexsort((points.argmax(1), sizes))
    levels = [(points[order], sizes[order])]
    while len(levels[-1][0]) > FANOUT:
        corner, least = levels[-1]
        cuts = np.arange(0, len(least), FANOUT)
        levels.append((np.maximum.reduceat(corner, cuts), np.minimum.reduceat(least, cuts)))
    found, near = [np.zeros((2, 0), int)], [np.zeros(0)]
    for start in range(0, len(asked), 256):
        top = len(levels[-1][0])
        q = np.repeat(np.arange(start, min(start + 256, len(asked))), top)
        node = np.tile(np.arange(top), len(q) // top)
        for depth in range(len(levels) - 1, -1, -1):
            corner, least = levels[depth]
            most = np.zeros(len(q))
            for i in range(0, len(q), 20_000):
                of, at = q[i:i + 20_000], node[i:i + 20_000]
                most[i:i + 20_000] = np.minimum(asked[of], corner[at]).sum(1) / (asked_sizes[of] + least[at])
            fits = most * (1 + share) + 1e-9 >= share
            q, node, most = q[fits], node[fits], most[fits]
            if depth:
                q, node = np.repeat(q, FANOUT), (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                real = node < len(levels[depth - 1][0])
                q, node = q[real], node[real]
        found.append(np.stack([q, order[node]]))
        near.append(most)
    pairs = np.concatenate(found, 1)
    return pairs[0], pairs[1], np.concatenate(near)


def connected(links: DataFrame) -> DataFrame:
    """(node, label) for the nodes of (a, b): equal labels where links lead
    from one to the other.

    In every round each node moves to the first of its neighbours and itself,
    and the links move with their ends.  The first round goes by number, which
    brings groups around their least node together at once.  Later ones go by
    a hash, new for each round, so that a long chain loses about half of its
    nodes a round, however it is numbered.  A hub with very many links is only
    ever a minimum, taken before the shuffle.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels, turn = None, 0
    while not edges.isEmpty():
        place = lambda node: F.xxhash64(node, F.lit(turn)) if turn else F.col(node)
        first = edges.groupBy(F.col("a").alias("node")).agg(F.min_by("b", place("b")).alias("near"))
        moves = materialize(first.select("node", F.when(place("near") < place("node"), F.col("near")).otherwise(
            F.col("node")).alias("to")), "moves")
        start = moves.select(F.col("node").alias("a"), F.col("to").alias("a2"))
        end = moves.select(F.col("node").alias("b"), F.col("to").alias("b2"))
        labels = materialize(moves.withColumnRenamed("to", "label") if labels is None else labels.join(
            moves.withColumnRenamed("node", "label"), "label", "left").select("node", F.coalesce("to", "label").alias("label")), "labels")
        edges = materialize(edges.join(start, "a").join(end, "b").where("a2 != b2").select(
            F.col("a2").alias("a"), F.col("b2").alias("b")).distinct(), "links")
        turn += 1
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("label"))


def packed_members(shingles: np.ndarray) -> bytes:
    """A set's hashes: their upper halves, where these tell all apart as well
    as whole ones do, and whole ones for large sets."""
    if len(shingles) > LARGE_SET:
        return shingles.tobytes()
    return (shingles >> np.uint64(32)).astype("<u4").tobytes()


def common_members(x: bytes, n: int, y: bytes, m: int) -> int:
    """How many hashes two packed sets of n and m have in common."""
    a, b = (np.frombuffer(c, "<u8" if len(c) == 8 * size else "<u4") for c, size in ((x, n), (y, m)))
    if a.dtype != b.dtype:  # one of them just above the limit
        a, b = (c if c.itemsize == 4 else (c >> np.uint64(32)).astype("<u4") for c in (a, b))
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets overlap enough."""

    def check(batches: Batches) -> Batches:
        for batch in batches:
            keep = []
            for x, y, n, m in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "n", "m")), strict=True):
                common = common_members(x, n, y, m)
                keep.append(100 * common >= percent * (n + m - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("row").alias("a"), "n", F.col("members").alias("x"))
    right = sets.select(F.col("row").alias("b"), F.col("n").alias("m"), F.col("members").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "n", "m", "x", "y").mapInArrow(check, "a bigint, b bigint")


def _tree_pairs(posted: DataFrame, sets: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Distinct pairs (a, b) of different labels from (key, row, label) that
    the trees of the blocks let pass; of each point only the ``nearest`` one
    if wanted.

    In each block the points outside its largest label are looked up among
    all of its points.  Both sides are cut into parts of bounded size and
    every part of the one meets every part of the other.
    """
    per_label = posted.groupBy("key", "label").agg(F.count("*").alias("n"), F.sum(F.xxhash64("row") % (1 << 40)).alias("sign"))
    blocks = per_label.groupBy("key").agg(
        F.count("*").alias("labels"), F.sum("n").alias("m"), F.max("n").alias("most"), F.sum("sign").alias("sign"),
        F.max_by("label", F.struct("n", "label")).alias("major")).where("labels > 1")
    # Blocks with the same points are searched once.
    blocks = materialize(blocks.groupBy("sign", "m", "most", "major").agg(F.min("key").alias("key")).select(
        "key", "major", F.ceil(F.col("m") / PART_POINTS).alias("index_parts"),
        F.ceil((F.col("m") - F.col("most")) / PART_POINTS).alias("asked_parts"), "m"), "tree_blocks")
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    part = lambda parts: F.pmod(F.xxhash64("row"), F.col(parts))
    members = posted.join(blocks, "key")
    cells = members.select("key", "row", "label", F.lit(False).alias("asks"), part("index_parts").alias("i"),
                           every("asked_parts").alias("q")).union(
        members.where("label != major").select("key", "row", "label", F.lit(True), every("index_parts"), part("asked_parts")))
    # Small blocks share a task's call: together they have about as many points as one full part.
    points = blocks.agg(F.sum(F.col("m") * (F.col("index_parts") + F.col("asked_parts")))).first()[0] or 0
    dealt = cells.withColumn("call", F.pmod(F.xxhash64("key", "i", "q"), F.lit(points // PART_POINTS + 1)))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "i", "q", "asks"])
        vectors = np.frombuffer(b"".join(rows["counts"]), "<u2").reshape(len(rows), -1).astype(np.int32)
        vectors[vectors == MANY] = 1 << 20
        row, label, n = (rows[c].to_numpy() for c in ("row", "label", "n"))
        starts = np.flatnonzero(np.append(True, (np.diff(rows[["key", "i", "q"]].to_numpy(), axis=0) != 0).any(1)))
        asks, found = rows["asks"].to_numpy(), [np.zeros((2, 0), np.int64)]
        for low, high in zip(starts, np.append(starts[1:], len(rows)), strict=True):
            middle = low + int((~asks[low:high]).sum())
            if low < middle < high:
                q, p, most = close_points(vectors[low:middle], n[low:middle], vectors[middle:high], n[middle:high], percent / 100)
                q, p = q + middle, p + low
                kept = np.flatnonzero(label[q] != label[p])
                if nearest:
                    kept = kept[np.lexsort((row[p[kept]], -most[kept], q[kept]))]
                    kept = kept[np.append(True, np.diff(q[kept]) != 0)[:len(kept)]]
                found.append(np.stack([row[q[kept]], row[p[kept]]]))
        pairs = np.unique(np.sort(np.concatenate(found, 1), 0), axis=1)
        return pd.DataFrame({"a": pairs[0], "b": pairs[1]})

    return dealt.join(sets.select("row", "n", "counts"), "row").groupBy("call").applyInPandas(
        search, "a bigint, b bigint").distinct()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``,
    the least id among all documents that links lead to.

    Two documents are linked when their shingle sets overlap by ``percent`` of
    their union.  A null or empty text has no shingles and links with nothing;
    its component is its own id, as is that of a row without partners.  Rows
    that repeat an id are compared like any others.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    named = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    sets = materialize(measure_sets(spread_rows(named)).withColumn("row", F.monotonically_increasing_id()), "shingle_sets")
    # Equal sets are one class, known by the number of its first row.
    classes = materialize(sets.where("n > 0").groupBy("digest").agg(
        F.min("row").alias("row"), F.min("id").alias("least_id")), "set_classes")
    posted = sets.select("row", "bands").join(classes.select("row"), "row").select("row", F.explode("bands").alias("key"))
    shared = posted.groupBy("key").agg(F.min("row").alias("hub"), F.max("row").alias("last")).where("hub != last")
    posted = materialize(posted.join(shared.select("key", "hub"), "key"), "set_blocks")
    rivals = materialize(sets.select("row", "n", "counts", "members").join(
        posted.select("row").distinct(), "row"), "set_rivals")

    first_tries = posted.where("row != hub").groupBy(F.col("row").alias("b")).agg(F.min("hub").alias("a"))
    links = materialize(_verified(first_tries.select("a", "b"), rivals, percent), "set_links")
    labels = connected(links)
    for nearest in (True, False):
        labelled = posted.join(labels.withColumnRenamed("node", "row"), "row", "left").select(
            "key", "row", F.coalesce("label", "row").alias("label"))
        more = materialize(_verified(_tree_pairs(labelled, rivals, percent, nearest), rivals, percent), "set_links")
        links = links.union(more)
        labels = connected(links)

    of_class = classes.join(labels.withColumnRenamed("node", "row"), "row", "left").select(
        "digest", "least_id", F.coalesce("label", "row").alias("label"))
    least = of_class.groupBy("label").agg(F.min("least_id").alias("component_id"))
    named_classes = of_class.join(least, "label").select("digest", "component_id")
    return sets.select("id", "n", "digest").join(named_classes, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that have the least id of their group of similar
    documents, all columns unchanged.  Rows without an id stay only if no
    similar row has one; a row that repeats another's id and text goes."""
    first = similar_groups(docs, id_col, text_col, percent).where(
        F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_kept")).distinct()
    return docs.join(first, docs[id_col].eqNullSafe(first["_kept"]), "left_semi").dropDuplicates([id_col, text_col])
