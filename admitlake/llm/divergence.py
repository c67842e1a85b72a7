"""Comparing the sources of each language by how often they use each term.

Terms are cut into blocks, and every block is one task's work, for all sources
of the language at once.  There, the counts of a source are the leaves of a
segment tree over the block's terms.  Equal subtrees have the same number,
whatever tree they are in; most of a tree is made of a few such subtrees, since
most terms are rare in most sources.  To compare two sources, both trees are
walked down together, and a pair of nodes is priced once, however often it
comes up.  The prices of the blocks are added up in the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlake.llm.tables import Batches, materialize, texts_of
from admitlake.session import ship_package

UNIT = 1_000_000_000  # shares are whole numbers of this part
BLOCK_TERMS = 4096
TILE_SOURCES = 256  # more sources than this are compared in several tasks for each block
HELD_TERMS = 400_000  # different terms that a task counts before it passes them on

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of letters, A-Z in lower case; all but ASCII counts as letters."""
    return text.encode().translate(_LETTERS).lower().split()


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) from (lang, source, text), in parts that
    still have to be added up."""

    def rows(times: dict, texts: dict) -> pa.RecordBatch:
        keys = [(*group, term.decode()) for group, counts in times.items() for term in counts]
        columns = list(zip(*keys, strict=True)) if keys else [[]] * 3
        return pa.RecordBatch.from_arrays([
            *(pa.array(c, pa.string()) for c in columns), pa.array([n for c in times.values() for n in c.values()], pa.int64()),
            pa.array([texts[g][t] for g, c in times.items() for t in c], pa.int64())], names=["lang", "source", "term", "n", "docs"])

    def count(batches: Batches) -> Batches:
        times: dict[tuple, Counter] = {}
        texts: dict[tuple, Counter] = {}
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source")), texts_of(batch, "text"),
                                          strict=True):
                terms = terms_of(text)
                times.setdefault((lang, source), Counter()).update(terms)
                texts.setdefault((lang, source), Counter()).update(set(terms))
            if sum(map(len, times.values())) > HELD_TERMS:
                yield rows(times, texts)
                times, texts = {}, {}
        yield rows(times, texts)

    return docs.mapInArrow(count, "lang string, source string, term string, n bigint, docs bigint")


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Segment trees over the columns of ``counts``, one for each row.

    Returns the number of each row's root, for each level from the root down
    the two children of every node, and the count of every leaf.  Nodes of one
    level with equal counts below them have the same number.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes = nodes.reshape(counts.shape)
    levels = []
    while nodes.shape[1] > 1:
        width = int(nodes.max()) + 1
        pairs, ids = np.unique(nodes[:, ::2] * width + nodes[:, 1::2], return_inverse=True)
        levels.append(np.stack(np.divmod(pairs, width), 1))
        nodes = ids.reshape(len(counts), -1)
    return nodes[:, 0], levels[::-1], leaves


def tree_distance(a: int, b: int, levels: list[np.ndarray], price) -> int:
    """Sum of ``price`` over the leaves of two trees side by side.

    ``price`` takes the numbers of leaves of the one and the other tree.  On
    every level only different pairs of nodes are followed.
    """
    x, y, ways = np.array([a]), np.array([b]), []
    for children in levels:
        x, y = children[x].ravel(), children[y].ravel()
        width = int(y.max()) + 1
        pairs, way = np.unique(x * width + y, return_inverse=True)
        x, y = np.divmod(pairs, width)
        ways.append(way)
    worth = price(x, y)
    for way in reversed(ways):
        worth = worth[way].reshape(-1, 2).sum(1)
    return int(worth[0])


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares of the counts among all of a group's terms."""
    return np.array([1 + UNIT * (int(c) + 2) // (total + 2 * terms) for c in counts], np.int64)


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_block(rows: pd.DataFrame, top: int) -> Iterator[tuple[str, str, str, int]]:
    """(source, part, item, value) of one block and tile: the distances of all
    pairs of sources and the ``top`` terms of each source.

    ``rows`` has a row without term for every source, with its number of terms
    ``n``, and the counts ``n`` of its terms, with ``all_n`` for the language.
    Of the ``block_terms`` terms, those that no source of the tile has are
    missing in the rows, but count as 0.
    """
    heads = rows[rows["term"].isna()].sort_values("source")
    cells = rows[rows["term"].notna()]
    kept_terms, all_total = int(heads["kept_terms"].iloc[0]), int(heads["all_n"].iloc[0])
    sources, totals, tiles = heads["source"].tolist(), heads["n"].tolist(), heads["tile"].to_numpy()
    terms = cells.drop_duplicates("term").sort_values(["all_n", "term"], ascending=[False, True])
    block_terms = int(heads["block_terms"].iloc[0])
    counts = np.zeros((len(sources), 1 << max(block_terms - 1, 0).bit_length()), np.int64)
    counts[:, block_terms:] = -1  # fills the tree up; worth nothing
    row_of, column_of = ({name: i for i, name in enumerate(names)} for names in (sources, terms["term"]))
    counts[cells["source"].map(row_of).astype(int), cells["term"].map(column_of).astype(int)] = cells["n"]
    roots, levels, leaves = shared_trees(counts)
    p = [np.where(leaves < 0, 0, shares(leaves, total, kept_terms)) for total in totals]

    one_tile = rows["i"].iloc[0] == rows["j"].iloc[0]
    for a in range(len(sources)):
        for b in range(a + 1, len(sources)):
            if one_tile or tiles[a] != tiles[b]:
                price = lambda x, y: np.where(leaves[x] < 0, 0, gap(p[a][x], np.maximum(p[b][y], 1)))
                value = tree_distance(roots[a], roots[b], levels, price)
                yield sources[a], "pair", sources[b], value
                yield sources[b], "pair", sources[a], value
    if one_tile and len(terms):
        q = shares(terms["all_n"].to_numpy(), all_total, kept_terms)
        names = terms["term"].to_numpy(object)
        for a, source in enumerate(sources):
            here = counts[a, :len(terms)]
            mine = p[a][np.searchsorted(leaves, here)]
            often = np.flatnonzero((here > 0) & (mine > q))
            value = gap(mine[often], q[often])
            for i in sorted(range(len(often)), key=lambda i: (-value[i], names[often[i]].encode()))[:top]:
                yield source, "term", names[often[i]], int(value[i])


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language are apart, and by which terms each
    stands out: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` has every other source of the language with the sum of the
    gaps of all terms, part ``term`` the ``top`` terms that the source uses
    more than its language does.  Terms in fewer than ``min_docs`` texts of a
    language are left out.  Null languages, sources and texts count as empty
    ones; a source without terms is compared like any other.  Other columns
    are not read.
    """
    ship_package(docs.sparkSession)
    empty = lambda c: F.coalesce(docs[c], F.lit(""))
    named = docs.select(empty(lang_col).alias("lang"), empty(source_col).alias("source"), docs[text_col].alias("text"))
    term = Window.partitionBy("lang", "term")
    # Dealt by term once; both sums and the filter follow without another shuffle.
    counts = materialize(
        count_terms(named).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumns({"docs": F.sum("docs").over(term), "all_n": F.sum("n").over(term)}).where(F.col("docs") >= min_docs).drop("docs"),
        "term_counts")
    kept = counts.groupBy("lang").agg(F.countDistinct("term").alias("kept_terms"), F.sum("n").alias("total"))
    groups = named.select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    langs = materialize(groups.groupBy("lang").agg(F.count("*").alias("sources")).join(kept, "lang", "left").select(
        "lang", F.coalesce("kept_terms", F.lit(0)).alias("kept_terms"), F.coalesce("total", F.lit(0)).alias("total"),
        F.greatest(F.ceil(F.col("kept_terms") / BLOCK_TERMS), F.lit(1)).alias("blocks"),
        F.ceil(F.col("sources") / TILE_SOURCES).alias("tiles")), "divergence_languages")
    tile = F.pmod(F.xxhash64("source"), F.col("tiles"))
    columns = ["lang", "source", "term", "n", "all_n", "kept_terms", "block", "tile", "tiles", "block_terms"]
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    sizes = counts.select("lang", "term").distinct().join(langs, "lang").groupBy("lang", block.alias("block")).agg(
        F.count("*").alias("block_terms"))
    heads = groups.join(langs, "lang").select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.coalesce("n", F.lit(0)).alias("n"), F.col("total").alias("all_n"),
        "kept_terms", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), tile.alias("tile"), "tiles").join(
        sizes, ["lang", "block"], "left").withColumn("block_terms", F.coalesce("block_terms", F.lit(0))).select(*columns)
    cells = counts.join(langs, "lang").withColumns(
        {"block": block, "tile": tile, "block_terms": F.lit(0)}).select(*columns)
    # Every two tiles of sources meet in one task for each block.
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    dealt = heads.union(cells).withColumn("other", others).withColumns(
        {"i": F.least("tile", "other"), "j": F.greatest("tile", "other")}).drop("other", "tiles")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(compare_block(rows, top), columns=["source", "part", "item", "value"])
        out.insert(0, "lang", rows["lang"].iloc[0])
        return out

    found = dealt.groupBy("lang", "block", "i", "j").applyInPandas(
        compare, "lang string, source string, part string, item string, value bigint").groupBy(
        "lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(ranked)).where((F.col("part") == "pair") | (F.col("rank") <= top))
