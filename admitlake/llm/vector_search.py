"""Nearest vectors by inner product through balanced posting lists.

Vectors are dealt to the lists of their nearest centroids; one near a border
goes to several lists.  A query is compared with all centroids, leaves out lists
that are much farther than the nearest one unless the nearer ones hold too few
vectors, and is compared with every vector of the rest.

The largest inner product becomes the least distance by one more coordinate,
which brings all vectors to the same length and is zero for queries.

Equal vectors are searched for and found as one, and long lists and groups of
queries are cut into parts of bounded size that meet pairwise.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlake.llm.tables import materialize
from admitlake.session import ship_package, spread_rows

# Vectors per list aimed at, and the most lists (their centroids are sent along with the tasks).
LIST_VECTORS, MOST_LISTS = 400, 8192
# Vectors that the centroids are fitted on, at most.
SAMPLE = 60_000
COPIES, COPY_RATIO = 4, 1.15
PROBES, PROBE_RATIO = 24, 2.0
# Each query is compared with at least so many times the vectors that it asks for.
CANDIDATES = 10
PART_VECTORS = 4000


def nearest_centroids(points: np.ndarray, asked: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` centroids nearest to each row and their squared distances."""
    d = (points * points).sum(1) - 2 * asked @ points.T + (asked * asked).sum(1)[:, None]
    top = np.sort(np.argpartition(d, width - 1, 1)[:, :width], 1) if width < len(points) else np.tile(np.arange(len(points)), (len(d), 1))
    near = np.take_along_axis(d, top, 1)
    order = np.argsort(near, 1, kind="stable")
    return np.take_along_axis(top, order, 1), np.take_along_axis(near, order, 1)


def fit_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Balanced clusters: the sample is halved at the median along its widest
    direction again and again, and the centres are then settled by a few
    steps of k-means that make full clusters look farther away."""
    rng = np.random.default_rng(3)
    parts = [np.arange(len(sample))]
    while len(parts) < lists:
        parts.sort(key=len)
        part = parts.pop()
        if len(part) < 2:
            parts.append(part)
            break
        x = sample[part] - sample[part].mean(0)
        direction = rng.normal(size=x.shape[1])
        for _ in range(8):
            direction = x.T @ (x @ direction)
            direction /= np.linalg.norm(direction) + 1e-30
        order = part[np.argsort(x @ direction, kind="stable")]
        parts += [order[:len(order) // 2], order[len(order) // 2:]]
    points = np.stack([sample[p].mean(0) for p in parts])
    weight = np.zeros(len(points))
    for _ in range(6):
        near = np.concatenate([
            ((points * points).sum(1) + weight - 2 * sample[i:i + 2000] @ points.T).argmin(1)
            for i in range(0, len(sample), 2000)])
        held = np.bincount(near, minlength=len(points))
        spread = ((sample - points[near]) ** 2).sum(1).mean()
        weight += 0.1 * spread * np.clip(held / held.mean() - 1, -1, 1)
        for i in np.flatnonzero(held):
            points[i] = sample[near == i].mean(0)
    return points


def _classes(vectors: DataFrame, most: int) -> DataFrame:
    """(class, v, ids): the distinct vectors, each with its least ``most`` ids."""
    first = vectors.withColumn("nth", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("nth") <= most)
    return materialize(first.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn(
        "class", F.monotonically_increasing_id()), "vector_classes")


def _with_lists(rows: DataFrame, centroids, longest: float, copies: int, ratio: float, held: np.ndarray | None = None,
                least: int = 0) -> DataFrame:
    """(class, v, list): ``rows`` once per list; a ``longest`` of 0 marks queries.
    Where the lists ``held`` so many vectors, further ones are added until
    there are ``least``."""

    def deal(batches):
        for rows in batches:
            for at in range(0, len(rows), 512):
                part = rows.iloc[at:at + 512]
                v = np.stack(part["v"]).astype(np.float64)
                extra = np.sqrt(np.maximum(longest - (v * v).sum(1), 0)) if longest else np.zeros(len(v))
                width = min(copies, len(centroids.value))
                lists, d = nearest_centroids(centroids.value, np.column_stack([v, extra]), width)
                while held is not None and width < len(centroids.value) and held[lists].sum(1).min() < least:
                    width = min(2 * width, len(centroids.value))
                    lists, d = nearest_centroids(centroids.value, np.column_stack([v, extra]), width)
                d = np.maximum(d, 0)
                taken = (d <= ratio ** 2 * d[:, :1] + 1e-12) & (np.arange(width) < copies)
                if held is not None:
                    taken |= np.cumsum(held[lists], 1) - held[lists] < least
                row, k = np.nonzero(taken)
                yield pd.DataFrame({"class": part["class"].to_numpy()[row], "v": part["v"].to_numpy()[row],
                                    "list": lists[row, k]})

    return rows.select("class", "v").mapInPandas(deal, "class bigint, v array<double>, list bigint")


def nearest(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            probes: int = PROBES) -> DataFrame:
    """(query_id, rank, id, score): for every row that fulfils the SQL
    condition ``is_query`` the ``k`` others with the largest inner product,
    ties to the smaller id; fewer if there are no more.

    Vectors that are null, all zero, or hold nulls or values that are not
    finite take no part, nor do those of another length than most.  Rows
    that repeat both id and vector count once.
    """
    ship_package(vectors.sparkSession)
    v = F.col("v")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    named = spread_rows(vectors).select(vectors[id_col].alias("id"), vectors[vector_col].cast("array<double>").alias("v"),
                                        F.expr(is_query).alias("asks")).where(F.col("id").isNotNull() & usable)
    sizes = named.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    rows = named.where(F.size("v") == sizes["size"]).distinct()
    classes = _classes(rows, k + 1)
    n, longest = classes.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()
    sampled = classes.where(F.rand(11) < SAMPLE / n).select("v").limit(2 * SAMPLE).toPandas() if n > SAMPLE else classes.select("v").toPandas()
    sample = np.stack(sampled["v"]).astype(np.float64)
    sample = np.column_stack([sample, np.sqrt(np.maximum(longest - (sample * sample).sum(1), 0))])
    lists = int(np.clip(n // LIST_VECTORS, 1, MOST_LISTS))
    centroids = vectors.sparkSession.sparkContext.broadcast(fit_centroids(sample, lists))

    asked = materialize(rows.where("asks").select("id", "v").join(classes.select("v", "class"), "v").select("id", "class"), "queries")
    asked_classes = classes.join(asked.select("class").distinct(), "class")
    points = materialize(_with_lists(classes, centroids, longest, COPIES, COPY_RATIO), "posting_lists")
    held = np.zeros(len(centroids.value), int)
    for r in points.groupBy("list").count().collect():  # at most MOST_LISTS rows
        held[r["list"]] = r["count"]
    # A vector is in up to COPIES of the lists.
    least = COPIES * CANDIDATES * (k + 1)
    probing = materialize(_with_lists(asked_classes, centroids, 0.0, probes, PROBE_RATIO, held, least), "probed_lists")
    found = _compare(points, probing, k + 1)

    best = Window.partitionBy("q").orderBy(F.desc("score"), "least")
    ids = classes.select(F.col("class").alias("p"), "ids", F.col("ids")[0].alias("least"))
    top = found.groupBy("q", "p").agg(F.max("score").alias("score")).join(ids, "p").withColumn(
        "nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    of_class = top.select("q", "score", F.explode("ids").alias("id")).groupBy("q").agg(F.slice(F.sort_array(
        F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))), 1, k + 1).alias("found"))
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return (
        asked.select(F.col("id").alias("query_id"), F.col("class").alias("q")).join(of_class, "q")
        .select("query_id", F.posexplode(others).alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit")["id"].alias(id_col),
                (-F.col("hit")["minus"]).alias("score"))
    )


def _compare(points: DataFrame, probing: DataFrame, k: int) -> DataFrame:
    """(q, p, score): for each query and part of a list the best ``k``."""
    held = points.groupBy("list").agg(F.ceil(F.count("*") / PART_VECTORS).alias("parts"))
    asking = probing.groupBy("list").agg(F.ceil(F.count("*") / PART_VECTORS).alias("asked_parts"))
    # One row per list: at most MOST_LISTS.
    parts = F.broadcast(held.join(asking, "list"))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    part = lambda parts: F.pmod(F.xxhash64("class"), F.col(parts))
    cells = ["list", "i", "j"]
    index = points.join(parts, "list").select("list", part("parts").alias("i"), every("asked_parts").alias("j"), "class", "v")
    asked = probing.join(parts, "list").select("list", every("parts").alias("i"), part("asked_parts").alias("j"), "class", "v")

    def compare(p: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if p.empty or q.empty:
            return pd.DataFrame({"q": [], "p": [], "score": []})
        p = p.sort_values("class")
        x, names = np.stack(p["v"]), p["class"].to_numpy()
        out = []
        for at in range(0, len(q), 500):
            scores = np.stack(q["v"].iloc[at:at + 500]) @ x.T
            kept = min(k, len(x))
            # Everything that ties with the last one stays, so that ids can decide.
            last = -np.partition(-scores, kept - 1, 1)[:, kept - 1:kept]
            row, col = np.nonzero(scores >= last)
            out.append(pd.DataFrame({"q": q["class"].to_numpy()[at + row], "p": names[col], "score": scores[row, col]}))
        return pd.concat(out)

    return index.groupBy(*cells).cogroup(asked.groupBy(*cells)).applyInPandas(compare, "q bigint, p bigint, score double")
