"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled into one long run of words and cut into
blocks of equal size.  A schedule of slots decides which source gives the next
block: the golden-ratio sequence spreads its points evenly over [0, 1), every
source owns a part of that range as wide as its weight, and the n-th slot of a
source takes its n-th block.  So every stretch of the mix, however short, is
close to the target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitlake.llm.tables import WORD, add_total_before, materialize

GOLDEN = 0.6180339887498949
# The range [0, 1) is cut into so many cells to look up the source of a point.
CELLS = 4096
# Slots are ranked in runs of this many, so that no task ranks a whole source.
RUN_SLOTS = 1 << 17


def source_targets(sizes: DataFrame, cycle: list[int], share: float, most: float) -> DataFrame:
    """(source, source_size, source_no, target) from rows of (source, size).

    Sources weigh ``cycle`` in turn, by code point, null last, and divide
    ``share`` times all words by weight.  No target exceeds ``most`` times its
    source's size; what is over is divided among the others by weight, again
    and again.  That ends at one level: every source gets its weight times the
    level or its limit, whichever is less, so the sources are taken by how
    soon they reach their limit and the level follows from running sums.
    The windows here see one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*(F.lit(float(w)) for w in cycle))
    weighed = per_source.withColumn("source_no", F.row_number().over(whole) - 1).withColumn(
        "weight", F.get(weights, F.col("source_no") % len(cycle))).withColumn("limit", most * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighed.withColumn("level", (
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(rest))
    # The level is the first one that the sources from there on can take in full.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place", "level"))
    return (
        levels.withColumn("place", F.row_number().over(by_limit))
        .withColumn("final", F.min(fits).over(everything)["level"])
        .withColumn("target", F.coalesce(F.least("limit", F.col("final") * F.col("weight")), F.col("limit")))
        .select("source", "source_no", "source_size", "target")
    )


def slot_schedule(targets: DataFrame, block: int) -> DataFrame:
    """(source_no, nth, slot): the place in the mix of each source's blocks."""
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    n_slots = int(total // block) + 1
    upto = Window.orderBy("source_no")
    parts = targets.where("target > 0").select(
        "source_no", (F.sum("target").over(upto) / total).alias("high"),
        ((F.sum("target").over(upto) - F.col("target")) / total).alias("low"))
    cells = parts.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS).cast("int"), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)).cast("int"))))
    points = spark.range(n_slots).select(F.col("id").alias("slot"), ((F.col("id") + 1) * GOLDEN % 1.0).alias("point"))
    owned = points.withColumn("cell", F.floor(F.col("point") * CELLS).cast("int")).join(cells, "cell").where(
        "point >= low and point < high")
    ranked = add_total_before(
        owned.select("source_no", "slot", F.floor(F.col("slot") / RUN_SLOTS).alias("run"), F.lit(1).alias("one")),
        ["source_no"], "run", ["slot"], "one", "nth")
    return ranked.select("source_no", "nth", "slot")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        cycle: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, block: int = 4096,
        buckets: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The sized documents and the pieces of them that the mix takes.

    Documents: id, source, size (words), source_no, source_size, target.
    Pieces: id, copy (0 for the first pass over the source, 1 for the second
    and so on), slot (the place in the mix), start and length in words.  A
    source gives exactly its target, rounded down to a word; where the
    schedule holds a slot too few for a source, its last blocks follow at the
    end.  A null or empty text has no words and gives no piece.  Rows that
    repeat an id in a source count as one document of their joint size.
    """
    named = docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"),
                        F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = materialize(named.groupBy("id", "source").agg(F.sum("size").alias("size")), "mix_sizes")
    targets = materialize(source_targets(sizes, list(cycle), share, most), "mix_targets")
    # One row per source; a source of its own for null.
    sized = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "id", sizes["source"], "size", "source_no", "source_size", "target")

    shuffled = sized.where("size > 0").withColumn("shuffle", F.xxhash64("id", F.lit(11))).withColumn(
        "bucket", F.pmod("shuffle", F.lit(buckets)))
    placed = add_total_before(shuffled, ["source_no"], "bucket", ["shuffle", "id"], "size", "at")
    goal = F.floor("target")
    copies = placed.where(F.col("at") < goal).withColumn("copy", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((goal - F.col("at") - 1) / F.col("source_size")))))
    ranged = copies.withColumn("from", F.col("at") + F.col("copy") * F.col("source_size")).withColumn(
        "to", F.least(F.col("from") + F.col("size"), goal))
    blocks = ranged.withColumn("nth", F.explode(F.sequence(
        F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block))))
    begin, end = F.greatest("from", F.col("nth") * block), F.least("to", (F.col("nth") + 1) * block)
    after_all = F.floor(F.col("target") / block) + F.lit(1 << 40)
    pieces = blocks.join(slot_schedule(targets, block), ["source_no", "nth"], "left").select(
        "id", "source", "copy", F.coalesce("slot", after_all + F.col("nth")).alias("slot"),
        (begin - F.col("from")).alias("start"), (end - begin).alias("length"))
    return sized, pieces


def words_taken(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Per document: id, size, source_size, target and the words the mix takes."""
    sized, pieces = mix(docs, id_col, **options)
    taken = pieces.groupBy(F.col("id").alias("of"), F.col("source").alias("from")).agg(F.sum("length").alias("taken"))
    same = F.col("id").eqNullSafe(F.col("of")) & F.col("source").eqNullSafe(F.col("from"))
    return sized.join(taken, same, "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them: a pass over a
    source counts for a document when it takes at least half of its words.
    Documents without words are in no mix and go."""
    _, pieces = mix(docs, id_col, source_col=source_col, **options)
    sized = pieces.groupBy("id", "source", "copy").agg(F.sum("length").alias("length"))
    words = F.regexp_count(docs[options.get("text_col", "text")], F.lit(WORD))
    joined = docs.join(sized, docs[id_col].eqNullSafe(sized["id"]) & docs[source_col].eqNullSafe(sized["source"]))
    return joined.where(2 * sized["length"] >= words).select(*(docs[c] for c in docs.columns))
