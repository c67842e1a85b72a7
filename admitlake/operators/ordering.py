"""Global order positions without funnelling rows through one task.

``with_sequence`` numbers rows 1..n in a total order as a distributed prefix
sum.  The rows are range-partitioned and sorted once and written to the
shared work folder with their partition number and place in the partition;
partition sizes and positions are then both read from that one copy, so they
cannot disagree, whatever boundaries the range partitioner sampled.  No row
is shuffled a second time and no window spans more than one range partition.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlake.session import new_job_dir, ship_package

# Up to this many rows a top-k (``orderBy().limit()``) is cheaper: each task
# keeps at most k rows and one task merges them.  Beyond it the cut is done by
# a distributed sequence.  Both give the same rows.
TOP_K_ROWS = 200_000

# Estimated bytes of plan output that one range partition should hold.
PARTITION_BYTES = 256 << 20

# monotonically_increasing_id() holds the partition above this many bits and
# the row's place in it below.
_ROW_BITS = 33


def _order_cols(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def range_partitions(df: DataFrame) -> int:
    """How many range partitions suit the data: the session's shuffle
    partitions at least, more where the estimated size asks for them."""
    spark = df.sparkSession
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    by_size = math.ceil(min(estimate, 1 << 50) / PARTITION_BYTES)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), min(by_size, 100_000))


def _ranged_copy(df: DataFrame, cols: list[Column], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted, written once and read back with
    ``_part`` and ``_row`` (0-based place in the partition)."""
    spark = df.sparkSession
    target = new_job_dir(spark, "ordered")
    (
        df.repartitionByRange(partitions or range_partitions(df), *cols).sortWithinPartitions(*cols)
        .withColumn("_at", F.monotonically_increasing_id())
        .write.parquet(target)
    )
    return (
        spark.read.parquet(target)
        .withColumn("_part", F.shiftright("_at", _ROW_BITS).cast("int"))
        .withColumn("_row", F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .drop("_at")
    )


def _before(value: Column) -> Column:
    return value.over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))


def with_sequence(df: DataFrame, order: list, seq_col: str = "seq",
                  partitions: int | None = None) -> DataFrame:
    """Adds ``seq_col``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (ties broken by a unique column) for the
    numbering to be deterministic; it is a gapless 1..n in any case.
    """
    copy = _ranged_copy(df, _order_cols(order), partitions)
    counts = copy.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per range partition: at most 100,000 rows, safe to broadcast.
    offsets = counts.select("_part", F.coalesce(_before(F.sum("_rows")), F.lit(0)).alias("_offset"))
    return (
        copy.join(F.broadcast(offsets), "_part")
        .withColumn(seq_col, (F.col("_row") + F.col("_offset") + 1).cast("long"))
        .drop("_part", "_row", "_offset")
    )


def first_n(df: DataFrame, order: list, n: int, seq_col: str = "seq") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position."""
    cols = _order_cols(order)
    if n <= TOP_K_ROWS:
        top = df.orderBy(*cols).limit(n)
        # At most n rows: a single ordered window over them is bounded.
        return top.withColumn(seq_col, F.row_number().over(Window.orderBy(*cols)).cast("long"))
    return with_sequence(df, order, seq_col).where(F.col(seq_col) <= n)


def with_running_max(df: DataFrame, order: list, value_col: str, out_col: str,
                     partitions: int | None = None) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` of all rows strictly
    before each row in ``order`` (NULL for the first row): per range partition
    maxima, their running maxima as broadcast offsets, then a running maximum
    inside each partition, all taken from one written copy."""
    copy = _ranged_copy(df, _order_cols(order), partitions)
    part_max = copy.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
    # One row per range partition: at most 100,000 rows, safe to broadcast.
    carry = part_max.select("_part", _before(F.max("_pmax")).alias("_carry"))
    in_part = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        copy.join(F.broadcast(carry), "_part")
        .withColumn(out_col, F.greatest(F.max(value_col).over(in_part), F.col("_carry")))
        .drop("_part", "_row", "_carry")
    )


# Most numbers that ``with_batches`` sends to the driver, one for each range
# partition and each fill that a batch may have where the partition starts.
BATCH_STATES = 1 << 22


def _batch_ends(amounts: np.ndarray, size: int, fill: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Where batches end when the first has ``fill`` already: for each batch
    the starts that reach one more end, and the row of that end."""
    total = np.cumsum(amounts)
    which, start, ends = np.arange(len(fill)), -fill, []
    while len(which):
        at = np.searchsorted(total, start + size)
        reached = at < len(total)
        which, at = which[reached], at[reached]
        start = total[at]
        if len(which):
            ends.append((which, at))
    return ends


def with_batches(df: DataFrame, key: str, amount: str, size: int, out_col: str = "batch_no") -> DataFrame:
    """(key, amount, ``out_col``): rows with different keys, in ascending order,
    cut into batches numbered from 1.  A batch ends with the row that brings
    its amounts to ``size``.

    Where a batch ends depends on where the one before it did.  So every range
    partition first tells, for each fill from 0 to ``size`` - 1 with which a
    batch may come in, how many batches end inside and with what fill the last
    goes on; the driver follows that from partition to partition, and then all
    partitions number their rows at once.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(key).alias("key"), F.col(amount).cast("long").alias("amount"))
    parts = max(1, min(range_partitions(rows), BATCH_STATES // size))
    copy = _ranged_copy(rows, [F.col("key")], parts)

    def outcomes(part: pd.DataFrame) -> pd.DataFrame:
        amounts = part.sort_values("_row")["amount"].to_numpy()
        ended, fill = np.zeros(size, np.int64), np.arange(size) + amounts.sum()
        total = np.cumsum(amounts)
        for which, at in _batch_ends(amounts, size, np.arange(size)):
            ended[which] += 1
            fill[which] = total[-1] - total[at]
        return pd.DataFrame({"_part": part["_part"].iloc[:1], "ended": [ended], "fill": [fill]})

    def number(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_row")
        ends = [at[0] for _, at in _batch_ends(part["amount"].to_numpy(), size, part["start"].to_numpy()[:1])]
        ended = np.searchsorted(np.array(ends, int), np.arange(len(part)))
        return pd.DataFrame({"key": part["key"], "amount": part["amount"], "batch": part["before"] + ended + 1})

    starts, before, fill = [], 0, 0
    for row in copy.groupBy("_part").applyInPandas(outcomes, "_part int, ended array<long>, fill array<long>").orderBy(
            "_part").toLocalIterator():
        starts.append((row["_part"], before, fill))
        before, fill = before + row["ended"][fill], row["fill"][fill]
    entry = df.sparkSession.createDataFrame(starts, "_part int, before long, start long")
    # One row per range partition: at most 100,000 rows, safe to broadcast.
    return copy.join(F.broadcast(entry), "_part").groupBy("_part").applyInPandas(
        number, f"key {df.schema[key].dataType.simpleString()}, amount long, batch long").toDF(key, amount, out_col)
