"""Small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlake.session import new_job_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the session's shared work folder and reads it
    back, so later steps neither recompute it nor depend on the executors
    that made it."""
    spark = df.sparkSession
    target = new_job_dir(spark, name)
    df.write.option("compression", "zstd").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def add_total_before(df: DataFrame, group: list[str], bucket: str, order: list[str], amount: str,
                     out: str) -> DataFrame:
    """Adds ``out``: the sum of ``amount`` over the rows of the same ``group``
    that come earlier by (``bucket``, ``order``).

    Only (group, bucket) totals meet in one window; rows are summed inside
    their own bucket, so a group that holds most rows is still spread over
    its buckets.
    """
    per_bucket = df.groupBy(*group, bucket).agg(F.sum(amount).alias("_in_bucket"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*group, bucket, F.coalesce(F.sum("_in_bucket").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(offsets, [*group, bucket])
        .withColumn(out, F.col("_inside") + F.col("_base"))
        .drop("_inside", "_base")
    )


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """A string column as Python texts, null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def keep_columns(batch: pa.RecordBatch, columns: list[str], added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The named columns of ``batch`` followed by the added ones."""
    return pa.RecordBatch.from_arrays(
        [*(batch.column(c) for c in columns), *added.values()], names=[*columns, *added])


Batches = Iterator[pa.RecordBatch]
