"""Relational tables through Spark's JDBC source.

Appends go through ``DataFrame.write.jdbc`` in batches from every task;
reads split the key range into ``partitions`` parallel range queries.  The
URL comes from the argument, else ``DATABASE_URL``, else is built from the
``DB_HOST``, ``DB_PORT``, ``DB_NAME`` variables (PostgreSQL form).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve_url(url: str | None = None) -> str:
    if url:
        return url
    if os.environ.get("DATABASE_URL"):
        return os.environ["DATABASE_URL"]
    host = os.environ.get("DB_HOST", "localhost")
    port = os.environ.get("DB_PORT", "5432")
    name = os.environ.get("DB_NAME", "postgres")
    return f"jdbc:postgresql://{host}:{port}/{name}"


def append_table(df: DataFrame, table: str, url: str | None = None, properties: dict | None = None,
                 batch_rows: int = 10000) -> None:
    """Appends rows to a relational table (created if absent)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_rows))
    df.write.jdbc(resolve_url(url), table, mode="append", properties=props)


def read_table_ranges(spark: SparkSession, table: str, key: str, url: str | None = None,
                      partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Reads a table as ``partitions`` parallel range queries over ``key``
    (a numeric column); the bounds are found with one small query."""
    u = resolve_url(url)
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        u, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(u, table, properties=props)
    return spark.read.jdbc(u, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=partitions, properties=props).where(F.lit(True))
