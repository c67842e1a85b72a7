"""Session helpers: shared working storage and job clocks."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder jobs may write intermediate and output tables to.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``), read
    from the session so every executor sees the same storage.  No fallback
    to a machine-local folder is taken: a job that must write fails loudly
    when the setting is missing.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
        )
    return root.rstrip("/")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work root for one job run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_work_root(spark)}/admitlake/{name}/{stamp}-{uuid.uuid4().hex[:10]}"


def job_clock() -> _dt.datetime:
    """Wall-clock time for ``updated_at`` stamps: UTC, naive, microseconds."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


_SHIPPED: dict = {}


def _package_zip() -> bytes:
    import io
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    return buf.getvalue()


def ship_package(spark: SparkSession | None = None) -> None:
    """Makes this package importable by the session's Python workers.

    The package is zipped and written to the shared work root through the
    Hadoop file-system API, then registered with ``addPyFile`` so every
    executor fetches it once.  Done once per Spark context; a cluster whose
    executors already have the package installed loses nothing by it.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    data = _package_zip()
    target = f"{shared_work_root(spark)}/admitlake/_code/{uuid.uuid4().hex}/admitlake.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED[key] = target


def spread_for_python(df, spark: SparkSession | None = None):
    """Round-robin ``df`` over the cluster's cores before a Python-heavy step.

    Distinct-value sets are small after their shuffle, so adaptive execution
    coalesces them into very few partitions, which would leave one Python
    worker doing all the scoring.  An explicit repartition by number is kept
    as asked, and costs one shuffle of the (small) distinct set.
    """
    spark = spark or df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n)


def spread_rows(df, spark: SparkSession | None = None):
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer
    partitions than cores (a small table in one Parquet row group), so that
    per-row text rules and Python steps run in parallel.  Large inputs, which
    already split into many partitions, pass through unchanged."""
    spark = spark or df.sparkSession
    n = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)
