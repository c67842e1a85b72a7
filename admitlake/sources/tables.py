"""Reading the stored tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored Parquet table (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(base_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stream_source(spark: SparkSession, base_dir: str, name: str) -> dict:
    """Where a file stream finds a stored table: the table's own folder, or
    the dataset folder and a name filter when the table is a single file."""
    path = table_path(base_dir, name)
    if any(part.endswith(".parquet") and part != f"{name}.parquet" for part in list_dir(spark, path)):
        return {"path": path, "glob": None}
    return {"path": base_dir, "glob": f"{name}.parquet"}


def count_dir(spark: SparkSession, path: str) -> int:
    """How many entries ``list_dir`` would give, found much faster than their names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(fs.listStatus(hpath)) if fs.exists(hpath) else 0


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it is absent."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under a path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()
