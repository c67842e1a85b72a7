"""Parquet-backed tables for the load jobs.

``ApplicantsTable`` is append-only: optional read-only base files (an
existing table) plus one folder per appended batch, ``data/batch=<id>.<attempt>``,
and parts rewritten to merge small batches or to fill in values.
Only committed folders (``_SUCCESS`` present) belong to the table, so a batch
whose write was cut off is simply written again as a new attempt, and a batch
that did commit is never written twice.

``VersionedTable`` keeps small state tables (ingest marks, the stored
summary) as immutable versions ``v=<n>.<attempt>``; a write adds the next
version and never overwrites a path that may be read.  Only versions whose
write committed (``_SUCCESS`` present) are visible.  Nothing is deleted.

``FileStarts`` remembers the mark that was in force when each landed file
first arrived, so that parts of one file in different batches meet one mark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitlake.schemas import APPLICANT_COLUMNS, APPLICANTS
from admitlake.sources.tables import count_dir, folder_bytes, list_dir, path_exists


def _attempt() -> str:
    return uuid.uuid4().hex[:12]


class FinishedFolders:
    """The folders under ``root`` whose write finished (``_SUCCESS`` present).
    Nothing is ever removed there, so each finished folder is looked into once,
    and names are listed again only when someone else has added some."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._listed: set[str] = set()
        self._finished: set[str] = set()

    def names(self) -> list[str]:
        if count_dir(self.spark, self.root) != len(self._listed):
            self._listed = set(list_dir(self.spark, self.root))
        self._finished |= {n for n in self._listed - self._finished if path_exists(self.spark, f"{self.root}/{n}/_SUCCESS")}
        return sorted(self._finished)

    def add(self, name: str) -> None:
        """Notes a folder that the caller has just written."""
        self._listed.add(name)
        self._finished.add(name)


BASE = "base"
# Stored batches below this size are worth merging.
SMALL_BATCH_BYTES = 64 << 20


class ApplicantsTable:
    """``origin`` names a text column that batches carry beside the applicant
    columns; ``read(with_origin=True)`` gives it back, NULL for base rows."""

    def __init__(self, spark: SparkSession, root: str, base_path: str | None = None, origin: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_path = base_path
        self.data = f"{self.root}/data"
        self.folders = FinishedFolders(spark, self.data)
        self.columns = [*APPLICANT_COLUMNS, *([origin] if origin else [])]
        self.schema = T.StructType([*APPLICANTS.fields, *([T.StructField(origin, T.StringType())] if origin else [])])

    def create_if_absent(self) -> None:
        """Creates the table (an empty, typed batch) when it has no batch yet."""
        if not self.batches():
            self.append(self.spark.createDataFrame([], self.schema), "created")

    def _committed(self, kind: str) -> dict[str, str]:
        """Folders of one kind whose write finished: name -> path."""
        return {name[len(kind) + 1:]: f"{self.data}/{name}" for name in self.folders.names() if name.startswith(f"{kind}=")}

    def batches(self) -> dict[str, str]:
        """Committed batches: batch id -> folder.  A folder whose write did not
        finish (no ``_SUCCESS``) is not part of the table."""
        out = {}
        for name, path in self._committed("batch").items():
            out.setdefault(name.rsplit(".", 1)[0], path)
        return out

    def parts(self) -> dict[str, str]:
        """The folders that make up the table now: the base files, batches and
        rewritten parts, without those that a rewritten part stands for."""
        parts = {f"batch={b}": path for b, path in sorted(self.batches().items())}
        if self.base_path is not None and path_exists(self.spark, self.base_path):
            parts[BASE] = self.base_path
        rewritten = self._committed("rewrite")
        if rewritten:
            parts |= {f"rewrite={name}": path for name, path in rewritten.items()}
            for row in self.spark.read.parquet(*(f"{self.data}/replaces={name}" for name in rewritten)).collect():
                parts.pop(row["part"], None)
        return parts

    def read(self, exclude_batch: str | None = None, parts: list[str] | None = None, with_origin: bool = False) -> DataFrame:
        """The whole table, or some of its parts, optionally leaving one batch out."""
        paths = [path for name, path in self.parts().items()
                 if name != f"batch={exclude_batch}" and (parts is None or name in parts)]
        rows = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        return rows.select(*(self.columns if with_origin else APPLICANT_COLUMNS))

    def append(self, rows: DataFrame, batch_id: str) -> str:
        """Writes ``rows`` as batch ``batch_id`` unless that batch is already
        committed (a replay), and returns the batch's folder.  Each attempt
        writes a new folder; nothing is overwritten or removed."""
        done = self.batches().get(batch_id)
        if done is not None:
            return done
        name = f"batch={batch_id}.{_attempt()}"
        rows.select(*self.columns).write.mode("errorifexists").parquet(f"{self.data}/{name}")
        self.folders.add(name)
        return f"{self.data}/{name}"

    def rewrite(self, parts: list[str], rows: DataFrame) -> None:
        """Puts ``rows`` (``columns``) in the place of some parts.

        What they replace is written first, so the change takes effect for
        readers in the moment in which the rows are committed; a rewrite that
        is cut off changes nothing.  The old folders stay as they are.
        """
        name = _attempt()
        self.spark.createDataFrame([(p,) for p in parts], "part string").coalesce(1).write.mode("errorifexists").parquet(
            f"{self.data}/replaces={name}")
        rows.select(*self.columns).write.mode("errorifexists").parquet(f"{self.data}/rewrite={name}")

    def merge_small_batches(self, below_bytes: int = SMALL_BATCH_BYTES) -> int:
        """Rewrites all parts below a size, the base files excepted, as one
        part; returns how many there were.  One small part stays as it is."""
        sizes = {name: folder_bytes(self.spark, path) for name, path in self.parts().items() if name != BASE}
        small = sorted(name for name, size in sizes.items() if size < below_bytes)
        if len(small) < 2:
            return 0
        files = 1 + sum(sizes[name] for name in small) // below_bytes
        self.rewrite(small, self.read(parts=small, with_origin=True).coalesce(files))
        return len(small)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 base_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folders = FinishedFolders(spark, self.root)
        self.schema = schema
        self.base_path = base_path
        self._tags: dict[str, str | None] = {}  # of the newest version, once known

    def _committed(self) -> list[tuple[int, str]]:
        return sorted((int(name[2:].split(".", 1)[0]), f"{self.root}/{name}")
                      for name in self.folders.names() if name.startswith("v="))

    def versions(self) -> list[int]:
        return [v for v, _ in self._committed()]

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def latest_path(self) -> str | None:
        c = self._committed()
        return c[-1][1] if c else None

    def read(self) -> DataFrame:
        """The newest committed version, else the base table, else empty."""
        path = self.latest_path()
        names = [f.name for f in self.schema.fields]
        if path is not None:
            return self.spark.read.schema(self.schema).parquet(path).select(*names)
        if self.base_path is not None and path_exists(self.spark, self.base_path):
            return self.spark.read.parquet(self.base_path).select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
            )
        return self.spark.createDataFrame([], self.schema)

    def last_tag(self) -> str | None:
        """The commit tag of the newest version (see ``write``)."""
        path = self.latest_path()
        if path is None:
            return None
        if path not in self._tags:
            row = self.spark.read.schema("_tag string").parquet(path).limit(1).collect()
            self._tags = {path: row[0][0] if row else None}
        return self._tags[path]

    def write(self, df: DataFrame, tag: str | None = None) -> int:
        """Adds the next version holding ``df``; ``tag`` names the write (for
        example a stream batch) so a replay can tell it is already done.  A
        version folder is never overwritten: an unfinished earlier attempt
        keeps its folder and is ignored."""
        v = (self.latest_version() or 0) + 1
        names = [f.name for f in self.schema.fields]
        name = f"v={v:010d}.{_attempt()}"
        # A state table is a handful of rows; one file per version.
        df.select(*names).withColumn("_tag", F.lit(tag).cast("string")).coalesce(1).write.mode(
            "errorifexists"
        ).parquet(f"{self.root}/{name}")
        self.folders.add(name)
        self._tags = {f"{self.root}/{name}": tag}
        return v


class FileStarts:
    SCHEMA = "source string, source_file string, first_mark long"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._earlier: DataFrame | None = None
        self._added: dict[tuple[str, str], int] = {}  # by this object, since ``_earlier`` was read

    def of_files(self, source: str, names: list[str]) -> dict[str, int]:
        """The first marks of those of a few files that have one."""
        if self._earlier is None:
            self._earlier = self.read(source) if path_exists(self.spark, self.path) else self.spark.range(0)
            self._added = {}
        found = {n: self._added[source, n] for n in names if (source, n) in self._added}
        rest = [n for n in names if n not in found]
        if rest and "source_file" in self._earlier.columns:
            found |= {r["source_file"]: r["first_mark"] for r in self._earlier.where(F.col("source_file").isin(rest)).collect()}
        return found

    def add_files(self, source: str, marks: dict[str, int]) -> None:
        """Appends the first marks of a few files."""
        rows = [F.struct(F.lit(name).alias("source_file"), F.lit(mark).cast("long").alias("first_mark"))
                for name, mark in marks.items()]
        self.spark.range(1, numPartitions=1).select(F.lit(source).alias("source"), F.inline(F.array(*rows))).write.mode(
            "append").parquet(self.path)
        self._added |= {(source, name): mark for name, mark in marks.items()}

    def read(self, source: str) -> DataFrame:
        """(source_file, first_mark).  A replayed batch may have added a file
        twice; the mark never falls, so the lower value is the first."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], "source_file string, first_mark long")
        return self.spark.read.schema(self.SCHEMA).parquet(self.path).where(F.col("source") == source).groupBy(
            "source_file").agg(F.min("first_mark").alias("first_mark"))

    def add(self, source: str, files: DataFrame) -> None:
        """Appends (source_file, first_mark) rows."""
        self._earlier = None
        files.select(F.lit(source).alias("source"), "source_file", "first_mark").write.mode("append").parquet(self.path)
