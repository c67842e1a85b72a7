"""Standardizing the names in record files as they land.

A text model is slow, so a text is asked once and its reply kept for every
later file and run.  ``foreachBatch`` does three steps for each micro-batch,
each written to a folder of its own that counts once its write has finished:

1. Ask the model for the texts that no earlier batch has; keep the replies.
2. Derive the canonical names of these texts from the replies and keep them.
3. Write the batch's records with their names as JSON Lines.

After a stop between two steps the batch comes again and goes on behind the
last finished one, so no text is asked a second time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitlake.operators.inference import ModelFactory, ask_model, combined_text, recorded_replies, standardized_names
from admitlake.session import spread_rows
from admitlake.sources.json_records import read_json_lines, write_json_lines
from admitlake.sources.tables import list_dir, path_exists
from admitlake.streaming.ingest import LANDED_RECORD


class BatchFolders:
    """Rows stored batch by batch under ``root``; nothing is overwritten, and
    a folder whose write was cut off is not read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def paths(self) -> dict[int, str]:
        """Batch number -> folder of each finished batch."""
        folders = [n for n in list_dir(self.spark, self.root) if path_exists(self.spark, f"{self.root}/{n}/_SUCCESS")]
        return {int(name.split(".")[0]): f"{self.root}/{name}" for name in sorted(folders)}

    def new_path(self, batch_id: int) -> str:
        return f"{self.root}/{batch_id:09d}.{uuid.uuid4().hex[:12]}"


class StandardizeStep:
    """The ``foreachBatch`` body.  Replies come from a table of recorded ones
    or from a model; state and output lie under ``root``.

    A micro-batch may hold several files: a text then counts as asked in the
    first of them by landing time and name, as if they had come one by one.
    Rows that repeat are all kept; a text without a reply keeps that, too.
    """

    REPLIES = "text string, reply string, asked_in string"
    NAMES = "text string, asked_in string, llm_generated_program string, llm_generated_university string"
    RECORDS = T.StructType([*LANDED_RECORD.fields, *(T.StructField(c, T.StringType()) for c in (
        "asked_in", "llm-generated-program", "llm-generated-university"))])

    def __init__(self, spark: SparkSession, root: str, program_names: DataFrame, university_names: DataFrame,
                 replies: DataFrame | None = None, model: ModelFactory | None = None):
        if (replies is None) == (model is None):
            raise ValueError("give either recorded replies or a model factory")
        self.spark = spark
        self.vocabularies = program_names, university_names
        self.recorded, self.model = replies, model
        self.replies, self.names, self.records = (
            BatchFolders(spark, f"{root}/{name}") for name in ("replies", "names", "records"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.records.paths():
            return
        rows = spread_rows(batch).withColumn("text", combined_text(F.col("program"), F.col("university")))
        if batch_id not in self.replies.paths():
            self.keep_replies(rows, batch_id)
        if batch_id not in self.names.paths():
            self.keep_names(batch_id)
        self.write_records(rows, batch_id)

    def _kept_names(self) -> DataFrame:
        paths = self.names.paths().values()
        return self.spark.read.schema(self.NAMES).parquet(*paths) if paths else self.spark.createDataFrame([], self.NAMES)

    def keep_replies(self, rows: DataFrame, batch_id: int) -> None:
        # One row for each file of the micro-batch.
        files = rows.groupBy("source_file").agg(F.min("landed_at").alias("file_landed_at"))
        new = rows.select("text", "source_file").distinct().join(F.broadcast(files), "source_file").groupBy("text").agg(
            F.min(F.struct("file_landed_at", "source_file"))["source_file"].alias("asked_in")).join(
            self._kept_names().select("text"), "text", "left_anti")
        if self.model is None:
            answers = recorded_replies(self.recorded)
        else:
            # Checkpointed, so that a lost executor does not make the model answer again.
            new = new.checkpoint()
            answers = ask_model(new, self.model).checkpoint()
        new.join(answers, "text", "left").select("text", "reply", "asked_in").write.parquet(self.replies.new_path(batch_id))

    def keep_names(self, batch_id: int) -> None:
        replies = self.spark.read.schema(self.REPLIES).parquet(self.replies.paths()[batch_id])
        names, _ = standardized_names(replies, *self.vocabularies)
        replies.select("text", "asked_in").join(names, "text").write.parquet(self.names.new_path(batch_id))

    def write_records(self, rows: DataFrame, batch_id: int) -> None:
        named = rows.join(self._kept_names(), "text", "left").withColumnsRenamed(
            {"llm_generated_program": "llm-generated-program", "llm_generated_university": "llm-generated-university"})
        ordered = named.select(*(f"`{c}`" for c in self.RECORDS.names)).sortWithinPartitions("source_file", "landing_id")
        write_json_lines(ordered, self.records.new_path(batch_id))

    def read(self) -> DataFrame:
        """The records of all finished batches with their names."""
        paths = list(self.records.paths().values())
        if not paths:
            return self.spark.createDataFrame([], self.RECORDS)
        return read_json_lines(self.spark, paths, self.RECORDS)


def run_standardize_stream(stream: DataFrame, step: StandardizeStep, checkpoint: str) -> None:
    """Standardizes everything that has landed, then stops."""
    stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
