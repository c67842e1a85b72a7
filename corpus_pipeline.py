"""From raw documents to packed training sequences in five stages.

Every stage is a function of (spark, docs, dataset_dir) that works on all rows
the stage before it kept.  ``run`` writes the result of each stage as Parquet
to the session's shared work folder and reads it back for the next one, so a
lost executor costs at most the stage that is running.

All stages but the last return the columns of the documents.  Null texts and
texts without letters go in the first stage; an empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm import language_id, mixing, packing, personal_data, shingle_join
from admitlake.llm.tables import has_letter, materialize
from admitlake.session import spread_rows
from admitlake.sources.tables import read_table

# Share of a text's letter groups that some document with a known language must hold.
LEAST_KNOWN = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Names the language of every document and drops texts in none.

    When no document has a language, there is nothing to tell them apart by:
    every text with letters stays, its ``lang`` as it was.
    """
    docs = spread_rows(docs)
    model = language_id.train(docs)
    if model is None:
        return docs.where(has_letter(docs["text"]))
    found = language_id.identify(docs, model)
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("known_share") >= LEAST_KNOWN)).withColumn(
        "lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    return shingle_join.one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, dataset_dir: str) -> DataFrame:
    """Tokenizes the mix and packs it into sequences of 4096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-copy removal", drop_near_copies),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Packed sequences of the folder's ``documents`` table."""
    docs = read_table(spark, dataset_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, dataset_dir), name.replace(" ", "_"))
    return docs
