"""Jobs over the stored tables of one dataset folder, each a function of
(spark, dataset_dir) that applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm import (
    collocations, divergence, language_id, mixing, packing, passages, perplexity, personal_data, shingle_join, token_counts,
    toxicity, vector_search, warc)
from admitlake.session import new_job_dir, spread_rows
from admitlake.sources.tables import read_table


def _documents(spark: SparkSession, d: str) -> DataFrame:
    return spread_rows(read_table(spark, d, "documents"))


def predict_languages(spark: SparkSession, d: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that
    name theirs; ``held_out`` marks the last third, for measuring accuracy."""
    docs = _documents(spark, d).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs, model, keep=["doc_id", "held_out"])


def archive_pages(spark: SparkSession, d: str) -> DataFrame:
    """Writes all pages as a web archive and returns its records as read back."""
    target = new_job_dir(spark, "page_archive")
    warc.write_archive(read_table(spark, d, "pages"), target)
    return warc.read_archive(spark, target, with_payload=False)


def mix_sources(spark: SparkSession, d: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.words_taken(read_table(spark, d, "documents"))


def rate_quality(spark: SparkSession, d: str) -> DataFrame:
    """Repetition counts and perplexity of every document, and which to keep."""
    return perplexity.score_quality(_documents(spark, d))


def search_vectors(spark: SparkSession, d: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return vector_search.nearest(read_table(spark, d, "embeddings"), "vec_id % 20 = 0")


def find_shared_passages(spark: SparkSession, d: str) -> DataFrame:
    """Long passages that several documents hold, small changes allowed."""
    return passages.shared_passages(read_table(spark, d, "documents"))


def report_personal_data(spark: SparkSession, d: str) -> DataFrame:
    """Where every document holds addresses, card and phone numbers and the like."""
    return personal_data.personal_data_report(read_table(spark, d, "documents"))


def pack_documents(spark: SparkSession, d: str) -> DataFrame:
    """Which part of which document lies where in the training sequences."""
    return packing.pack(_documents(spark, d), with_ids=False)


def group_similar_documents(spark: SparkSession, d: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word shingles."""
    return shingle_join.similar_groups(read_table(spark, d, "documents"))


def count_document_tokens(spark: SparkSession, d: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 4096."""
    return token_counts.count_tokens(_documents(spark, d))


def score_toxicity(spark: SparkSession, d: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled
    ones; ``held_out`` marks the others, for measuring accuracy."""
    held_out = lambda df: F.crc32(df["doc_id"].cast("string")) % 5 == 0
    docs, labels = _documents(spark, d), read_table(spark, d, "labels")
    lexicon = toxicity.train(docs, labels.where(~held_out(labels)))
    marked = docs.withColumn("held_out", F.coalesce(held_out(docs), F.lit(False)))
    return toxicity.score_texts(marked, lexicon, keep=["doc_id", "held_out"])


def mine_collocations(spark: SparkSession, d: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.top_collocations(_documents(spark, d))


def audit_sources(spark: SparkSession, d: str) -> DataFrame:
    """How far the sources of each language are apart in their use of terms."""
    return divergence.source_divergence(_documents(spark, d))
