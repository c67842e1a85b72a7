"""Jobs over one dataset folder, each a function of (spark, dataset_dir).

A dataset folder holds the stored tables as ``<name>.parquet``.  Jobs that
write (exports, appends, marks, summaries) write under a fresh folder in the
session's shared work root and never into the dataset folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.functions.text import strip_ws
from admitlake.operators import analytics, audit, cleaning, conform, extraction, inference, names
from admitlake.sources import vocabulary
from admitlake.session import spread_rows
from admitlake.sources.tables import read_table


def _records(spark: SparkSession, d: str) -> DataFrame:
    return spread_rows(read_table(spark, d, "result_records"))


def _applicants(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "applicants")


# Cleaning and typing.

def clean_text_columns(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_text_columns(_records(spark, d))


def coerce_scores(spark: SparkSession, d: str) -> DataFrame:
    return conform.coerce_scores(_records(spark, d))


def parse_date_columns(spark: SparkSession, d: str) -> DataFrame:
    return conform.parse_date_columns(_records(spark, d))


def derive_result_ids(spark: SparkSession, d: str) -> DataFrame:
    return conform.derive_result_ids(_records(spark, d))


def to_applicants(spark: SparkSession, d: str) -> DataFrame:
    return conform.to_applicants(_records(spark, d))


# Questions.

def total_entries(spark: SparkSession, d: str) -> DataFrame:
    return analytics.total_entries(_applicants(spark, d))


def term_count(spark: SparkSession, d: str) -> DataFrame:
    return analytics.term_count(_applicants(spark, d))


def pct_international(spark: SparkSession, d: str) -> DataFrame:
    return analytics.pct_international(_applicants(spark, d))


def score_averages(spark: SparkSession, d: str) -> DataFrame:
    return analytics.score_averages(_applicants(spark, d))


def gpa_american(spark: SparkSession, d: str) -> DataFrame:
    return analytics.gpa_american(_applicants(spark, d))


def pct_accepted(spark: SparkSession, d: str) -> DataFrame:
    return analytics.pct_accepted(_applicants(spark, d))


def gpa_accepted(spark: SparkSession, d: str) -> DataFrame:
    return analytics.gpa_accepted(_applicants(spark, d))


def school_program_count(spark: SparkSession, d: str) -> DataFrame:
    return analytics.school_program_count(_applicants(spark, d))


def cohort_count_raw(spark: SparkSession, d: str) -> DataFrame:
    return analytics.cohort_count_raw(_applicants(spark, d))


def cohort_count_standardized(spark: SparkSession, d: str) -> DataFrame:
    return analytics.cohort_count_standardized(_applicants(spark, d))


def top_programs(spark: SparkSession, d: str) -> DataFrame:
    return analytics.top_programs(_applicants(spark, d))


def gpa_by_status(spark: SparkSession, d: str) -> DataFrame:
    return analytics.gpa_by_status(_applicants(spark, d))


def acceptance_by_term(spark: SparkSession, d: str) -> DataFrame:
    return analytics.acceptance_by_term(_applicants(spark, d))


def score_ranges(spark: SparkSession, d: str) -> DataFrame:
    return analytics.score_ranges(_applicants(spark, d))


def analysis_report(spark: SparkSession, d: str) -> DataFrame:
    return analytics.analysis_report(_applicants(spark, d))


def summary_metrics(spark: SparkSession, d: str) -> DataFrame:
    return analytics.summary_metrics(_applicants(spark, d))


def approx_summary_metrics(spark: SparkSession, d: str) -> DataFrame:
    return analytics.summary_metrics(_applicants(spark, d), approximate=True)


# Listing pages.

def _pages(spark: SparkSession, d: str) -> DataFrame:
    return spread_rows(read_table(spark, d, "result_pages"))


def group_entry_rows(spark: SparkSession, d: str) -> DataFrame:
    return extraction.group_entry_rows(extraction.listing_entries(_pages(spark, d)))


def pivot_badges(spark: SparkSession, d: str) -> DataFrame:
    return extraction.pivot_badges(extraction.listing_entries(_pages(spark, d)))


def classify_decisions(spark: SparkSession, d: str) -> DataFrame:
    return extraction.classify_decisions(extraction.listing_entries(_pages(spark, d)))


def extract_entries(spark: SparkSession, d: str) -> DataFrame:
    return extraction.extract_entries(extraction.listing_entries(_pages(spark, d)))


def take_crawl_prefix(spark: SparkSession, d: str) -> DataFrame:
    _, kept = extraction.crawl_entries(_pages(spark, d))
    return kept.select("page_id", "entry_no", "seq")


def audit_urls(spark: SparkSession, d: str) -> DataFrame:
    return audit.audit_urls(_pages(spark, d), read_table(spark, d, "crawl_rules"))


# Names.

def _vocab(spark: SparkSession, d: str, name: str) -> DataFrame:
    return names.vocabulary_names(vocabulary.scan_vocabulary(read_table(spark, d, name)))


def split_program_text(spark: SparkSession, d: str) -> DataFrame:
    return names.split_program_text(read_table(spark, d, "model_replies"), "input_text", "reply_id")


def fuzzy_match_join(spark: SparkSession, d: str) -> DataFrame:
    raw = _records(spark, d).select(strip_ws(F.col("university")).alias("name")).where(F.col("name") != "")
    return names.fuzzy_match(raw, _vocab(spark, d, "university_names"), names.UNIVERSITY_CUTOFF)


def canonicalize_programs(spark: SparkSession, d: str) -> DataFrame:
    return names.canonicalize_programs(_records(spark, d), _vocab(spark, d, "program_names"))


def canonicalize_universities(spark: SparkSession, d: str) -> DataFrame:
    return names.canonicalize_universities(_records(spark, d), _vocab(spark, d, "university_names"))


def name_match_report(spark: SparkSession, d: str) -> DataFrame:
    return names.name_match_report(_records(spark, d), _vocab(spark, d, "university_names"))


def program_match_report(spark: SparkSession, d: str) -> DataFrame:
    return names.program_match_report(_records(spark, d), _vocab(spark, d, "program_names"))


def infer_distinct(spark: SparkSession, d: str) -> DataFrame:
    return inference.infer_distinct(_records(spark, d), replies=read_table(spark, d, "model_replies"))


def parse_model_replies(spark: SparkSession, d: str) -> DataFrame:
    return inference.parse_model_replies(read_table(spark, d, "model_replies"))
