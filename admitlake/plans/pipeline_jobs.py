"""Jobs that write: exports, staging, loads, marks and the stored summary.

Each job of (spark, dataset_dir) reads the dataset's stored tables and writes
only under a fresh folder of the session's shared work root, so the stored
tables stay as given and reruns never see each other's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.operators import cleaning, conform, extraction, inference, loading, names, quality
from admitlake.operators.loading import DEFAULT_SOURCE
from admitlake.operators.models import local_model_factory
from admitlake.operators.ordering import with_sequence
from admitlake.plans import load_jobs
from admitlake.plans.store import ApplicantsTable, VersionedTable
from admitlake.schemas import ANALYSIS_SUMMARY, INGEST_MARKS, RECORD_FIELDS
from admitlake.session import job_clock, new_job_dir, spread_rows
from admitlake.sources import json_records, staging, vocabulary
from admitlake.sources.tables import path_exists, read_table, table_path
from admitlake.streaming.ingest import LANDED_RECORD

# Sources whose marks ``read_watermark`` reports when none are named.
DEFAULT_MARK_SOURCES = ["results_feed", "backfill_feed", "manual_upload", "unseen_feed"]


def landed_records(spark: SparkSession, d: str) -> DataFrame:
    return spread_rows(read_table(spark, d, "result_records"))


def warehouse(spark: SparkSession, d: str, job: str, origin: str | None = None):
    root = new_job_dir(spark, job)
    table = ApplicantsTable(spark, f"{root}/applicants", base_path=table_path(d, "applicants"), origin=origin)
    marks = VersionedTable(spark, f"{root}/ingest_marks", INGEST_MARKS, base_path=table_path(d, "ingest_marks"))
    summary = VersionedTable(spark, f"{root}/analysis_summary", ANALYSIS_SUMMARY)
    return root, table, marks, summary


def name_list(spark: SparkSession, d: str, name: str) -> DataFrame:
    return names.vocabulary_names(vocabulary.scan_vocabulary(read_table(spark, d, name)))


# Validation.

def validate_records(spark: SparkSession, d: str) -> DataFrame:
    """Flags landed records whose fields cannot be typed for loading and sets
    the flagged ones apart: they are written whole, with their problems, to a
    quarantine folder of the run.  Returns ``(landing_id, ok, problems)`` for
    every record."""
    root = new_job_dir(spark, "validate_records")
    flagged = conform.flag_records(landed_records(spark, d))
    flagged.where(~F.col("ok")).write.mode("errorifexists").parquet(f"{root}/quarantine")
    return flagged.select("landing_id", "ok", "problems")


# Exports and staging.

def clean_records(spark: SparkSession, d: str) -> DataFrame:
    """Cleans every landed record and writes the clean records as JSON Lines
    in landing order; returns the clean rows."""
    root = new_job_dir(spark, "clean_records")
    # Numbered and put in order on the raw rows, then cleaned: the cleaning runs once per record.
    numbered = with_sequence(read_table(spark, d, "result_records"), ["landing_id"]).repartitionByRange("seq")
    cleaned = cleaning.clean_records(numbered, keep=("seq",))
    written = json_records.write_json_records(cleaned, f"{root}/clean", None)
    return written.drop("seq")


def write_json_records(spark: SparkSession, d: str) -> DataFrame:
    root = new_job_dir(spark, "write_json_records")
    back = json_records.write_json_records(landed_records(spark, d), f"{root}/records", ["landing_id"])
    return back.select("seq", "landing_id", "source_file", "url", "comments")


def stage_dataset(spark: SparkSession, d: str) -> DataFrame:
    root = new_job_dir(spark, "stage_dataset")
    return staging.stage_dataset(spark, table_path(d, "result_records"), f"{root}/result_records")


def profile_dataset(spark: SparkSession, d: str) -> DataFrame:
    return staging.profile_dataset(landed_records(spark, d))


def scan_vocabulary(spark: SparkSession, d: str) -> DataFrame:
    """The university names; a missing list has no rows."""
    if not path_exists(spark, table_path(d, "university_names")):
        return spark.createDataFrame([], "line_no long, name string")
    return vocabulary.scan_vocabulary(read_table(spark, d, "university_names"))


# Pages to records.

def crawl_to_records(spark: SparkSession, d: str, max_entries: int = extraction.DEFAULT_MAX_ENTRIES,
                     out_dir: str | None = None) -> DataFrame:
    """The records a sequential crawl of the stored pages collects, written
    as JSON Lines in crawl order; returns them with ``seq``."""
    root = out_dir or new_job_dir(spark, "crawl_to_records")
    pages = spread_rows(read_table(spark, d, "result_pages"))
    entries, kept = extraction.crawl_entries(pages, max_entries)
    kept = kept.select("page_id", "entry_no", "seq")
    records = extraction.extract_entries(entries).join(kept, ["page_id", "entry_no"])
    out = records.select("seq", *RECORD_FIELDS)
    (out.repartitionByRange("seq").sortWithinPartitions("seq").write.mode("errorifexists")
        .option("ignoreNullFields", False).json(f"{root}/records"))
    return out


def ingest_pages(spark: SparkSession, d: str, max_entries: int = 1000) -> DataFrame:
    """Pull job: the first ``max_entries`` crawled entries are conformed and
    the new ones added to the applicants table, unstandardized."""
    root, table, _, _ = warehouse(spark, d, "ingest_pages")
    crawled = crawl_to_records(spark, d, max_entries, out_dir=root)
    conformed = conform.to_applicants(crawled, keep=("seq",)).checkpoint()
    if conformed.limit(1).count() > 0:
        load_jobs.insert_batch(table, conformed, load_jobs.new_batch_id(), ["seq"])
    return table.read()


# Loading and marks.

def insert_new_rows(spark: SparkSession, d: str) -> DataFrame:
    _, table, _, _ = warehouse(spark, d, "insert_new_rows")
    batch = conform.to_applicants(landed_records(spark, d))
    load_jobs.insert_batch(table, batch, load_jobs.new_batch_id(), ["landing_id"])
    return table.read()


def bulk_load(spark: SparkSession, d: str, limit: int | None = None) -> DataFrame:
    """Loads the landed records; without any the table is created empty."""
    _, table, marks, _ = warehouse(spark, d, "bulk_load")
    landed = path_exists(spark, table_path(d, "result_records"))
    records = landed_records(spark, d) if landed else spark.createDataFrame([], LANDED_RECORD)
    return load_jobs.bulk_load(spark, records, table, marks, limit=limit)


def advance_watermarks(spark: SparkSession, d: str) -> DataFrame:
    """Proposes each landed file's highest result id for ``results_feed`` and
    writes the advanced marks as a new version."""
    _, _, marks, _ = warehouse(spark, d, "advance_watermarks")
    rid = conform.result_id_from_url(F.col("url"))
    proposals = (
        landed_records(spark, d).groupBy("source_file").agg(F.max(rid).alias("last_seen"))
        .where(F.col("last_seen").isNotNull())
        .select(F.lit(DEFAULT_SOURCE).alias("source"), "last_seen")
    )
    marks.write(loading.advance_marks(marks.read(), proposals, job_clock()))
    return marks.read()


def read_watermark(spark: SparkSession, d: str, sources: list[str] = DEFAULT_MARK_SOURCES) -> DataFrame:
    return loading.read_marks(spark, read_table(spark, d, "ingest_marks"), list(sources))


def select_next_batch(spark: SparkSession, d: str, since: int = 0, batch: int = 500) -> DataFrame:
    conformed = conform.to_applicants(landed_records(spark, d))
    return loading.select_next_batch(conformed, since, batch).select("seq", "landing_id", "result_id")


def ingest_increment(spark: SparkSession, d: str, since: int | None = None, batch: int = 500) -> DataFrame:
    _, table, marks, _ = warehouse(spark, d, "ingest_increment")
    return load_jobs.ingest_increment(spark, landed_records(spark, d), table, marks, since=since, batch=batch)


def refresh_summary(spark: SparkSession, d: str) -> DataFrame:
    _, _, _, summary = warehouse(spark, d, "refresh_summary")
    return load_jobs.refresh_summary(read_table(spark, d, "applicants"), summary)


def read_summary(spark: SparkSession, d: str) -> DataFrame:
    _, _, _, summary = warehouse(spark, d, "read_summary")
    load_jobs.refresh_summary(read_table(spark, d, "applicants"), summary)
    return loading.summary_map(summary.read())


# Standardization pipelines.

def standardize_records(spark: SparkSession, d: str) -> DataFrame:
    """Adds canonical names to every landed record (one recorded model reply
    per distinct text) and writes the standardized records as JSON Lines."""
    root = new_job_dir(spark, "standardize_records")
    out = inference.standardize_records(
        landed_records(spark, d), name_list(spark, d, "program_names"), name_list(spark, d, "university_names"),
        replies=read_table(spark, d, "model_replies"),
    )
    renamed = (out.withColumnRenamed("llm_generated_program", "llm-generated-program")
               .withColumnRenamed("llm_generated_university", "llm-generated-university"))
    # Written once, each file in landing order; no global sort is asked of
    # this export, so the records are neither shuffled nor written twice.
    path = f"{root}/standardized"
    json_records.write_json_lines(renamed.sortWithinPartitions("landing_id"), path)
    back = json_records.read_json_lines(spark, path, renamed.schema)
    return back.select("landing_id", "university", "program",
                       F.col("`llm-generated-program`").alias("llm_generated_program"),
                       F.col("`llm-generated-university`").alias("llm_generated_university"))


def refresh_applicants_from_records(spark: SparkSession, d: str) -> DataFrame:
    """Clean, standardize, conform and load the landed records; every stage
    writes its output (as compressed JSON Lines), and stored rows stay unchanged."""
    root, table, _, _ = warehouse(spark, d, "refresh_applicants")
    cleaned = cleaning.clean_records(landed_records(spark, d))
    cleaned.write.mode("errorifexists").option("ignoreNullFields", False).option(
        "compression", "gzip").json(f"{root}/clean")
    clean_back = spark.read.schema(cleaned.schema).json(f"{root}/clean")
    standardized = inference.standardize_records(
        clean_back, name_list(spark, d, "program_names"), name_list(spark, d, "university_names"),
        replies=read_table(spark, d, "model_replies"),
    )
    standardized.write.mode("errorifexists").option("ignoreNullFields", False).option(
        "compression", "gzip").json(f"{root}/standardized")
    std_back = spark.read.schema(standardized.schema).json(f"{root}/standardized")
    conformed = conform.to_applicants(std_back)
    load_jobs.insert_batch(table, conformed, load_jobs.new_batch_id(), ["landing_id"])
    return table.read()


# Reports.

def duplicate_url_report(spark: SparkSession, d: str) -> DataFrame:
    return quality.duplicate_url_report(landed_records(spark, d))


def late_rows_report(spark: SparkSession, d: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    start = loading.read_marks(spark, read_table(spark, d, "ingest_marks"), [source]).first()["last_seen"]
    return quality.late_rows_report(landed_records(spark, d), int(start))


def standardize_with_live_model(spark: SparkSession, d: str, model_path: str | None = None) -> DataFrame:
    """Standardizes the landed records' names by asking the model in
    ``model_path`` once per distinct text.  Without a path no text is
    answered, and names are split from the texts by rule."""
    unanswered = spark.createDataFrame([], "input_text string, reply string, reply_id long")
    out = inference.standardize_records(
        landed_records(spark, d), name_list(spark, d, "program_names"), name_list(spark, d, "university_names"),
        replies=None if model_path else unanswered,
        model=local_model_factory(model_path) if model_path else None,
    )
    return out.select("landing_id", "university", "program", "llm_generated_program", "llm_generated_university")
