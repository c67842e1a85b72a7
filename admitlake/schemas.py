"""Schemas of the records, tables and messages the jobs exchange."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve text fields of a result record, in record order.
TEXT_FIELDS = [
    "university", "program", "raw_program", "degree", "status", "notification_date",
    "date_added", "semester", "year", "student_type", "url", "comments",
]
# The four score fields of a result record.
SCORE_FIELDS = ["gpa", "gre", "gre_v", "gre_aw"]
# All sixteen record fields, in record order.
RECORD_FIELDS = TEXT_FIELDS + SCORE_FIELDS

# A landed record: every field is text, as the scraper wrote it.
RAW_RECORD_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

APPLICANT_COLUMNS = [
    "p_id", "result_id", "program", "comments", "date_added", "url", "status", "term",
    "us_or_international", "gpa", "gre", "gre_v", "gre_aw", "degree",
    "llm_generated_program", "llm_generated_university",
]

APPLICANTS = T.StructType([
    T.StructField("p_id", T.LongType()),
    T.StructField("result_id", T.LongType()),
    T.StructField("program", T.StringType()),
    T.StructField("comments", T.StringType()),
    T.StructField("date_added", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("us_or_international", T.StringType()),
    T.StructField("gpa", T.DoubleType()),
    T.StructField("gre", T.DoubleType()),
    T.StructField("gre_v", T.DoubleType()),
    T.StructField("gre_aw", T.DoubleType()),
    T.StructField("degree", T.StringType()),
    T.StructField("llm_generated_program", T.StringType()),
    T.StructField("llm_generated_university", T.StringType()),
])

INGEST_MARKS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("last_seen", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

ANALYSIS_SUMMARY = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
