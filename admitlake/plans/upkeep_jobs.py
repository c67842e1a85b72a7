"""Jobs that keep the stored applicants table complete and in good shape:
draining the backlog, filling in names, merging small batches, comparing the
table with what has landed, and the report on a table that has just grown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.functions.urls import RESULT_ID_SQL
from admitlake.operators import analytics, inference, loading
from admitlake.operators.conform import result_id_from_url
from admitlake.operators.loading import DEFAULT_SOURCE
from admitlake.plans import load_jobs
from admitlake.plans.pipeline_jobs import landed_records, name_list, warehouse
from admitlake.plans.store import ApplicantsTable
from admitlake.sources.tables import read_table

NAMES = ["llm_generated_program", "llm_generated_university"]


def catch_up_ingest(spark: SparkSession, d: str, batch: int = 500) -> DataFrame:
    """Takes in all landed records above the mark, batch by batch, and reports
    each batch."""
    _, table, marks, _ = warehouse(spark, d, "catch_up_ingest")
    return load_jobs.catch_up(spark, landed_records(spark, d), table, marks, batch=batch)


def compact_applicants(spark: SparkSession, d: str, increments: int = 3) -> DataFrame:
    """Merges the small batches that single increments and the catch-up after
    them left in the applicants table; returns the table, its rows unchanged."""
    _, table, marks, _ = warehouse(spark, d, "compact_applicants")
    records = landed_records(spark, d)
    for _ in range(increments):
        load_jobs.ingest_increment(spark, records, table, marks, with_ties=True)
    load_jobs.catch_up(spark, records, table, marks)
    table.merge_small_batches()
    return table.read()


def fill_names(table: ApplicantsTable, records: DataFrame, program_names: DataFrame, university_names: DataFrame,
               replies: DataFrame) -> int:
    """Fills in the standardized names that stored rows lack (NULL or ``""``)
    and returns how many rows changed.

    The names are those of the landed record with the row's url (the first, if
    several have it), or come from the row's own program text.  A name that is
    there stays.  Only the parts of the table with changed rows are written
    anew.
    """
    missing = lambda c: F.coalesce(F.col(c), F.lit("")) == ""
    stored = table.read().where(missing(NAMES[0]) | missing(NAMES[1])).select(
        "p_id", "url", F.col("program").alias("own"), *(F.col(c).alias(f"old_{i}") for i, c in enumerate(NAMES)))
    landed = records.join(stored.select("url").distinct(), "url", "left_semi").groupBy("url").agg(
        F.min_by(F.struct("program", "university"), "landing_id").alias("landed"))
    texts = stored.join(landed, "url", "left").select(
        "p_id", "old_0", "old_1", F.when(F.col("landed").isNotNull(), F.col("landed.program")).otherwise(F.col("own")).alias("program"),
        F.col("landed.university").alias("university"))
    named = inference.standardize_records(texts, program_names, university_names, replies=replies)
    filled = [F.when(missing(f"old_{i}"), F.nullif(F.col(c), F.lit(""))).otherwise(F.col(f"old_{i}")).alias(f"new_{i}")
              for i, c in enumerate(NAMES)]
    changed = named.select("p_id", "old_0", "old_1", *filled).where(
        ~F.col("old_0").eqNullSafe(F.col("new_0")) | ~F.col("old_1").eqNullSafe(F.col("new_1"))).select("p_id", "new_0", "new_1").checkpoint()
    count = changed.count()
    if count:
        touched = [name for name in table.parts()
                   if not table.read(parts=[name]).join(changed, "p_id", "left_semi").isEmpty()]
        rows = table.read(parts=touched, with_origin=True).join(changed.withColumn("filled", F.lit(True)), "p_id", "left")
        table.rewrite(touched, rows.withColumns(
            {c: F.when(F.col("filled"), F.col(f"new_{i}")).otherwise(F.col(c)) for i, c in enumerate(NAMES)}))
    return count


def backfill_standard_names(spark: SparkSession, d: str) -> DataFrame:
    """Fills in missing standardized names of the stored applicants, so that
    the questions by program and university count them."""
    _, table, _, _ = warehouse(spark, d, "backfill_standard_names")
    fill_names(table, landed_records(spark, d), name_list(spark, d, "program_names"), name_list(spark, d, "university_names"),
               read_table(spark, d, "model_replies"))
    return table.read().select("p_id", "url", "program", *NAMES)


def reconcile(records: DataFrame, stored: DataFrame, mark: int) -> DataFrame:
    """``(url, state, landed_status, stored_status)`` of every url that landed
    or is stored.

    ``state`` is ``stored_only``, ``corrected`` (stored with another status
    than the latest landed record has), ``stored``, ``pending`` (the next
    ingests will take it) or ``missed`` (its result id is not above the mark,
    or it has none).  Each side is cut down to one row per url before they
    meet, so repeated urls stay cheap.
    """
    status = F.nullif(F.col("status"), F.lit(""))
    latest = records.where("url <> ''").groupBy("url").agg(
        F.max_by(status, "landing_id").alias("landed_status"), F.lit(True).alias("landed"))
    kept = stored.where("url <> ''").groupBy("url").agg(F.min_by(status, "p_id").alias("stored_status"), F.lit(True).alias("kept"))
    state = (
        F.when(F.col("landed").isNull(), "stored_only")
        .when(F.col("kept") & ~F.col("landed_status").eqNullSafe(F.col("stored_status")), "corrected")
        .when(F.col("kept"), "stored")
        .when(result_id_from_url(F.col("url")) > mark, "pending")
        .otherwise("missed"))
    return latest.join(kept, "url", "full_outer").select("url", state.alias("state"), "landed_status", "stored_status")


def reconcile_applicants(spark: SparkSession, d: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """What has become of every url: stored, corrected since, still to come or
    passed over by the ingest."""
    mark = loading.read_marks(spark, read_table(spark, d, "ingest_marks"), [source]).first()["last_seen"]
    return reconcile(landed_records(spark, d), read_table(spark, d, "applicants"), mark)


DASHBOARD_COLUMNS = [
    "total_entries", "q1_fall_2026_count", "q2_pct_international", "q3_avg_gpa", "q3_avg_gre", "q3_avg_gre_v", "q3_avg_gre_aw",
    "q5_pct_accepted_fall2026", "q10_top_acceptance_programs", "q11_gpa_by_status",
]


def dashboard_report(spark: SparkSession, d: str, limit: int = 5) -> DataFrame:
    """The answers over the table after one more ingest, beside the summary
    stored before it."""
    _, table, marks, summary = warehouse(spark, d, "dashboard_report")
    load_jobs.refresh_summary(table.read(), summary)
    load_jobs.ingest_increment(spark, landed_records(spark, d), table, marks)
    live = analytics.analysis_report(table.read(), limit).select(*DASHBOARD_COLUMNS)
    before = loading.summary_map(summary.read()).select(
        F.col("metrics").alias("summary"), F.col("updated_at").alias("summary_updated"))
    # Two one-row results with disjoint columns, folded into one row.
    return live.unionByName(before, allowMissingColumns=True).agg(
        *(F.first(c, ignorenulls=True).alias(c) for c in [*live.columns, *before.columns]))


# DuckDB SQL over ``result_records``, ``applicants`` and ``ingest_marks``
# stating what the comparison of the stored tables returns.
RECONCILE_SQL = (
    "WITH l AS (SELECT url, nullif(arg_max_null(status, landing_id), '') AS landed_status FROM result_records WHERE url <> '' GROUP BY url), "
    "k AS (SELECT url, nullif(arg_min_null(status, p_id), '') AS stored_status FROM applicants WHERE url <> '' GROUP BY url), "
    "m AS (SELECT coalesce(max(last_seen) FILTER (WHERE source = 'results_feed'), 0) AS mark FROM ingest_marks) "
    "SELECT url, CASE WHEN l.url IS NULL THEN 'stored_only' "
    "WHEN k.url IS NOT NULL AND landed_status IS DISTINCT FROM stored_status THEN 'corrected' WHEN k.url IS NOT NULL THEN 'stored' "
    f"WHEN {RESULT_ID_SQL} > mark THEN 'pending' ELSE 'missed' END AS state, landed_status, stored_status "
    "FROM l FULL JOIN k USING (url) CROSS JOIN m"
)
