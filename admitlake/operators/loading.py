"""Loading and state rules: insert-if-absent, batches above a mark, marks
that never move back, and the stored summary."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.functions.urls import RESULT_ID_SQL
from admitlake.operators.analytics import SUMMARY_METRICS, summary_metrics
from admitlake.operators.ordering import first_n, with_sequence
from admitlake.schemas import APPLICANT_COLUMNS

DEFAULT_SOURCE = "results_feed"
# Batches with at most this many distinct urls are broadcast to the stored
# table's scan instead of shuffling the stored url column.
BROADCAST_BATCH_URLS = 2_000_000
# Relative standard error of the distinct-url estimate behind that choice.
URL_COUNT_RSD = 0.02


def url_estimate() -> Column:
    """Aggregate estimating a batch's distinct urls, for ``new_rows``; it can
    share a pass with other batch figures."""
    return F.approx_count_distinct("url", URL_COUNT_RSD)


def new_rows(stored: DataFrame, batch: DataFrame, order: list[str],
             broadcast_rows: int = BROADCAST_BATCH_URLS, distinct_urls: int | None = None) -> DataFrame:
    """Batch rows an insert-if-absent on ``url`` adds to ``stored``.

    A row with a NULL url never conflicts and is always added.  Of the rows
    sharing a url only the first in ``order`` is a candidate, and it is added
    only when no stored row has that url.  Urls compare exactly.

    The first row per url is picked by an aggregate (``min_by``), which
    combines map-side, so a url repeated many times never lands in one task
    as a group.  A batch of at most ``broadcast_rows`` distinct urls is
    checked against the stored table by a broadcast probe; larger batches use
    a shuffled anti join.  The distinct urls are estimated first by
    HyperLogLog over the url column alone (one pass, no shuffle of urls), and
    the estimate must fit with a margin of five standard errors, so the wide
    per-url aggregate runs only once, in the insert itself.  A caller that
    has the estimate already (``url_estimate`` in its own pass) passes it as
    ``distinct_urls``.  Output: the applicant columns without ``p_id``, plus
    ``order``.
    """
    cols = [c for c in APPLICANT_COLUMNS if c != "p_id"]
    keep = [c for c in cols + order if c != "url"]
    keep = list(dict.fromkeys(keep))
    rank = F.struct(*[F.col(c) for c in order])
    firsts = (
        batch.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.min_by(F.struct(*keep), rank).alias("r"))
        .select("url", "r.*")
    )
    stored_urls = stored.select("url").where(F.col("url").isNotNull())
    estimate = distinct_urls
    if estimate is None:
        estimate = batch.agg(url_estimate()).first()[0] or 0
    if estimate * (1 + 5 * URL_COUNT_RSD) <= broadcast_rows:
        # A batch of checked size: its urls are broadcast and the stored url
        # column is only scanned and probed, never shuffled.
        hits = stored_urls.join(F.broadcast(firsts.select("url")), "url", "left_semi").distinct()
        fresh = firsts.join(F.broadcast(hits), "url", "left_anti")
    else:
        fresh = firsts.join(stored_urls, "url", "left_anti")
    null_urls = batch.where(F.col("url").isNull())
    out = list(dict.fromkeys(cols + order))
    return fresh.select(*out).unionByName(null_urls.select(*out))


def with_p_ids(rows: DataFrame, after: int) -> DataFrame:
    """Assigns ``p_id`` values above ``after``: unique, not dense."""
    return rows.withColumn("p_id", F.lit(after + 1) + F.monotonically_increasing_id())


def max_p_id(stored: DataFrame) -> int:
    """Highest stored ``p_id`` (0 for an empty table): one scalar to the driver."""
    return stored.agg(F.max("p_id")).first()[0] or 0


def order_by_result_id(conformed: DataFrame, order_key: str = "landing_id") -> list:
    """Ascending result id with NULL as 0, ties by the record order key."""
    return [F.coalesce(F.col("result_id"), F.lit(0)), F.col(order_key)]


def select_next_batch(conformed: DataFrame, since: int, batch: int = 500,
                      order_key: str = "landing_id", with_ties: bool = False) -> DataFrame:
    """The ``batch`` rows with the lowest result ids strictly above ``since``
    (NULL counts as 0), ties by ``order_key``, with their 1-based ``seq``.

    A cut between rows of one id leaves the later ones out, and the next batch
    starts above that id.  ``with_ties`` takes them all, beyond ``batch``.

    The filter on the bare column lets Parquet skip row groups when result ids
    are stored; the NULL branch folds away for ``since >= 0``.
    """
    above = (F.col("result_id") > F.lit(since)) | (F.col("result_id").isNull() & F.lit(0 > since))
    order = order_by_result_id(conformed, order_key)
    picked = first_n(conformed.where(above), order, batch)
    if not with_ties:
        return picked
    last = picked.agg(F.max(order[0])).first()[0]
    return picked if last is None else with_sequence(conformed.where(above & (order[0] <= last)), order)


def advance_marks(stored: DataFrame, proposals: DataFrame, now: _dt.datetime) -> DataFrame:
    """Marks after proposals ``(source, last_seen)``.

    Each source's mark is the greatest of its stored value (NULL as 0) and
    every proposal; sources that received a proposal get ``updated_at = now``
    (even when the mark did not rise), the others keep theirs.  The result
    does not depend on proposal order.
    """
    prop = proposals.groupBy("source").agg(F.max("last_seen").alias("proposed"))
    merged = stored.select("source", "last_seen", "updated_at").join(prop, "source", "full_outer")
    return merged.select(
        "source",
        F.greatest(F.coalesce(F.col("last_seen"), F.lit(0)), F.coalesce(F.col("proposed"), F.lit(0)))
        .cast("long").alias("last_seen"),
        F.when(F.col("proposed").isNotNull(), F.lit(now).cast("timestamp_ntz"))
        .otherwise(F.col("updated_at")).cast("timestamp_ntz").alias("updated_at"),
    )


def read_marks(spark: SparkSession, stored: DataFrame, sources: list[str]) -> DataFrame:
    """One row per requested source: its mark, 0 when absent or NULL, and its
    ``updated_at`` (NULL when absent).  Names compare exactly."""
    wanted = spark.createDataFrame([(s,) for s in sources], "source string")
    return wanted.join(stored.select("source", "last_seen", "updated_at"), "source", "left").select(
        "source",
        F.coalesce(F.col("last_seen"), F.lit(0)).cast("long").alias("last_seen"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    )


def summary_rows(applicants: DataFrame, now: _dt.datetime) -> DataFrame:
    """The five summary figures as ``(metric, value, updated_at)`` rows."""
    wide = summary_metrics(applicants)
    return wide.unpivot([], SUMMARY_METRICS, "metric", "value").select(
        "metric", F.col("value").cast("double").alias("value"),
        F.lit(now).cast("timestamp_ntz").alias("updated_at"),
    )


def upsert_summary(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh metrics replace stored ones of the same name (a NULL value too);
    other stored metrics stay."""
    return stored.join(fresh.select("metric"), "metric", "left_anti").select(
        "metric", "value", "updated_at").unionByName(fresh)


def summary_map(summary: DataFrame) -> DataFrame:
    """The stored summary as one metric map plus its newest ``updated_at``;
    an empty map and NULL before the first refresh."""
    return summary.agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("metrics"),
        F.max("updated_at").alias("updated_at"),
    )


# DuckDB SQL stating what reading the marks of the default sources and
# picking the next batch above mark 0 return; tests compare the jobs with it.

MARKS_OF_SOURCES_SQL = (
    "SELECT w.source, coalesce(m.last_seen, 0) AS last_seen, m.updated_at FROM "
    "(VALUES ('results_feed'), ('backfill_feed'), ('manual_upload'), ('unseen_feed')) w(source) "
    "LEFT JOIN ingest_marks m ON m.source = w.source"
)

NEXT_BATCH_SQL = (
    f"WITH c AS (SELECT landing_id, {RESULT_ID_SQL} AS result_id "
    "FROM result_records) "
    "SELECT row_number() OVER (ORDER BY coalesce(result_id, 0), landing_id) AS seq, landing_id, result_id "
    "FROM c WHERE coalesce(result_id, 0) > 0 ORDER BY seq LIMIT 500"
)
