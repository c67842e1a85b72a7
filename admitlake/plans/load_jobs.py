"""Load jobs: bulk load, one incremental ingest, summary refresh.

Each job runs its Spark actions and returns a small result DataFrame.  Rows
are always written before the mark that covers them, so a job stopped in
between is repaired by running it again.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.operators.conform import to_applicants
from admitlake.operators.loading import (
    DEFAULT_SOURCE, advance_marks, max_p_id, new_rows, order_by_result_id, read_marks,
    select_next_batch, summary_rows, upsert_summary, url_estimate, with_p_ids,
)
from admitlake.operators.ordering import first_n, with_batches
from admitlake.plans.store import ApplicantsTable, VersionedTable
from admitlake.session import job_clock


def new_batch_id() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S") + "-" + uuid.uuid4().hex[:8]


def insert_batch(table: ApplicantsTable, conformed: DataFrame, batch_id: str,
                 order: list[str], distinct_urls: int | None = None) -> int:
    """Insert-if-absent of ``conformed`` rows as batch ``batch_id``; returns
    the number of rows added.  A batch that already committed (a replay after
    a stop before its mark) is not written again."""
    done = table.batches().get(batch_id)
    if done is None:
        stored = table.read(exclude_batch=batch_id)
        fresh = with_p_ids(new_rows(stored, conformed, order, distinct_urls=distinct_urls), max_p_id(stored))
        done = table.append(fresh, batch_id)
    return table.spark.read.parquet(done).count()


def bulk_load(spark: SparkSession, records: DataFrame, table: ApplicantsTable,
              marks: VersionedTable, limit: int | None = None, source: str = DEFAULT_SOURCE,
              now: _dt.datetime | None = None) -> DataFrame:
    """Creates the table if absent, conforms the records, keeps the lowest
    ``limit`` ids (NULL as 0, ties by landing order) before deduplication,
    inserts the new ones and advances the source's mark to the highest kept
    id.  Returns ``(total_rows, watermark)``."""
    table.create_if_absent()
    conformed = to_applicants(records)
    if limit is not None:
        conformed = first_n(conformed, order_by_result_id(conformed), limit).drop("seq")
    kept = conformed
    # One pass for the row count, the highest id and the url estimate.
    stats = kept.agg(F.count(F.lit(1)).alias("n"), F.max("result_id").alias("top"),
                     url_estimate().alias("urls")).first()
    if stats["n"] > 0:
        insert_batch(table, kept, new_batch_id(), ["landing_id"], distinct_urls=stats["urls"])
    stored_marks = marks.read()
    proposal = spark.createDataFrame([(source, int(stats["top"] or 0))], "source string, last_seen long")
    marks.write(advance_marks(stored_marks, proposal, now or job_clock()))
    mark = read_marks(spark, marks.read(), [source]).first()["last_seen"]
    total = table.read().count()
    return spark.createDataFrame([(total, mark)], "total_rows long, watermark long")


def ingest_increment(spark: SparkSession, records: DataFrame, table: ApplicantsTable,
                     marks: VersionedTable, since: int | None = None, batch: int = 500,
                     source: str = DEFAULT_SOURCE, now: _dt.datetime | None = None,
                     with_ties: bool = False) -> DataFrame:
    """Reads the mark (unless ``since`` is given), takes the next ``batch``
    records above it, inserts the new ones and, when anything was taken,
    advances the mark.  Returns ``(inserted, new_rows, since, watermark)``;
    ``inserted`` counts every taken record, duplicates included.  With
    ``with_ties`` the batch also takes all records that share its last id."""
    stored_marks = marks.read()
    if since is None:
        since = read_marks(spark, stored_marks, [source]).first()["last_seen"]
    conformed = to_applicants(records)
    picked = select_next_batch(conformed, since, batch, with_ties=with_ties).checkpoint()
    stats = picked.agg(F.count(F.lit(1)).alias("n"), F.max("result_id").alias("top"),
                       url_estimate().alias("urls")).first()
    if stats["n"] == 0:
        return spark.createDataFrame([(0, 0, since, since)],
                                     "inserted long, new_rows long, since long, watermark long")
    added = insert_batch(table, picked.drop("seq"), new_batch_id(), ["landing_id"], distinct_urls=stats["urls"])
    top = int(stats["top"] or 0)  # records without a result id count as 0
    proposal = spark.createDataFrame([(source, top)], "source string, last_seen long")
    marks.write(advance_marks(stored_marks, proposal, now or job_clock()))
    return spark.createDataFrame([(int(stats["n"]), added, since, top)],
                                 "inserted long, new_rows long, since long, watermark long")


def catch_up(spark: SparkSession, records: DataFrame, table: ApplicantsTable, marks: VersionedTable, batch: int = 500,
             source: str = DEFAULT_SOURCE, now: _dt.datetime | None = None) -> DataFrame:
    """Takes in every record above the mark, as increments of ``batch``
    records (and all others with the last one's result id) would, one after
    another: ``(batch_no, since, watermark, fetched, new_rows)`` of each.

    All cuts between increments are found at once and the rows are inserted in
    one go: records with one url have one result id, so no increment could
    have added a url that an earlier one took.  Records without a result id
    are never taken.  The mark is written after the rows.
    """
    columns = "batch_no long, since long, watermark long, fetched long, new_rows long"
    stored_marks = marks.read()
    start = read_marks(spark, stored_marks, [source]).first()["last_seen"]
    backlog = to_applicants(records).where(F.col("result_id") > start)
    ids = backlog.groupBy("result_id").agg(F.count(F.lit(1)).alias("records")).checkpoint()
    if ids.isEmpty():
        return spark.createDataFrame([], columns)
    cuts = with_batches(ids, "result_id", "records", batch).checkpoint()
    batch_id = new_batch_id()
    insert_batch(table, backlog, batch_id, ["landing_id"])
    added = spark.read.parquet(table.batches()[batch_id]).groupBy("result_id").agg(F.count(F.lit(1)).alias("added"))
    taken = cuts.join(added, "result_id", "left").groupBy("batch_no").agg(
        F.max("result_id").alias("watermark"), F.sum("records").alias("fetched"),
        F.coalesce(F.sum("added"), F.lit(0)).alias("new_rows")).checkpoint()
    top = taken.agg(F.max("watermark")).first()[0]
    proposal = spark.createDataFrame([(source, top)], "source string, last_seen long")
    marks.write(advance_marks(stored_marks, proposal, now or job_clock()))
    before = taken.select((F.col("batch_no") + 1).alias("batch_no"), F.col("watermark").alias("since"))
    return taken.join(before, "batch_no", "left").select(
        "batch_no", F.coalesce("since", F.lit(start)).cast("long").alias("since"), "watermark", "fetched", "new_rows")


def refresh_summary(applicants: DataFrame, summary: VersionedTable,
                    now: _dt.datetime | None = None) -> DataFrame:
    """Recomputes the five figures and upserts them as a new summary version."""
    fresh = summary_rows(applicants, now or job_clock())
    summary.write(upsert_summary(summary.read(), fresh))
    return summary.read()
