"""When decisions are sent, and how posted ones change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlake.functions.dates import parse_listing_date
from admitlake.functions.text import collapse_ws, empty_to_null
from admitlake.operators.conform import term_of
from admitlake.operators.ordering import range_partitions, with_running_max, with_sequence

# A 29 February lies at most eight years back.
YEARS_BACK = 8


def last_date_before(day_and_month: Column, added: Column) -> Column:
    """The latest date with a day and month (``3 Mar``, ``march 03``) that is not
    after ``added``; NULL when the text is no such day."""
    s = collapse_ws(day_and_month)
    day = F.regexp_extract(s, r"(?:^| )([0-9]{1,2})(?: |$)", 1)
    month = F.regexp_extract(s, r"(?:^| )([A-Za-z]+)(?: |$)", 1)
    dates = [parse_listing_date(F.concat_ws(" ", month, F.concat(day, F.lit(",")), (F.year(added) - back).cast("string")))
             for back in range(YEARS_BACK + 1)]
    return F.when(s.rlike(r"^([0-9]{1,2} [A-Za-z]+|[A-Za-z]+ [0-9]{1,2})$"),
                  F.coalesce(*(F.when(date <= added, date) for date in dates)))


def latest_posts(records: DataFrame) -> DataFrame:
    """The last landed record of every url, and all records without one."""
    posts = records.dropDuplicates(["landing_id"])
    with_url = posts.where("url <> ''").groupBy("url").agg(
        F.max_by(F.struct(*(c for c in posts.columns if c != "url")), "landing_id").alias("r")).select("url", "r.*")
    return with_url.unionByName(posts.where("coalesce(url, '') = ''"))


def dated_decisions(records: DataFrame) -> DataFrame:
    """Records with a status, a term and a decision date, as
    ``(landing_id, program, university, term, status, date)``."""
    slim = latest_posts(records.select(
        "landing_id", "url", "program", "university", "semester", "year", "status", "notification_date", "date_added"))
    return slim.select(
        "landing_id", "program", "university", term_of(F.col("semester"), F.col("year")).alias("term"),
        empty_to_null(F.col("status")).alias("status"),
        last_date_before(F.col("notification_date"), parse_listing_date(F.col("date_added"))).alias("date"),
    ).dropna(subset=["term", "status", "date"])


def decision_calendar(decisions: DataFrame) -> DataFrame:
    """Number of decisions and their first, middle and last date by
    ``university``, ``term`` and ``status``; of two middle dates the earlier.

    Decisions are counted by date first, so what is sorted for a university is
    its dates, not its decisions.
    """
    keys = ["university", "term", "status"]
    by_date = decisions.groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    upto = by_date.withColumns({"upto": F.sum("n").over(group.orderBy("date")), "all": F.sum("n").over(group)})
    return upto.groupBy(*keys).agg(
        F.sum("n").alias("decisions"), F.min("date").alias("first_date"),
        F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("date"))).alias("median_date"), F.max("date").alias("last_date"))


def decision_history(records: DataFrame) -> DataFrame:
    """``(url, version, status, records, valid_from, valid_to)``: the successive
    statuses of every url, each a run of records that agree on it.

    Records are compared with their neighbours in one numbering over all urls,
    so a url with very many records is spread like any other.
    """
    posts = records.where("url <> ''").select(
        "landing_id", "url", empty_to_null(F.col("status")).alias("status"), "landed_at").dropDuplicates(["landing_id"])
    # From the records: estimates for the joins below multiply their sides.
    parts = range_partitions(records)
    rows = with_sequence(posts, ["url", "landing_id"], "place", parts)
    before = rows.select((F.col("place") + 1).alias("place"), F.col("url").alias("url_before"), F.col("status").alias("status_before"))
    opens_url = ~F.col("url").eqNullSafe(F.col("url_before"))
    opened = rows.join(before, "place", "left").where(opens_url | ~F.col("status").eqNullSafe(F.col("status_before"))).withColumn(
        "opens_url", opens_url)
    runs = with_sequence(opened.drop("landing_id", "url_before", "status_before"), ["place"], "run", parts).withColumn(
        "first_run", F.when(F.col("opens_url"), F.col("run")))
    runs = with_running_max(runs, ["run"], "first_run", "earlier_run", parts)
    after = runs.select((F.col("run") - 1).alias("run"), F.col("place").alias("next_place"),
                        F.when(~F.col("opens_url"), F.col("landed_at")).alias("valid_to"))
    end = rows.count()
    return runs.join(after, "run", "left").select(
        "url", (F.col("run") - F.coalesce("first_run", "earlier_run") + 1).alias("version"), "status",
        (F.coalesce("next_place", F.lit(end + 1)) - F.col("place")).alias("records"),
        F.col("landed_at").alias("valid_from"), "valid_to")


# DuckDB SQL over ``result_records`` stating the history of posted decisions.
DECISION_HISTORY_SQL = (
    "WITH p AS (SELECT DISTINCT landing_id, url, nullif(status, '') AS status, landed_at FROM result_records WHERE url <> ''), "
    "o AS (SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS opens FROM p "
    "WINDOW w AS (PARTITION BY url ORDER BY landing_id)), "
    "v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY url ORDER BY landing_id) AS version FROM o), "
    "r AS (SELECT url, version, any_value(status) AS status, count(*) AS records, arg_min(landed_at, landing_id) AS valid_from "
    "FROM v GROUP BY url, version) "
    "SELECT url, version::BIGINT, status, records, valid_from, lead(valid_from) OVER (PARTITION BY url ORDER BY version) FROM r"
)
