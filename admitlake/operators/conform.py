"""Typing landed records: dates, result numbers, scores and the applicants shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.functions.dates import listing_date_sql, parse_listing_date
from admitlake.functions.numbers import parse_score
from admitlake.functions.text import SQL_WHITE_SPACE, empty_to_null, strip_ws
from admitlake.functions.urls import RESULT_ID_SQL, result_id_from_url
from admitlake.operators.extraction import status_of
from admitlake.schemas import SCORE_FIELDS


def parse_date_columns(records: DataFrame, key: str = "landing_id") -> DataFrame:
    """``date_added`` text typed as DATE; unparseable text becomes NULL."""
    return records.select(key, parse_listing_date(F.col("date_added")).alias("date_added"))


def derive_result_ids(records: DataFrame, key: str = "landing_id") -> DataFrame:
    """Adds ``result_id``: the last digit run of the url, as a long."""
    return records.select(key, "url", result_id_from_url(F.col("url")).alias("result_id"))


def coerce_scores(records: DataFrame, key: str = "landing_id") -> DataFrame:
    """The four score texts as doubles; anything unparseable is NULL.  No range check."""
    return records.select(key, *[_score(c).alias(c) for c in SCORE_FIELDS])


def _score(name: str):
    return parse_score(F.col(name).cast("string"))


def term_of(semester, year):
    """``semester year`` of whichever parts are neither NULL nor ``""``; NULL if none."""
    joined = F.concat_ws(" ", empty_to_null(semester), empty_to_null(year))
    t = strip_ws(joined)
    return F.when(t != "", t)


def to_applicants(records: DataFrame, keep: tuple[str, ...] = ("landing_id",)) -> DataFrame:
    """Conform records (landed or cleaned) to the applicants columns.

    ``""`` becomes NULL (other text is kept as is, untrimmed); dates, scores
    and ``result_id`` are typed; ``term`` joins semester and year.  The raw
    university is not carried.  Standardized names come from the record when
    it has them.  ``p_id`` is assigned when rows are inserted.  Columns in
    ``keep`` (such as an ordering key) are carried in front.
    """
    cols = set(records.columns)

    def txt(name):
        return empty_to_null(F.col(name)) if name in cols else F.lit(None).cast("string")

    def std(name, alt):
        if name in cols:
            return F.col(name).cast("string")
        if alt in cols:
            return F.col(f"`{alt}`").cast("string")
        return F.lit(None).cast("string")

    return records.select(
        *[F.col(k) for k in keep if k in cols],
        result_id_from_url(empty_to_null(F.col("url"))).alias("result_id"),
        txt("program").alias("program"),
        txt("comments").alias("comments"),
        parse_listing_date(empty_to_null(F.col("date_added"))).alias("date_added"),
        txt("url").alias("url"),
        txt("status").alias("status"),
        term_of(F.col("semester"), F.col("year")).alias("term"),
        txt("student_type").alias("us_or_international"),
        *[_score(c).alias(c) for c in SCORE_FIELDS],
        txt("degree").alias("degree"),
        std("llm_generated_program", "llm-generated-program").alias("llm_generated_program"),
        std("llm_generated_university", "llm-generated-university").alias("llm_generated_university"),
    )


# Records of the older export: keys of their own and labelled values.
OLDER_RECORD = (
    "seq long, program string, comments string, date_added string, url string, status string, term string, "
    "`US/International` string, Degree string, GPA string"
)


def older_to_applicants(records: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Conforms records of the older export to the applicants columns, with the
    standardized names that they carry.

    The status is named by its keywords (``Wait listed on 1 Mar`` is
    ``Waitlisted``); the labels ``Added on`` and ``GPA`` in front of values go.
    There are no gre scores.  ``""`` becomes NULL everywhere.
    """
    text = lambda name: empty_to_null(F.col(name))
    unlabelled = lambda name, label: F.regexp_replace(strip_ws(F.col(name)), f"^{label}", "")
    none = F.lit(None).cast("double")
    return records.select(
        *keep,
        result_id_from_url(F.col("url")).alias("result_id"),
        text("program").alias("program"),
        text("comments").alias("comments"),
        parse_listing_date(unlabelled("date_added", "Added on")).alias("date_added"),
        text("url").alias("url"),
        empty_to_null(status_of(F.col("status"))).alias("status"),
        text("term").alias("term"),
        text("US/International").alias("us_or_international"),
        parse_score(unlabelled("GPA", "GPA")).alias("gpa"),
        none.alias("gre"), none.alias("gre_v"), none.alias("gre_aw"),
        text("Degree").alias("degree"),
        text("llm_generated_program").alias("llm_generated_program"),
        text("llm_generated_university").alias("llm_generated_university"),
    )


def record_problems() -> Column:
    """Sorted names of the fields of a landed record that cannot be typed for
    loading: ``url`` when no result number can be derived; ``date_added`` and
    each score when the text is non-empty but does not parse.  Empty or NULL
    fields are not problems; out-of-range numbers are not flagged."""
    def filled(c):
        return F.coalesce(strip_ws(F.col(c)) != "", F.lit(False))

    checks = [
        ("date_added", filled("date_added") & parse_listing_date(F.col("date_added")).isNull()),
        ("gpa", filled("gpa") & _score("gpa").isNull()),
        ("gre", filled("gre") & _score("gre").isNull()),
        ("gre_aw", filled("gre_aw") & _score("gre_aw").isNull()),
        ("gre_v", filled("gre_v") & _score("gre_v").isNull()),
        ("url", result_id_from_url(F.col("url")).isNull()),
    ]
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])))


def validate_records(records: DataFrame, key: str = "landing_id") -> DataFrame:
    """``(key, ok, problems)`` per record; ``ok`` when ``record_problems`` is empty."""
    return records.select(key, record_problems().alias("problems")).select(
        key, (F.size("problems") == 0).alias("ok"), "problems"
    )


def flag_records(records: DataFrame) -> DataFrame:
    """Every record, all columns kept, with ``ok`` and ``problems`` appended,
    so flagged records can be set apart whole."""
    return records.withColumn("problems", record_problems()).withColumn("ok", F.size("problems") == 0)


# DuckDB SQL over ``result_records`` stating what ``derive_result_ids`` and
# ``coerce_scores`` return; tests compare the jobs with it.

RESULT_IDS_SQL = f"SELECT landing_id, url, {RESULT_ID_SQL} AS result_id FROM result_records"


def _score_sql(col: str) -> str:
    s = f"regexp_replace({col}, '^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


SCORES_SQL = (
    "SELECT landing_id, " + ", ".join(f"{_score_sql(c)} AS {c}" for c in ["gpa", "gre", "gre_v", "gre_aw"])
    + " FROM result_records"
)

PARSE_DATES_SQL = f"SELECT landing_id, {listing_date_sql('date_added')} AS date_added FROM result_records"

_TERM_SQL = (f"nullif(regexp_replace(concat_ws(' ', nullif(semester, ''), nullif(year, '')), "
             f"'^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g'), '')")

APPLICANTS_SQL = (
    f"SELECT landing_id, {RESULT_ID_SQL} AS result_id, nullif(program, '') AS program, "
    f"nullif(comments, '') AS comments, {listing_date_sql('date_added')} AS date_added, nullif(url, '') AS url, "
    f"nullif(status, '') AS status, {_TERM_SQL} AS term, nullif(student_type, '') AS us_or_international, "
    + ", ".join(f"{_score_sql(c)} AS {c}" for c in ["gpa", "gre", "gre_v", "gre_aw"])
    + ", nullif(degree, '') AS degree, CAST(NULL AS VARCHAR) AS llm_generated_program, "
    "CAST(NULL AS VARCHAR) AS llm_generated_university FROM result_records"
)
