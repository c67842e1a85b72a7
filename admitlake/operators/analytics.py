"""Questions asked of the applicants table.

Every question is one aggregate over a pruned scan: Catalyst pushes the
projection into Parquet, each partition pre-aggregates, and only one row (or
one row per group) crosses the shuffle.  Means and percentages are rounded
half up on exact decimal values (see ``admitlake.functions.numbers``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.functions.numbers import pct_half_up, round_half_up_mean

DEFAULT_TERM = "Fall 2026"
# Valid inclusive ranges of the four scores.
SCORE_RANGES = {"gpa": (0, 4), "gre": (130, 340), "gre_v": (130, 170), "gre_aw": (0, 6)}
# Schools of the four-school cohort questions: substrings of the raw program
# text, and of the standardized university name (" mit" keeps its leading space).
RAW_COHORT_SCHOOLS = ["georgetown", "mit", "stanford", "carnegie mellon"]
STANDARDIZED_COHORT_SCHOOLS = ["georgetown", "massachusetts institute", " mit", "stanford", "carnegie mellon"]
# Statuses compared in the gpa-by-status ranking.
RANKED_STATUSES = ["Accepted", "Rejected", "Waitlisted"]


def clamp_limit(limit: int) -> int:
    """Limits of the ranked lists are clamped to 1..100."""
    return max(1, min(100, int(limit)))


def _has(c: str, text: str) -> Column:
    return F.coalesce(F.lower(F.col(c)).contains(text), F.lit(False))


def _in_range(c: str) -> Column:
    lo, hi = SCORE_RANGES[c]
    return F.col(c).between(lo, hi)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


# Each question is an aggregate expression, so one scan can answer many.

def total_entries_expr() -> Column:
    return F.count(F.lit(1)).alias("total_entries")


def term_count_expr(term: str = DEFAULT_TERM) -> Column:
    return _count_if(F.col("term") == term).alias("q1_fall_2026_count")


def pct_international_expr() -> Column:
    return F.coalesce(
        pct_half_up(_count_if(F.col("us_or_international") == "International"), F.count(F.lit(1)), 2),
        F.lit(0.0),
    ).alias("q2_pct_international")


def score_average_exprs() -> list[Column]:
    return [
        round_half_up_mean(F.when(_in_range(c), F.col(c)), 2).alias(f"q3_avg_{c}")
        for c in ["gpa", "gre", "gre_v", "gre_aw"]
    ]


def gpa_american_expr(term: str = DEFAULT_TERM) -> Column:
    cond = (F.col("us_or_international") == "American") & (F.col("term") == term) & _in_range("gpa")
    return round_half_up_mean(F.when(cond, F.col("gpa")), 2).alias("q4_avg_gpa_american_fall2026")


def pct_accepted_expr(term: str = DEFAULT_TERM) -> Column:
    in_term = F.col("term") == term
    return F.coalesce(
        pct_half_up(_count_if(in_term & (F.col("status") == "Accepted")), _count_if(in_term), 2),
        F.lit(0.0),
    ).alias("q5_pct_accepted_fall2026")


def gpa_accepted_expr(term: str = DEFAULT_TERM) -> Column:
    cond = (F.col("status") == "Accepted") & (F.col("term") == term) & _in_range("gpa")
    return round_half_up_mean(F.when(cond, F.col("gpa")), 2).alias("q6_avg_gpa_accepted_fall2026")


def school_program_count_expr(
    school: str = "johns hopkins", program: str = "computer science", degree: str = "masters"
) -> Column:
    cond = (
        _has("llm_generated_university", school)
        & _has("llm_generated_program", program)
        & F.coalesce(F.lower(F.col("degree")) == degree, F.lit(False))
    )
    return _count_if(cond).alias("q7_school_masters_cs")


def _cohort_base() -> Column:
    return (
        (F.col("status") == "Accepted")
        & _has("term", "2026")
        & F.coalesce(F.lower(F.col("degree")) == "phd", F.lit(False))
    )


def _any_has(c: str, texts: list[str]) -> Column:
    cond = F.lit(False)
    for t in texts:
        cond = cond | _has(c, t)
    return cond


def cohort_count_raw_expr() -> Column:
    cond = _cohort_base() & _has("program", "computer science") & _any_has("program", RAW_COHORT_SCHOOLS)
    return _count_if(cond).alias("q8_raw_top4_phd_cs_2026")


def cohort_count_standardized_expr() -> Column:
    cond = (
        _cohort_base()
        & _has("llm_generated_program", "computer science")
        & _any_has("llm_generated_university", STANDARDIZED_COHORT_SCHOOLS)
    )
    return _count_if(cond).alias("q9_llm_top4_phd_cs_2026")


# Single questions.

def total_entries(applicants: DataFrame) -> DataFrame:
    return applicants.agg(total_entries_expr())


def term_count(applicants: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    return applicants.agg(term_count_expr(term))


def pct_international(applicants: DataFrame) -> DataFrame:
    return applicants.agg(pct_international_expr())


def score_averages(applicants: DataFrame) -> DataFrame:
    return applicants.agg(*score_average_exprs())


def gpa_american(applicants: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    return applicants.agg(gpa_american_expr(term))


def pct_accepted(applicants: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    return applicants.agg(pct_accepted_expr(term))


def gpa_accepted(applicants: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    return applicants.agg(gpa_accepted_expr(term))


def school_program_count(applicants: DataFrame, school: str = "johns hopkins",
                         program: str = "computer science", degree: str = "masters") -> DataFrame:
    return applicants.agg(school_program_count_expr(school, program, degree))


def cohort_count_raw(applicants: DataFrame) -> DataFrame:
    return applicants.agg(cohort_count_raw_expr())


def cohort_count_standardized(applicants: DataFrame) -> DataFrame:
    return applicants.agg(cohort_count_standardized_expr())


def top_programs(applicants: DataFrame, limit: int = 5, min_rows: int = 10) -> DataFrame:
    """Programs with at least ``min_rows`` rows ranked by acceptance rate
    (1 place), ties by program name; the first ``limit``."""
    grouped = (
        applicants.where(F.col("llm_generated_program").isNotNull())
        .groupBy(F.col("llm_generated_program").alias("program"))
        .agg(F.count(F.lit(1)).alias("total"), _count_if(F.col("status") == "Accepted").alias("accepted"))
        .where(F.col("total") >= min_rows)
        .withColumn("rate_pct", pct_half_up(F.col("accepted"), F.col("total"), 1))
    )
    return grouped.orderBy(F.desc("rate_pct"), F.asc("program")).limit(clamp_limit(limit))


def gpa_by_status(applicants: DataFrame, limit: int = 5) -> DataFrame:
    """Rows and mean gpa (3 places, no range filter) per decided status,
    highest mean first, ties by status."""
    grouped = (
        applicants.where(F.col("status").isin(*RANKED_STATUSES) & F.col("gpa").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"), round_half_up_mean(F.col("gpa"), 3).alias("avg_gpa"))
    )
    return grouped.orderBy(F.desc("avg_gpa"), F.asc("status")).limit(clamp_limit(limit))


def acceptance_by_term(applicants: DataFrame) -> DataFrame:
    """Per non-NULL term: rows, accepted rows, accepted share and mean gpa."""
    return (
        applicants.where(F.col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("total"),
            _count_if(F.col("status") == "Accepted").alias("accepted"),
            round_half_up_mean(F.when(_in_range("gpa"), F.col("gpa")), 2).alias("avg_gpa"),
        )
        .select("term", "total", "accepted",
                pct_half_up(F.col("accepted"), F.col("total"), 2).alias("pct_accepted"), "avg_gpa")
    )


# Scores that cohorts are compared by, with their valid range; a gre score is
# the sum of two sections.
COHORT_SCORES = {"gpa": (0, 4), "gre": (260, 340)}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def score_ranges(applicants: DataFrame) -> DataFrame:
    """Quartiles of gpa and gre by university, program and status, with
    subtotals over all programs (``program`` NULL) and over everything
    (``university`` NULL too).

    A quartile is the smallest score that at least that share of the scores do
    not exceed.  Tasks keep a count for each different score of a group.
    """
    names = {"university": "llm_generated_university", "program": "llm_generated_program", "status": "status"}
    rows = applicants.select(
        *(F.col(c).alias(name) for name, c in names.items()),
        *(F.when(F.col(c).between(*bounds), F.col(c)).alias(c) for c, bounds in COHORT_SCORES.items()),
    ).where(" AND ".join(f"{name} <> ''" for name in names))
    quartiles = [F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {c})").alias(f"{c}_{name}")
                 for c in COHORT_SCORES for name, share in QUARTILES.items()]
    sizes = [F.count(c).alias(f"{c}_n") for c in COHORT_SCORES]
    u, p, s = (F.col(name) for name in names)
    return rows.groupingSets([[u, p, s], [u, s], [s]], u, p, s).agg(
        F.count(F.lit(1)).alias("applicants"), *sizes, *quartiles).select(
        *names, "applicants", *(f"{c}_{x}" for c in COHORT_SCORES for x in ["n", *QUARTILES]))


REPORT_COLUMNS = [
    "total_entries", "q1_fall_2026_count", "q2_pct_international", "q3_avg_gpa", "q3_avg_gre", "q3_avg_gre_v",
    "q3_avg_gre_aw", "q4_avg_gpa_american_fall2026", "q5_pct_accepted_fall2026", "q6_avg_gpa_accepted_fall2026",
    "q7_school_masters_cs", "q8_raw_top4_phd_cs_2026", "q9_llm_top4_phd_cs_2026", "q10_top_acceptance_programs",
    "q11_gpa_by_status",
]


def analysis_report(applicants: DataFrame, limit: int = 5) -> DataFrame:
    """Every question in one row: the scalar questions share one scan and one
    aggregate; the two ranked lists are folded into sorted arrays of at most
    ``limit`` structs (the grouped inputs hold one row per program or status)."""
    lim = clamp_limit(limit)
    scalars = applicants.agg(
        total_entries_expr(), term_count_expr(), pct_international_expr(), *score_average_exprs(),
        gpa_american_expr(), pct_accepted_expr(), gpa_accepted_expr(), school_program_count_expr(),
        cohort_count_raw_expr(), cohort_count_standardized_expr(),
    )
    ranked_programs = top_programs(applicants, lim).agg(
        F.collect_list(F.struct("rate_pct", "program", "total", "accepted")).alias("l")
    ).select(
        F.transform(
            F.sort_array(F.transform("l", lambda s: F.struct(
                (-s["rate_pct"]).alias("k1"), s["program"].alias("k2"), s.alias("v"))
            )),
            lambda s: F.struct(
                s["v"]["program"].alias("program"), s["v"]["total"].alias("total"),
                s["v"]["accepted"].alias("accepted"), s["v"]["rate_pct"].alias("rate_pct"),
            ),
        ).alias("q10_top_acceptance_programs")
    )
    ranked_statuses = gpa_by_status(applicants, lim).agg(
        F.collect_list(F.struct("avg_gpa", "status", "n")).alias("l")
    ).select(
        F.transform(
            F.sort_array(F.transform("l", lambda s: F.struct(
                (-s["avg_gpa"]).alias("k1"), s["status"].alias("k2"), s.alias("v"))
            )),
            lambda s: F.struct(
                s["v"]["status"].alias("status"), s["v"]["n"].alias("n"), s["v"]["avg_gpa"].alias("avg_gpa")
            ),
        ).alias("q11_gpa_by_status")
    )
    # Three one-row results with disjoint columns: stacked and folded into
    # one row by a global aggregate, so no join is needed.
    parts = scalars.unionByName(ranked_programs, allowMissingColumns=True).unionByName(
        ranked_statuses, allowMissingColumns=True)
    return parts.agg(*[F.first(c, ignorenulls=True).alias(c) for c in REPORT_COLUMNS])


SUMMARY_METRICS = ["total_applicants", "distinct_universities", "distinct_programs", "avg_gpa", "pct_accepted"]


def summary_metrics(applicants: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Five doubles: row count, distinct standardized university and program
    names (NULL ignored; ``""`` counts), mean gpa in 0..4 to 3 places, and the
    accepted share of all rows to 2 places (NULL on an empty table).

    With ``approximate`` the two distinct counts use HyperLogLog++ with
    relative standard deviation ``rsd``, which needs no shuffle of the
    distinct values themselves."""
    if approximate:
        du = F.approx_count_distinct("llm_generated_university", rsd)
        dp = F.approx_count_distinct("llm_generated_program", rsd)
    else:
        du = F.count_distinct("llm_generated_university")
        dp = F.count_distinct("llm_generated_program")
    return applicants.agg(
        F.count(F.lit(1)).cast("double").alias("total_applicants"),
        du.cast("double").alias("distinct_universities"),
        dp.cast("double").alias("distinct_programs"),
        round_half_up_mean(F.when(_in_range("gpa"), F.col("gpa")), 3).alias("avg_gpa"),
        pct_half_up(_count_if(F.col("status") == "Accepted"), F.count(F.lit(1)), 2).alias("pct_accepted"),
    )


# DuckDB SQL over the stored tables (registered as views under their names)
# stating what the questions above return; tests compare each job with it.
# Means and percentages are exact integer arithmetic rounded half up.

def _sql_mean(expr: str, cond: str, places: int) -> str:
    scaled = f"CAST(round(({expr}) * 1e12) AS HUGEINT)"
    s = f"sum(CASE WHEN {cond} THEN {scaled} END)"
    n = f"count(CASE WHEN {cond} THEN {expr} END)"
    return (f"(CASE WHEN {n} = 0 THEN NULL ELSE CAST((2 * {s} * {10 ** places} + {n} * 1000000000000) "
            f"// (2 * {n} * 1000000000000) AS DOUBLE) / {10 ** places} END)")


def _sql_pct(num: str, den: str, places: int) -> str:
    return (f"(CASE WHEN {den} = 0 THEN NULL ELSE CAST((CAST({num} AS HUGEINT) * {200 * 10 ** places} + {den}) "
            f"// (2 * CAST({den} AS HUGEINT)) AS DOUBLE) / {10 ** places} END)")


def _sql_has(col: str, text: str) -> str:
    return f"coalesce(contains(lower({col}), '{text}'), false)"


_SQL_COHORT = "status = 'Accepted' AND " + _sql_has("term", "2026") + " AND coalesce(lower(degree) = 'phd', false)"

TOTAL_ENTRIES_SQL = "SELECT count(*) AS total_entries FROM applicants"

TERM_COUNT_SQL = "SELECT count(*) FILTER (WHERE term = 'Fall 2026') AS q1_fall_2026_count FROM applicants"

PCT_INTERNATIONAL_SQL = (
    "SELECT coalesce(" + _sql_pct("count(*) FILTER (WHERE us_or_international = 'International')", "count(*)", 2)
    + ", 0.0) AS q2_pct_international FROM applicants"
)

SCORE_AVERAGES_SQL = (
    "SELECT "
    + _sql_mean("gpa", "gpa BETWEEN 0 AND 4", 2) + " AS q3_avg_gpa, "
    + _sql_mean("gre", "gre BETWEEN 130 AND 340", 2) + " AS q3_avg_gre, "
    + _sql_mean("gre_v", "gre_v BETWEEN 130 AND 170", 2) + " AS q3_avg_gre_v, "
    + _sql_mean("gre_aw", "gre_aw BETWEEN 0 AND 6", 2) + " AS q3_avg_gre_aw FROM applicants"
)

GPA_AMERICAN_SQL = (
    "SELECT " + _sql_mean("gpa", "us_or_international = 'American' AND term = 'Fall 2026' AND gpa BETWEEN 0 AND 4", 2)
    + " AS q4_avg_gpa_american_fall2026 FROM applicants"
)

PCT_ACCEPTED_SQL = (
    "SELECT coalesce(" + _sql_pct("count(*) FILTER (WHERE term = 'Fall 2026' AND status = 'Accepted')",
                              "count(*) FILTER (WHERE term = 'Fall 2026')", 2)
    + ", 0.0) AS q5_pct_accepted_fall2026 FROM applicants"
)

GPA_ACCEPTED_SQL = (
    "SELECT " + _sql_mean("gpa", "status = 'Accepted' AND term = 'Fall 2026' AND gpa BETWEEN 0 AND 4", 2)
    + " AS q6_avg_gpa_accepted_fall2026 FROM applicants"
)

SCHOOL_PROGRAM_COUNT_SQL = (
    "SELECT count(*) FILTER (WHERE " + _sql_has("llm_generated_university", "johns hopkins") + " AND "
    + _sql_has("llm_generated_program", "computer science")
    + " AND coalesce(lower(degree) = 'masters', false)) AS q7_school_masters_cs FROM applicants"
)

COHORT_COUNT_RAW_SQL = (
    "SELECT count(*) FILTER (WHERE " + _SQL_COHORT + " AND " + _sql_has("program", "computer science") + " AND ("
    + " OR ".join(_sql_has("program", s) for s in ["georgetown", "mit", "stanford", "carnegie mellon"])
    + ")) AS q8_raw_top4_phd_cs_2026 FROM applicants"
)

COHORT_COUNT_STANDARDIZED_SQL = (
    "SELECT count(*) FILTER (WHERE " + _SQL_COHORT + " AND " + _sql_has("llm_generated_program", "computer science")
    + " AND (" + " OR ".join(_sql_has("llm_generated_university", s) for s in
                             ["georgetown", "massachusetts institute", " mit", "stanford", "carnegie mellon"])
    + ")) AS q9_llm_top4_phd_cs_2026 FROM applicants"
)

TOP_PROGRAMS_SQL = (
    "SELECT llm_generated_program AS program, count(*) AS total, "
    "count(*) FILTER (WHERE status = 'Accepted') AS accepted, "
    + _sql_pct("count(*) FILTER (WHERE status = 'Accepted')", "count(*)", 1) + " AS rate_pct "
    "FROM applicants WHERE llm_generated_program IS NOT NULL GROUP BY llm_generated_program "
    "HAVING count(*) >= 10 ORDER BY rate_pct DESC, program ASC LIMIT 5"
)

GPA_BY_STATUS_SQL = (
    "SELECT status, count(*) AS n, " + _sql_mean("gpa", "true", 3) + " AS avg_gpa FROM applicants "
    "WHERE status IN ('Accepted', 'Rejected', 'Waitlisted') AND gpa IS NOT NULL "
    "GROUP BY status ORDER BY avg_gpa DESC, status ASC LIMIT 5"
)

ACCEPTANCE_BY_TERM_SQL = (
    "SELECT term, count(*) AS total, count(*) FILTER (WHERE status = 'Accepted') AS accepted, "
    + _sql_pct("count(*) FILTER (WHERE status = 'Accepted')", "count(*)", 2) + " AS pct_accepted, "
    + _sql_mean("gpa", "gpa BETWEEN 0 AND 4", 2) + " AS avg_gpa "
    "FROM applicants WHERE term IS NOT NULL GROUP BY term"
)

SUMMARY_METRICS_SQL = (
    "SELECT CAST(count(*) AS DOUBLE) AS total_applicants, "
    "CAST(count(DISTINCT llm_generated_university) AS DOUBLE) AS distinct_universities, "
    "CAST(count(DISTINCT llm_generated_program) AS DOUBLE) AS distinct_programs, "
    + _sql_mean("gpa", "gpa BETWEEN 0 AND 4", 3) + " AS avg_gpa, "
    + _sql_pct("count(*) FILTER (WHERE status = 'Accepted')", "count(*)", 2) + " AS pct_accepted FROM applicants"
)

SCORE_RANGES_SQL = (
    "SELECT llm_generated_university AS university, llm_generated_program AS program, status, count(*) AS applicants, "
    + ", ".join(
        f"count(*) FILTER ({c} BETWEEN {low} AND {high}), "
        + ", ".join(f"quantile_disc({c}, {share}) FILTER ({c} BETWEEN {low} AND {high})" for share in QUARTILES.values())
        for c, (low, high) in COHORT_SCORES.items())
    + " FROM applicants WHERE llm_generated_university <> '' AND llm_generated_program <> '' AND status <> '' "
    "GROUP BY GROUPING SETS ((llm_generated_university, llm_generated_program, status), (llm_generated_university, status), (status))"
)
