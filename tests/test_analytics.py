"""Questions on the twelve-row table and on an empty table."""

from pyspark.sql import functions as F

from admitlake.operators import analytics
from tests.fixture_rows import empty_applicants, twelve_rows


def one(df):
    return df.collect()[0].asDict(recursive=True)


def test_report_on_twelve_rows(spark):
    r = one(analytics.analysis_report(twelve_rows(spark)))
    assert r["total_entries"] == 12 and r["q1_fall_2026_count"] == 12
    assert r["q2_pct_international"] == 50.0 and r["q5_pct_accepted_fall2026"] == 50.0
    assert (r["q3_avg_gpa"], r["q3_avg_gre"], r["q3_avg_gre_v"], r["q3_avg_gre_aw"]) == (3.35, 320.0, 160.0, 4.5)
    assert r["q4_avg_gpa_american_fall2026"] == 3.33 and r["q6_avg_gpa_accepted_fall2026"] == 3.33
    assert (r["q7_school_masters_cs"], r["q8_raw_top4_phd_cs_2026"], r["q9_llm_top4_phd_cs_2026"]) == (12, 0, 0)
    assert r["q10_top_acceptance_programs"] == [
        {"program": "Computer Science", "total": 12, "accepted": 6, "rate_pct": 50.0}]
    assert r["q11_gpa_by_status"] == [{"status": "Rejected", "n": 4, "avg_gpa": 3.4},
                                      {"status": "Accepted", "n": 6, "avg_gpa": 3.333},
                                      {"status": "Waitlisted", "n": 2, "avg_gpa": 3.3}]


def test_report_on_empty_table(spark):
    r = one(analytics.analysis_report(empty_applicants(spark)))
    assert r["total_entries"] == 0 and r["q1_fall_2026_count"] == 0
    assert r["q2_pct_international"] == 0.0 and r["q5_pct_accepted_fall2026"] == 0.0
    assert r["q3_avg_gpa"] is None and r["q4_avg_gpa_american_fall2026"] is None
    assert r["q10_top_acceptance_programs"] == [] and r["q11_gpa_by_status"] == []


def test_summary_metrics(spark):
    assert one(analytics.summary_metrics(twelve_rows(spark))) == {
        "total_applicants": 12.0, "distinct_universities": 1.0, "distinct_programs": 1.0,
        "avg_gpa": 3.35, "pct_accepted": 50.0}
    assert one(analytics.summary_metrics(empty_applicants(spark))) == {
        "total_applicants": 0.0, "distinct_universities": 0.0, "distinct_programs": 0.0,
        "avg_gpa": None, "pct_accepted": None}


def test_range_filter_only_in_means(spark):
    t = twelve_rows(spark).limit(2).withColumn("status", F.lit("Accepted"))
    t = t.withColumn("gpa", F.when(F.col("result_id") == 2000, 3.0).otherwise(5.0))
    assert one(analytics.score_averages(t))["q3_avg_gpa"] == 3.0
    assert [r.avg_gpa for r in analytics.gpa_by_status(t).collect()] == [4.0]


def test_top_programs_needs_ten_rows(spark):
    base = twelve_rows(spark)
    nine = base.limit(9).withColumn("llm_generated_program", F.lit("Nine"))
    ten = base.limit(10).withColumn("llm_generated_program", F.lit("Ten"))
    assert [r.program for r in analytics.top_programs(nine.unionByName(ten)).collect()] == ["Ten"]


def test_half_up_rounding_on_exact_decimals(spark):
    t = twelve_rows(spark).limit(2).withColumn("gpa", F.when(F.col("result_id") == 2000, 3.28).otherwise(3.29))
    assert one(analytics.score_averages(t))["q3_avg_gpa"] == 3.29
