"""Row-level rules on small hand-built rows, odd ones included."""

import datetime as dt
import difflib

import pytest
from pyspark.sql import functions as F

from admitlake.functions.dates import parse_listing_date
from admitlake.functions.numbers import parse_score
from admitlake.functions.text import clean_text, title_case
from admitlake.functions.urls import result_id_from_url
from admitlake.operators.conform import term_of


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    got = one_col(spark, ["&lt;b&gt;A&lt;/b&gt;B", "a < b", "N/A", "   ", None, "x \t y ", "Caf&eacute;"],
                  clean_text)
    assert got == ["A B", "a < b", "N/A", None, None, "x y", "Café"]


def test_parse_score(spark):
    got = one_col(spark, ["3.85", "1e2", "GPA 3.88", "3.5f", " 4 ", "", None, "N/A", "0x1p3", "-0.5", "1_000"],
                  parse_score)
    assert got == [3.85, 100.0, None, None, 4.0, None, None, None, None, -0.5, None]


def test_parse_listing_date(spark):
    got = one_col(spark, ["Jun 02, 2026", "January 15, 2025", "jun 2, 2026", "Feb 30, 2026",
                          "Added on March 31, 2024", "", None, "not a date", "Sept 3, 2025", "Jun  02,  2026"],
                  parse_listing_date)
    assert got == [dt.date(2026, 6, 2), dt.date(2025, 1, 15), dt.date(2026, 6, 2), None, None, None, None,
                   None, None, dt.date(2026, 6, 2)]


def test_result_id(spark):
    got = one_col(spark, ["/result/1020294", None, "no-digits-here", "/result/123?p=2", "/result/123/",
                          "/r/99999999999999999999"], result_id_from_url)
    assert got == [1020294, None, None, 2, 123, None]


def test_term(spark):
    df = spark.createDataFrame([("Fall", "2026"), ("", ""), (None, "2026"), ("Spring", None), (" ", "")],
                               "s string, y string")
    assert [r[0] for r in df.select(term_of(F.col("s"), F.col("y"))).collect()] == [
        "Fall 2026", None, "2026", "Spring", None]


def test_title_case_matches_python(spark):
    samples = ["king's college", "urbana-champaign", "UNIVERSITY OF X", "3rd year", "mcgill university", ""]
    assert one_col(spark, samples, title_case) == [s.title() for s in samples]
