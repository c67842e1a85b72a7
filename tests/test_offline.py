"""Offline runs into the applicants table, and reports on posted decisions."""

import datetime as dt
import json
import os
import re

import pytest

from admitlake.operators import decisions
from admitlake.operators.conform import to_applicants
from admitlake.plans.pipeline_jobs import name_list
from tests.fixture_rows import landed, records
from tests.test_loading import warehouse

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]


def last_date(text, added):
    words = re.sub(r"\s+", " ", text or "").strip().lower().split(" ")
    if added is None or len(words) != 2:
        return None
    day, name = words if words[0].isdigit() else words[::-1]
    month = next((m + 1 for m, full in enumerate(MONTHS) if name in (full, full[:3])), None)
    if not re.fullmatch("[0-9]{1,2}", day) or month is None:
        return None
    for year in range(added.year, added.year - 9, -1):
        try:
            date = dt.date(year, month, int(day))
        except ValueError:
            continue
        if date <= added:
            return date
    return None


def test_decision_dates_get_their_true_year(spark):
    texts = ["3 Mar", "March 03", " mar\t3 ", "29 Feb", "feb 29", "30 Feb", "31 december", "Jan 1", "1 Foo", "2026", "3 Mar 2026", "",
             None, "0 May", "3Mar", "Mar 3 x"]
    days = [dt.date(2026, 3, 3), dt.date(2026, 3, 2), dt.date(2024, 2, 28), dt.date(1904, 1, 1), None]
    pairs = [(t, a) for t in texts for a in days]
    df = spark.createDataFrame(pairs, "t string, a date")
    got = df.select("t", "a", decisions.last_date_before(df["t"], df["a"])).collect()
    assert [tuple(r) for r in got] == [(t, a, last_date(t, a)) for t, a in pairs]


def test_history_of_a_status_that_comes_back(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    posts = ["Waitlisted", "Waitlisted", "", None, "Accepted", "Waitlisted"]
    rows = [landed(n + 1, "u/1", landed_at=day(n + 1), status=s) for n, s in enumerate(posts)]
    rows += [rows[1], landed(9, "u/2", landed_at=day(9), status="Waitlisted"), landed(10, None), landed(11, "")]
    got = sorted(map(tuple, decisions.decision_history(records(spark, rows[::-1])).collect()))
    assert got == [("u/1", 1, "Waitlisted", 2, day(1), day(3)), ("u/1", 2, None, 2, day(3), day(5)),
                   ("u/1", 3, "Accepted", 1, day(5), day(6)), ("u/1", 4, "Waitlisted", 1, day(6), None),
                   ("u/2", 1, "Waitlisted", 1, day(9), None)]
    assert decisions.decision_history(records(spark, [])).count() == 0
