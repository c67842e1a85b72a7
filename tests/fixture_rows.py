"""Small hand-built tables shared by the tests."""

from __future__ import annotations

import datetime as dt

from admitlake.schemas import APPLICANTS


def twelve_rows(spark):
    """Twelve standardized applicants, ids 2000..2011: even ids Accepted and
    American, odd ids International and Waitlisted when divisible by 3, else
    Rejected; gpa 3.0 + 0.2 * (i mod 5)."""
    rows = []
    for i in range(2000, 2012):
        if i % 2 == 0:
            status, origin = "Accepted", "American"
        else:
            status, origin = ("Waitlisted" if i % 3 == 0 else "Rejected"), "International"
        rows.append((i - 1999, i, "Computer Science", None, dt.date(2026, 6, 2),
                     f"https://example.org/result/{i}", status, "Fall 2026", origin,
                     round(3.0 + 0.2 * (i % 5), 10), 320.0, 160.0, 4.5, "Masters",
                     "Computer Science", "Johns Hopkins University"))
    return spark.createDataFrame(rows, APPLICANTS)


def empty_applicants(spark):
    return spark.createDataFrame([], APPLICANTS)


RECORD_COLS = ("landing_id long, source_file string, landed_at timestamp_ntz, university string, "
               "program string, raw_program string, degree string, status string, notification_date string, "
               "date_added string, semester string, year string, student_type string, url string, "
               "comments string, gpa string, gre string, gre_v string, gre_aw string")


def landed(landing_id, url, source_file="f1", landed_at=None, status="Accepted", program="CS",
           university="MIT", gpa="3.5"):
    return (landing_id, source_file, landed_at or dt.datetime(2026, 1, 1), university, program,
            f"{program} PhD", "PhD", status, "", "Jun 02, 2026", "Fall", "2026", "American", url, "",
            gpa, "320", "160", "4.5")


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_COLS)
