"""JSON readers and writers, staging and profiles, on files the tests write."""

import datetime as dt

import pytest

from admitlake.operators import analytics
from tests.fixture_rows import records, twelve_rows


def write_files(spark, root, files):
    spark.createDataFrame(files, "source_file string, value string").repartition(2).write.partitionBy(
        "source_file").text(root)


def test_questions_stay_in_the_jvm(spark):
    plan = analytics.analysis_report(twelve_rows(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
