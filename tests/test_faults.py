"""Cases in which rows or values were once lost."""

import importlib.util

import pytest
from pyspark.sql import functions as F

from admitlake.functions.robots import RobotsCache
from admitlake.operators import loading, ordering
from admitlake.operators.conform import to_applicants
from admitlake.plans import pipeline_jobs
from tests.fixture_rows import landed, records


def test_positions_of_many_wide_rows(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("k"), "id", F.repeat(F.lit("x"), 40).alias("wide"))
    numbered = ordering.with_sequence(rows, ["k"], partitions=20)
    n, distinct, low, high = numbered.agg(F.count("*"), F.countDistinct("seq"), F.min("seq"), F.max("seq")).first()
    assert (n, distinct, low, high) == (300_000, 300_000, 1, 300_000)
    assert ordering.first_n(rows, ["k"], 250_000).count() == 250_000


def test_fractional_crawl_delay():
    rules = "User-agent: *\nCrawl-delay: 0.5\nDisallow: /a\n\nUser-agent: slow\nCrawl-delay: 12\n"
    assert RobotsCache().verdict(rules, "*", "https://example.org/a") == (False, 0.5)
    assert RobotsCache().verdict(rules, "slow", "https://example.org/a") == (True, 12.0)


def test_jobs_without_their_tables(spark, tmp_path):
    assert pipeline_jobs.scan_vocabulary(spark, str(tmp_path)).count() == 0
    assert pipeline_jobs.bulk_load(spark, str(tmp_path)).first().total_rows == 0


def test_a_batch_may_keep_rows_that_share_its_last_id(spark):
    rows = to_applicants(records(spark, [landed(n, url) for n, url in [
        (1, "a/7"), (2, "a/5"), (3, "b/7"), (4, "a/9"), (5, None)]]), keep=("landing_id",))
    picked = lambda **how: [(r.seq, r.landing_id) for r in loading.select_next_batch(
        rows, 0, 2, **how).orderBy("seq").collect()]
    assert picked() == [(1, 2), (2, 1)]
    assert picked(with_ties=True) == [(1, 2), (2, 1), (3, 3)]
    assert loading.select_next_batch(rows, 9, 2, with_ties=True).count() == 0
