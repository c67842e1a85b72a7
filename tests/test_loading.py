"""Insert-if-absent, bulk and incremental loads, marks and the stored summary."""

import datetime as dt
import os

import pytest

from admitlake.operators import loading
from admitlake.operators.conform import to_applicants
from admitlake.plans import load_jobs
from admitlake.plans.store import ApplicantsTable, VersionedTable
from admitlake.schemas import ANALYSIS_SUMMARY, INGEST_MARKS
from admitlake.session import new_job_dir
from tests.fixture_rows import landed, records

NOW = dt.datetime(2026, 7, 1, 12, 0, 0)


def warehouse(spark):
    root = new_job_dir(spark, "test")
    return (ApplicantsTable(spark, f"{root}/applicants"), VersionedTable(spark, f"{root}/marks", INGEST_MARKS),
            VersionedTable(spark, f"{root}/summary", ANALYSIS_SUMMARY))


def twelve_records(spark):
    return records(spark, [landed(i - 1999, f"https://example.org/result/{i}") for i in range(2000, 2012)])


def test_insert_twice_adds_only_null_urls(spark):
    table, _, _ = warehouse(spark)
    batch = to_applicants(records(spark, [
        landed(1, "https://example.org/result/1"), landed(2, None), landed(3, None),
        landed(4, "https://example.org/result/1", status="Rejected"), landed(5, ""),
    ]))
    assert load_jobs.insert_batch(table, batch, "a", ["landing_id"]) == 4
    assert load_jobs.insert_batch(table, batch, "b", ["landing_id"]) == 3
    rows = table.read().collect()
    assert len(rows) == 7
    assert [r.status for r in rows if r.url == "https://example.org/result/1"] == ["Accepted"]
    assert len({r.p_id for r in rows}) == 7


def test_replayed_batch_is_not_added_twice(spark):
    table, _, _ = warehouse(spark)
    batch = to_applicants(records(spark, [landed(1, "u/1"), landed(2, None)]))
    load_jobs.insert_batch(table, batch, "same", ["landing_id"])
    load_jobs.insert_batch(table, batch, "same", ["landing_id"])
    assert table.read().count() == 2


def test_unfinished_batch_folder_is_ignored(spark):
    import os

    import pandas as pd

    table, _, _ = warehouse(spark)
    # A folder left by a write that stopped before committing (no _SUCCESS).
    partial = f"{table.data}/batch=cut.attempt0".replace("file:", "")
    os.makedirs(partial)
    pd.DataFrame({"p_id": [99]}).to_parquet(os.path.join(partial, "part-0.parquet"))
    assert table.read().count() == 0
    batch = to_applicants(records(spark, [landed(1, "u/1")]))
    assert load_jobs.insert_batch(table, batch, "cut", ["landing_id"]) == 1
    assert table.read().count() == 1


def test_bulk_load_limit_then_all(spark):
    table, marks, _ = warehouse(spark)
    out = load_jobs.bulk_load(spark, twelve_records(spark), table, marks, limit=5, now=NOW).first()
    assert (out.total_rows, out.watermark) == (5, 2004)
    out = load_jobs.bulk_load(spark, twelve_records(spark), table, marks, now=NOW).first()
    assert (out.total_rows, out.watermark) == (12, 2011)


def test_bulk_load_empty(spark):
    table, marks, _ = warehouse(spark)
    out = load_jobs.bulk_load(spark, records(spark, []), table, marks, now=NOW).first()
    assert (out.total_rows, out.watermark) == (0, 0)


def test_marks_never_move_back(spark):
    _, marks, _ = warehouse(spark)
    def read():
        return loading.read_marks(spark, marks.read(), ["results_feed"]).first().last_seen
    assert read() == 0
    for proposed, expected in [(500, 500), (100, 500)]:
        prop = spark.createDataFrame([("results_feed", proposed)], "source string, last_seen long")
        marks.write(loading.advance_marks(marks.read(), prop, NOW))
        assert read() == expected
    assert marks.read().first().updated_at == NOW


def test_select_next_batch(spark):
    conformed = to_applicants(twelve_records(spark))
    got = [r.result_id for r in loading.select_next_batch(conformed, 2008).collect()]
    assert got == [2009, 2010, 2011]


def test_ingest_increment(spark):
    table, marks, _ = warehouse(spark)
    out = load_jobs.ingest_increment(spark, twelve_records(spark), table, marks, batch=4, now=NOW).first()
    assert (out.inserted, out.new_rows, out.since, out.watermark) == (4, 4, 0, 2003)
    out = load_jobs.ingest_increment(spark, twelve_records(spark), table, marks, since=9999, now=NOW).first()
    assert (out.inserted, out.since, out.watermark) == (0, 9999, 9999)


def test_summary_refresh_and_read(spark):
    table, _, summary = warehouse(spark)
    before = loading.summary_map(summary.read()).first()
    assert before.metrics == {} and before.updated_at is None
    stored = twelve_records(spark)
    load_jobs.insert_batch(table, to_applicants(stored), "x", ["landing_id"])
    rows = load_jobs.refresh_summary(table.read(), summary, NOW).collect()
    assert len(rows) == 5
    after = loading.summary_map(summary.read()).first()
    assert after.metrics["total_applicants"] == 12.0 and after.updated_at == NOW


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_pages_adds_new_crawled_entries_unstandardized(spark, data_root, folder):
    from admitlake.plans import pipeline_jobs

    d = os.path.join(data_root, folder)
    stored_rows = spark.read.parquet(os.path.join(d, "applicants.parquet")).collect()
    stored = {r.p_id: tuple(r) for r in stored_rows}
    after = pipeline_jobs.ingest_pages(spark, d).collect()
    by_id = {r.p_id: r for r in after}
    assert all(tuple(by_id[p]) == row for p, row in stored.items())
    added = [r for r in after if r.p_id not in stored]
    crawled = pipeline_jobs.crawl_to_records(spark, d, 1000).collect()
    stored_urls = {r.url for r in stored_rows}
    new_urls = {r.url for r in crawled if r.url not in (None, "") and r.url not in stored_urls}
    assert len(crawled) <= 1000
    assert sorted(r.url for r in added if r.url is not None) == sorted(new_urls)
    assert sum(r.url is None for r in added) == sum(r.url in (None, "") for r in crawled)
    assert all(r.llm_generated_program is None and r.llm_generated_university is None for r in added)


def test_refresh_compresses_what_its_stages_write(spark, data_root):
    from admitlake.plans import pipeline_jobs
    from admitlake.session import shared_work_root
    from admitlake.sources.tables import list_dir

    pipeline_jobs.refresh_applicants_from_records(spark, f"{data_root}/sf0.001")
    runs = f"{shared_work_root(spark)}/admitlake/refresh_applicants"
    for stage in ("clean", "standardized"):
        files = [n for n in list_dir(spark, f"{runs}/{list_dir(spark, runs)[-1]}/{stage}") if n.startswith("part-")]
        assert files and all(n.endswith(".json.gz") for n in files)
