"""Draining the backlog, batch cuts, table parts, filled-in names, comparison
of landed and stored rows, and the landing folder as a stream."""

import datetime as dt
import os

import duckdb
import pytest

from admitlake.operators import loading
from admitlake.operators.ordering import with_batches
from admitlake.plans import load_jobs, pipeline_jobs, upkeep_jobs
from admitlake.session import new_job_dir
from tests.fixture_rows import landed, records
from tests.test_loading import NOW, warehouse

FOLDERS = ["sf0.001", "odd"]


def cuts_by_hand(amounts, size):
    out, number, fill = [], 1, 0
    for amount in amounts:
        out.append(number)
        fill += amount
        if fill >= size:
            number, fill = number + 1, 0
    return out


@pytest.mark.parametrize("size", [1, 7, 50, 5000])
def test_batches_are_cut_as_one_after_another(spark, size):
    amounts = [1 + (i * 7919) % 5 * (i % 11 == 0) for i in range(2000)]
    rows = [(i * 3, a) for i, a in enumerate(amounts)]
    got = with_batches(spark.createDataFrame(rows[::-1], "k long, n long"), "k", "n", size).orderBy("k").collect()
    assert [tuple(r) for r in got] == [(*r, b) for r, b in zip(rows, cuts_by_hand(amounts, size))]


def increments_until_done(spark, recs, table, marks, batch):
    out = []
    while True:
        row = load_jobs.ingest_increment(spark, recs, table, marks, batch=batch, now=NOW, with_ties=True).first()
        if not row.inserted:
            return out
        out.append((len(out) + 1, row.since, row.watermark, row.inserted, row.new_rows))


def test_catch_up_equals_single_increments(spark):
    ids = [5, 5, 5, 6, 7, 7, 8, 9, 9, 9, 9, 10, 12, 13]
    recs = records(spark, [landed(i, f"https://example.org/result/{n}") for i, n in enumerate(ids)]
                   + [landed(50, None), landed(51, ""), landed(52, "https://example.org/x/9")])
    one, other = warehouse(spark), warehouse(spark)
    got = sorted(tuple(r) for r in load_jobs.catch_up(spark, recs, one[0], one[1], batch=4, now=NOW).collect())
    assert got == increments_until_done(spark, recs, other[0], other[1], 4)
    urls = lambda table: sorted(r.url for r in table.read().collect())
    assert urls(one[0]) == urls(other[0])
    assert load_jobs.catch_up(spark, recs, one[0], one[1], batch=4, now=NOW).count() == 0
    assert loading.read_marks(spark, one[1].read(), ["results_feed"]).first().last_seen == 13


@pytest.mark.parametrize("folder", FOLDERS)
def test_catch_up_takes_every_record_above_the_mark(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = sorted(tuple(r) for r in upkeep_jobs.catch_up_ingest(spark, d, batch=100).collect())
    mark = loading.read_marks(spark, spark.read.parquet(f"{d}/ingest_marks.parquet"), ["results_feed"]).first().last_seen
    from admitlake.operators.conform import to_applicants

    above = to_applicants(pipeline_jobs.landed_records(spark, d)).where(f"result_id > {mark}").count()
    assert sum(r[3] for r in rows) == above
    assert [r[1] for r in rows] == [mark, *(r[2] for r in rows[:-1])]
    assert all(r[3] >= 100 for r in rows[:-1]) and [r[0] for r in rows] == list(range(1, len(rows) + 1))


def test_merging_small_batches_keeps_rows_and_replays(spark):
    from admitlake.operators.conform import to_applicants

    table, _, _ = warehouse(spark)
    for k in range(4):
        load_jobs.insert_batch(table, to_applicants(records(spark, [landed(k, f"u/{k}"), landed(9, None)])), f"b{k}", ["landing_id"])
    before = sorted(map(tuple, table.read().collect()), key=str)
    assert table.merge_small_batches() == 4 and len(table.parts()) == 1
    assert sorted(map(tuple, table.read().collect()), key=str) == before
    assert table.merge_small_batches() == 0
    load_jobs.insert_batch(table, to_applicants(records(spark, [landed(1, "u/1"), landed(5, "u/new")])), "b1", ["landing_id"])
    assert table.read().count() == len(before)  # b1 was loaded before the merge
    assert load_jobs.insert_batch(table, to_applicants(records(spark, [landed(1, "u/1"), landed(5, "u/new")])), "c", ["landing_id"]) == 1


def test_a_rewrite_that_was_cut_off_changes_nothing(spark):
    from admitlake.operators.conform import to_applicants

    table, _, _ = warehouse(spark)
    load_jobs.insert_batch(table, to_applicants(records(spark, [landed(1, "u/1")])), "a", ["landing_id"])
    spark.createDataFrame([("batch=a",)], "part string").write.parquet(f"{table.data}/replaces=cut")
    assert table.read().count() == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_compact_applicants_equals_the_table_before(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = upkeep_jobs.compact_applicants(spark, d, increments=1)
    _, table, marks, _ = pipeline_jobs.warehouse(spark, d, "plain")
    load_jobs.catch_up(spark, pipeline_jobs.landed_records(spark, d), table, marks)
    rows = lambda df: sorted(map(tuple, df.drop("p_id").collect()), key=str)
    assert rows(got) == rows(table.read())


@pytest.mark.parametrize("folder", FOLDERS)
def test_names_are_filled_in_once(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    _, table, _, _ = pipeline_jobs.warehouse(spark, d, "fill")
    recs = pipeline_jobs.landed_records(spark, d)
    args = (recs, pipeline_jobs.name_list(spark, d, "program_names"), pipeline_jobs.name_list(spark, d, "university_names"),
            spark.read.parquet(f"{d}/model_replies.parquet"))
    before = {r.p_id: r.asDict() for r in table.read().collect()}
    assert upkeep_jobs.fill_names(table, *args) > 0
    after = {r.p_id: r.asDict() for r in table.read().collect()}
    first = {}
    for r in sorted(pipeline_jobs.standardize_records(spark, d).join(recs.select("landing_id", "url").distinct(), "landing_id").collect(),
                    key=lambda r: r.landing_id):
        first.setdefault(r.url, (r.llm_generated_program, r.llm_generated_university))
    assert before.keys() == after.keys()
    landed_rows = 0
    for p_id, old in before.items():
        new = after[p_id]
        assert {k: v for k, v in new.items() if k not in upkeep_jobs.NAMES} == {k: v for k, v in old.items() if k not in upkeep_jobs.NAMES}
        for i, c in enumerate(upkeep_jobs.NAMES):
            if old[c]:
                assert new[c] == old[c]
            elif old["url"] is not None and old["url"] in first:
                assert new[c] == (first[old["url"]][i] or None)
                landed_rows += 1
            else:
                assert new[c] != ""
    assert landed_rows > 0
    assert upkeep_jobs.fill_names(table, *args) == 0


def test_reconcile_has_all_five_states(spark):
    recs = records(spark, [
        landed(1, "r/1"), landed(2, "r/2", status="Waitlisted"), landed(3, "r/2", status="Accepted"), landed(4, "r/3", status="Rejected"),
        landed(5, "r/50"), landed(6, "r/4"), landed(7, "r/x"), landed(8, None), landed(9, ""), landed(10, "r/6", status="")])
    table, _, _ = warehouse(spark)
    from admitlake.operators.conform import to_applicants

    stored = records(spark, [landed(1, "r/1"), landed(2, "r/2"), landed(3, "r/3"), landed(4, "r/9"), landed(5, None), landed(6, "r/6", status="")])
    load_jobs.insert_batch(table, to_applicants(stored), "a", ["landing_id"])
    got = {r.url: tuple(r)[1:] for r in upkeep_jobs.reconcile(recs, table.read(), 10).collect()}
    assert got == {
        "r/1": ("stored", "Accepted", "Accepted"), "r/2": ("stored", "Accepted", "Accepted"), "r/3": ("corrected", "Rejected", "Accepted"),
        "r/50": ("pending", "Accepted", None), "r/4": ("missed", "Accepted", None), "r/x": ("missed", "Accepted", None),
        "r/9": ("stored_only", None, "Accepted"), "r/6": ("stored", None, None)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconcile_equals_its_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    db = duckdb.connect()
    for name in ("result_records", "applicants", "ingest_marks"):
        db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{d}/{name}.parquet'")
    want = sorted(db.execute(upkeep_jobs.RECONCILE_SQL).fetchall(), key=str)
    assert sorted((tuple(r) for r in upkeep_jobs.reconcile_applicants(spark, d).collect()), key=str) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_dashboard_shows_the_summary_from_before_the_ingest(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    row = upkeep_jobs.dashboard_report(spark, d).first()
    added = pipeline_jobs.ingest_increment(spark, d).first().new_rows
    assert row.total_entries - row.summary["total_applicants"] == added
    assert isinstance(row.summary_updated, dt.datetime) and len(row.q11_gpa_by_status) <= 5


@pytest.mark.parametrize("job", [pipeline_jobs.write_json_records, pipeline_jobs.clean_records])
def test_written_files_are_in_order(spark, data_root, tmp_path, monkeypatch, job):
    monkeypatch.setattr(pipeline_jobs, "new_job_dir", lambda *_: str(tmp_path))
    job(spark, os.path.join(data_root, "sf0.01"))
    import glob
    import json

    seqs = [json.loads(line)["seq"] for f in sorted(glob.glob(f"{tmp_path}/*/part-*")) for line in open(f)]
    assert seqs == list(range(1, len(seqs) + 1)) and len(seqs) > 1000
