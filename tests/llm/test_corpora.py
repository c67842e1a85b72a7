"""Archives, mixtures, packed sequences and the pipeline over whole tables."""

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow.fs
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from admitlake.llm import mixing, packing, warc
from admitlake.session import new_job_dir


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"https://example.org/{i}", f"<p>{i % 50} é</p>" * (i % 9)) for i in range(300)]
    rows += [(400, None, None), (401, "a b\r\nc", ""), (None, "https://example.org/none", "<p>x</p>"), rows[5]]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_archive_round_trip(spark, pages):
    target = new_job_dir(spark, "archive")
    manifest = warc.write_archive(pages, target, shard_bytes=5000, file_bytes=4000)
    assert manifest.count() > 3
    found, given = warc.read_archive(spark, target).collect(), pages.collect()
    assert sorted((r.page_id or -1, r.payload_bytes, r.payload_digest) for r in found) == sorted(
        (r.page_id or -1, len((r.html or "").encode()), digest(r.html)) for r in given)
    first = {}
    for r in given:
        if r.page_id is not None:
            first[digest(r.html)] = min(first.get(digest(r.html), r.page_id), r.page_id)
    for r in found:
        if r.record_type == "response":
            assert r.page_id in (None, first.get(r.payload_digest)) and digest(r.payload.decode()) == r.payload_digest
        else:
            assert r.refers_to == first[r.payload_digest] and r.payload is None
    assert sum(r.record_type == "response" for r in found) == len({digest(r.html) for r in given})


def test_archives_of_equal_rows_are_equal(spark, pages):
    def files(df):
        target = new_job_dir(spark, "archive")
        names = [r.file for r in warc.write_archive(df, target, shard_bytes=5000, file_bytes=4000).collect()]
        fs, folder = pyarrow.fs.FileSystem.from_uri(target)
        return {n: fs.open_input_stream(f"{folder}/{n}", compression=None).read() for n in names}

    assert files(pages) == files(pages.repartition(7))


def test_archive_of_no_pages(spark, pages):
    target = new_job_dir(spark, "archive")
    assert warc.write_archive(pages.where("false"), target).count() == 0
    assert warc.read_archive(spark, target).count() == 0


def test_mix_meets_its_targets(docs, rows, no_docs):
    found = mixing.words_taken(docs, block=64).collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t))
    totals = {}
    for _, text, source in rows:
        totals[source] = totals.get(source, 0) + words(text)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(totals, key=lambda s: (s is None, s or "")))}
    share, full = 1.5 * sum(totals.values()), set()
    while True:
        rest = [s for s in totals if s not in full]
        level = (share - sum(2 * totals[s] for s in full)) / sum(weights[s] for s in rest)
        over = {s for s in rest if level * weights[s] > 2 * totals[s]}
        if not over:
            break
        full |= over
    wanted = sorted(round(2 * totals[s] if s in full else level * weights[s], 3) for s in totals)
    by_target = {}
    for r in found:
        assert r.taken <= 2 * r["size"]
        by_target[round(r.target, 3)] = by_target.get(round(r.target, 3), 0) + r.taken
    assert sorted(by_target) == wanted
    assert all(abs(t - n) <= 1 for t, n in by_target.items())
    assert sorted(map(str, found)) == sorted(map(str, mixing.words_taken(docs.repartition(3), block=64).collect()))
    assert mixing.words_taken(no_docs).count() == 0


def test_every_stretch_of_the_mix_has_the_weights(spark):
    targets = spark.createDataFrame([(0, 6000.0), (1, 3000.0), (2, 1000.0)], "source_no int, target double")
    slots = {r.slot: r.source_no for r in mixing.slot_schedule(targets, 1).collect()}
    for start in range(0, 9000, 500):
        stretch = [slots[i] for i in range(start, start + 500)]
        assert all(abs(stretch.count(s) - 500 * w) < 10 for s, w in ((0, 0.6), (1, 0.3), (2, 0.1)))


def test_packed_ids_are_the_tokenized_documents(docs, rows, no_docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack(docs, file).toPandas()
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids + [packing.END_ID] for i, t, _ in rows}
    for p in pieces.itertuples():
        key = None if np.isnan(p.doc_id) else int(p.doc_id)
        part = ids[key][p.start:p.start + p.length]
        assert list(p.ids) == part and p.doc_tokens == len(ids[key])
        assert p.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert pieces.length.sum() == sum(len(ids[i]) for i, _, _ in rows)
    filled = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all((s.offset == s.length.cumsum() - s.length).all() for _, s in filled)
    assert (filled.length.sum().iloc[:-1] == packing.WINDOW).all()
    assert packing.pack(no_docs, file).count() == 0


def test_pipeline_stages(spark, docs, no_docs):
    for table in (docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = corpus_pipeline.materialize(stage(spark, table, ""), "stage")
            assert table.columns == docs.columns, name
        corpus_pipeline.STAGES[-1][1](spark, table, "").count()


def test_pipeline_keeps_clean_documents(spark, docs):
    _, identify = corpus_pipeline.STAGES[0]
    kept = {r.doc_id for r in identify(spark, docs, "").collect()}
    assert set(range(240)) <= kept and not kept & {2000, 2001, 2002, 2003}


def test_documents_without_any_language_stay(spark, docs, rows):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, unlabelled, "")
    assert kept.columns == docs.columns and kept.where("lang is not null").count() == 0
    with_letters = [(i, t) for i, t, _ in rows if any(c.isalpha() for c in t)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(with_letters, key=str)
