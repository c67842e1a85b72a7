"""Writing and reading web archives (WARC 1.1) as sharded, rolled files.

The same rows give the same files.  Records are sorted by page number and cut
into shards of about equal size from a histogram of all pages; each shard is
written by one task, which starts a new file when the compressed size is
reached and makes every header and digest anew.  A task writes under names of
its own attempt.  Only the files that finished attempts report are then moved
to their final names and listed in the manifest, so lost or repeated attempts
leave nothing in the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlake.llm.tables import Batches, materialize
from admitlake.session import ship_package

# A shard is a two-hundredth of all payloads, but within these bounds.
SHARDS, LEAST_SHARD_BYTES, MOST_SHARD_BYTES = 200, 1 << 18, 1 << 30
FILE_BYTES = 1 << 30
# Bars of the histogram that shards are cut from.
BARS = 20_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str, refers_to: int | None = None,
           revisit: bool = False) -> bytes:
    """One record as a gzip member.  A revisit holds the HTTP headers alone,
    which still tell the length of the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = f"<urn:page:{'' if page_id is None else page_id}>"
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "") or name
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name, "WARC-Target-URI": target,
        "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{'' if refers_to is None else refers_to}>", "WARC-Profile": REVISIT}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a compressed archive."""
    plain = gzip.GzipFile(fileobj=stream)
    while plain.readline():
        fields = {}
        while line := plain.readline().strip():
            key, _, value = line.decode().partition(": ")
            fields[key] = value
        block = plain.read(int(fields["Content-Length"]))
        if f"sha1:{payload_digest(block)}" != fields["WARC-Block-Digest"]:
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        plain.read(4)
        yield fields, block


def _shards(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """(bar, shard): neighbouring bars of page numbers with about
    ``shard_bytes`` of payload share a shard."""
    bars = pages.groupBy("bar").agg(F.sum("bytes").alias("bytes"))
    # At most BARS + 2 rows.
    before = F.sum("bytes").over(Window.orderBy("bar").rowsBetween(Window.unboundedPreceding, -1))
    return bars.select("bar", F.floor(F.coalesce(before, F.lit(0)) / shard_bytes).cast("long").alias("shard"))


def write_archive(pages: DataFrame, target: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  shard_bytes: int | None = None, file_bytes: int = FILE_BYTES, least_revisit: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one record per row into the new folder ``target`` and returns
    the manifest (file, records, bytes), also kept in ``target/manifest``.

    Of equal payloads of at least ``least_revisit`` bytes the one with the
    least page number is a response and the others revisit it.  Null html is
    an empty payload, a null url is named after its page, and rows without a
    number come first.  Rows that repeat a number and payload revisit their
    own first record.  ``target`` is a path that all executors can write to.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.encode(pages[html_col], "UTF-8"), F.lit(b""))
    low, high = pages.agg(F.min(id_col), F.max(id_col)).first()
    bar = F.lit(0) if low is None else F.coalesce(
        F.floor((F.col("id") - low) / ((high - low) // BARS + 1)) + 1, F.lit(0))
    named = pages.select(pages[id_col].cast("long").alias("id"), pages[url_col].alias("url"), html.alias("html")).withColumn("bar", bar.cast("long"))
    measured = materialize(named.select("id", "bar", F.length("html").cast("long").alias("bytes"), F.sha1("html").alias("sha")), "page_digests")
    if shard_bytes is None:
        total = measured.agg(F.sum("bytes")).first()[0] or 0
        shard_bytes = min(max(total // SHARDS, LEAST_SHARD_BYTES), MOST_SHARD_BYTES)
    shards = _shards(measured, shard_bytes)

    repeated = measured.where(F.col("bytes") >= least_revisit).groupBy("sha").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # What a task must know of a page arrives just before the page itself.
    notes = measured.where(F.col("bytes") >= least_revisit).join(repeated, "sha").select(
        "bar", "id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("html"),
        "sha", "first").distinct()
    both = notes.union(named.select("bar", "id", F.lit(1), "url", "html", F.lit(None).cast("string"), F.lit(None).cast("long")))
    # At most BARS + 1 rows.
    dealt = both.join(F.broadcast(shards), "bar")
    n_shards = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    ordered = dealt.repartition(n_shards, "shard").sortWithinPartitions("shard", "id", "kind", "url", F.sha1("html"))

    def write(batches: Batches) -> Batches:
        fs, folder = pyarrow.fs.FileSystem.from_uri(target)
        attempt, out, done = uuid.uuid4().hex, None, []
        open_shard, rolled, page, known, written = None, 0, None, {}, set()

        def close():
            if out is not None:
                out.close()

        for batch in batches:
            for r in batch.to_pylist():
                if r["id"] != page:
                    page, known, written = r["id"], {}, set()
                if r["kind"] == 0:
                    known[r["sha"]] = r["first"]
                    continue
                sha = hashlib.sha1(r["html"])
                digest, first = base64.b32encode(sha.digest()).decode(), known.get(sha.hexdigest(), -1)
                revisit = sha.hexdigest() in known and (first != page or digest in written)
                written.add(digest)
                if out is None or r["shard"] != open_shard or done[-1]["bytes"] >= file_bytes:
                    close()
                    rolled = rolled + 1 if r["shard"] == open_shard else 0
                    open_shard = r["shard"]
                    name = f"pages-{open_shard:07d}-{rolled:04d}.warc.gz"
                    fs.create_dir(f"{folder}/attempts")
                    done.append({"file": name, "attempt": f"attempts/{attempt}-{name}", "records": 0, "bytes": 0})
                    out = fs.open_output_stream(f"{folder}/{done[-1]['attempt']}", compression=None)
                packed = record(page, r["url"], r["html"], digest, date, first, revisit)
                out.write(packed)
                done[-1]["records"] += 1
                done[-1]["bytes"] += len(packed)
        close()
        yield pa.RecordBatch.from_pylist(done, schema=pa.schema([
            ("file", pa.string()), ("attempt", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    finished = materialize(ordered.select("shard", "id", "kind", "url", "html", "sha", "first").mapInArrow(
        write, "file string, attempt string, records bigint, bytes bigint"), "written_files")

    def publish(batches: Batches) -> Batches:
        fs, folder = pyarrow.fs.FileSystem.from_uri(target)
        for batch in batches:
            for file, attempt in zip(batch.column("file").to_pylist(), batch.column("attempt").to_pylist(), strict=True):
                # A repeated task finds the file moved already.
                if fs.get_file_info(f"{folder}/{file}").type == pyarrow.fs.FileType.NotFound:
                    fs.move(f"{folder}/{attempt}", f"{folder}/{file}")
            yield batch.select(["file", "records", "bytes"])

    finished.mapInArrow(publish, "file string, records bigint, bytes bigint").write.parquet(f"{target}/manifest")
    return pages.sparkSession.read.parquet(f"{target}/manifest")


def read_archive(spark: SparkSession, target: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the files in the manifest: page_id, url,
    payload_bytes and payload_digest (both of the full payload), record_type,
    refers_to, and the payload unless it is a revisit or not wanted."""

    def read(batches: Batches) -> Batches:
        fs, folder = pyarrow.fs.FileSystem.from_uri(target)
        page = lambda name: int(name[10:-1]) if name and name != "<urn:page:>" else None
        for batch in batches:
            for file in batch.column("file").to_pylist():
                with fs.open_input_stream(f"{folder}/{file}", compression=None) as stream:
                    rows, held = [], 0
                    for fields, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        rows.append({
                            "page_id": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
                            "payload_bytes": int(http.rpartition(b": ")[2]),
                            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To")),
                            "payload": payload if with_payload and fields["WARC-Type"] == "response" else None})
                        held += len(block)
                        if held > 32 << 20 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=ROW)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=ROW)

    manifest = spark.read.parquet(f"{target}/manifest").select("file")
    read_back = manifest.repartition(max(1, manifest.count())).mapInArrow(
        read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint, payload binary")
    return read_back if with_payload else read_back.drop("payload")


ROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                 ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
