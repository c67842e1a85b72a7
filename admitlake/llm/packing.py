"""Packing documents into sequences that all hold the same mixture.

Every source is a queue of documents.  The queues are served by deficit round
robin: in each round a queue's credit grows by its share of a window, and it
sends the next segment once the credit covers it; what is left is carried
over.  A segment that ends ``e`` tokens into its queue is therefore sent in
round ``ceil(e / credit per round)``, whatever came before, so the rounds of
all windows are computed at once from running totals, and no deficit is lost
between windows or partitions.  The segments in that order are laid end to
end and cut at the window edges: only the last sequence needs padding.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.llm.tables import Batches, add_total_before, keep_columns, materialize, texts_of
from admitlake.session import ship_package

WINDOW = 4096
# A document is sent in segments of at most so many tokens, so that one long
# document does not fill windows alone.
SEGMENT = 1024
END_ID = 2
# Words whose ids a worker remembers; beyond it starts anew.
REMEMBERED = 1_500_000


class WordTokenizer:
    """Token ids of texts for a tokenizer that drops white space.

    Such a tokenizer never joins characters of two words, so a text's ids are
    its words' ids in turn, and each distinct word is encoded once.  It also
    lower-cases, so words are remembered in ASCII lower case, without the full
    stop or comma behind a letter, which is a token of its own.  Texts that
    may hold a special token are encoded whole.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(file)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, self.type).tobytes() for e in encoded]

    def _learn(self, words: set[bytes]) -> None:
        marks = {m: self._encode([m.decode()])[0] for m in (b".", b",")}
        ends = {w: w[-1:] for w in words if w[-1:] in marks and w[-2:-1].isalpha()}
        stems = list({w[:-1] if w in ends else w for w in words} - self.known.keys())
        self.known.update(zip(stems, self._encode([s.decode() for s in stems]), strict=True))
        self.known.update((w, self.known[w[:-1]] + marks[m]) for w, m in ends.items())

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed little-endian numbers."""
        raw = [t.encode() for t in texts]
        whole = [any(s in r for s in self.special) for r in raw]
        # White space beyond ASCII also divides words; such texts go word by word all the same.
        words = [[] if w else r.lower().split() for r, w in zip(raw, whole, strict=True)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*words) - self.known.keys()
        if new:
            self._learn(new)
        known = self.known
        return [self._encode([t])[0] if w else b"".join([known[x] for x in ws])
                for t, w, ws in zip(texts, whole, words, strict=True)]


@lru_cache(maxsize=2)
def _tokenizer(file: str) -> WordTokenizer:
    return WordTokenizer(file)


def tokenize(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(id, source, ids, n) from (id, source, text): packed ids with the end
    id behind them, and their number."""

    def encode(batches: Batches) -> Batches:
        tokenizer = _tokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        end = np.array([END_ID], tokenizer.type).tobytes()
        for batch in batches:
            texts = texts_of(batch, "text")
            for at in range(0, len(texts), 1000):
                ids = [i + end for i in tokenizer.ids(texts[at:at + 1000])]
                yield keep_columns(batch.slice(at, 1000), ["id", "source"], {
                    "ids": pa.array(ids, pa.binary()),
                    "n": pa.array([len(i) // tokenizer.type.itemsize for i in ids], pa.int64())})

    return docs.mapInArrow(encode, f"id {docs.schema['id'].dataType.simpleString()}, source string, ids binary, n bigint")


def lay_out(lengths: DataFrame, window: int = WINDOW, segment: int = SEGMENT, buckets: int = 1024) -> DataFrame:
    """(row, start, length, sequence_id, offset) from (row, source, n)."""
    per_source = lengths.groupBy("source").agg(F.sum("n").alias("source_n"))
    total = per_source.agg(F.sum("source_n")).first()[0] or 1
    queued = lengths.withColumn("shuffle", F.xxhash64("row")).withColumn("bucket", F.pmod("shuffle", F.lit(buckets)))
    placed = add_total_before(queued, ["source"], "bucket", ["shuffle", "row"], "n", "at").join(
        per_source.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    segments = placed.select("row", "source", "at", "source_n", "n", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("n") - 1, F.lit(segment).cast("long"))).alias("start")).withColumn(
        "length", F.least(F.lit(segment), F.col("n") - F.col("start")))
    sent = (F.col("at") + F.col("start") + F.col("length")) / F.col("source_n")
    rounds = segments.withColumn("round", F.ceil(sent * (total / window))).withColumn(
        "run", F.floor(F.col("round") / 64)).withColumn("all", F.lit(0))
    ordered = add_total_before(rounds, ["all"], "run", ["round", "source", "at", "start"], "length", "place")
    cut = ordered.withColumn("sequence_id", F.explode(F.sequence(
        F.floor(F.col("place") / window), F.floor((F.col("place") + F.col("length") - 1) / window))))
    begin = F.greatest("place", F.col("sequence_id") * window)
    end = F.least(F.col("place") + F.col("length"), (F.col("sequence_id") + 1) * window)
    return cut.select("row", (F.col("start") + begin - F.col("place")).alias("start"), (end - begin).alias("length"),
                      "sequence_id", (begin % window).alias("offset"))


def pack(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", window: int = WINDOW, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence: id, start (the
    document's ids before it), length, ids_crc32 (of the ids as little-endian
    32-bit numbers), doc_tokens, sequence_id, offset, and the ids themselves
    if ``with_ids``.

    Every document ends with an end id, so a null or empty text is that one
    id.  Rows without a source form a queue of their own, and repeated rows
    are packed each for itself.
    """
    ship_package(docs.sparkSession)
    named = docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"), docs[text_col].alias("text"))
    # The written rows keep their numbers, which tell repeated ids apart.
    tokens = materialize(tokenize(named, tokenizer_file).withColumn("row", F.monotonically_increasing_id()), "tokens")
    pieces = lay_out(tokens.select("row", F.coalesce("source", F.lit("")).alias("source"), "n"), window)
    per_row = pieces.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "length", "sequence_id", "offset"))).alias("pieces"))

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                                    "offset", "ids")}
            for doc, packed, n, cuts in zip(*(batch.column(c).to_pylist() for c in ("id", "ids", "n", "pieces")),
                                            strict=True):
                ids = np.frombuffer(packed, f"<u{len(packed) // n}").astype("<u4")
                for p in cuts:
                    piece = ids[p["start"]:p["start"] + p["length"]]
                    for c, v in zip(out, (doc, p["start"], p["length"], zlib.crc32(piece), n, p["sequence_id"],
                                          p["offset"], piece.view("<i4")), strict=True):
                        out[c].append(v)
            if not with_ids:
                del out["ids"]
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    numbers = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    id_type = docs.schema[id_col].dataType.simpleString()
    joined = tokens.join(per_row, "row").select("id", "ids", "n", "pieces")
    arrow = pa.schema([("id", ARROW_IDS[id_type]), *((c, pa.int64()) for c in numbers),
                       *([("ids", pa.list_(pa.int32()))] if with_ids else [])])
    return joined.mapInArrow(cut, f"id {id_type}, " + ", ".join(f"`{c}` bigint" for c in numbers) + (
        ", ids array<int>" if with_ids else "")).withColumnRenamed("id", id_col)


ARROW_IDS = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
