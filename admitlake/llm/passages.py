"""Finding passages that documents share, word for word or with small changes.

Two kinds of keys are taken from each text.  Runs of eight words are sampled so
that any equal stretch of 23 words holds a sampled run in both documents
(winnowing).  Links are pairs of three-word runs up to 48 words apart, about one
for each word; passages with a fifth of their words changed still share several,
and a document that holds only a part of a passage lacks the links that reach
beyond that part, so it does not hide the later holders of the whole.

Most keys occur in one document only.  They are found by short fingerprints:
each chunk of texts sends those of its keys, packed and sorted, to the buckets
that compare them and gets back which ones other chunks have, too.  Only these
keys are then joined.  A text that repeats an earlier one is told by a hash of
all its words and joined by that alone.

A key that several documents hold is matched with the first of them, so a
passage in a million documents gives a million matches, not their square.
Matches in the same order in both texts are chained, at a cost for the words
left out between them; the best chain up to each match is the best one in a
Fenwick tree.  The two sides of a chain are then aligned word by word, which
tells how alike they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.llm.tables import Batches, keep_columns, materialize, texts_of
from admitlake.session import ship_package, spread_rows

RUN, WINDOW = 8, 16
END, SPAN = 3, 46  # words at each end of a link, and the distance that its ends stay below
GAP = RUN + WINDOW  # most words between two matches of one chain
GAP_COST = 0.1  # per word left out on either side
WORTH = 5  # of a match besides its words, so that it outweighs a gap
MARGIN = 48  # words around a chain into which a passage may reach
CHUNK_DOCS, CHUNK_WORDS = 1 << 13, 400_000  # a chunk is closed at either; a longer text is a chunk by itself
BUCKET_KEYS = 1 << 21  # about as many keys are compared by one task at a time
PRINT_BITS = 30  # of a fingerprint inside its bucket: about one key in 500 is taken for another one
# Words left out on each side where two texts go on alike after a change.
STEPS = [(1, 1), (1, 0), (0, 1), (2, 2), (2, 0), (0, 2)]
MIX, MIX_RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _hashed_runs(words: np.ndarray, length: int) -> np.ndarray:
    runs = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for k in range(length):
        runs = (runs ^ (runs >> np.uint64(29)) ^ words[k:len(runs) + k]) * MIX
    return runs


def keys_of(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, distance of the ends and hash of each sampled run and link
    of texts laid end to end, in order.  No key reaches over an end."""
    end_of = np.repeat(ends, np.diff(ends, prepend=0))
    found = []
    if len(words) >= RUN + WINDOW - 1:  # runs that are least in some window
        runs = _hashed_runs(words, RUN)
        least = np.lib.stride_tricks.sliding_window_view(runs, WINDOW).argmin(1)
        start = np.arange(len(least))
        at = np.unique((start + least)[start + RUN + WINDOW - 1 <= end_of[:len(least)]])
        found.append((at, np.full(len(at), RUN - END), runs[at]))
    parts = _hashed_runs(words, END)
    right = (parts ^ (parts >> np.uint64(31))) * MIX_RIGHT
    few = np.uint64(2**64 // (SPAN - END))
    for apart in range(END, min(SPAN, len(parts))):
        links = parts[:-apart] + right[apart:]
        at = np.flatnonzero(links < few)
        at = at[at + apart + END <= end_of[at]]
        found.append((at, np.full(len(at), apart), links[at]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, apart, hashes = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.argsort(at * SPAN + apart, kind="stable")
    return at[order], apart[order], hashes[order]


class Chunk:
    """Keys of the texts of one chunk, given as hashed words of two bytes.

    ``texts`` holds place and hash of each text of at least ``min_words``
    words; ``doc``, ``run`` and ``at`` describe the keys of those that repeat
    no earlier text of the chunk, in order of the texts.  A key's place is
    first word * SPAN + distance of the ends.
    """

    def __init__(self, words: list[bytes], min_words: int):
        long = [i for i, w in enumerate(words) if len(w) >= 2 * min_words]
        self.texts = np.array(long, np.int64)
        self.hashes = np.fromiter((xxhash.xxh3_64_intdigest(words[i]) for i in long), np.uint64, len(long))
        self.n_words = np.array([len(words[i]) // 2 for i in long], np.int64)
        own = self.texts[np.sort(np.unique(self.hashes, return_index=True)[1])]
        ends = np.cumsum([len(words[i]) // 2 for i in own], dtype=np.int64)
        at, apart, self.run = keys_of(np.frombuffer(b"".join(words[i] for i in own), "<u2").astype(np.uint64), ends)
        text = np.searchsorted(ends, at, "right")
        self.doc = own[text]
        self.at = (at - np.append(0, ends)[text]) * SPAN + apart

    def prints(self, bucket_bits: int) -> np.ndarray:
        """Fingerprint of each key; its upper ``bucket_bits`` are the bucket."""
        mixed = (self.run ^ (self.run >> np.uint64(32))) * MIX
        return mixed >> np.uint64(64 - PRINT_BITS - bucket_bits)


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Rising numbers as their differences, lowest bytes first, so that the
    bytes which are nearly all zero lie together and compress well."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0)).astype("<u4")
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4")
    return np.cumsum(steps.ravel(), dtype=np.uint32)


def holders(lists: list[np.ndarray]) -> list[np.ndarray]:
    """For each number of each list (none has one twice): 0 if no other list
    has it, 1 if only later ones have, 2 if an earlier one has."""
    every = np.concatenate(lists)
    order = np.argsort(every, kind="stable")
    same = every[order[1:]] == every[order[:-1]]
    state = np.zeros(len(every), np.uint8)
    state[order[:-1][same]] = 1
    state[order[1:][same]] = 2
    return np.split(state, np.cumsum([len(x) for x in lists])[:-1])


def _first_of_each(values: np.ndarray) -> np.ndarray:
    first = np.zeros(len(values), bool)
    first[np.unique(values, return_index=True)[1]] = True
    return first


def shared_in(chunk: Chunk, prints: np.ndarray, key_states: np.ndarray, text_states: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, hash, place and whether it is the first holder, for each key and
    each whole text that occurs in several texts.  The states are those of the
    distinct fingerprints and hashes in rising order.  The place of a whole
    text is its number of words, negated."""
    _, which, times = np.unique(chunk.hashes, return_inverse=True, return_counts=True)
    state, whole = text_states[which], (text_states[which] > 0) | (times[which] > 1)
    first = (state < 2) & _first_of_each(chunk.hashes)
    copies = chunk.texts[~first]
    _, which, times = np.unique(prints, return_inverse=True, return_counts=True)
    key_state = key_states[which]
    common = ((key_state > 0) | (times[which] > 1)) & ~np.isin(chunk.doc, copies)
    doc, run, at = chunk.doc[common], chunk.run[common], chunk.at[common]
    return (np.append(chunk.texts[whole], doc), np.append(chunk.hashes[whole], run), np.append(-chunk.n_words[whole], at),
            np.append(first[whole], (key_state[common] < 2) & _first_of_each(run)))


def _straight_parts(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Matched words joined to straight parts: columns x, x end, y, y end."""
    order = np.lexsort((x, y - x))
    x, y = x[order], y[order]
    new = np.append(True, (np.diff(y - x) != 0) | (np.diff(x) > GAP))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(x)) - 1
    return np.stack([x[first], x[last] + END, y[first], y[last] + END], 1)


def chains(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Best chains of the matches between words x and y of two texts, as the
    stretches (x, x end, y, y end) that they cover; no match is in two."""
    parts = _straight_parts(x, y)
    if len(parts) == 1:
        return [tuple(parts[0].tolist())]
    ends = np.unique(parts[:, 3])
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(ends) + 1)
    x0, x1, y0, y1 = parts.T.tolist()
    until, upto = (np.searchsorted(ends, parts[:, c], "right").tolist() for c in (2, 3))
    score, before = [0.0] * len(parts), [-1] * len(parts)
    waiting = iter(np.argsort(parts[:, 1], kind="stable").tolist())
    done = next(waiting)
    for i in np.argsort(parts[:, 0], kind="stable").tolist():
        while done is not None and x1[done] <= x0[i]:  # ends before this part starts: may come before it
            value, k = (score[done] + GAP_COST * (x1[done] + y1[done]), done), upto[done]
            while k < len(tree):
                tree[k] = max(tree[k], value)
                k += k & -k
            done = next(waiting, None)
        best, k = (-np.inf, -1), until[i]
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gained = best[0] - GAP_COST * (x0[i] + y0[i])
        joined = gained > 0 and x0[i] - x1[best[1]] <= GAP and y0[i] - y1[best[1]] <= GAP
        score[i], before[i] = x1[i] - x0[i] + WORTH + (gained if joined else 0), best[1] if joined else -1
    used, found = [False] * len(parts), []
    for end in sorted(range(len(parts)), key=score.__getitem__, reverse=True):
        i, start = end, -1
        while i >= 0 and not used[i]:
            used[i], start, i = True, i, before[i]
        if start >= 0:
            found.append((x0[start], x1[end], y0[start], y1[end]))
    return found


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    every = (1 << len(a)) - 1
    free = every
    for w in b.tolist():
        hit = free & places.get(w, 0)
        free = (free + hit | free - hit) & every
    return len(a) - free.bit_count()


def _reach(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How many words of each two stretches go on alike, changes included."""
    n = min(len(a), len(b))
    if np.array_equal(a[:n], b[:n]):
        return n, n
    a, b = a.tolist(), b.tolist()
    i = j = gain = most = 0
    best = 0, 0
    while i < len(a) and j < len(b) and gain > most - 12:
        if a[i] == b[j]:
            i, j, gain = i + 1, j + 1, gain + 1
            if gain > most:
                most, best = gain, (i, j)
        else:
            s, t = next(((s, t) for s, t in STEPS if a[i + s:i + s + 2] == b[j + t:j + t + 2] != []), (1, 1))
            i, j, gain = i + s, j + t, gain - s - t
    return best


def _alike(a: np.ndarray, b: np.ndarray) -> tuple[int, float]:
    same = len(a) if np.array_equal(a, b) else common_words(a, b)
    return same, 2 * same / max(len(a) + len(b), 1)


def passages_in(a: np.ndarray, b: np.ndarray, chain: tuple[int, int, int, int], min_words: int, min_similarity: float
                ) -> list[tuple[int, int, int, int, int, float]]:
    """The passages along a chain between two stretches: start and end in
    both, words in common and similarity.  If the whole is not alike enough,
    there may be one at each end with other text between them."""
    x0, x1, y0, y1 = chain
    (back, back_b), (on, on_b) = _reach(a[:x0][::-1], b[:y0][::-1]), _reach(a[x1:], b[y1:])
    x0, x1, y0, y1 = x0 - back, x1 + on, y0 - back_b, y1 + on_b
    same, alike = _alike(a[x0:x1], b[y0:y1])
    if same < min_words:
        return []
    if alike >= min_similarity:
        return [(x0, x1, y0, y1, same, alike)]
    (i, j), (k, m) = _reach(a[x0:x1], b[y0:y1]), _reach(a[x0:x1][::-1], b[y0:y1][::-1])
    parts = {(x0, x0 + i, y0, y0 + j), (x1 - k, x1, y1 - m, y1)}
    rated = [(*p, *_alike(a[p[0]:p[1]], b[p[2]:p[3]])) for p in sorted(parts)]
    return [r for r in rated if r[4] >= min_words and r[5] >= min_similarity]


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 40,
                    min_similarity: float = 0.8) -> DataFrame:
    """One row per passage of a document that another one also has: id,
    ``start`` and ``end`` in words, ``other_id``, ``other_start``,
    ``other_end``, ``n_common`` (words in common, in order) and ``similarity``
    (twice that by the words of both sides).

    The other one is the first in the stored order that holds the passage, so
    that one is listed as the other only.  Words are divided by ASCII white
    space and compared without regard to the case of A-Z.  Null, empty and
    very short texts share nothing; a row that repeats another's text shares
    all of it.  Passages that repeat inside one document only are not reported.
    """
    ship_package(docs.sparkSession)
    named = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def measure(batches: Batches) -> Batches:
        n = 0
        for batch in batches:
            words = []
            for text in texts_of(batch, "text"):
                split = text.encode().lower().split()
                h = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
                words.append((h >> np.uint64(48)).astype("<u2").tobytes())
            start = size = 0
            for end, w in enumerate(words, 1):
                size += len(w) // 2
                if size >= CHUNK_WORDS or end - start == CHUNK_DOCS or end == len(words):
                    texts = pa.StructArray.from_arrays(
                        [batch.column("id").slice(start, end - start), pa.array(words[start:end], pa.binary())], ["id", "words"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([n * CHUNK_DOCS]), pa.ListArray.from_arrays(pa.array([0, end - start], pa.int32()), texts)],
                        ["chunk", "texts"])
                    n, start, size = n + 1, end, 0

    id_type = docs.schema[id_col].dataType.simpleString()
    # Rows are numbered by chunk and place in it, in the stored order.
    chunks = materialize(spread_rows(named).mapInArrow(measure, f"chunk bigint, texts array<struct<id: {id_type}, words: binary>>")
                         .withColumn("chunk", F.col("chunk") + F.shiftleft(F.spark_partition_id().cast("long"), 40)), "hashed_words")
    texts = chunks.select("chunk", F.posexplode("texts")).select(
        (F.col("chunk") + F.col("pos")).alias("row"), "col.id", "col.words")
    n_words = texts.agg(F.sum(F.octet_length("words") / 2)).first()[0] or 0
    bucket_bits = max(3, int(n_words // BUCKET_KEYS).bit_length())
    words_of = chunks.select("chunk", F.col("texts.words").alias("words"))

    def send_prints(batches: Batches) -> Batches:
        for batch in batches:
            for number, words in zip(batch.column("chunk").to_pylist(), batch.column("words"), strict=True):
                chunk = Chunk(words.as_py(), min_words)
                prints, hashes = np.unique(chunk.prints(bucket_bits)), np.unique(chunk.hashes)
                key_bucket, text_bucket = prints >> np.uint64(PRINT_BITS), hashes >> np.uint64(64 - bucket_bits)
                prints &= np.uint64((1 << PRINT_BITS) - 1)
                buckets = np.union1d(key_bucket, text_bucket)
                cut = lambda values, by: [values[low:high] for low, high in zip(
                    np.searchsorted(by, buckets), np.searchsorted(by, buckets, "right"), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(buckets.astype(np.int32)), pa.array(np.full(len(buckets), number)),
                    pa.array([pack_sorted(p) for p in cut(prints, key_bucket)], pa.binary()),
                    pa.array([h.tobytes() for h in cut(hashes, text_bucket)], pa.binary())], ["bucket", "chunk", "keys", "texts"])

    def compare(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("chunk")
        keys = holders([unpack_sorted(k) for k in bucket["keys"].to_pylist()])
        whole = holders([np.frombuffer(t, np.uint64) for t in bucket["texts"].to_pylist()])
        # Two bits for each key.
        packed = [np.packbits(np.stack([k > 0, k > 1], 1)).tobytes() for k in keys]
        return pa.table({"chunk": bucket["chunk"], "bucket": bucket["bucket"], "n": pa.array([len(k) for k in keys], pa.int32()),
                         "keys": pa.array(packed, pa.binary()), "texts": pa.array([t.tobytes() for t in whole], pa.binary())})

    states = (
        words_of.mapInArrow(send_prints, "bucket int, chunk bigint, keys binary, texts binary")
        .groupBy("bucket").applyInArrow(compare, "chunk bigint, bucket int, n int, keys binary, texts binary")
        .groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "keys", "texts"))).alias("states"))
    )

    def list_shared(batches: Batches) -> Batches:
        for batch in batches:
            for number, words, found in zip(*(batch.column(c) for c in ("chunk", "words", "states")), strict=True):
                chunk, found = Chunk(words.as_py(), min_words), found.as_py()
                key_states = np.concatenate([np.unpackbits(
                    np.frombuffer(s["keys"], np.uint8), count=2 * s["n"]).reshape(-1, 2).sum(1) for s in found])
                text_states = np.frombuffer(b"".join(s["texts"] for s in found), np.uint8)
                doc, run, at, first = shared_in(chunk, chunk.prints(bucket_bits), key_states, text_states)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc + number.as_py()), pa.array(run.view(np.int64)), pa.array(at), pa.array(first)],
                    ["row", "run", "at", "first"])

    shared = materialize(words_of.join(states, "chunk").mapInArrow(
        list_shared, "row bigint, run bigint, at bigint, first boolean"), "shared_keys")
    matches = shared.where("not first").join(
        shared.where("first").select("run", F.col("row").alias("other"), F.col("at").alias("y")), "run").where(
        "row != other").groupBy("row").agg(F.collect_list(F.struct("other", "y", F.col("at").alias("x"))).alias("m"))

    def chain(batches: Batches) -> Batches:
        for batch in batches:
            rows, lists = batch.column("row").to_pylist(), batch.column("m")
            other, x, y = (lists.flatten().field(c).to_numpy() for c in ("other", "x", "y"))
            ends = np.cumsum(lists.value_lengths().to_numpy())
            found = []
            for row, low, high in zip(rows, np.append(0, ends[:-1]), ends, strict=True):
                if x[low] < 0:  # a whole text; it has no other match
                    found.append((row, int(other[low]), 0, -int(x[low]), 0, -int(y[low])))
                    continue
                # Both ends of each match, by document and place.
                (x0, x_apart), (y0, y_apart) = (np.divmod(c[low:high], SPAN) for c in (x, y))
                ends_of = np.stack([np.tile(other[low:high], 2), np.append(x0, x0 + x_apart), np.append(y0, y0 + y_apart)])
                o, xs, ys = ends_of[:, np.lexsort(ends_of[::-1])]
                new = np.append(True, (np.diff(o) != 0) | (np.diff(xs) != 0) | (np.diff(ys) != 0))
                o, xs, ys = o[new], xs[new], ys[new]
                cuts = np.flatnonzero((np.diff(o) != 0) | (np.diff(xs) > GAP + END)) + 1
                for start, end in zip([0, *cuts], [*cuts, len(o)], strict=True):
                    found += [(row, int(o[start]), *c) for c in chains(xs[start:end], ys[start:end])
                              if c[1] - c[0] + 2 * MARGIN >= min_words]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [[]] * 6)], names=CHAIN)

    chained = materialize(matches.mapInArrow(chain, ", ".join(f"`{c}` bigint" for c in CHAIN)), "chains")
    # Words are two bytes each; a side is its stretch and a margin around it.
    side = lambda low, high: F.substring("words", F.greatest(F.col(low) - MARGIN, F.lit(0)).cast("int") * 2 + 1, (
        F.col(high) + MARGIN - F.greatest(F.col(low) - MARGIN, F.lit(0))).cast("int") * 2)
    sides = (
        chained.join(texts.withColumnsRenamed({"row": "other", "id": "other_id"}), "other")
        .select("row", "other_id", "x", "x_end", "y", "y_end", side("y", "y_end").alias("theirs"))
        .join(texts, "row")
        .select("id", "other_id", "x", "x_end", "y", "y_end", "theirs", side("x", "x_end").alias("ours"))
    )

    def align(batches: Batches) -> Batches:
        for batch in batches:
            keep, out = [], []
            for i, r in enumerate(batch.select(["x", "x_end", "y", "y_end", "ours", "theirs"]).to_pylist()):
                a, b = np.frombuffer(r["ours"], "<u2"), np.frombuffer(r["theirs"], "<u2")
                a0, b0 = min(r["x"], MARGIN), min(r["y"], MARGIN)
                along = a0, a0 + r["x_end"] - r["x"], b0, b0 + r["y_end"] - r["y"]
                for x0, x1, y0, y1, *rated in passages_in(a, b, along, min_words, min_similarity):
                    x, y = r["x"] - a0, r["y"] - b0
                    keep.append(i)
                    out.append((x + x0, x + x1, y + y0, y + y1, *rated))
            columns = list(zip(*out, strict=True)) if out else [[]] * 6
            kept = batch.select(["id", "other_id"]).take(pa.array(keep, pa.int64()))
            yield keep_columns(kept, ["id", "other_id"], {
                c: pa.array(v, pa.float64() if c == "similarity" else pa.int64()) for c, v in zip(PASSAGE, columns, strict=True)})

    types = ", ".join(f"`{c}` {'double' if c == 'similarity' else 'bigint'}" for c in PASSAGE)
    return sides.mapInArrow(align, f"id {id_type}, other_id {id_type}, {types}").select(
        F.col("id").alias(id_col), "start", "end", "other_id", "other_start", "other_end", "n_common", "similarity")


CHAIN = ["row", "other", "x", "x_end", "y", "y_end"]
PASSAGE = ["start", "end", "other_start", "other_end", "n_common", "similarity"]
