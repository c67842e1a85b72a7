"""Token counts of whole texts, however long.

A text is normally encoded in one call.  A huge one is encoded in chunks that
overlap, with the character offset of every token.  Neighbouring chunks are
spliced at a boundary that both encodings have and that is proven stable: the
tokenizer only ever merges characters into pieces of its vocabulary, so where
no piece holds the two characters beside a boundary next to each other, no
merge can cross it and the text on either side is encoded as if alone.  If an
overlap holds no such boundary it is widened, in the end to the whole rest of
the text, which is then encoded as one chunk.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from admitlake.llm.tables import Batches, keep_columns, texts_of
from admitlake.session import ship_package

# Characters encoded in one call, and shared by neighbouring chunks at first.
CHUNK_CHARS = 100_000
OVERLAP_CHARS = 200
# Batches are sent to the encoder in groups of about so many characters.
GROUP_CHARS = 2_000_000

SPACE = "▁"  # how the vocabulary writes a space


class PieceTokenizer:
    """A sentencepiece model together with the character pairs its pieces join."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.joined = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}

    def counts(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def stable(self, text: str, at: int) -> bool:
        """Whether no token can ever cross the boundary before ``text[at]``."""
        return text[at - 1:at + 1].replace(" ", SPACE) not in self.joined

    def ends(self, text: str, first: bool) -> list[int]:
        """The character offset at which each token of ``text`` ends.

        A chunk from inside a text starts at a character that must not get
        the leading space that the model puts before a text: such a chunk is
        encoded behind a line break, which joins with nothing.
        """
        lead = "" if first else "\n"
        pieces = self.model.encode(lead + text, return_type="proto").pieces
        ends = list(accumulate(len(p.surface) for p in pieces))
        # The space that the model adds and the line break end by offset 1.
        return ends if first else [e - 1 for e in ends if e > 1]


def count_in_chunks(tokenizer: PieceTokenizer, text: str, chunk: int = CHUNK_CHARS,
                    overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, encoded in overlapping chunks of ``chunk`` characters."""
    total, start = 0, 0
    ends = tokenizer.ends(text[:chunk + overlap], True)
    reach = min(len(text), chunk + overlap)
    while reach < len(text):
        width, splice = overlap, None
        while splice is None:
            low = max(start + 1, reach - width)
            following = tokenizer.ends(text[low:low + width + chunk], False)
            ours = {start + e for e in ends}
            splice = next((low + e for e in following
                           if low + e < reach and low + e in ours and tokenizer.stable(text, low + e)), None)
            if splice is None:
                if low == start + 1:  # the whole chunk overlaps: take the next one in with it
                    reach = min(len(text), reach + (reach - start))
                    ends = tokenizer.ends(text[start:reach], start == 0)
                    if reach == len(text):
                        return total + len(ends)
                width *= 4
        total += sum(start + e <= splice for e in ends)
        ends = [low + e - splice for e in following if low + e > splice]
        reach, start = min(len(text), low + width + chunk), splice
    return total + len(ends)


@lru_cache(maxsize=2)
def _tokenizer(model_file: str) -> PieceTokenizer:
    return PieceTokenizer(model_file)


def count_tokens(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 4096) -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    ``model_file`` is a sentencepiece model that every executor can read; by
    default the 32k piece model in the folder that TOKENIZER_DIR names there.
    A null text counts as empty: no bytes and no tokens.  Repeated rows are
    counted each for itself, and other columns are not read.
    """

    def count(batches: Batches) -> Batches:
        tokenizer = _tokenizer(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for batch in batches:
            texts = texts_of(batch, "text")
            counts, group, held = [0] * len(texts), [], 0
            for i, text in enumerate(texts):
                if len(text) > CHUNK_CHARS:
                    counts[i] = count_in_chunks(tokenizer, text)
                    continue
                group.append(i)
                held += len(text)
                if held >= GROUP_CHARS or i == len(texts) - 1:
                    for k, n in zip(group, tokenizer.counts([texts[k] for k in group]), strict=True):
                        counts[k] = n
                    group, held = [], 0
            for k, n in zip(group, tokenizer.counts([texts[k] for k in group]), strict=True):
                counts[k] = n
            yield keep_columns(batch, ["id"], {
                "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()),
                "over_limit": pa.array([n > limit for n in counts], pa.bool_())})

    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
        .mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean")
        .withColumnRenamed("id", id_col)
    )
